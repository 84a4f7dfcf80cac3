"""Find repeated passages whose source is not the earliest document containing their seeds.

Remaining text with a high density of previously seen seeds probes for sources using keys too long to match a short
fragment:

- Full windows. The earliest occurrence of a window is a source, so exact repeats are always found.
- The seed pair at the ends of a candidate core; see ``MatchConfig.core_distances``. Seeds with the same home are
  treated as equivalent. Boilerplate texts therefore match only if they share two sentences at a similar, long distance.

Each key is first joined to its earliest posting. Text that remains, despite enough seed coverage to be a passage, is
then matched against the other postings of its keys, more of them in each pass, until it is removed or the postings are
exhausted. Postings with the same words between the two seeds are deduplicated.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from termloom.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    flatten_list_array,
    chunk_by_size,
    concat_ranges,
    mix64,
)
from termloom.llm.bloom import BloomFilter
from termloom.llm.corpus import materialize_and_cleanup
from termloom.llm.matching import MatchConfig, grams
from termloom.llm.meetings import PAIR_COLUMNS, align_meetings
from termloom.llm.seeds import SEEN, UNIQUE
from termloom.llm.waves import materialize_waves
from termloom.operators.skew import lookup_join

# Factor by which the number of postings checked per key grows with each pass.
WIDENING_WORDS = 64

# Probes per Bloom filter, at one eight-byte cell each. Affects performance only, not results.
PROBES_PER_FILTER = 1 << 22

_WORDS_PER_BATCH = _PAIRS_AT_ONCE = 1 << 16

_REGION_COLUMNS = ["start", "size", "text_start"]
_CONTENT_COLUMNS = [*_REGION_COLUMNS, "words", "states", "homes"]

# A probe matches a posting with the same key if their distance ranges, measured in the source, overlap.
_KEYED_SCHEMA = "start long, size long, text_start long, key long, at long, nearest long, farthest long"
_PROBE_SCHEMA = (
    f"{_KEYED_SCHEMA}, n_words long, first_home long, last_home long, goes_on boolean"
)
_POSTING_SCHEMA = f"{_KEYED_SCHEMA}, context long"


def with_hidden_passages(
    regions: DataFrame, passages: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return ``passages`` plus any that were missed in ``regions``, the output of ``find_repeated_regions``."""
    candidates = _with_removed_spans(
        regions.filter("may_copy").select(_CONTENT_COLUMNS),
        passages,
        lit(0),
        col("size"),
        matching,
    )
    probes = materialize_and_cleanup(
        candidates.mapInArrow(partial(_generate_probes, matching), _PROBE_SCHEMA)
    )
    if not (n_probes := probes.count()):
        return passages
    earliest_postings = _materialize_earliest_postings(
        regions, probes, n_probes, matching, "key"
    )
    passages = passages.union(
        align_meetings(regions, _match_probes(probes, earliest_postings), matching)
    )

    def filter_unresolved(probes_df: DataFrame) -> DataFrame:
        unresolved = _with_removed_spans(
            probes_df, passages, col("at"), col("at") + col("n_words"), matching
        )
        return materialize_and_cleanup(unresolved.select(probes.columns))

    probes = filter_unresolved(probes.filter("goes_on"))
    if not (n_probes := probes.count()):
        return passages
    postings = _materialize_earliest_postings(
        regions, probes, n_probes, matching, "key", "context"
    )
    counts = postings.groupBy("key").count().filter("count > 1")
    bucket = pmod("context", "count")
    postings = materialize_and_cleanup(lookup_join(postings, counts, ["key"]))
    region_starts = (
        probes.select("start").union(postings.select("source.start")).distinct()
    )
    regions = materialize_and_cleanup(
        regions.drop("states", "homes", "links").join(region_starts, "start")
    )
    bucket_limit = 1
    while not postings.isEmpty():
        if (
            bucket_limit > 1
            and (
                probes := filter_unresolved(
                    _join_earlier_postings(probes, _earliest_postings(postings, "key"))
                )
            ).isEmpty()
        ):
            break
        bucket_limit *= WIDENING_WORDS
        passages = passages.union(
            align_meetings(
                regions,
                _match_probes(probes, postings.filter(bucket < bucket_limit)),
                matching,
            )
        )
        postings = postings.filter(bucket >= bucket_limit)
    return passages


def _materialize_earliest_postings(
    regions: DataFrame,
    probes: DataFrame,
    n_probes: int,
    matching: MatchConfig,
    *group_cols: str,
) -> DataFrame:
    """Materialize the earliest posting from ``_find_postings`` for each combination of ``group_cols``.

    A region has many times more keys than words, and a saturated Bloom filter would let most of them into the shuffle.
    Large probe sets are therefore processed in waves, each with its own filter.
    """
    n_waves = math.ceil(n_probes / PROBES_PER_FILTER)

    def find_wave_postings(wave: int) -> DataFrame:
        in_wave = pmod(xxhash64("key"), lit(n_waves)) == wave
        return _earliest_postings(
            _find_postings(
                regions, probes.filter(in_wave), n_probes // n_waves, matching
            ).filter(in_wave),
            *group_cols,
        )

    return materialize_waves(
        probes.sparkSession, map(find_wave_postings, range(n_waves))
    )


def _find_postings(
    regions: DataFrame, probes: DataFrame, n_probes: int, matching: MatchConfig
) -> DataFrame:
    """Return (key, context, source) for occurrences of probe keys in the regions, plus Bloom filter false positives."""
    keys = probes.select(explode(array("key", "first_home", "last_home")).alias("key"))
    key_filter = BloomFilter.empty(n_probes, 8 * PROBES_PER_FILTER).adding(keys)
    postings = regions.select(_CONTENT_COLUMNS).mapInArrow(
        partial(_generate_postings, matching, key_filter), _POSTING_SCHEMA
    )
    return postings.select(
        "key",
        "context",
        struct("start", "size", "at", "nearest", "farthest").alias("source"),
    )


def _earliest_postings(postings: DataFrame, *group_cols: str) -> DataFrame:
    return postings.groupBy(*group_cols).agg(F.min("source").alias("source"))


def _join_earlier_postings(probes: DataFrame, postings: DataFrame) -> DataFrame:
    return lookup_join(probes, postings, ["key"]).filter("source.start < text_start")


def _match_probes(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Return candidate matches between probes and postings from earlier documents with overlapping distance ranges."""
    matches = _join_earlier_postings(probes, postings).filter(
        "source.nearest <= farthest AND nearest <= source.farthest"
    )
    source = col("source")
    return matches.withColumns(
        dict(
            zip(
                [*PAIR_COLUMNS[2:], "shift"],
                [source.start, source["size"], source["at"] - col("at")],
            )
        )
    )


def _with_removed_spans(
    df: DataFrame,
    passages: DataFrame,
    first: Column,
    end: Column,
    matching: MatchConfig,
) -> DataFrame:
    """Add the region's removed (first word, end) spans as ``cuts``; keep rows with a gap long enough for a passage."""

    def update_max_gap(acc: Column, span: Column) -> Column:
        covered_end, max_gap = acc[0], acc[1]
        return array(
            greatest(covered_end, span[1]),
            greatest(max_gap, least(span[0], end) - covered_end),
        )

    removed_spans = passages.groupBy("start").agg(
        sort_array(collect_set(array("first", "end"))).alias("cuts")
    )
    df = lookup_join(df, removed_spans, ["start"], "left").withColumn(
        "cuts", coalesce("cuts", array())
    )
    initial_state = array(first, lit(0)).cast("array<long>")
    max_gap = aggregate(
        "cuts",
        initial_state,
        update_max_gap,
        lambda acc: update_max_gap(acc, array(end, end))[1],
    )
    return df.filter(max_gap >= matching.min_words)


class _Stretches:
    """A batch of regions concatenated into flat arrays. Seeds never cross a region boundary."""

    def __init__(self, rows: pa.RecordBatch, matching: MatchConfig):
        self.rows = rows
        self.matching = matching
        sizes = rows["size"].to_numpy()
        words, states, homes = (
            b"".join(rows[name].to_pylist()) for name in ("words", "states", "homes")
        )
        self.words, self.states, self.homes = map(
            np.frombuffer, (words, states, homes), ("u4", "u1", "u4")
        )
        self.bounds = lengths_to_offsets(sizes)
        self.owners = np.repeat(np.arange(len(sizes)), sizes)
        self.seeds = concat_ranges(self.bounds[:-1], sizes - matching.seed_words + 1)

    @classmethod
    def of(
        cls, batches: Iterator[pa.RecordBatch], matching: MatchConfig
    ) -> Iterator["_Stretches"]:
        for batch in batches:
            yield from (
                cls(batch[rows], matching)
                for rows in chunk_by_size(batch["size"].to_numpy(), _WORDS_PER_BATCH)
            )

    def spaced(self, ats: np.ndarray) -> np.ndarray:
        """Return the positions with enough padding between regions that no core can span two of them."""
        return ats + self.owners[ats] * self.matching.source_distances.stop

    def home_keys(self, ats: np.ndarray) -> np.ndarray:
        """Return 64-bit hashes of the homes of the seeds at positions ``ats``."""
        return mix64(self.homes[ats].astype(np.uint64))

    def windows(self, ats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and start positions of the windows whose seed positions are all in ``ats``."""
        n_extra_words = self.matching.min_words - self.matching.seed_words
        starts = ats[:-n_extra_words][
            ats[n_extra_words:] - ats[:-n_extra_words] == n_extra_words
        ]
        return grams(self.words, self.matching.min_words)[starts], starts

    def pairs(self, ats: np.ndarray, distances: range) -> Iterator[np.ndarray]:
        """Group consecutive seeds with the same home into runs, and pair runs that have seeds at one of ``distances``.

        Yields arrays of five rows: key, first seed index, last seed index, minimum distance and maximum distance.
        """
        padded = self.spaced(ats)
        homes = self.homes[ats].astype(np.uint64)
        is_boundary = np.ones(len(ats) + 1, bool)
        is_boundary[1:-1] = (homes[1:] != homes[:-1]) | (np.diff(padded) > 1)
        run_starts = np.flatnonzero(is_boundary[:-1])
        run_ends = np.flatnonzero(is_boundary[1:])
        lower_bounds = np.searchsorted(
            padded[run_ends], padded[run_starts] + distances.start
        )
        counts = np.maximum(
            np.searchsorted(padded[run_starts], padded[run_ends] + distances.stop)
            - lower_bounds,
            0,
        )
        for runs in chunk_by_size(counts, _PAIRS_AT_ONCE):
            left_runs = np.repeat(np.arange(runs.start, runs.stop), counts[runs])
            right_runs = concat_ranges(lower_bounds[runs], counts[runs])
            first_idx = run_starts[left_runs]
            last_idx = run_ends[right_runs]
            min_distance = np.maximum(
                padded[run_starts[right_runs]] - padded[run_ends[left_runs]],
                distances[0],
            )
            max_distance = np.minimum(
                padded[last_idx] - padded[first_idx], distances[-1]
            )
            yield np.stack(
                [
                    mix64(homes[first_idx] << 32 | homes[last_idx]).view("i8"),
                    first_idx,
                    last_idx,
                    min_distance,
                    max_distance,
                ]
            )

    def keyed(
        self,
        keys: np.ndarray,
        ats: np.ndarray,
        subkeys: np.ndarray,
        **extra_columns: np.ndarray,
    ) -> pa.RecordBatch:
        """Build a record batch deduplicated by (key, subkey, region), keeping the first row of each."""
        region_idx = self.owners[ats]
        _, unique_idx = np.unique(
            (keys.view("u8") * GOLDEN + subkeys.view("u8")) * GOLDEN
            + region_idx.view("u8"),
            True,
        )
        columns = {
            "key": keys.view("i8"),
            "at": ats - self.bounds[region_idx],
            "nearest": 0,
            "farthest": 0,
            **extra_columns,
        }
        values = [
            np.broadcast_to(column, len(keys))[unique_idx]
            for column in columns.values()
        ]
        return pa.record_batch(
            [
                *self.rows.select(_REGION_COLUMNS).take(region_idx[unique_idx]).columns,
                *values,
            ],
            [*_REGION_COLUMNS, *columns],
        )


def _generate_probes(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield probes over previously seen seeds: windows not fully removed, and remaining pairs that could bound a core.

    Alignment also covers the words around a key, so a window that repeats back to back is probed only at intervals.
    """

    def build_span_columns(
        regions: _Stretches, first_positions: np.ndarray, last_positions: np.ndarray
    ) -> dict[str, np.ndarray]:
        first_homes, last_homes = (
            regions.home_keys(positions).view("i8")
            for positions in (first_positions, last_positions)
        )
        return {
            "n_words": last_positions + matching.seed_words - first_positions,
            "first_home": first_homes,
            "last_home": last_homes,
        }

    for regions in _Stretches.of(batches, matching):
        removed_spans, span_offsets = flatten_list_array(regions.rows["cuts"])
        endpoints = removed_spans.flatten().to_numpy().reshape(-1, 2).T + np.repeat(
            regions.bounds[:-1], np.diff(span_offsets)
        )
        start_counts, end_counts = (
            np.bincount(side, minlength=len(regions.words) + 1) for side in endpoints
        )
        n_remaining = lengths_to_offsets(np.cumsum(start_counts - end_counts) == 0)
        seen = regions.seeds[regions.states[regions.seeds] == SEEN]

        keys, positions = regions.windows(seen)
        has_remaining = (
            n_remaining[positions + matching.min_words] > n_remaining[positions]
        )
        keys, positions = keys[has_remaining], positions[has_remaining]
        position_buckets = (positions - regions.bounds[regions.owners[positions]]) // (
            matching.min_source_words // 4 + 1
        )
        yield regions.keyed(
            keys,
            positions,
            position_buckets,
            **build_span_columns(
                regions, positions, positions + matching.core_distances[0]
            ),
            goes_on=False,
        )

        positions = seen[
            n_remaining[seen + matching.seed_words] - n_remaining[seen]
            == matching.seed_words
        ]
        min_cost, max_cost = matching.debts(regions.spaced(positions))
        for pairs in regions.pairs(positions, matching.core_distances):
            keys, first_idx, last_idx, *distances = pairs[
                :, min_cost[pairs[2]] - min_cost[pairs[1]] <= matching.credit
            ]
            min_distance, max_distance = matching.in_source(*distances)
            extra_columns = {
                **build_span_columns(
                    regions, positions[first_idx], positions[last_idx]
                ),
                "goes_on": max_cost[last_idx] - max_cost[first_idx] <= matching.credit,
            }
            yield regions.keyed(
                keys,
                positions[first_idx],
                np.arange(len(keys)),
                nearest=min_distance,
                farthest=max_distance,
                **extra_columns,
            )


def _generate_postings(
    matching: MatchConfig, wanted: BloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield postings for the windows and pairs of repeated seeds that pass the ``wanted`` Bloom filter.

    A pair's ``context`` is the sum of the seed hashes from its first seed through its last.
    """
    for regions in _Stretches.of(batches, matching):
        positions = regions.seeds[regions.states[regions.seeds] != UNIQUE]
        keys, window_starts = regions.windows(positions)
        in_filter = wanted.hold(keys)
        yield regions.keyed(
            keys[in_filter], window_starts[in_filter], np.zeros(1, np.int64), context=0
        )

        positions = positions[wanted.hold(regions.home_keys(positions))]
        prefix_sums = np.cumsum(
            np.insert(grams(regions.words, matching.seed_words), 0, 0)
        ).view("i8")
        for pairs in regions.pairs(positions, matching.source_distances):
            keys, window_starts, window_ends, min_distance, max_distance = pairs[
                :, wanted.hold(pairs[0].view("u8"))
            ]
            contexts = (
                prefix_sums[positions[window_ends] + 1]
                - prefix_sums[positions[window_starts]]
            )
            yield regions.keyed(
                keys,
                positions[window_starts],
                contexts,
                nearest=min_distance,
                farthest=max_distance,
                context=contexts,
            )
