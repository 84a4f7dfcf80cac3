"""Pair text regions with their candidate sources and align them.

A *candidate* identifies a target region by ``start`` and ``size`` and a source region by ``source_start`` and
``source_size``. Its ``shift`` is the offset from a word in the target to the same word in the source.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    shiftright,
    substring,
)

from termloom.llm.arrays import lengths_to_offsets, chunk_by_size
from termloom.llm.chaining import Passage, find_shared_passages
from termloom.llm.corpus import KEY_COLUMNS, materialize_and_cleanup
from termloom.llm.matching import MatchConfig, grams
from termloom.operators.batches import map_records
from termloom.operators.skew import lookup_join
from termloom.session import task_count

PAIR_COLUMNS = ["start", "size", "source_start", "source_size"]

# Binned range join: a position is compared only with the regions that overlap its 256-position cell.
_CELL_BITS = 8

_PAIRS_AT_ONCE, _BYTES_AT_ONCE = 256, 1 << 18


def candidates_from_links(regions: DataFrame) -> DataFrame:
    """Pair each region with the source regions that its links point into."""
    start = col("start")
    size = col("size")
    position = col("place")
    cells = explode(
        sequence(
            shiftright(start, _CELL_BITS), shiftright(start + size - 1, _CELL_BITS)
        )
    )
    sources = regions.select(
        start.alias("source_start"), size.alias("source_size"), cells.alias("cell")
    )
    links = regions.select(start, size, inline("links")).withColumn(
        "cell", shiftright(position, _CELL_BITS)
    )
    source_offset = position - col("source_start")
    matched = lookup_join(links, sources, ["cell"]).filter(
        (source_offset >= 0) & (source_offset < col("source_size"))
    )
    return matched.select(*PAIR_COLUMNS, (source_offset - col("at")).alias("shift"))


def align_meetings(
    regions: DataFrame, candidates: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return materialized passages: region start, text_start and key, ``first`` and ``end`` word offsets, and source_id.

    Word offsets are relative to the region. A much longer region is sliced to the window that the shorter one can
    align with, so a book that is quoted a million times is not scanned in full a million times.
    """
    margin = least("size", "source_size")
    rough_shift = (F.round(col("shift") / margin).cast("long") * margin).alias(
        "rough_shift"
    )
    pairs = (
        candidates.groupBy(*PAIR_COLUMNS, rough_shift)
        .agg(F.min("shift").alias("shift"))
        .repartition(task_count(regions))
    )

    def excerpt_columns(
        side: str, origin: Column, other_size_col: str
    ) -> dict[str, Column]:
        first = greatest(origin - margin, lit(0))
        n_words = origin + col(other_size_col) + margin - first
        words = substring(
            "words",
            (4 * first + 1).cast("int"),
            least(4 * n_words, length("words")).cast("int"),
        )
        return {f"{side}_first": first, f"{side}_words": words}

    targets = regions.select("start", "text_start", *KEY_COLUMNS, "words")
    sources = regions.select(
        col("start").alias("source_start"), col("id").alias("source_id"), "words"
    )
    pairs = lookup_join(pairs, sources, ["source_start"]).withColumns(
        excerpt_columns("source", col("rough_shift"), "size")
    )
    pairs = lookup_join(pairs.drop("words"), targets, ["start"])
    pairs = pairs.withColumns(
        excerpt_columns("own", -col("rough_shift"), "source_size")
    ).drop("words")
    schema = "start long, text_start long, id long, check int, first long, end long, source_id long"
    return materialize_and_cleanup(
        map_records(pairs, partial(_align_pairs, matching), schema)
    )


def _align_pairs(matching: MatchConfig, pairs: Iterator[Any]) -> Iterator[tuple]:
    """Align each pair, skipping a source if earlier ones cover all it could match. Skipping changes no final span."""
    for batch in batched(pairs, _PAIRS_AT_ONCE):
        candidates = _filter_candidate_pairs(
            sorted(batch, key=lambda pair: (pair.start, pair.source_start)), matching
        )
        start = None
        for pair, extents in candidates:
            if pair.start != start:
                start, is_covered = pair.start, np.zeros(pair.size, bool)
            if not all(
                is_covered[pair.own_first :][first:end].all() for first, end in extents
            ):
                for first, end, _ in _find_pair_passages(pair, matching):
                    is_covered[pair.own_first :][first:end] = True
                    extent = pair.own_first + first, pair.own_first + end
                    yield pair.start, pair.text_start, pair.id, pair.check, *extent, pair.source_id


def _filter_candidate_pairs(
    pairs: Sequence[Any], matching: MatchConfig
) -> Iterator[tuple[Any, list[tuple[int, int]]]]:
    """Yield pairs that share enough seeds for a passage, with their (first, end) word ranges in the target excerpt."""
    for chunk in chunk_by_size(
        [len(pair.own_words) + len(pair.source_words) for pair in pairs], _BYTES_AT_ONCE
    ):
        chunk_pairs = pairs[chunk]
        seeds, pair_indices, bounds = _excerpt_seeds(
            [pair.own_words for pair in chunk_pairs], matching
        )
        source_seeds, *_ = _excerpt_seeds(
            [pair.source_words for pair in chunk_pairs], matching
        )
        positions = np.flatnonzero(
            pc.is_in(seeds, pa.array(source_seeds)).to_numpy(zero_copy_only=False)
        )
        pair_indices = pair_indices[positions]
        runs, positions = (
            matching.possible_passages(positions + pair_indices * matching.max_step),
            positions - bounds[pair_indices],
        )
        for pair_index, pair_runs in groupby(runs, lambda run: pair_indices[run.start]):
            yield chunk_pairs[pair_index], [
                (positions[run.start], positions[run.stop - 1] + matching.seed_words)
                for run in pair_runs
            ]


def _excerpt_seeds(
    excerpts: Sequence[bytes], matching: MatchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate excerpts and return (seeds salted by excerpt index, excerpt index per seed, excerpt bounds)."""
    sizes = [len(excerpt) // 4 for excerpt in excerpts]
    seeds = grams(np.frombuffer(b"".join(excerpts), np.uint32), matching.seed_words)
    excerpt_indices = np.repeat(np.arange(len(sizes)), sizes)[: len(seeds)]
    return (
        seeds + excerpt_indices.view(np.uint64),
        excerpt_indices,
        lengths_to_offsets(sizes),
    )


def _find_pair_passages(pair: Any, matching: MatchConfig) -> set[Passage]:
    words = np.frombuffer(pair.own_words, np.uint32)
    source_words = np.frombuffer(pair.source_words, np.uint32)
    shift = pair.shift + pair.own_first - pair.source_first
    if len(words) >= matching.min_words and np.array_equal(
        words, source_words[shift : shift + len(words)]
    ):
        return {Passage(0, len(words), 0)}
    return find_shared_passages(words, source_words, shift, matching)
