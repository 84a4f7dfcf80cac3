"""Join every seed (word n-gram) in a corpus to its first occurrence and extract the repeated regions.

Each word is assigned a global *position* that increases with document id. A task processes a block of adjacent
documents and sends each distinct seed to its shard once, as an eight-byte entry. This limits skew: a line or text
shared by a third of all documents costs one entry per block. Shards respond only for seeds found in multiple blocks.

The seeds are twice the size of the text, so they are shuffled in ``waves`` and only the regions remain on disk.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from termloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_list_array,
    to_list_array,
    stable_argsort,
    concat_ranges,
    run_starts,
    mix64,
    to_struct_array,
)
from termloom.llm.corpus import KEY_COLUMNS, total_bytes
from termloom.llm.matching import MatchConfig, grams
from termloom.llm.texts import CASE_INSENSITIVE_TABLE, iter_text_blocks
from termloom.llm.waves import materialize_waves, temporary_table, wave_count

# Target text bytes per block and seeds per shard. These affect only performance.
BLOCK_BYTES, SHARD_SEEDS = 6 << 20, 1 << 21

# State of the seed starting at a word: it occurs only once, occurs elsewhere too, or occurs in an earlier document.
UNIQUE, REPEATED, SEEN = range(3)

# Each wave of shards rehashes all seeds, so keep the number of waves small.
_MAX_SEED_WAVES = 3

_BLOCKS_PER_TASK, _PLACES_PER_TASK = 4, 1 << 38
_LOW_32_MASK = np.uint64((1 << 32) - 1)

_REGION_ARROW_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "size": pa.int64(),
        "text_start": pa.int64(),
        "id": pa.int64(),
        "check": pa.int32(),
        "words": pa.binary(),
        "states": pa.binary(),
        "homes": pa.binary(),
        "may_copy": pa.bool_(),
        "links": pa.list_(pa.struct({"at": pa.int64(), "place": pa.int64()})),
    }
)


def find_repeated_regions(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    """Materialize one row per region of ``keyed_texts`` that may contain a duplicate passage or its source.

    Each row has the region's ``start`` position and ``size``, the position and key of its text, 32-bit hashes of its
    ``words`` and of their seeds' ``homes``, and one byte per word in ``states``. If ``may_copy`` is set, ``links`` lists
    the word offsets (``at``) where the region matches an earlier text for longer than a common phrase, along with the
    source positions (``place``).

    The corpus is divided into seed-length buckets. A seed's *home* is the bucket where its first occurrence starts.
    """
    spark = texts.sparkSession
    n_blocks = math.ceil(total_bytes(texts) / BLOCK_BYTES)
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_blocks / _BLOCKS_PER_TASK)
    )
    sorted_texts = texts.repartitionByRange(n_tasks, *KEY_COLUMNS).sortWithinPartitions(
        *KEY_COLUMNS
    )
    hashed_blocks = sorted_texts.mapInArrow(
        _read_blocks, "block long, n_words long, content binary"
    )
    with temporary_table(spark, [hashed_blocks]) as blocks, temporary_table(
        spark, _seed_lookup_waves(blocks, matching)
    ) as responses:
        return materialize_waves(
            spark,
            _region_waves(blocks, responses, wave_count(spark, n_blocks), matching),
        )


def _seed_lookup_waves(blocks: DataFrame, matching: MatchConfig) -> Iterator[DataFrame]:
    spark = blocks.sparkSession
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    n_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_words / SHARD_SEEDS)
    )
    n_waves = min(wave_count(spark, n_shards), _MAX_SEED_WAVES)
    for wave in range(n_waves):
        shards = range(wave, n_shards, n_waves)
        requests = blocks.mapInArrow(
            partial(_build_seed_requests, matching, shards),
            "shard int, block long, entries binary",
        )
        partitioned = requests.repartitionById(
            len(shards), (col("shard") / n_waves).cast("int")
        )
        yield partitioned.mapInArrow(
            _resolve_seed_requests, "block long, ats binary, lags binary"
        )


def _region_waves(
    blocks: DataFrame, responses: DataFrame, n_waves: int, matching: MatchConfig
) -> Iterator[DataFrame]:
    for wave in range(n_waves):
        in_wave = pmod(xxhash64("block"), lit(n_waves)) == wave
        cogrouped = (
            blocks.where(in_wave)
            .groupBy("block")
            .cogroup(responses.where(in_wave).groupBy("block"))
        )
        yield cogrouped.applyInArrow(
            lambda left, right: _build_regions(matching, left, right),
            from_arrow_schema(_REGION_ARROW_SCHEMA),
        )


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate sorted texts by key and encode them as blocks of word hashes, identified by start position."""
    block_start = TaskContext.get().partitionId() * _PLACES_PER_TASK
    last_key = None
    for batch in batches:
        keys = [last_key, *zip(batch["id"].to_pylist(), batch["check"].to_pylist())]
        batch = batch.filter(
            [previous_key != key for previous_key, key in pairwise(keys)]
        )
        last_key = keys[-1]
        for rows, texts in iter_text_blocks(batch["text"], BLOCK_BYTES):
            words = texts.words(CASE_INSENSITIVE_TABLE)
            content = pa.BufferOutputStream()
            hashes = to_list_array(words.hashes.astype(np.uint32), words.bounds)
            n_words = len(words.hashes)
            pq.write_table(
                pa.table(batch[rows].select(KEY_COLUMNS)).append_column(
                    "words", hashes
                ),
                content,
            )
            yield pa.record_batch(
                {
                    "block": [block_start],
                    "n_words": [n_words],
                    "content": [bytes(content.getvalue())],
                }
            )
            block_start += n_words + 1


class _SeedBlock:
    """A block's word hashes and seed start offsets (``ats``), with the offsets sorted so equal ``seeds`` are adjacent.

    If the ``shards`` of one wave are given, only the seeds assigned to those shards are included.
    """

    def __init__(
        self, content: pa.BinaryScalar, matching: MatchConfig, shards: range = range(1)
    ):
        self.table = pq.ParquetFile(pa.BufferReader(content.as_buffer())).read(
            use_threads=False
        )
        words, self.bounds = flatten_list_array(self.table["words"].combine_chunks())
        self.words = words.to_numpy()
        offsets = concat_ranges(
            self.bounds[:-1],
            np.maximum(np.diff(self.bounds) - matching.seed_words + 1, 0),
        )
        seeds = grams(self.words, matching.seed_words)[offsets]
        if shards.step > 1:
            selected = np.flatnonzero(
                np.isin(np.arange(shards.stop), shards).take(
                    _assign_shards(seeds, shards.stop)
                )
            )
            offsets = offsets[selected]
            seeds = seeds[selected]
        order = stable_argsort(seeds)
        self.ats = offsets[order]
        self.seeds = seeds[order]
        self.runs = run_starts(self.seeds)


def _assign_shards(seeds: np.ndarray, n_shards: int) -> np.ndarray:
    return ((seeds >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)


def _build_seed_requests(
    matching: MatchConfig, wave: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build lookup requests for each block's distinct seeds, sharded by the seed's high 32 bits.

    Each entry packs the seed's low 32 bits with the offset of its first occurrence in the block.
    """
    for batch in batches:
        for block_start, content in zip(batch["block"], batch["content"]):
            block = _SeedBlock(content, matching, wave)
            seeds = block.seeds[block.runs]
            offsets = block.ats[block.runs]
            shards = _assign_shards(seeds, wave.stop)
            starts = run_starts(shards)
            entries = to_binary_array(
                seeds << 32 | offsets.view(np.uint64), np.append(starts, len(shards))
            )
            yield pa.record_batch(
                {
                    "shard": shards[starts],
                    "block": pa.repeat(block_start, len(starts)),
                    "entries": entries,
                }
            )


def _resolve_seed_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each block, yield the offsets of seeds shared with other blocks and their lags from the first occurrence."""
    requests = sorted(
        row
        for batch in batches
        for row in zip(batch["block"].to_pylist(), batch["entries"].to_pylist())
    )
    if not requests:
        return
    blocks = np.array([block for block, _ in requests])
    bounds = lengths_to_offsets([len(entries) // 8 for _, entries in requests])
    entries = np.frombuffer(b"".join(entries for _, entries in requests), np.uint64)
    by_seed = np.sort(
        entries & ~_LOW_32_MASK | np.arange(len(entries), dtype=np.uint64)
    )
    matches_previous = np.pad((by_seed[1:] ^ by_seed[:-1]) <= _LOW_32_MASK, 1)
    by_seed = by_seed[matches_previous[1:] | matches_previous[:-1]]

    shared_indices = (by_seed & _LOW_32_MASK).view(np.int64)
    runs = run_starts(by_seed >> 32)
    offsets = entries[shared_indices].astype(np.uint32)
    positions = np.repeat(blocks, np.diff(bounds))[shared_indices] + offsets
    lags = positions - np.repeat(positions[runs], np.diff(runs, append=len(positions)))
    order = stable_argsort(shared_indices)
    bounds = np.searchsorted(shared_indices[order], bounds)
    responses = {
        "block": blocks,
        "ats": to_binary_array(offsets[order], bounds),
        "lags": to_binary_array(lags[order], bounds),
    }
    yield pa.record_batch(responses).filter(np.diff(bounds) > 0)


def _build_regions(
    matching: MatchConfig, block_table: pa.Table, responses: pa.Table
) -> pa.Table:
    block = _SeedBlock(block_table["content"][0], matching)
    block_start = block_table["block"][0].as_py()
    first_offsets, is_repeated = _first_occurrences(block, responses)
    offsets = np.flatnonzero(is_repeated)
    text_indices = np.searchsorted(block.bounds, offsets, "right") - 1
    is_seen = first_offsets[offsets] < block.bounds[text_indices]
    states = np.full(len(block.words), UNIQUE, np.uint8)
    states[offsets], home_hashes = np.where(is_seen, SEEN, REPEATED), np.zeros(
        len(block.words), np.uint32
    )
    home_hashes[offsets] = mix64(
        ((block_start + first_offsets[offsets]) // matching.seed_words).view(np.uint64)
    )

    # Pad the offsets by max_step between texts so that no region spans two texts.
    padded_offsets = offsets + text_indices * matching.max_step
    start_indices, end_indices = _slice_bounds(
        matching.possible_sources(padded_offsets)
    )
    starts = offsets[start_indices]
    sizes = offsets[end_indices - 1] + matching.seed_words - offsets[start_indices]
    passage_starts, passage_ends = _slice_bounds(
        matching.possible_passages(padded_offsets[is_seen])
    )
    passage_offsets = offsets[is_seen][
        concat_ranges(passage_starts, passage_ends - passage_starts)
    ]
    link_offsets = _select_link_seeds(
        passage_offsets,
        passage_offsets - first_offsets[passage_offsets],
        np.searchsorted(starts, passage_offsets, "right"),
        matching,
    )
    link_bounds = np.searchsorted(link_offsets, np.append(starts, len(block.words)))
    links = to_struct_array(
        at=link_offsets - np.repeat(starts, np.diff(link_bounds)),
        place=block_start + first_offsets[link_offsets],
    )

    word_offsets = concat_ranges(starts, sizes)
    bounds = lengths_to_offsets(sizes)
    columns = [
        *(
            block_start + starts,
            sizes,
            block_start + block.bounds[text_indices[start_indices]],
        ),
        *block.table.select(KEY_COLUMNS).take(text_indices[start_indices]).columns,
        *(
            to_binary_array(values[word_offsets], bounds)
            for values in (block.words, states, home_hashes)
        ),
        np.diff(np.searchsorted(passage_offsets, starts), append=len(passage_offsets))
        > 0,
        to_list_array(links, link_bounds),
    ]
    return pa.table(columns, schema=_REGION_ARROW_SCHEMA)


def _first_occurrences(
    block: _SeedBlock, responses: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """For the seed at each word, return its first corpus position relative to the block, and whether it repeats."""
    offsets, lags = (
        np.frombuffer(b"".join(responses[name].to_pylist()), dtype)
        for name, dtype in (("ats", "u4"), ("lags", "i8"))
    )
    first_offsets = np.arange(len(block.words))
    is_repeated = np.zeros(len(block.words), bool)
    first_offsets[offsets], is_repeated[offsets] = offsets - lags, True
    n_duplicates = np.diff(block.runs, append=len(block.ats)) - 1
    runs = block.runs[n_duplicates > 0]
    n_duplicates = n_duplicates[n_duplicates > 0]
    first_in_block = block.ats[runs]
    duplicate_offsets = block.ats[concat_ranges(runs + 1, n_duplicates)]
    first_offsets[duplicate_offsets] = np.repeat(
        first_offsets[first_in_block], n_duplicates
    )
    is_repeated[first_in_block] = is_repeated[duplicate_offsets] = True
    return first_offsets, is_repeated


def _slice_bounds(parts: list[slice]) -> np.ndarray:
    return (
        np.array([(part.start, part.stop) for part in parts], np.int64).reshape(-1, 2).T
    )


def _select_link_seeds(
    ats: np.ndarray, lags: np.ndarray, region_ids: np.ndarray, matching: MatchConfig
) -> np.ndarray:
    """Select two seed offsets from each group of seeds with the same region and a similar lag.

    Groups whose seeds all overlap, as happens with a short common phrase, are skipped.
    """
    order = np.lexsort((lags, region_ids))
    ats, is_boundary = ats[order], np.ones(len(ats) + 1, bool)
    is_boundary[1:-1] = (np.diff(lags[order]) > matching.max_step) | (
        np.diff(region_ids[order]) > 0
    )
    first_indices = np.flatnonzero(is_boundary[:-1])
    last_indices = np.flatnonzero(is_boundary[1:])
    has_disjoint_seeds = (
        np.maximum.reduceat(ats, first_indices)
        - np.minimum.reduceat(ats, first_indices)
        >= matching.seed_words
    )
    return np.union1d(
        ats[first_indices[has_disjoint_seeds]], ats[last_indices[has_disjoint_seeds]]
    )
