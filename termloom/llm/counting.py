"""Distributed count aggregation for keys whose cardinality is too high to shuffle them as rows.

A corpus has about as many distinct trigrams as words, which as Spark rows would take many times its size. Instead,
each task pre-aggregates its counts and sends every shard one sorted, entropy-coded run, using a few bytes per key.
Sharding is by a hash of the full key, so frequent words or phrases do not cause skew.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from termloom.llm.arrays import (
    GOLDEN,
    downcast_unsigned,
    stable_argsort,
    run_starts,
    mix64,
)
from termloom.llm.corpus import materialize_and_cleanup
from termloom.llm.relays import FAN_OUT, group_sizes, select_relay_task
from termloom.llm.waves import iter_waves, materialize_waves, wave_count

# A message holds either a run for a shard, or totals that pass through later stages and are summed at the end.
MESSAGE_SCHEMA = "shard int, run array<array<binary>>, label string, totals array<long>"

# Each task spreads its keys over this many relays per group, so a large input split does not overload any one relay.
_RELAYS_PER_SENDER = 4

_MESSAGE_ARROW_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("run", pa.list_(pa.list_(pa.binary()))),
        ("label", pa.string()),
        ("totals", pa.list_(pa.int64())),
    ]
)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given unsigned integer columns."""
    keys = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        keys += column
        keys *= GOLDEN
        keys ^= keys >> 32
    return mix64(keys)


class Tally(NamedTuple):
    """Grouping columns (``ids``) and their count columns (``counts``), all unsigned integers."""

    ids: list[np.ndarray]
    counts: list[np.ndarray]

    def summed(self) -> tuple[np.ndarray, "Tally"]:
        """Sum counts by hashed key, returning the sorted distinct keys and a tally with one row per key."""
        keys = hash_rows(self.ids)
        order = stable_argsort(keys)
        keys = keys[order]
        starts = run_starts(keys)
        first_indices = order[starts]
        last_indices = np.append(starts, len(keys))[1:] - 1
        cumulative_sums = (
            np.cumsum(column[order], dtype=np.int64)[last_indices]
            for column in self.counts
        )
        sums = [
            downcast_unsigned(np.diff(column, prepend=0)) for column in cumulative_sums
        ]
        return keys[starts], Tally([column[first_indices] for column in self.ids], sums)


ShardFinalizer = Callable[[int, np.ndarray, Tally], Iterator[pa.RecordBatch]]


class Reduction(NamedTuple):
    """Parameters for one shuffle-and-reduce stage; see ``reduce_counts``."""

    n_shards: int
    shape: tuple[int, int]
    finish: ShardFinalizer


def build_count_messages(tally: Tally, n_shards: int, step: int = 0) -> pa.RecordBatch:
    """Aggregate a tally and encode it as one run per destination shard or intermediate relay.

    A run is sorted by its first column, which is delta-encoded. Each byte plane of each column is compressed
    separately, because small values, including the ids of frequent words, have nearly constant high bytes.
    """
    keys, tally = tally.summed()
    id_order = stable_argsort(tally.ids[0])
    shards = downcast_unsigned(_route_keys(keys, n_shards, step))[id_order]
    shard_order = np.argsort(shards, kind="stable")
    order, shards = id_order[shard_order], shards[shard_order]
    first_column, *other_columns = [
        column[order] for column in (*tally.ids, *tally.counts)
    ]
    starts = run_starts(shards)
    deltas = np.diff(first_column, prepend=first_column[:1])
    deltas[starts] = first_column[starts]

    # LZ matches in this data are coincidental and cost more than they save. These settings leave only Huffman coding.
    zstd_params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, min_match=7, hash_log=6
    )
    compress = zstandard.ZstdCompressor(compression_params=zstd_params).compress
    planes = [
        column.view(np.uint8).reshape(-1, column.itemsize).T.copy()
        for column in (deltas, *other_columns)
    ]
    runs = [
        [[compress(plane[start:end]) for plane in column] for column in planes]
        for start, end in zip(starts, [*starts[1:], len(shards)])
    ]
    return pa.record_batch(
        [shards[starts].tolist(), runs, *[[None] * len(runs)] * 2],
        schema=_MESSAGE_ARROW_SCHEMA,
    )


def _route_keys(keys: np.ndarray, n_shards: int, step: int) -> np.ndarray:
    """Return each key's destination. It depends only on the key and partition id, so retries may reorder rows."""
    group_size = group_sizes(n_shards, FAN_OUT)[step]
    first_sender = TaskContext.get().partitionId() * _RELAYS_PER_SENDER
    groups = range(-(-n_shards // group_size))
    senders = range(first_sender, first_sender + _RELAYS_PER_SENDER)
    relays = np.array(
        [
            [
                select_relay_task(group, group_size, n_shards, sender)
                for sender in senders
            ]
            for group in groups
        ]
    )
    return relays[keys % n_shards // group_size, (keys >> 32) % _RELAYS_PER_SENDER]


def build_totals_message(
    shard: int, label: str, totals: Iterable[int]
) -> pa.RecordBatch:
    """Build a message of labeled partial totals for ``collect_totals``."""
    return pa.record_batch(
        [[shard], [None], [label], [list(map(int, totals))]],
        schema=_MESSAGE_ARROW_SCHEMA,
    )


def reduce_counts(
    messages: DataFrame, n_shards: int, shape: tuple[int, int], finish: ShardFinalizer
) -> DataFrame:
    """Aggregate each shard's runs and emit the messages yielded by ``finish(shard, keys, tally)``.

    ``shape`` gives the number of id and count columns. ``finish`` is called for every shard, including empty ones.
    """
    for step in _with_relays(Reduction(n_shards, shape, finish)):
        messages = _reduce_runs(messages, step, range(n_shards))
    return messages


def run_reductions(messages: DataFrame, reductions: Sequence[Reduction]) -> DataFrame:
    """Chain several ``reduce_counts`` stages, feeding the output of each into the next.

    A single query would keep all shuffle files on disk until it ends. Large reductions therefore run in ``waves``,
    where each step's output replaces its input, regardless of the number of steps and relays.
    """
    spark = messages.sparkSession
    if all(wave_count(spark, reduction.n_shards) == 1 for reduction in reductions):
        for reduction in reductions:
            messages = reduce_counts(messages, *reduction)
        return messages
    parts = [messages]
    for reduction in reductions:
        for step in _with_relays(reduction):
            parts = _reduce_waves(spark, parts, step)
    return materialize_waves(spark, parts)


def _with_relays(reduction: Reduction) -> list[Reduction]:
    n_shards = reduction.n_shards

    def forward_counts(
        step: int, _relay: int, _keys: np.ndarray, tally: Tally
    ) -> Iterator[pa.RecordBatch]:
        yield build_count_messages(tally, n_shards, step)

    steps = range(1, len(group_sizes(n_shards, FAN_OUT)))
    return [
        *(reduction._replace(finish=partial(forward_counts, step)) for step in steps),
        reduction,
    ]


def _reduce_waves(
    spark: SparkSession, parts: Iterable[DataFrame], reduction: Reduction
) -> Iterator[DataFrame]:
    n_shards = reduction.n_shards
    n_waves = wave_count(spark, reduction.n_shards)
    for wave, messages in enumerate(
        iter_waves(spark, parts, col("shard") % n_shards, n_waves)
    ):
        yield _reduce_runs(messages, reduction, range(wave, n_shards, n_waves))


def _reduce_runs(messages: DataFrame, reduction: Reduction, shards: range) -> DataFrame:
    n_shards, (n_ids, n_counts), finish = reduction

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        columns = [[np.zeros(0, np.uint8)] for _ in range(n_ids + n_counts)]
        for batch in batches:
            shard = batch["shard"][0].as_py() % n_shards
            yield batch.filter(batch["totals"].is_valid()).cast(_MESSAGE_ARROW_SCHEMA)
            for run in batch["run"].drop_null().to_pylist():
                for chunks, planes in zip(columns, run):
                    byte_matrix = np.stack(
                        [
                            np.frombuffer(decompress(plane), np.uint8)
                            for plane in planes
                        ],
                        axis=1,
                    )
                    chunks.append(byte_matrix.view(f"<u{len(planes)}").ravel())
                columns[0][-1] = np.cumsum(columns[0][-1], dtype=columns[0][-1].dtype)
        columns = [np.concatenate(chunks) for chunks in columns]
        keys, tally = Tally(columns[:n_ids], columns[n_ids:]).summed()
        del columns
        yield from finish(shard, keys, tally)

    shard_ids_df = messages.sparkSession.range(
        shards.start, shards.stop, shards.step, numPartitions=1
    )
    padded_df = messages.unionByName(
        shard_ids_df.select(col("id").cast("int").alias("shard")),
        allowMissingColumns=True,
    )
    partitioned_df = padded_df.repartitionById(
        len(shards), (col("shard") % n_shards / shards.step).cast("int")
    )
    return partitioned_df.mapInArrow(reduce_partition, MESSAGE_SCHEMA)


def collect_totals(messages: DataFrame) -> dict[str, list[int]]:
    """Run the counting job and return the element-wise sum of the totals for each label."""
    sums_df = (
        materialize_and_cleanup(messages)
        .select("label", posexplode("totals"))
        .groupBy("label", "pos")
        .sum("col")
    )
    totals = defaultdict(list)
    for label, _, total in sorted(sums_df.collect()):
        totals[label].append(total)
    return dict(totals)
