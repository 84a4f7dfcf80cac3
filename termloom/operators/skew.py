"""Skew-resistant joins and rankings that stay parallel when one school, export or name dominates the data."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from termloom.session import materialize

# Maximum keys that ``with_membership_flag`` broadcasts, and maximum 64-bit words in its fallback Bloom filter.
BROADCAST_KEYS = 1_000_000
FILTER_WORDS = 1 << 22

# Size threshold for ``broadcast_if_small``, and the per-row memory overhead, both in bytes.
BROADCAST_BYTES, _ROW_OVERHEAD = 64 << 20, 48

# Bookings or cells a task can sort in about 100 MB, and the minimum that justifies a task. Both only affect performance.
TASK_ROWS, _FEWEST_TASK_ROWS = 500_000, 10_000

Reduce = Callable[[DataFrame], DataFrame]


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the partitions needed to sort ``n_rows`` in memory. AQE uses compressed sizes and picks too few."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _FEWEST_TASK_ROWS)
    )
    return max(1, parallelism, math.ceil(n_rows / TASK_ROWS))


def reduce_together(
    df: DataFrame,
    partition_cols: Sequence[str],
    reducer: Reduce,
    hot_key_reducer: Reduce | None = None,
    along: Sequence[str] = (),
) -> DataFrame:
    """Shuffle once by ``partition_cols`` and apply ``reducer``, whose groups must not span partition keys.

    Classes repeat weekly, so their rows compress well when co-located. Shuffling by date as well would scatter them
    and lose most of that compression. Rows are counted first so that each partition can be sorted in memory.

    Hot keys, which have too many rows for one task, bypass the shuffle. They go to ``hot_key_reducer`` (``reducer``
    by default), which must shrink or split them itself, as an aggregation does.

    ``along`` lists columns that are functionally dependent on ``partition_cols`` and that ``reducer`` also groups by.
    Rows are then range-partitioned on them, so each task writes to only a few of their partition directories.
    """
    key_hash = xxhash64(*partition_cols)
    n_rows = col("count")
    key_counts = df.groupBy(key_hash.alias("group")).count()
    total_rows, hot_keys = key_counts.agg(
        F.sum(n_rows), collect_list(when(n_rows > TASK_ROWS, col("group")))
    ).first()
    n_partitions = estimate_partition_count(df.sparkSession, total_rows or 0)

    def repartition_by_key(df: DataFrame) -> DataFrame:
        return (
            df.repartitionByRange(n_partitions, *along, *partition_cols)
            if along
            else df.repartition(n_partitions, *partition_cols)
        )

    if not hot_keys:
        return reducer(repartition_by_key(df))
    non_skewed = reducer(repartition_by_key(df.filter(~key_hash.isin(hot_keys))))
    return non_skewed.unionByName(
        (hot_key_reducer or reducer)(df.filter(key_hash.isin(hot_keys)))
    )


def broadcast_if_small(lookup: DataFrame, row_bytes: Column | None = None) -> DataFrame:
    """Measure ``lookup`` and add a broadcast hint if it fits. Row size defaults to its byte length as a string."""
    if row_bytes is None:
        row_bytes = octet_length(struct("*").cast("string"))
    (n_bytes,) = (
        lookup.select(row_bytes.alias("n_bytes"))
        .agg(F.sum(col("n_bytes") + _ROW_OVERHEAD))
        .first()
    )
    return broadcast(lookup) if (n_bytes or 0) <= BROADCAST_BYTES else lookup


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` that has few rows per key.

    Spark broadcasts the lookup if it estimates it to be small. Otherwise adaptive query execution (AQE) splits the
    skewed partition across tasks, but only if both sides come directly from a shuffle and no downstream step depends
    on the join's partitioning. A lookup that was just grouped by the same keys breaks the first condition, and an
    aggregation after the join breaks the second. Adding a hash of the keys to the join condition restores both.
    """
    types = {field.name: field.dataType for field in df.schema}
    key_hash = xxhash64(*[col(key).cast(types[key]) for key in keys]).alias("key_hash")
    return (
        df.select("*", key_hash)
        .join(lookup.select("*", key_hash), [*keys, "key_hash"], how)
        .drop("key_hash")
    )


def with_membership_flag(df: DataFrame, lookup: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean flag for rows that match ``lookup``, a small materialized set of distinct, fixed-width keys.

    To avoid shuffling unmatched rows, the keys are broadcast if there are few enough. Otherwise a Bloom filter of
    bounded size is broadcast and only the rows that pass it are joined, in which case ``df`` is read twice.
    """
    keys, n_keys = lookup.columns, lookup.count()
    lookup = lookup.withColumn(flag_col, lit(True))
    if n_keys <= BROADCAST_KEYS:
        return df.join(broadcast(lookup), keys, "left").fillna(False, flag_col)

    word_no = pmod(xxhash64(*keys), lit(min(n_keys, FILTER_WORDS))).alias("word_no")
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), F.hash(lit(seed), *keys))
        for seed in (1, 2)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = materialize(
        lookup.groupBy(word_no).agg(bit_or(bitmask).alias("word"))
    )
    probed = df.select("*", word_no).join(broadcast(bloom_filter), "word_no", "left")
    may_match = col("word").bitwiseAND(bitmask).eqNullSafe(bitmask)
    candidates, unmatched = (
        probed.filter(condition).select(df.columns)
        for condition in (may_match, ~may_match)
    )
    return (
        candidates.join(lookup, keys, "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .fillna(False, flag_col)
    )


def with_range_partition(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a partition ID, ``part``, that splits large groups into task-sized ranges of ``order_cols``.

    Partition IDs follow the sort order, so a window over a group can run per (group, part) and be combined afterwards.
    Range boundaries are sampled, so the result is materialized to keep them stable across task retries.
    """
    return materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "part", spark_partition_id()
        )
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 by a unique sort key, without moving a large group into one partition."""
    partitioned = with_range_partition(df, group_cols, order_cols)
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a group that crosses a range boundary has an offset, so there are fewer offsets than partitions.
    offsets = (
        partitioned.groupBy(*group_cols, "part")
        .count()
        .select(*group_cols, "part", F.sum("count").over(offset_window).alias("offset"))
        .filter(col("offset").isNotNull())
    )
    if offsets.isEmpty():
        return partitioned.withColumn(
            output_col,
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
        ).drop("part")
    local_row_number = row_number().over(
        Window.partitionBy(*group_cols, "part").orderBy(*order_cols)
    )
    return (
        partitioned.join(broadcast(offsets), [*group_cols, "part"], "left")
        .withColumn(output_col, (local_row_number + zeroifnull("offset")).cast("int"))
        .select(*df.columns, output_col)
    )


def build_rank_histogram(
    df: DataFrame, group_cols: Sequence[str], value: str
) -> DataFrame:
    """Count the rows equal to (``n_equal``) and greater than (``n_above``) each distinct value in a group.

    Ranks and medians can be derived from this histogram, which is far smaller than a large group.
    """
    higher_values_window = (
        Window.partitionBy(*group_cols)
        .orderBy(desc(value))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(*group_cols, value)
        .agg(count("*").alias("n_equal"))
        .withColumn("n_above", zeroifnull(F.sum("n_equal").over(higher_values_window)))
    )
