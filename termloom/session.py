"""Spark session configuration and shared scratch storage for intermediate tables."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on a hot school, export or cell key rely on adaptive execution to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Booking lists compress to a few bytes per row, so even small files benefit from several tasks.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Outputs are partitioned by target; a few concurrent writers avoid sorting by that column.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Aggregate sorted input in one pass, avoiding a hash aggregate that spills and falls back to sorting.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    # Streaming state grows with the number of schools, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state"
    ".RocksDBStateStoreProvider",
    # Jobs share most of their stages, so a larger codegen cache keeps compiled code warm.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings applied during writes on any session, including one supplied by the caller.
WRITE_SETTINGS = {
    # Otherwise each task first sorts all its rows by partition column, including dense timetable rows.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Bookings and cells take a few bytes per row on disk but about 200 in memory. Spark's default split holds more rows
# than a task can shuffle in memory, so they would spill before the shuffle.
SPLIT_BYTES = 4 << 20

# Per session: the number of active writes, and the original settings from before the first one.
_active_writes: dict[SparkSession, tuple[int, dict[str, str]]] = {}
_active_writes_lock = threading.Lock()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. They also run on any caller-supplied session."""
    conf = SparkConf().setAll(list({**SESSION_DEFAULTS, **(config or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("termloom").config(conf=conf).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, int]) -> SparkSession:
    """Return a new session with the same configuration, overridden by ``settings``."""
    cloned_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if cloned_session.conf.get(name, None) != value:
            cloned_session.conf.set(name, value)
    return cloned_session


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit)


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Clone the session with input splits capped at ``SPLIT_BYTES``; see ``bind_to_session``."""
    size_limits = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": SPLIT_BYTES // 32,
    }
    return clone_session(
        spark,
        {
            name: min(limit, _parse_byte_size(spark.conf.get(name)))
            for name, limit in size_limits.items()
        },
    )


def bind_to_session(spark: SparkSession, scan_df: DataFrame) -> DataFrame:
    """Bind another session's scan to ``spark``. The scan keeps its splits; downstream steps use ``spark``."""
    if scan_df.sparkSession is spark:
        return scan_df
    return (
        spark.range(0)
        .drop("id")
        .limit(0)
        .unionByName(scan_df, allowMissingColumns=True)
    )


@cache
def _create_temp_folder() -> str:
    return "file:" + tempfile.mkdtemp(prefix="termloom-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder inside the shared folder that the cluster gives in ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not scratch_root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        scratch_root = _create_temp_folder()
    return f"{scratch_root.rstrip('/')}/{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def _apply_write_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``WRITE_SETTINGS``. Jobs may share a session, so the last write to finish restores the original values."""
    with _active_writes_lock:
        n_writes, original_settings = _active_writes.get(spark) or (
            0,
            {name: spark.conf.get(name) for name in WRITE_SETTINGS},
        )
        for name, value in WRITE_SETTINGS.items():
            spark.conf.set(name, value)
        _active_writes[spark] = n_writes + 1, original_settings
    try:
        yield
    finally:
        with _active_writes_lock:
            if n_remaining := _active_writes.pop(spark)[0] - 1:
                _active_writes[spark] = n_remaining, original_settings
            else:
                for name, value in original_settings.items():
                    spark.conf.set(name, value)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), compact: bool = False
) -> None:
    """Write Parquet to a new directory with ``WRITE_SETTINGS`` applied.

    ``compact`` uses zstd compression and small row groups, which allow small input splits.
    """
    options = (
        {"compression": "zstd", "parquet.block.size": SPLIT_BYTES} if compact else {}
    )
    with _apply_write_settings(rows.sparkSession):
        rows.write.options(**options).parquet(
            path, partitionBy=list(partition_by) or None
        )


def read_compact(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read a compact table using small input splits."""
    return bind_to_session(
        spark, with_small_splits(spark).read.schema(schema).parquet(*paths)
    )


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``rows`` to a table in the shared scratch directory and return a scan of that table.

    The table survives executor loss. Unlike a checkpoint, it also allows downstream column pruning and gives
    the planner accurate size statistics, where estimates would compound with every loop iteration.
    Use ``compact`` for large, repetitive data such as bookings and cells.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, "step")
    write_table(rows, path, compact=compact)
    return (
        read_compact(spark, rows.schema, path)
        if compact
        else spark.read.schema(rows.schema).parquet(path)
    )


def task_count(scan_df: DataFrame) -> int:
    """Return the task count for a scan: one per input split, and at least the default parallelism."""
    return max(
        scan_df.rdd.getNumPartitions(),
        scan_df.sparkSession.sparkContext.defaultParallelism,
    )
