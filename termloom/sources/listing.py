"""File listing helpers for validation that Spark's readers do not perform."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis

from termloom.operators.batches import map_records
from termloom.sinks import task_files
from termloom.sinks.filesystem import FileEntry, Folder

# Metadata column holding the URL of a row's source file, available in any file scan.
FILE_PATH_COLUMN = "_metadata.file_path"

_ENTRY_TYPE = pa.struct(
    {
        "uri": pa.string(),
        "is_folder": pa.bool_(),
        "n_bytes": pa.int64(),
        "modified_ms": pa.int64(),
    }
)


def suffix_filter_options(suffix: str) -> dict[str, object]:
    """Return reader options that recursively match files by a case-insensitive suffix, which may be a glob."""
    suffix_glob = "".join(
        f"[{char}{char.upper()}]" if char.isalpha() else char for char in suffix
    )
    return {"recursiveFileLookup": True, "pathGlobFilter": f"*.{suffix_glob}"}


def modified_since_options(epoch_seconds: int | None) -> dict[str, object]:
    """Return reader options that skip files last modified before ``epoch_seconds``, if given."""
    if epoch_seconds is None or epoch_seconds < 1:
        return {}
    return {
        "modifiedAfter": f"{datetime.fromtimestamp(epoch_seconds - 1, UTC):%Y-%m-%dT%H:%M:%S}.999",
        "timeZone": "UTC",
    }


def list_non_empty_files(
    spark: SparkSession, paths: str | Sequence[str], **options: object
) -> DataFrame:
    """Recursively list non-empty files as (file, length, modificationTime) without opening them."""
    files = spark.read.load(
        paths, format="binaryFile", **{"recursiveFileLookup": True, **options}
    )
    return files.select(
        col(FILE_PATH_COLUMN).alias("file"), "length", "modificationTime"
    )


def list_empty_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Recursively list zero-byte files as (path, modificationTime). Batch and streaming scans omit these files.

    The listing runs on executors, with subfolders distributed across tasks. Storage that PyArrow cannot open is
    listed sequentially on the driver.
    """

    def walk(
        list_folder: Callable, max_depth: float, entries: Iterable[FileEntry]
    ) -> Iterator[FileEntry]:
        for entry in entries:
            if entry.is_folder and max_depth:
                children = list_folder(entry.uri)
                visible = (
                    child
                    for child in children
                    if not child.uri.rpartition("/")[2].startswith(("_", "."))
                )
                yield from walk(list_folder, max_depth - 1, visible)
            elif entry.is_folder or (
                not entry.n_bytes and entry.uri.lower().endswith(f".{suffix}")
            ):
                yield entry

    def to_dataframe(entries: Iterable[FileEntry]) -> DataFrame:
        return spark.createDataFrame(
            pa.Table.from_struct_array(pa.array(map(tuple, entries), _ENTRY_TYPE))
        )

    folder = Folder(spark, path)
    unlimited_depth = float("inf")
    roots = folder.roots()
    if roots and task_files.can_open(roots[0].uri):
        top_level = to_dataframe(roots)
        top_level = map_records(
            top_level, partial(walk, task_files.entries_at, 1), top_level.schema.toDDL()
        )
        repartitioned = top_level.repartition(
            spark.sparkContext.defaultParallelism, "uri"
        )
        empty_files = map_records(
            repartitioned,
            partial(walk, task_files.entries_at, unlimited_depth),
            top_level.schema.toDDL(),
        )
    else:
        empty_files = to_dataframe(walk(folder.entries_at, unlimited_depth, roots))
    return empty_files.select(
        col("uri").alias("path"),
        timestamp_millis("modified_ms").alias("modificationTime"),
    )
