"""Read uploaded files from a folder or a table of binary contents and decode them into rows.

Files are decoded in parallel on executors. An unreadable file never fails the job; it produces a row with the
error in ``problem`` instead of its content.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from termloom.operators.batches import map_records
from termloom.operators.skew import with_membership_flag
from termloom.session import task_count
from termloom.sources import pdf, xlsx
from termloom.sources.listing import list_empty_files, suffix_filter_options

UPLOAD_COLUMNS = ["workbook_id", "school_id", "file_name"]

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _as_uploads(files: DataFrame, id_column: str) -> DataFrame:
    return files.select(
        xxhash64("path").alias(id_column),
        regexp_extract("path", "/school_id=([0-9]+)/", 1)
        .try_cast("bigint")
        .alias("school_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        (col("content") if "content" in files.columns else lit(b"")).alias(
            "file_bytes"
        ),
    )


def _read_non_empty_files(
    reader: DataFrameReader | DataStreamReader, folder: str, suffix: str
) -> DataFrame:
    return (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**suffix_filter_options(suffix))
        .load(folder)
    )


def _read_upload_files(
    spark: SparkSession, folder: str, suffix: str, id_column: str
) -> DataFrame:
    non_empty_df = _as_uploads(
        _read_non_empty_files(spark.read, folder, suffix), id_column
    )
    return non_empty_df.union(
        _as_uploads(list_empty_files(spark, folder, suffix), id_column)
    )


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read XLSX files, including zero-byte files, into the schema of the workbooks table.

    ``workbook_id`` is a hash of the path. ``school_id`` comes from a ``school_id=N`` partition directory, if present.
    """
    return _read_upload_files(spark, folder, "xlsx", "workbook_id")


def stream_workbook_folder(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Return the streaming equivalent of ``read_workbook_folder`` and a function that lists zero-byte files.

    Zero-byte files trigger a micro-batch but produce no rows, so they must be listed separately.
    """
    non_empty_df = _as_uploads(
        _read_non_empty_files(spark.readStream, folder, "xlsx"), "workbook_id"
    )
    return non_empty_df, lambda: _as_uploads(
        list_empty_files(spark, folder, "xlsx"), "workbook_id"
    )


def read_calendar_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read PDF files into the columns of calendar_files and calendar_uploads."""
    return _read_upload_files(spark, folder, "pdf", "file_id")


def repartition_files(files: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition files across the cluster. Decoding a file costs far more than shuffling it."""
    return files.repartition(task_count(files), *partition_columns)


def read_first_sheet_rows(
    workbooks: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read each workbook's first sheet. Row 1 is always returned, and is the only row for an unreadable workbook.

    ``texts`` holds every value as a string, with numbers in their shortest form, and ``is_number`` flags numeric
    cells. Each row carries the sheet's ``headings`` and an ``is_last`` flag to avoid downstream joins.

    Tasks emit rows as they decode them, ending each sheet with row 1 and its ``problem``, if any. ``keep`` persists
    or caches this output so that rows from files that failed partway through can be filtered out.
    """
    output_schema = """workbook_id bigint, school_id bigint, file_name string, problem string, headings array<string>,
        is_1904 boolean, is_last boolean, row_no bigint, texts array<string>, is_number array<boolean>"""
    decoded = keep(
        map_records(
            workbooks.select(*UPLOAD_COLUMNS, "file_bytes"),
            decode_workbooks,
            output_schema,
        )
    )
    partially_read_ids = decoded.filter("problem IS NOT NULL AND NOT is_last").select(
        "workbook_id"
    )
    if partially_read_ids.isEmpty():
        return decoded
    flagged = with_membership_flag(decoded, partially_read_ids.distinct(), "broke_off")
    return flagged.filter("row_no = 1 OR NOT broke_off").drop("broke_off")


def decode_workbooks(uploads: Iterable[tuple]) -> Iterator[tuple]:
    """Decode rows for ``read_first_sheet_rows`` on an executor, buffering only the highest-numbered data row."""
    for *file_metadata, file_bytes in uploads:
        last_row = None
        try:
            workbook = xlsx.Workbook(io.BytesIO(_require_content(file_bytes)))
            header = next(
                (row for row in _iter_non_empty_rows(workbook) if row[0] == 1),
                (1, [], []),
            )
            sheet_metadata = *file_metadata, None, header[1], workbook.is_1904
            for row in (row for row in _iter_non_empty_rows(workbook) if row[0] > 1):
                if last_row:
                    yield *sheet_metadata, False, *min(row, last_row)
                last_row = max(row, last_row or row)
        except xlsx.UNREADABLE as error:
            yield *file_metadata, _format_error(
                error
            ), None, None, last_row is None, 1, None, None
            continue
        if last_row:
            yield *sheet_metadata, True, *last_row
        yield *sheet_metadata, last_row is None, *header


def _iter_non_empty_rows(
    workbook: xlsx.Workbook,
) -> Iterator[tuple[int, list[str | None], list[bool]]]:
    def format_cell(value: xlsx.CellValue | None) -> str | None:
        return (
            np.format_float_positional(value, trim="-")
            if isinstance(value, float)
            else value or None
        )

    for row_no, cells in workbook.rows(workbook.sheet_names[0]):
        values = list(map(cells.get, range(max(cells) + 1)))
        if any(texts := list(map(format_cell, values))):
            yield row_no, texts, [isinstance(value, float) for value in values]


def extract_pdf_fragments(files: DataFrame, pages: Sequence[int] | None) -> DataFrame:
    """Extract text fragments and their coordinates from the given pages of each PDF, or from all pages if None."""

    def decode(uploads: Iterator[Any]) -> Iterator[tuple]:
        for *file_metadata, file_bytes in uploads:
            try:
                fragments = list(
                    pdf.extract_text_fragments(_require_content(file_bytes), pages)
                )
            except pdf.READ_ERRORS as error:
                yield *file_metadata, _format_error(error), None, None, None, None, None
                continue
            for fragment_no, fragment in enumerate(fragments):
                yield *file_metadata, None, fragment_no, *fragment

    return map_records(
        files.select("file_id", "file_name", "file_bytes"),
        decode,
        "file_id bigint, file_name string, problem string, piece_no int, page_no int, y double, x double, text string",
    )


def pdf_pages(fragments: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Assemble fragments into (file_id, page_no, page_text), ordered top to bottom by baseline, then left to right.

    If ``num_partitions`` is omitted, Spark derives the partition count from the compressed data size.
    """
    partition_args = [num_partitions] if num_partitions else []
    return (
        fragments.filter(col("problem").isNull())
        .repartition(*partition_args, "file_id", "page_no")
        .groupBy("file_id", "page_no", F.round(-col("y"), 1).alias("depth"))
        .agg(
            array_join(
                sort_array(collect_list(struct("x", "piece_no", "text"))).text, ""
            ).alias("line")
        )
        .withColumn("line", concat("line", lit("\n")))
        .groupBy("file_id", "page_no")
        .agg(
            array_join(
                sort_array(collect_list(struct("depth", "line"))).line, ""
            ).alias("page_text")
        )
    )


def _require_content(file_bytes: bytes | None) -> bytes:
    if not file_bytes:
        raise ValueError("the file is empty")
    return file_bytes


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"
