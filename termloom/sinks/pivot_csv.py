"""Write and read pivots as CSV files: ``TARGET/school-ID-PANEL.csv``, each with its own header.

Spark's CSV data source uses one schema for all files, but each pivot file has different columns.
Lines are therefore formatted with Spark expressions, and tasks write and read the files directly.
"""

import csv
import io
import re
import sys
import zlib
from collections.abc import Iterator
from itertools import compress, groupby
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, concat, lit, replace, transform, when

from termloom.operators.batches import map_records
from termloom.operators.sheets import PANEL_KEY, columns_per_resource
from termloom.sinks.task_files import create_file, open_file


def _quote_field(field: Column) -> Column:
    return when(
        field.isNotNull(),
        concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"')),
    )


def _safe_folder_name(target: str) -> str:
    """Sanitize a heading from an uploaded file to prevent path traversal and overlong folder names."""
    sanitized = re.sub(r"[^\w -]", "_", target)[:50]
    return (
        target
        if sanitized == target
        else f"{sanitized}.{zlib.crc32(target.encode()):08x}"
    )


def write_pivots(
    pivots_df: DataFrame, folder: str, file_prefix: str = "school"
) -> DataFrame:
    """Write the result of ``sheets.pivot_booked_slots`` lazily, when the returned file listing is evaluated."""

    def write_partition(rows: Iterator[Any]) -> Iterator[tuple]:
        for (school_id, target, panel_no), panel_rows in groupby(
            rows, lambda row: row[:-1]
        ):
            file_name = (
                f"{_safe_folder_name(target)}/{file_prefix}-{school_id}-{panel_no}.csv"
            )
            with create_file(f"{folder}/{file_name}") as file:
                file.writelines(row.line for row in panel_rows)
            yield school_id, target, panel_no, file_name

    line = concat(array_join(transform("cells", _quote_field), ",", ""), lit("\n"))
    lines_df = pivots_df.select(*PANEL_KEY, line.cast("binary").alias("line"))
    return map_records(
        lines_df,
        write_partition,
        "school_id bigint, target string, panel_no int, file_name string",
    )


def read_pivots(files_df: DataFrame, folder: str) -> DataFrame:
    """Read the booked cells, as strings, from the files listed by ``write_pivots``.

    Booked cells are identified by their hours, since a label may be empty. Blank cells are far more numerous and are
    filtered out within the task.
    """

    def read_partition(file_rows: Iterator[Any]) -> Iterator[tuple]:
        csv.field_size_limit(sys.maxsize)
        for school_id, target, file_name, width in file_rows:
            with io.TextIOWrapper(
                open_file(f"{folder}/{file_name}"), encoding="utf-8", newline=""
            ) as file:
                reader = csv.reader(file)
                header = next(reader)
                for fields in reader:
                    for index in compress(
                        range(1, len(header), width), fields[2::width]
                    ):
                        students = fields[index + 2] if width > 2 else None
                        yield school_id, target, header[index], fields[0], fields[
                            index
                        ], fields[index + 1], students

    return map_records(
        files_df.select(
            "school_id", "target", "file_name", columns_per_resource().alias("width")
        ),
        read_partition,
        """school_id bigint, target string, resource string, slot_key string, detail string, hours string,
           students string""",
    )
