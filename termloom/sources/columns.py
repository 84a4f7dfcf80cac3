"""Readers for Parquet and CSV datasets whose columns may differ between files.

Spark fills missing Parquet columns with nulls and binds CSV columns by position. These readers resolve each file's
columns by name on the executors and report any that are missing.
"""

import csv
import gzip
import io
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter, or_
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    contains,
    explode,
    expr,
    format_string,
    get,
    inline,
    lit,
    lower,
    map_from_entries,
    regexp_extract,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from termloom.functions.text import named
from termloom.operators.batches import map_records
from termloom.operators.skew import broadcast_if_small, lookup_join
from termloom.session import materialize, bind_to_session, with_small_splits
from termloom.settings import EXTRA_COLUMNS_FIELD
from termloom.sinks import task_files
from termloom.sinks.filesystem import Folder
from termloom.sources.listing import FILE_PATH_COLUMN, list_non_empty_files

# Columns that may come from a partition directory such as school_id=7, for any file format.
_PARTITION_COLUMNS = ("school_id", "export_id")

# Spreadsheet-style quoting. With a nullValue that never occurs, an empty field is null and "" is an empty string.
_CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "nullValue": "\0null"}

# Values that rarely occur in real data and exceed its row group statistics; see ``_find_missing_by_defaults``.
_SENTINELS = {
    "string": "'\U0010ffff'",
    "long": f"{2**63 - 1}L",
    "integer": f"{2**31 - 1}",
    "date": "DATE'9999-12-31'",
    "timestamp": "TIMESTAMP'9999-12-31'",
    "timestamp_ntz": "TIMESTAMP_NTZ'9999-12-31'",
    "array": "array()",
}


class ScanResult(NamedTuple):
    """The scanned rows and a mapping from each missing column to the first file that lacks it."""

    rows: DataFrame
    absent: dict[str, str]


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    further: Sequence[str] = (),
    compact: bool = False,
    **options: object,
) -> ScanResult:
    """Read the ``schema`` columns case-insensitively and the extra columns in ``further`` by exact name.

    Set ``compact`` for tables with only a few bytes per row, to scan them in small splits.
    """
    merged_schema = (
        spark.read.options(**options, mergeSchema=True).parquet(path).schema
        if further
        else []
    )
    extra_fields = [field for field in merged_schema if field.name in further]
    read_schema = StructType(
        [
            *schema,
            *(
                field
                for field in extra_fields
                if field.name.lower() not in schema.names
            ),
        ]
    )
    df = (
        (with_small_splits(spark) if compact else spark)
        .read.options(**options)
        .schema(read_schema)
        .parquet(path)
    )
    missing = {
        name: path
        for name in further
        if name not in (field.name for field in extra_fields)
    }

    roots = Folder(spark, path).roots()
    missing_df = None
    can_open = bool(roots) and task_files.can_open(roots[0].uri)
    if can_open and len(roots) == 1 and not roots[0].is_folder:
        missing |= dict.fromkeys(
            _find_missing_in_footer(roots[0].uri, read_schema.names), path
        )
    elif can_open:
        missing_df = _find_missing_by_footers(
            list_non_empty_files(spark, path, **options), read_schema.names
        )
    else:
        missing_df = _find_missing_by_defaults(
            df,
            spark.read.options(**options)
            .schema(_with_sentinel_defaults(read_schema))
            .parquet(path),
        )
        if df.isEmpty():
            inferred_columns = set(
                map(str.lower, spark.read.options(**options).parquet(path).columns)
            )
            missing |= {
                name: path
                for name in read_schema.names
                if name.lower() not in inferred_columns
            }
    if missing_df is not None:
        missing |= _first_file_per_column(missing_df)
    if not further and "recursiveFileLookup" not in options:
        return ScanResult(bind_to_session(spark, df), missing)

    df = bind_to_session(
        spark, df.select(struct("*").alias("row"), col(FILE_PATH_COLUMN).alias("file"))
    )
    row_struct = col("row")
    has_column = {field.name: lit(True) for field in extra_fields}
    if missing_df is not None and missing.keys() & has_column.keys():
        missing_by_file = materialize(
            missing_df.groupBy("file").agg(collect_set("name").alias("lacks"))
        )
        df = lookup_join(df, broadcast_if_small(missing_by_file), ["file"], "left")
        has_column = {
            name: ~array_contains("lacks", name).eqNullSafe(True) for name in has_column
        }
    extras = {
        name: (is_present, row_struct[name].cast("string"))
        for name, is_present in has_column.items()
    }
    return ScanResult(
        df.select(
            _build_projection(
                schema, [row_struct[name] for name in schema.names], extras
            )
        ),
        missing,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    further: Sequence[str] = (),
    **options: object,
) -> ScanResult:
    """Read UTF-8 CSV files that each have a header, resolving columns as ``read_parquet`` does.

    For duplicate headers, the leftmost column is used. Values that cannot be cast to the column type become null.
    """

    def find_position(name: str, case_sensitive: bool) -> Column:
        headers = (
            col("headings")
            if case_sensitive
            else transform("headings", lambda header: lower(header))
        )
        return array_position(headers, name).cast("int") - 1

    names = [*schema.names, *further]
    positions = col("positions")
    positions_expr = array(
        *[
            find_position(name, case_sensitive=index >= len(schema))
            for index, name in enumerate(names)
        ]
    )
    layouts = materialize(
        _read_csv_headers(spark, path, **options).select(
            "file", "headings", positions_expr.alias("positions")
        )
    )
    max_columns, min_positions, max_positions = layouts.agg(
        F.max(size("headings")), F.min(positions), F.max(positions)
    ).first()
    missing_df = layouts.select(
        "file", inline(arrays_zip(lit(names).alias("name"), positions))
    ).filter(positions < 0)
    is_partition_column = contains("file", format_string("/%s=", "name")) & col(
        "name"
    ).isin(*_PARTITION_COLUMNS)

    raw_schema = StructType(
        [
            StructField(f"text_{index}", StringType())
            for index in range(max_columns or 1)
        ]
    )
    df = spark.read.options(**options, **_CSV_OPTIONS).schema(raw_schema).csv(path)
    df = df.select(
        array(raw_schema.names).alias("texts"), col(FILE_PATH_COLUMN).alias("file")
    )
    if min_positions == max_positions:
        ordinals = [lit(ordinal) for ordinal in min_positions or [-1] * len(names)]
    else:
        df = lookup_join(
            df, broadcast_if_small(layouts.select("file", positions)), ["file"]
        )
        ordinals = [positions[index] for index in range(len(names))]
    values = [get("texts", ordinal) for ordinal in ordinals]
    extras = {
        name: (ordinal >= 0, text)
        for name, ordinal, text in [*zip(names, ordinals, values)][len(schema) :]
    }
    return ScanResult(
        df.select(_build_projection(schema, values, extras)),
        _first_file_per_column(missing_df.filter(~is_partition_column)),
    )


def _build_projection(
    schema: StructType,
    values: Sequence[Column],
    extras: dict[str, tuple[Column, Column]],
) -> list[Column]:
    """Build the select list: the schema columns, plus the ``EXTRA_COLUMNS_FIELD`` map if there are ``extras``.

    ``extras`` maps each extra column to a pair: whether the row's file has that column, and its string value.
    """
    columns = {
        field.name: value.try_cast(field.dataType)
        for field, value in zip(schema, values)
    }
    for name in columns.keys() & _PARTITION_COLUMNS:
        columns[name] = coalesce(
            columns[name],
            regexp_extract("file", f"/{name}=([^/]+)/", 1).try_cast("long"),
        )
    if extras:
        map_entries = [
            when(is_present, struct(lit(name), text.alias("text")))
            for name, (is_present, text) in extras.items()
        ]
        columns[EXTRA_COLUMNS_FIELD] = map_from_entries(
            array_compact(array(map_entries))
        )
    return [column.alias(name) for name, column in columns.items()]


def _first_file_per_column(missing_df: DataFrame) -> dict[str, str]:
    return {
        name: unquote(file)
        for name, file in sorted(
            missing_df.groupBy("name").agg(F.min("file")).collect()
        )
    }


def _find_missing_in_footer(uri: str, names: Sequence[str]) -> list[str]:
    with task_files.open_file(uri) as file:
        stored_columns = {
            name.lower()
            for name in (*pq.read_schema(file).names, *re.findall(r"/(\w+)=", uri))
        }
    return [name for name in names if name.lower() not in stored_columns]


def _find_missing_by_footers(files: DataFrame, names: Sequence[str]) -> DataFrame:
    def check_footers(rows: Iterable[tuple[str]]) -> Iterator[tuple[str, str]]:
        return (
            (file, name)
            for (file,) in rows
            for name in _find_missing_in_footer(unquote(file), names)
        )

    return map_records(files.select("file"), check_footers, "file string, name string")


def _get_sentinel(data_type: DataType) -> str:
    return _SENTINELS.get(
        data_type.typeName(), f"CAST(1 AS {data_type.simpleString()})"
    )


def _with_sentinel_defaults(schema: StructType) -> StructType:
    """Add a sentinel default to every column. Binary columns cannot have a default, so they are read as strings."""
    data_types = {
        field.name: StringType() if field.dataType == BinaryType() else field.dataType
        for field in schema
    }
    return StructType(
        [
            StructField(
                name, data_type, True, {"EXISTS_DEFAULT": _get_sentinel(data_type)}
            )
            for name, data_type in data_types.items()
        ]
    )


def _find_missing_by_defaults(raw_df: DataFrame, sentinel_df: DataFrame) -> DataFrame:
    """Return (file, name) for each missing column, using only Spark's reader so that it works on any storage.

    The reader returns a column's default for files whose footers lack that column, and statistics prune nearly all
    row groups in the other files. A second scan without defaults rules out real values that equal the sentinel.
    """

    def match_first_rows(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
        first_rows = df.filter(reduce(or_, predicates.values())).filter(
            "_metadata.row_index = 0"
        )
        names = explode(
            array_compact(
                array(
                    *[when(predicate, name) for name, predicate in predicates.items()]
                )
            )
        )
        return first_rows.select(
            col(FILE_PATH_COLUMN).alias("file"), names.alias("name")
        )

    is_default = {
        field.name: named(field.name) == expr(_get_sentinel(field.dataType))
        for field in sentinel_df.schema
    }
    candidates = materialize(match_first_rows(sentinel_df, is_default))
    if candidates.isEmpty():
        return candidates
    return candidates.intersect(
        match_first_rows(
            raw_df, {name: named(name).isNull() for name in raw_df.columns}
        )
    )


def _read_csv_headers(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Return (file, headings) for each CSV file.

    Executors read the start of each file directly where possible, and otherwise use Spark's text reader.
    """

    def parse_header(lines: Iterable[str]) -> list[str]:
        return next(
            filter(None, csv.reader(line.removeprefix("\ufeff") for line in lines)), []
        )

    def read_from_files(rows: Iterable[tuple[str]]) -> Iterator[tuple]:
        for (file,) in rows:
            with task_files.open_file(unquote(file)) as raw_stream:
                content = gzip.open(raw_stream) if file.endswith(".gz") else raw_stream
                with io.TextIOWrapper(content, "utf-8", "replace", "") as lines:
                    yield file, parse_header(lines)

    def read_from_lines(rows: Iterable[tuple[str, str]]) -> Iterator[tuple]:
        return (
            (file, parse_header(f"{line}\n" for _, line in file_rows))
            for file, file_rows in groupby(rows, itemgetter(0))
        )

    output_schema = "file string, headings array<string>"
    files = list_non_empty_files(spark, path, **options).select("file")
    roots = Folder(spark, path).roots()
    if (
        task_files.can_open(roots[0].uri)
        and files.filter(~col("file").rlike(r"(?i:\.csv)(\.gz)?\z")).isEmpty()
    ):
        return map_records(files, read_from_files, output_schema)
    lines = (
        spark.read.options(**options)
        .text(path)
        .filter("_metadata.file_block_start = 0")
    )
    return map_records(
        lines.select(col(FILE_PATH_COLUMN).alias("file"), "value"),
        read_from_lines,
        output_schema,
    )
