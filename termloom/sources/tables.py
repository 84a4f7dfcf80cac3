"""Schemas and readers for the input tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termloom.settings import DEFAULT_SETTINGS, Settings
from termloom.sources.columns import ScanResult, read_csv, read_parquet
from termloom.sources.listing import (
    modified_since_options,
    list_non_empty_files,
    suffix_filter_options,
)

# Input locations: a folder containing NAME.parquet for each table, or a mapping from table name to path.
Inputs = str | Mapping[str, str]

SCHEMAS = {
    "bookings": """
        export_id bigint, row_no bigint, school_id bigint, subject string, start_time string, end_time string,
        task string, class_date timestamp_ntz, week_day string, module_code string, gp string, venue string,
        staff string, students string""",
    "booking_exports": """
        export_id bigint, school_id bigint, list_name string, file_name string, exported_at timestamp_ntz,
        received_at timestamp_ntz, headings array<string>""",
    "schools": """
        school_id bigint, school_name string, doc_id bigint, start_year int, start_month int, end_year int,
        end_month int, cutoff_date date, weekends array<string>, pdf_pages array<int>,
        targets array<struct<heading: string, label_format: string>>, required_columns array<string>,
        student_column string""",
    "workbooks": """
        workbook_id bigint, school_id bigint, file_name string, received_at timestamp_ntz, file_bytes binary""",
    "calendar_pages": "doc_id bigint, page_no int, page_text string",
    "calendar_files": "file_id bigint, file_name string, file_bytes binary",
    "saved_sheets": "sheet_id bigint, row_no bigint, school_id bigint, sheet_name string, cells array<string>",
    "venues": "venue_id bigint, school_id bigint, venue string, kind string, seats int",
    "calendar_uploads": "file_id bigint, school_id bigint, received_at timestamp_ntz",
}

# Columns that may be missing from a table; they are read as null.
OPTIONAL_COLUMNS = ("students", "school_name")


class InputError(ValueError):
    """Raised when a job's input is invalid, before any output is published."""


class MissingColumnsError(InputError):
    """Raised when input tables lack required columns. ``missing`` lists each one as ``table.column``."""

    def __init__(self, paths_by_column: Mapping[str, str]):
        super().__init__(
            "Required columns are missing: "
            + ", ".join(map(" in ".join, paths_by_column.items()))
        )
        self.missing = list(paths_by_column)


def get_table_path(inputs: Inputs, name: str) -> str | None:
    """Return the path of a table, or None if it is not configured."""
    return (
        inputs.get(name) if isinstance(inputs, Mapping) else f"{inputs}/{name}.parquet"
    )


def read_tables(
    spark: SparkSession,
    inputs: Inputs,
    *names: str,
    settings: Settings = DEFAULT_SETTINGS,
    lists: str | None = None,
    since_second: int | None = None,
) -> list[DataFrame]:
    """Read tables with their declared schemas. Paths ending in ``.csv`` are read as CSV with a header.

    Bookings also include the extra columns referenced by the targets and labels in ``settings``. If ``lists`` is set,
    bookings are read recursively from the CSV and Parquet files in that folder. Files last modified before
    ``since_second`` (Unix time) are neither validated nor read.

    Spark would fill a missing column with nulls, causing jobs to silently drop every row. Stored column names are
    therefore validated first, and a single error lists all required and target columns missing from any file.
    """
    tables, missing = [], {}
    for name in names:
        path, extra_columns = get_table_path(inputs, name), (
            settings.further_headings if name == "bookings" else []
        )
        if name == "bookings" and lists:
            path, reader = lists, _read_lists
        elif path is None:
            raise InputError(f"No path is given for the table {name}")
        else:
            reader = (
                read_csv
                if path.rstrip("/").endswith(".csv")
                else partial(read_parquet, compact=name == "bookings")
            )
        schema = StructType.fromDDL(SCHEMAS[name])
        try:
            df, missing_in_table = reader(
                spark,
                path,
                schema,
                extra_columns,
                **modified_since_options(since_second),
            )
        except AnalysisException as error:
            raise InputError(f"Cannot read the table {name}: {error}") from error
        required = [column for column in schema.names if column not in OPTIONAL_COLUMNS]
        required += [column for column in extra_columns if column in settings.targets]
        missing |= {
            f"{name}.{column}": missing_in_table[column]
            for column in required
            if column in missing_in_table
        }
        tables.append(df)
    if missing:
        raise MissingColumnsError(missing)
    return tables


def read_table(
    spark: SparkSession,
    inputs: Inputs,
    name: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Read one table; see ``read_tables``."""
    return read_tables(spark, inputs, name, settings=settings)[0]


def read_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def _read_lists(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    further: Sequence[str],
    **ages: object,
) -> ScanResult:
    read_bookings = partial(read_parquet, compact=True)
    options_by_reader = {
        read_csv: suffix_filter_options("csv{,.gz}") | ages,
        read_bookings: suffix_filter_options("parquet") | ages,
    }
    scans = [
        reader(spark, folder, schema, further, **options)
        for reader, options in options_by_reader.items()
        if not list_non_empty_files(spark, folder, **options).isEmpty()
    ]
    if not scans:
        raise InputError(f"Found no CSV or Parquet list in {folder}")
    df, missing = scans[0]
    for scan in scans[1:]:
        df = df.unionByName(scan.rows, allowMissingColumns=True)
        missing = scan.absent | missing
    return ScanResult(df, missing)
