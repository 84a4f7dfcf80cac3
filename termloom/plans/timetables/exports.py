"""Jobs that export timetables in a human-readable wide format: a sheets table, XLSX workbooks or CSV."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators.cells import CELL_KEY, CELL_VALUE_COLUMNS, build_cells
from termloom.operators.sheets import (
    pivot_booked_slots,
    explode_filled_cells,
    summarise_saved_sheets,
    parse_pivot_cells,
    build_wide_sheets,
)
from termloom.plans.inputs import read_bookings_and_holidays
from termloom.plans.results import TARGET_PARTITION_COLUMNS, SAVED_SHEET_SCHEMA, result
from termloom.session import materialize
from termloom.settings import DEFAULT_SETTINGS, Settings
from termloom.sinks.output import Output
from termloom.sinks.pivot_csv import read_pivots, write_pivots
from termloom.sinks.workbook_style import DEFAULT_STYLE, WorkbookStyle
from termloom.sinks.workbooks import read_workbooks, write_workbooks
from termloom.sources.tables import Inputs, read_table
from termloom.sources.uploads import repartition_files


def _materialize_cells(raw_bookings: DataFrame, settings: Settings) -> DataFrame:
    return materialize(
        build_cells(raw_bookings, settings).select(
            *CELL_KEY, *CELL_VALUE_COLUMNS, "first_row"
        ),
        compact=True,
    )


def _read_sheets(
    spark: SparkSession, inputs: Inputs, settings: Settings, calendar_pdf: str | None
) -> DataFrame:
    raw_bookings, holidays = read_bookings_and_holidays(
        spark, inputs, settings, calendar_pdf
    )
    return build_wide_sheets(
        _materialize_cells(raw_bookings, settings), holidays, settings
    )


def timetable_wide_sheets(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    calendar_pdf: str | None = None,
) -> DataFrame:
    """Pivot the timetable into one wide sheet per school and target, with totals in the headers.

    Publishes ``sheets``, partitioned by target, with an array of cells per sheet row. Returns the non-empty cells.
    """
    sheets = _read_sheets(spark, inputs, settings, calendar_pdf).drop("n_panels")
    with Output(spark, output_dir).release() as release:
        cells = explode_filled_cells(
            release.write("sheets", sheets, TARGET_PARTITION_COLUMNS)
        )
    return result(
        cells,
        "school_id bigint, target string, row_no int, col_no int, cell_text string",
    )


def timetable_workbook_export(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    style: WorkbookStyle = DEFAULT_STYLE,
    calendar_pdf: str | None = None,
) -> DataFrame:
    """Export each school's timetable as a styled XLSX workbook with one sheet per target.

    Publishes the files as ``workbooks`` and their manifest as ``sheets``. Returns a summary of each sheet, read
    back from the written file.
    """
    sheets = _read_sheets(spark, inputs, settings, calendar_pdf)
    with Output(spark, output_dir).release() as release:
        folder = release.files("workbooks")
        manifest = release.write("sheets", write_workbooks(sheets, folder, style))
    summary = summarise_saved_sheets(
        read_workbooks(repartition_files(manifest), folder)
    ).join(manifest, ["file_name", "sheet_name"])
    return result(summary, f"school_id bigint, {SAVED_SHEET_SCHEMA}")


def pivot_csv_export(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export each school's pivot of booked slots to CSV, without applying the calendar, masking or cutoff.

    Publishes the files as ``pivots``, with one folder per target, and their manifest as ``files``. Returns the
    booked cells, read back from the written files.
    """
    pivots = pivot_booked_slots(
        _materialize_cells(read_table(spark, inputs, "bookings"), settings), settings
    )
    with Output(spark, output_dir).release() as release:
        folder = release.files("pivots")
        manifest = release.write("files", write_pivots(pivots, folder))
    return result(
        parse_pivot_cells(read_pivots(repartition_files(manifest), folder)),
        """school_id bigint, target string, resource string, class_date date, session string, slot_key string,
           detail string, hours double, students int""",
    )
