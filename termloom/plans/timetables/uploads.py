"""End-to-end jobs that build a separate timetable for each uploaded booking workbook."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit

from termloom.operators.bookings import SCHOOL_KEY
from termloom.operators.calendars import collect_holiday_lists
from termloom.operators.cells import RESOURCE_KEY
from termloom.operators.own_files import (
    get_latest_readable_files,
    find_upload_problems,
    get_requested_targets,
)
from termloom.operators.resources import compute_totals
from termloom.operators.schools import timetable_settings
from termloom.operators.sheets import (
    pivot_booked_slots,
    summarise_saved_sheets,
    build_wide_sheets,
)
from termloom.operators.skew import lookup_join, estimate_partition_count
from termloom.operators.timetable import (
    build_schedules_from_calendars,
    build_schedules,
    explode_schedules,
)
from termloom.operators.workbooks import (
    build_file_names,
    get_loaded_headers,
    get_rejected_uploads,
    classify_uploads,
    build_workbook_cells,
)
from termloom.plans.inputs import read_pdf_holidays, read_sheet_rows
from termloom.plans.results import (
    TARGET_PARTITION_COLUMNS,
    SAVED_SHEET_SCHEMA,
    TOTALS_SCHEMA,
    result,
)
from termloom.session import materialize, task_count
from termloom.settings import DEFAULT_SETTINGS, Settings
from termloom.sinks.output import Output
from termloom.sinks.pivot_csv import write_pivots
from termloom.sinks.workbook_style import DEFAULT_STYLE, WorkbookStyle
from termloom.sinks.workbooks import read_workbooks, write_workbooks
from termloom.sources.tables import Inputs, read_table, read_tables
from termloom.sources.uploads import (
    pdf_pages,
    extract_pdf_fragments,
    read_calendar_folder,
    repartition_files,
)

ADDED_TARGETS = MappingProxyType({"Remarks": "[Subject]: [Remarks]"})


def upload_timetable(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    folder: str | None = None,
    calendar_folder: str | None = None,
    added_targets: Mapping[str, str] = ADDED_TARGETS,
) -> DataFrame:
    """Build a timetable for each uploaded workbook using its school's settings and PDF calendar.

    Holidays come from the school's latest readable PDF; without one, only weekends are closed. Any workbook heading
    can be a target or a placeholder, and ``added_targets`` are appended to each school's targets. Workbooks and PDFs
    are read from ``folder`` and ``calendar_folder`` if given, where ``school_id=N`` subfolders identify the school.

    Publishes ``timetable``, partitioned by target; ``totals`` and the ``pivots`` CSV files (listed in
    ``pivot_files``), both before masking and cut-off; ``quarantine`` and ``calendar_quarantine`` for rejected
    files; and ``problems`` for invalid settings, missing calendars and targets missing from a workbook.
    """
    schools = read_table(spark, inputs, "schools")
    calendar_files = _read_uploaded_calendars(spark, inputs, calendar_folder)
    sheet_rows = read_sheet_rows(spark, inputs, folder)
    fragments = materialize(
        extract_pdf_fragments(repartition_files(calendar_files), None)
    )
    latest_files = materialize(get_latest_readable_files(calendar_files, fragments))
    headers = get_loaded_headers(sheet_rows)
    requested_targets = materialize(
        get_requested_targets(headers, schools, added_targets)
    )
    cells = materialize(
        build_workbook_cells(sheet_rows, requested_targets), compact=True
    )

    school_docs = schools.join(latest_files, SCHOOL_KEY, "left").withColumn(
        "doc_id", col("file_id")
    )
    pages = pdf_pages(
        fragments, estimate_partition_count(spark, fragments.count())
    ).withColumnRenamed("file_id", "doc_id")
    school_settings = timetable_settings(school_docs, pages)
    calendars = _workbook_id_to_school_id(
        lookup_join(
            headers.drop("headings"),
            school_settings.join(latest_files, SCHOOL_KEY, "left"),
            SCHOOL_KEY,
        )
    )
    timetable = result(
        _repartition_and_explode(
            build_schedules_from_calendars(cells, materialize(calendars)),
            sheet_rows,
            "file_id",
        ),
        """workbook_id bigint, target string, resource string, class_date date, session string, file_id bigint,
           week_no int, status string, detail string, hours double, students int""",
    )
    with Output(spark, output_dir).release() as release:
        release.write("quarantine", get_rejected_uploads(sheet_rows))
        release.write(
            "calendar_quarantine",
            fragments.dropna(subset="problem").select(
                "file_id", "file_name", "problem"
            ),
        )
        release.write(
            "problems",
            find_upload_problems(headers, requested_targets, schools, latest_files),
        )
        release.write(
            "totals",
            _school_id_to_workbook_id(result(compute_totals(cells), TOTALS_SCHEMA)),
        )
        pivot_files = write_pivots(
            pivot_booked_slots(cells), release.files("pivots"), "workbook"
        )
        release.write("pivot_files", _school_id_to_workbook_id(pivot_files))
        return release.write("timetable", timetable, TARGET_PARTITION_COLUMNS)


def workbook_timetable(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
    calendar_pdf: str | None = None,
) -> DataFrame:
    """Build a separate timetable for each uploaded booking workbook.

    Reads the XLSX files in ``folder`` if given. Holidays come from ``calendar_pdf`` if given, otherwise from
    the uploading school's calendar. Publishes ``timetable``, partitioned by target, and ``quarantine`` for
    files that are unreadable or missing headings. Any workbook heading can be a target or a placeholder.
    """
    sheet_rows = read_sheet_rows(spark, inputs, folder)
    holidays = _holidays_by_workbook(sheet_rows, inputs, settings, calendar_pdf)
    schedules = build_schedules(
        _cells_by_workbook(sheet_rows, settings), holidays, settings
    )
    timetable = result(
        _repartition_and_explode(schedules, sheet_rows, "total_hours"),
        """workbook_id bigint, target string, resource string, class_date date, session string, status string,
           detail string, hours double, students int, total_hours bigint""",
    )
    with Output(spark, output_dir).release() as release:
        release.write("quarantine", get_rejected_uploads(sheet_rows, settings))
        return release.write("timetable", timetable, TARGET_PARTITION_COLUMNS)


def workbook_timetable_export(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
    calendar_pdf: str | None = None,
    style: WorkbookStyle = DEFAULT_STYLE,
) -> DataFrame:
    """Export each uploaded booking workbook as a styled timetable workbook with the same name.

    No input tables are needed if both ``folder`` and ``calendar_pdf`` are given. Publishes the files as
    ``workbooks``, their manifest as ``sheets``, and the name and status of every uploaded file as ``uploads``.
    Returns a summary of each sheet as read back from its file.
    """
    sheet_rows = read_sheet_rows(spark, inputs, folder)
    holidays = _holidays_by_workbook(sheet_rows, inputs, settings, calendar_pdf)
    sheets = build_wide_sheets(
        materialize(_cells_by_workbook(sheet_rows, settings), compact=True),
        holidays,
        settings,
    )
    with Output(spark, output_dir).release() as release:
        file_names = _workbook_id_to_school_id(
            build_file_names(
                release.write("uploads", classify_uploads(sheet_rows, settings))
            )
        )
        workbook_files = release.files("workbooks")
        manifest = release.write(
            "sheets",
            _school_id_to_workbook_id(
                write_workbooks(sheets, workbook_files, style, file_names)
            ),
        )
    summary = summarise_saved_sheets(
        read_workbooks(repartition_files(manifest), workbook_files)
    ).join(manifest, ["file_name", "sheet_name"])
    return result(summary, f"workbook_id bigint, {SAVED_SHEET_SCHEMA}")


def _workbook_id_to_school_id(df: DataFrame) -> DataFrame:
    """Use ``workbook_id`` as ``school_id`` so the timetable operators process each workbook separately."""
    return df.drop("school_id").withColumnRenamed("workbook_id", "school_id")


def _school_id_to_workbook_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("school_id", "workbook_id")


def _repartition_and_explode(
    schedules: DataFrame, sheet_rows: DataFrame, keep: str
) -> DataFrame:
    """Repartition before exploding: the schedules are sparse, so size-based partitioning would yield too few tasks."""
    return _school_id_to_workbook_id(
        explode_schedules(
            schedules.repartition(task_count(sheet_rows), *RESOURCE_KEY),
            [*RESOURCE_KEY, keep],
        )
    )


def _read_uploaded_calendars(
    spark: SparkSession, inputs: Inputs, folder: str | None
) -> DataFrame:
    if folder:
        return read_calendar_folder(spark, folder)
    uploads, files = read_tables(spark, inputs, "calendar_uploads", "calendar_files")
    return uploads.join(files, "file_id", "left")


def _cells_by_workbook(sheet_rows: DataFrame, settings: Settings) -> DataFrame:
    label_formats = create_map(
        *[lit(text) for entry in settings.targets.items() for text in entry]
    )
    requested_targets = get_loaded_headers(sheet_rows, settings).select(
        "*",
        lit(settings.count_students).alias("count_students"),
        explode(label_formats).alias("target", "label_format"),
    )
    return build_workbook_cells(sheet_rows, requested_targets, settings)


def _holidays_by_workbook(
    sheet_rows: DataFrame, inputs: Inputs, settings: Settings, calendar_pdf: str | None
) -> DataFrame:
    uploads = get_loaded_headers(sheet_rows, settings).drop("headings")
    if calendar_pdf:
        return read_pdf_holidays(
            _workbook_id_to_school_id(uploads.withColumnRenamed("school_id", "sender")),
            calendar_pdf,
            settings,
        )
    school_holidays = collect_holiday_lists(
        *read_tables(sheet_rows.sparkSession, inputs, "schools", "calendar_pages"),
        settings,
    )
    return _workbook_id_to_school_id(lookup_join(uploads, school_holidays, SCHOOL_KEY))
