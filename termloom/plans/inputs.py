"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from termloom.operators.calendars import collect_holiday_lists
from termloom.operators.exports import get_current_bookings
from termloom.operators.own_files import get_latest_readable_files
from termloom.session import materialize
from termloom.settings import Settings
from termloom.sources.tables import InputError, Inputs, read_table, read_tables
from termloom.sources.uploads import (
    read_first_sheet_rows,
    pdf_pages,
    extract_pdf_fragments,
    read_calendar_folder,
    read_workbook_folder,
    repartition_files,
)


def read_bookings_and_holidays(
    spark: SparkSession,
    inputs: Inputs,
    settings: Settings,
    calendar_pdf: str | None = None,
    lists: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read the inputs needed to build a timetable: raw bookings and each school's holiday list."""
    if calendar_pdf:
        (raw_bookings,) = read_tables(
            spark, inputs, "bookings", settings=settings, lists=lists
        )
        senders = raw_bookings.select(
            "school_id", col("school_id").alias("sender")
        ).distinct()
        return raw_bookings, read_pdf_holidays(senders, calendar_pdf, settings)
    table_names = "bookings", "schools", "calendar_pages"
    raw_bookings, schools, pages = read_tables(
        spark, inputs, *table_names, settings=settings, lists=lists
    )
    return raw_bookings, collect_holiday_lists(schools, pages, settings)


def read_pdf_holidays(
    timetables: DataFrame, path: str, settings: Settings
) -> DataFrame:
    """Read the holiday list for each (school_id, sender) from a PDF calendar or a folder of PDFs.

    Each sender uses the latest file in its ``school_id=N`` folder, falling back to the latest file outside those
    folders. An unusable file raises ``InputError``, since timetables would otherwise show holidays as working days.
    """
    files = read_calendar_folder(timetables.sparkSession, path)
    fragments = materialize(
        extract_pdf_fragments(repartition_files(files), settings.pages)
    )
    if failure := fragments.dropna(subset="problem").first():
        raise InputError(
            f"Cannot read the calendar {failure.file_name}: {failure.problem}"
        )
    if fragments.isEmpty():
        raise InputError(f"Found no text on the chosen pages of {path}")
    latest_files = materialize(
        get_latest_readable_files(files, fragments)
    ).withColumnRenamed("school_id", "sender")
    fallback_file_id = (
        latest_files.filter(col("sender").isNull()).agg(F.max("file_id")).scalar()
    )
    timetable_docs = timetables.join(latest_files, "sender", "left").withColumn(
        "doc_id", coalesce("file_id", fallback_file_id)
    )
    return collect_holiday_lists(
        materialize(timetable_docs),
        pdf_pages(fragments).withColumnRenamed("file_id", "doc_id"),
        settings,
    )


def read_current_bookings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the valid, deduplicated bookings from the latest export of each booking list."""
    return get_current_bookings(
        *read_tables(spark, inputs, "bookings", "booking_exports")
    )


def read_sheet_rows(
    spark: SparkSession, inputs: Inputs, folder: str | None
) -> DataFrame:
    """Parse workbooks from ``folder`` if given, otherwise from the workbooks table, materializing rows for reuse."""
    workbooks = (
        read_workbook_folder(spark, folder)
        if folder
        else read_table(spark, inputs, "workbooks")
    )
    return read_first_sheet_rows(repartition_files(workbooks), keep=materialize)
