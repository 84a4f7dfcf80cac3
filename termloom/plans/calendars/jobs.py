"""Jobs for calendars, holidays and class suspensions."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import holidays, schools
from termloom.plans.results import result
from termloom.session import materialize
from termloom.settings import DEFAULT_SETTINGS, Settings
from termloom.sinks.output import Output
from termloom.sources.tables import Inputs, read_table, read_tables
from termloom.sources.uploads import (
    pdf_pages,
    extract_pdf_fragments,
    read_calendar_folder,
    repartition_files,
)


def _read_lines(spark: SparkSession, inputs: Inputs, settings: Settings) -> DataFrame:
    return holidays.split_lines(
        holidays.build_document_texts(
            read_table(spark, inputs, "calendar_pages"), settings.pages
        )
    )


def calendar_lines(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split calendar documents into cleaned lines, each with its month heading and the document's year."""
    return result(
        _read_lines(spark, inputs, settings),
        "doc_id bigint, line_no int, line_text string, month_name string, doc_year int",
    )


def holiday_table(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Extract general holidays from each calendar document, with one date per holiday name.

    Publishes ``holidays``, and ``unusable_lines`` for holiday lines that are missing a name or date.
    """
    lines = _read_lines(spark, inputs, settings)
    schema = "doc_id bigint, description string, line_no int, holiday_date date"
    with Output(spark, output_dir).release() as release:
        release.write("unusable_lines", holidays.find_invalid_holiday_lines(lines))
        return release.write(
            "holidays", result(holidays.extract_general_holidays(lines), schema)
        )


def calendar_pdf_holidays(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Extract general holidays from uploaded PDF calendars.

    Reads the PDF files in ``folder`` if one is given. Publishes ``holidays``, and ``quarantine`` for
    unreadable files.
    """
    files = (
        read_calendar_folder(spark, folder)
        if folder
        else read_table(spark, inputs, "calendar_files")
    )
    fragments = materialize(
        extract_pdf_fragments(repartition_files(files), settings.pages)
    )
    doc_key = ["file_id"]
    lines = holidays.split_lines(
        holidays.build_document_texts(pdf_pages(fragments), settings.pages, doc_key),
        doc_key,
    )
    schema = "file_id bigint, description string, holiday_date date"
    with Output(spark, output_dir).release() as release:
        release.write(
            "quarantine",
            fragments.dropna(subset="problem").select(
                "file_id", "file_name", "problem"
            ),
        )
        return release.write(
            "holidays",
            result(holidays.extract_general_holidays(lines, doc_key), schema),
        )


def general_holiday_dates(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List every date mentioned in holiday lines, to identify dates omitted from the holiday table."""
    return result(
        holidays.extract_holiday_mentions(_read_lines(spark, inputs, settings)),
        """doc_id bigint, line_no int, day_no int, description string, day_text string, holiday_date date,
           is_used boolean""",
    )


def class_suspensions(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract class suspension dates from calendar documents, expanding date ranges to one row per day."""
    return result(
        holidays.extract_suspensions(_read_lines(spark, inputs, settings)),
        "doc_id bigint, description string, line_no int, suspended_date date",
    )


def holiday_year_rollover(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Correct holidays that are dated a year early because their calendar crosses a year boundary."""
    return result(
        holidays.extract_holidays_with_rollover(_read_lines(spark, inputs, settings)),
        "doc_id bigint, description string, stated_date date, year_shift int, rolled_date date",
    )


def academic_calendar(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Generate each school's half-day slots, with date labels, teaching weeks and day names."""
    return result(
        schools.calendar_slots(read_table(spark, inputs, "schools")),
        "school_id bigint, class_date date, session string, date_label string, week_no int, day_name string",
    )


def calendar_page_selection(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assemble each school's calendar text from its selected pages and extract the document year."""
    return result(
        schools.calendar_texts(
            *read_tables(spark, inputs, "schools", "calendar_pages")
        ),
        "school_id bigint, doc_id bigint, n_pages int, doc_text string, doc_year int",
    )


def closed_days(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List each school's weekends, general holidays and class suspension days, using its own settings."""
    return result(
        schools.days_without_teaching(
            *read_tables(spark, inputs, "schools", "calendar_pages")
        ),
        """school_id bigint, class_date date, is_weekend boolean, is_holiday boolean, is_suspended boolean,
           descriptions string""",
    )
