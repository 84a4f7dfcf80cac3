"""Build timetable calendars: half-day slots and closed days.

Downstream operators expect four calendar columns: ``first_day``, ``n_slots``, ``weekends``
(day names) and ``holidays`` (dates). ``with_calendar`` adds them from the run settings;
``schools.timetable_settings`` provides per-school values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    lit,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from termloom.functions.arrays import ascending_sequence
from termloom.functions.dates import format_date_label, day_name, week_number
from termloom.operators.cells import SHEET_KEY, SLOT_KEY
from termloom.operators.holidays import (
    extract_closures,
    build_document_texts,
    split_lines,
)
from termloom.operators.skew import lookup_join
from termloom.session import materialize
from termloom.settings import DEFAULT_SETTINGS, SESSIONS, Settings


def explode_days(df: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Explode each row into one row per ``class_date`` from ``first_day`` to ``last_day``, inclusive."""
    return df.withColumn(
        "day_no", explode(ascending_sequence(lit(0), datediff(last_day, first_day)))
    ).select(*df.columns, date_add(first_day, col("day_no")).alias("class_date"))


def explode_slots(df: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Explode each row into AM and PM slots for every day, adding the date label, teaching week and day name."""
    days = explode_days(df, first_day, last_day).withColumns(
        day_columns(col("class_date"), first_day)
    )
    return days.withColumn("session", explode(lit(list(SESSIONS))))


def day_columns(day: Column, first_day: Column) -> dict[str, Column]:
    """Return the date label, teaching week and day name expressions, keyed by column name."""
    return {
        "date_label": format_date_label(day),
        "week_no": week_number(day, first_day),
        "day_name": day_name(day),
    }


def _holidays_by_document(
    schools: DataFrame, pages: DataFrame, settings: Settings
) -> DataFrame:
    # Filter before parsing: most stored calendars are old editions that no school references.
    referenced_pages = lookup_join(
        pages, schools.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    lines = split_lines(build_document_texts(referenced_pages, settings.pages))
    return extract_closures(lines, with_suspensions=settings.close_on_suspensions)


def school_holidays(
    schools: DataFrame, pages: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per school and holiday date, keeping the description that sorts first."""
    holiday_dates = (
        _holidays_by_document(schools, pages, settings)
        .groupBy("doc_id", "class_date")
        .agg(F.min("description").alias("description"))
    )
    return lookup_join(
        schools.select("school_id", "doc_id"), holiday_dates, ["doc_id"]
    ).drop("doc_id")


def collect_holiday_lists(
    schools: DataFrame, pages: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Collect a ``holidays`` array for each school that has any. A document covers one year, so at most 366 dates."""
    holiday_lists = (
        _holidays_by_document(schools, pages, settings)
        .groupBy("doc_id")
        .agg(collect_set("class_date").alias("holidays"))
    )
    return lookup_join(
        schools.select("school_id", "doc_id"), holiday_lists, ["doc_id"]
    ).drop("doc_id")


def with_calendar(
    df: DataFrame, holidays: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the calendar columns to rows with a school_id. ``holidays`` comes from ``collect_holiday_lists``."""
    return lookup_join(df, holidays, ["school_id"], "left").withColumns(
        {
            "first_day": lit(settings.first_day),
            "n_slots": lit(settings.n_slots),
            "weekends": lit(list(settings.weekends)).cast("array<string>"),
            "holidays": coalesce("holidays", array()),
        }
    )


def calendar_fingerprint() -> Column:
    """Hash the calendar columns, ignoring holidays that fall on weekends or outside the timetable's date range."""
    first_day = col("first_day")
    n_slots = col("n_slots")
    weekends = array_sort(array_distinct("weekends"))

    def affects_timetable(day: Column) -> Column:
        is_in_range = (len(SESSIONS) * datediff(day, first_day)).between(0, n_slots - 1)
        return is_in_range & ~array_contains(weekends, day_name(day))

    return xxhash64(
        first_day,
        n_slots,
        weekends,
        sort_array(F.filter("holidays", affects_timetable)),
    )


def is_closed(day: Column, calendar: Column | None = None) -> Column:
    """Return whether a day is a weekend or holiday, using the ``calendar`` struct or the row's calendar columns."""
    weekends, holidays = (
        col(name) if calendar is None else calendar[name]
        for name in ("weekends", "holidays")
    )
    return array_contains(weekends, day_name(day)) | array_contains(holidays, day)


def compute_slot_coverage(
    cells: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Full outer join each sheet's calendar to its booked slots, classifying them as booked, empty or off_calendar."""
    first_day = lit(settings.first_day)
    booked_slots = materialize(
        cells.groupBy(*SHEET_KEY, *SLOT_KEY).agg(
            count("*").alias("n_resources"), F.sum("hours").alias("hours")
        )
    )
    calendar = explode_slots(
        booked_slots.select(*SHEET_KEY).distinct(),
        first_day,
        lit(settings.last_calendar_day),
    )
    coverage = (
        when(col("date_label").isNull(), "off_calendar")
        .when(col("n_resources").isNull(), "empty")
        .otherwise("booked")
    )
    return calendar.join(booked_slots, [*SHEET_KEY, *SLOT_KEY], "full").select(
        *SHEET_KEY,
        *SLOT_KEY,
        coverage.alias("coverage"),
        zeroifnull("n_resources").alias("n_resources"),
        zeroifnull("hours").alias("hours"),
        week_number(col("class_date"), first_day).alias("week_no"),
        "date_label",
    )
