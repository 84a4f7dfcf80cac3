"""Parse bookings from the uploaded workbook rows returned by ``sources.uploads.read_first_sheet_rows``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    datediff,
    floor,
    format_string,
    get,
    least,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    nvl2,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substring,
    transform,
    when,
)

from termloom.functions.clock import format_clock_time
from termloom.operators.bookings import with_measures
from termloom.operators.cells import (
    CELL_KEY,
    CELL_VALUE_COLUMNS,
    get_latest_per_cell,
    venue_students,
)
from termloom.operators.skew import broadcast_if_small, lookup_join
from termloom.settings import DEFAULT_SETTINGS, HEADING_COLUMNS, Settings

_SECONDS_PER_DAY = 24 * 60 * 60

# The day before serial 1 in the 1900 date system, and serial 0 in the 1904 system.
_EPOCH_1900 = date(1899, 12, 31)
_EPOCH_1904 = date(1904, 1, 1)

# Excel's 1900 date system includes the nonexistent date 29 February 1900.
_EXCEL_LEAP_BUG_SERIAL = 60


def _missing_headings(settings: Settings) -> Column:
    return array_except(
        lit([*settings.required_headings, *settings.targets]), "headings"
    )


def _value_by_heading(heading: str | Column, array_col: str = "texts") -> Column:
    """Return the row's value for ``heading``, using the leftmost match if the heading is duplicated."""
    return get(array_col, array_position("headings", heading).cast("int") - 1)


def _number_by_heading(heading: str) -> Column:
    return when(
        _value_by_heading(heading, "is_number"),
        _value_by_heading(heading).try_cast("double"),
    )


def _serial_to_date(serial: Column) -> Column:
    serial_day = floor(serial)
    is_1904 = col("is_1904")
    epoch = when(is_1904, _EPOCH_1904).otherwise(_EPOCH_1900)
    days = (
        when(is_1904 & (serial_day >= 1), serial_day)
        .when(serial_day.between(1, _EXCEL_LEAP_BUG_SERIAL - 1), serial_day)
        .when(serial_day > _EXCEL_LEAP_BUG_SERIAL, serial_day - 1)
    )
    return when(
        days <= datediff(lit(date.max), epoch), date_add(epoch, days.try_cast("int"))
    )


def _day_fraction_to_minutes(fraction: Column) -> Column:
    """Convert to minutes, first rounding to the second (at most 23:59:59), as 08:20 may be stored as slightly less."""
    seconds = least(F.round(fraction * _SECONDS_PER_DAY), lit(_SECONDS_PER_DAY - 1))
    return when((fraction >= 0) & (fraction < 1), floor(seconds / 60).try_cast("int"))


def classify_uploads(
    sheet_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per workbook with its ``outcome`` (loaded, unreadable or missing_headings) and ``reason``."""
    read_error = col("problem")
    missing = _missing_headings(settings)
    outcome = when(read_error.isNotNull(), "unreadable").when(
        size(missing) > 0, "missing_headings"
    )
    reason = coalesce(read_error, nullif(array_join(missing, ", "), lit("")))
    return sheet_rows.filter(col("row_no") == 1).select(
        "workbook_id",
        "school_id",
        "file_name",
        outcome.otherwise("loaded").alias("outcome"),
        reason.alias("reason"),
    )


def get_rejected_uploads(
    sheet_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the workbooks rejected for being unreadable or missing required headings."""
    return classify_uploads(sheet_rows, settings).filter(col("outcome") != "loaded")


def get_loaded_headers(
    sheet_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return (workbook_id, school_id, headings) for every successfully loaded workbook."""
    is_loaded = (col("row_no") == 1) & (size(_missing_headings(settings)) == 0)
    return sheet_rows.filter(is_loaded).select("workbook_id", "school_id", "headings")


def parse_workbook_bookings(
    sheet_rows: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Parse the rows between the header and the trailer of every workbook that has the required headings.

    Dates and times are parsed only from numeric cells; text cells produce null. ``carry`` lists additional
    columns of ``sheet_rows`` to keep.
    """
    text_headings = {
        name: heading
        for heading, name in HEADING_COLUMNS.items()
        if heading not in ("Date", "Start", "End")
    }
    text_headings["students"] = settings.size_heading
    is_data_row = (col("row_no") > 1) & ~col("is_last")
    return sheet_rows.filter(
        is_data_row & (size(_missing_headings(settings)) == 0)
    ).select(
        "workbook_id",
        "row_no",
        "school_id",
        _serial_to_date(_number_by_heading("Date")).alias("class_date"),
        _day_fraction_to_minutes(_number_by_heading("Start")).alias("start_min"),
        _day_fraction_to_minutes(_number_by_heading("End")).alias("end_min"),
        *[
            _value_by_heading(heading).alias(name)
            for name, heading in text_headings.items()
        ],
        *carry,
    )


def has_date_and_times() -> Column:
    """Check whether a row from ``parse_workbook_bookings`` has a date, start time and end time."""
    return (
        col("class_date").isNotNull()
        & col("start_min").isNotNull()
        & col("end_min").isNotNull()
    )


def build_workbook_cells(
    sheet_rows: DataFrame,
    target_configs: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build timetable cells, treating each workbook as a separate school with a single export.

    ``target_configs`` is the output of ``get_loaded_headers`` plus target, label_format and count_students. Any heading
    can be a target or a placeholder. Unknown targets produce no cells, and unknown placeholders are left unchanged.
    """
    bookings = parse_workbook_bookings(
        sheet_rows, settings, ["headings", "texts"]
    ).filter(has_date_and_times())
    parsed_configs = target_configs.select(
        "workbook_id", "target", "count_students", _parse_label_format().alias("parts")
    )
    rendered_parts = transform(
        "parts",
        lambda part: nvl2(part.heading, _formatted_value(part.heading), part.text),
    )
    labelled = with_measures(
        lookup_join(bookings, broadcast_if_small(parsed_configs), ["workbook_id"])
    ).withColumns(
        {
            "school_id": col("workbook_id"),
            "export_id": col("workbook_id"),
            "resource": _formatted_value(col("target")),
            "detail": array_join(rendered_parts, ""),
            "students": venue_students(col("count_students")),
        }
    )
    return get_latest_per_cell(labelled.dropna(subset="resource")).select(
        *CELL_KEY, *CELL_VALUE_COLUMNS, "first_row"
    )


def build_file_names(uploads: DataFrame) -> DataFrame:
    """Return (workbook_id, file_name) with a path-safe name per upload, appending the ID if names collide."""
    sanitized = regexp_replace(
        regexp_replace("file_name", r"(?i)\.xlsx\z", ""), r"[^\p{L}\p{N} ._-]", "_"
    )
    stem = coalesce(
        nullif(substring(ltrim(sanitized, lit(" ._")), 1, 50), lit("")), lit("workbook")
    )
    stems = uploads.select(
        "workbook_id", stem.alias("stem"), lower(stem).alias("name_key")
    )
    suffix = when(
        col("count") > 1, format_string(" (%d).xlsx", "workbook_id")
    ).otherwise(".xlsx")
    stems_with_counts = lookup_join(
        stems, stems.groupBy("name_key").count(), ["name_key"]
    )
    return stems_with_counts.select(
        "workbook_id", concat("stem", suffix).alias("file_name")
    )


def _formatted_value(heading: Column) -> Column:
    """Return a valid booking's value for ``heading``, formatted for display in a timetable."""
    return (
        when(heading == "Start", format_clock_time(col("start_min")))
        .when(heading == "End", format_clock_time(col("end_min")))
        .when(heading == "Date", col("class_date").cast("string"))
        .otherwise(_value_by_heading(heading))
    )


def _parse_label_format() -> Column:
    """Split ``label_format`` into (heading, text) tokens. ``heading`` is set only for placeholders in ``headings``."""
    placeholders = transform(
        array_compact("headings"), lambda heading: concat(lit("["), heading, lit("]"))
    )
    escaped = transform(
        placeholders, lambda text: regexp_replace(text, r"\p{Punct}", r"\\$0")
    )
    pattern = concat_ws("|", escaped, lit(r"\[|[^\[]+"))

    def parse_token(token: Column) -> Column:
        heading = when(
            array_contains(placeholders, token), substring(token, 2, length(token) - 2)
        )
        return struct(heading.alias("heading"), token.alias("text"))

    return transform(
        regexp_extract_all(coalesce("label_format", lit("")), pattern, 0), parse_token
    )
