"""Extract holidays and class suspensions from the text of academic calendars.

Pages are concatenated into text, split into lines and parsed into entries. ``document_key`` names the columns
that identify one document, so the same steps work for stored calendars, uploaded PDF files and per-school page
selections. Only the first step shuffles; later windows and aggregations reuse its partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    dayofmonth,
    flatten,
    get,
    lag,
    last,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substring_index,
    transform,
    when,
    year,
)

from termloom.functions.arrays import ascending_sequence
from termloom.functions.dates import month_number, try_make_date
from termloom.functions.text import extract_first_year, strip
from termloom.settings import MONTH_NAMES

DOCUMENT_KEY = ("doc_id",)

# Keywords that identify holiday lines and suspension lines, as in
# "6 General holiday (Saltwick Day)" and "21 - 23 February: Project Show (classes suspended)".
HOLIDAY_KEYWORD = "General holiday"
SUSPENSION_KEYWORD = "classes"

_PARENTHESISED_PATTERN = r"\A[^(]*+\(([^)]*+)\)"
_DAYS_AND_MONTH_PATTERN = r"\A([0-9]{1,2})(?:-([0-9]{1,2}))? ([A-Za-z]{3})"


def concat_pages(
    pages: DataFrame, page_numbers: Column, document_key: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Concatenate pages into one row per document with ``doc_text``, ``n_pages`` and ``doc_year``.

    ``page_numbers`` is an array that is constant within a document, or null to select all pages.
    Pages are concatenated in that order with no separator, so a page without a trailing newline runs into
    the next. Pages that were loaded more than once are deduplicated before the shuffle.
    """
    is_selected = page_numbers.isNull() | array_contains(page_numbers, col("page_no"))
    page = struct("page_no", coalesce("page_text", lit("")).alias("text"))
    collected = col("found")
    ordered = flatten(
        transform(
            page_numbers,
            lambda page_no: F.filter(collected, lambda x: x.page_no == page_no),
        )
    )
    return (
        pages.groupBy(*document_key)
        .agg(sort_array(collect_set(when(is_selected, page))).alias("found"))
        .select(*document_key, coalesce(ordered, collected).text.alias("texts"))
        .select(
            *document_key,
            size("texts").alias("n_pages"),
            array_join("texts", "").alias("doc_text"),
        )
        .withColumn("doc_year", extract_first_year(col("doc_text")))
    )


def build_document_texts(
    pages: DataFrame,
    page_numbers: Sequence[int] | None,
    document_key: Sequence[str] = DOCUMENT_KEY,
) -> DataFrame:
    """Call ``concat_pages`` with one page selection for all documents, so the filter is pushed down to the scan."""
    if page_numbers is None:
        return concat_pages(pages, lit(None).cast("array<int>"), document_key)
    selected_pages = pages.filter(col("page_no").isin(*page_numbers))
    return concat_pages(
        selected_pages, lit(list(page_numbers)).cast("array<int>"), document_key
    )


def split_lines(
    texts: DataFrame, document_key: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Split text into stripped, non-empty lines with the forward-filled month heading and the document's year."""
    line = col("line_text")
    running_window = (
        Window.partitionBy(*document_key)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        texts.select(*document_key, "doc_year", posexplode(split("doc_text", "\n")))
        .select(
            *document_key,
            (col("pos") + 1).alias("line_no"),
            strip(col("col")).alias("line_text"),
            "doc_year",
        )
        .filter(line != "")
        .withColumn(
            "month_name",
            last(when(line.isin(*MONTH_NAMES), line), ignorenulls=True).over(
                running_window
            ),
        )
    )


def _parse_holiday_lines(lines: DataFrame) -> DataFrame:
    line = col("line_text")
    return lines.filter(line.contains(HOLIDAY_KEYWORD)).withColumns(
        {
            "description": when(
                line.rlike(_PARENTHESISED_PATTERN),
                regexp_extract(line, _PARENTHESISED_PATTERN, 1),
            ),
            "days": regexp_extract_all(line, lit("[0-9]+"), 0),
        }
    )


def _parse_line_date(day_text: Column) -> Column:
    day = when(length(day_text) <= 2, day_text.try_cast("int"))
    return try_make_date(col("doc_year"), month_number(col("month_name")), day)


def _last_per_description(
    entries: DataFrame, document_key: Sequence[str], *value_cols: str
) -> DataFrame:
    return (
        entries.groupBy(*document_key, "description")
        .agg(F.max(struct("line_no", *value_cols)).alias("last"))
        .select(*document_key, "description", "last.*")
    )


def extract_general_holidays(
    lines: DataFrame,
    document_key: Sequence[str] = DOCUMENT_KEY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one date per holiday name, from the first number on its last line and that line's month and year.

    If the date is invalid, the holiday is dropped with no fallback to earlier lines. ``carry`` names additional
    columns to keep from that line.
    """
    named = _parse_holiday_lines(lines).dropna(subset="description")
    dated = named.withColumn("holiday_date", _parse_line_date(get("days", 0)))
    return _last_per_description(dated, document_key, "holiday_date", *carry).dropna(
        subset="holiday_date"
    )


def extract_holiday_mentions(
    lines: DataFrame, document_key: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Return every number on named holiday lines; ``is_used`` flags those that ``extract_general_holidays`` keeps."""
    is_last_line = col("line_no") == F.max("line_no").over(
        Window.partitionBy(*document_key, "description")
    )
    return (
        _parse_holiday_lines(lines)
        .dropna(subset="description")
        .withColumn("is_last_line", is_last_line)
        .select("*", posexplode("days").alias("pos", "day_text"))
        .withColumns(
            {
                "day_no": col("pos") + 1,
                "holiday_date": _parse_line_date(col("day_text")),
            }
        )
        .withColumn(
            "is_used",
            col("is_last_line")
            & (col("day_no") == 1)
            & col("holiday_date").isNotNull(),
        )
        .select(
            *document_key,
            "line_no",
            "day_no",
            "description",
            "day_text",
            "holiday_date",
            "is_used",
        )
    )


def find_invalid_holiday_lines(
    lines: DataFrame, document_key: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Return holiday lines that lack a name or a valid date, each with the first reason that applies."""
    reason = (
        when(col("description").isNull(), "no_name")
        .when(size("days") == 0, "no_day")
        .when(col("month_name").isNull(), "no_month")
        .when(col("doc_year").isNull(), "no_year")
        .when(_parse_line_date(get("days", 0)).isNull(), "impossible_date")
    )
    checked_lines = _parse_holiday_lines(lines).select(
        *document_key, "line_no", "line_text", reason.alias("reason")
    )
    return checked_lines.dropna(subset="reason")


def extract_suspensions(
    lines: DataFrame, document_key: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Return the dates with suspended classes. A range expands to one row per day, named Fair1, Fair2 and so on.

    These lines include their own month, so the month heading is ignored.
    """
    line, entry = col("line_text"), col("entry")
    start_day, end_day, month = (
        regexp_extract(entry, _DAYS_AND_MONTH_PATTERN, group) for group in (1, 2, 3)
    )
    days = ascending_sequence(
        start_day.try_cast("int"),
        coalesce(end_day.try_cast("int"), start_day.try_cast("int")),
    )
    name = strip(split_part(entry, lit(":"), lit(2)))
    entries = (
        lines.filter(
            line.contains(SUSPENSION_KEYWORD) & ~line.contains(HOLIDAY_KEYWORD)
        )
        .withColumn(
            "entry", replace(substring_index(line, "(", 1), lit(" - "), lit("-"))
        )
        .filter(entry.contains(":"))
        .select("*", posexplode(days).alias("pos", "day"))
        .withColumns(
            {
                "description": when(end_day == "", name).otherwise(
                    concat(name, col("pos") + 1)
                ),
                "suspended_date": try_make_date(
                    col("doc_year"), month_number(month), col("day")
                ),
            }
        )
        .dropna(subset="suspended_date")
    )
    return _last_per_description(entries, document_key, "suspended_date")


def extract_closures(
    lines: DataFrame,
    document_key: Sequence[str] = DOCUMENT_KEY,
    with_suspensions: bool = False,
) -> DataFrame:
    """Return general holidays, and optionally suspensions, as (class_date, description, is_holiday)."""

    def to_closures(df: DataFrame, date_col: str, is_holiday: bool) -> DataFrame:
        flag = lit(is_holiday).alias("is_holiday")
        return df.select(
            *document_key, col(date_col).alias("class_date"), "description", flag
        )

    holidays = to_closures(
        extract_general_holidays(lines, document_key), "holiday_date", True
    )
    if not with_suspensions:
        return holidays
    return holidays.unionByName(
        to_closures(extract_suspensions(lines, document_key), "suspended_date", False)
    )


def extract_holidays_with_rollover(
    lines: DataFrame, document_key: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Return general holidays, adding a year each time the preceding month headings wrap to an earlier month."""
    line_window = Window.partitionBy(*document_key).orderBy("line_no")
    month = month_number(col("month_name"))
    stated_date = col("holiday_date")
    shifted = lines.withColumn(
        "starts_year", month < lag(month).over(line_window)
    ).withColumn("year_shift", count_if("starts_year").over(line_window).cast("int"))
    return extract_general_holidays(shifted, document_key, carry=["year_shift"]).select(
        *document_key,
        "description",
        stated_date.alias("stated_date"),
        "year_shift",
        try_make_date(
            year(stated_date) + col("year_shift"),
            F.month(stated_date),
            dayofmonth(stated_date),
        ).alias("rolled_date"),
    )
