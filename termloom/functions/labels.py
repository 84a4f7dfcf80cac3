"""Format and parse timetable text: cell labels, statistic headers and cell markers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    lit,
    map_contains_key,
    printf,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    when,
)

from termloom.functions.clock import format_clock_time
from termloom.settings import (
    CLOSED_MARK,
    HEADING_COLUMNS,
    HOURS_STATISTIC,
    LEAVE_MARK,
    PLACEHOLDER_PATTERN,
    STUDENTS_STATISTIC,
)

_TOTAL_SUFFIX_PATTERN = (
    rf"\(({HOURS_STATISTIC}|{STUDENTS_STATISTIC}):-?[0-9]{{1,18}}\)\z"
)


def select_by_target(choices: Mapping[str, Column]) -> Column:
    """Select the expression whose key matches the row's ``target`` column."""
    return coalesce(
        *[when(col("target") == target, value) for target, value in choices.items()]
    )


def heading_value(heading: str, further: Column | None = None) -> Column:
    """Return a typed booking's value for a heading as a string. ``further`` maps non-standard headings to values."""
    if heading in ("Start", "End"):
        return format_clock_time(col(f"{heading.lower()}_min"))
    if heading in HEADING_COLUMNS:
        return col(
            "students_text" if heading == "Students" else HEADING_COLUMNS[heading]
        ).cast("string")
    return further[heading]


def _placeholder_value(heading: str, further: Column | None = None) -> Column:
    if heading in HEADING_COLUMNS:
        return coalesce(heading_value(heading), lit(""))
    if further is None:
        return lit(f"[{heading}]")
    value = coalesce(further[heading], lit(""))
    return when(map_contains_key(further, heading), value).otherwise(f"[{heading}]")


def format_label(label_format: str, further: Column | None = None) -> Column:
    """Format a typed booking's label from a template such as ``[Start]-[End] [Venue]``.

    Substitution is single-pass, so placeholders inside values are not expanded. Unknown placeholders are left as is.
    """
    # Splitting on a capturing pattern puts the headings at the odd positions.
    parts = PLACEHOLDER_PATTERN.split(label_format)
    return concat(
        *[
            _placeholder_value(part, further) if position % 2 else lit(part)
            for position, part in enumerate(parts)
        ]
    )


def format_label_by_target(
    label_formats: Mapping[str, str], further: Column | None = None
) -> Column:
    """Format a typed booking's label using the template for the row's ``target``."""
    return select_by_target(
        {
            target: format_label(label_format, further)
            for target, label_format in label_formats.items()
        }
    )


def printf_pattern(label_format: Column) -> Column:
    """Convert label formats to printf patterns for ``format_label_from_pattern``. Run per format, not per booking."""
    pattern = replace(coalesce(label_format, lit("")), lit("%"), lit("%%"))
    for position, heading in enumerate(HEADING_COLUMNS, start=1):
        pattern = replace(pattern, lit(f"[{heading}]"), lit(f"%{position}$s"))
    return pattern


def format_label_from_pattern(pattern: Column) -> Column:
    """Format a label like ``format_label``, using a printf pattern that can vary by row."""
    return printf(pattern, *map(_placeholder_value, HEADING_COLUMNS))


def statistic_header(
    resource: Column, statistic: str, total: Column | None = None
) -> Column:
    """Build a header such as ``R1(Hours)``, or ``R1(Hours:4)`` with a total. Returns null if the total is null."""
    if total is None:
        return concat(resource, lit(f"({statistic})"))
    return concat(resource, lit(f"({statistic}:"), total.cast("string"), lit(")"))


def is_statistic_header(header: Column) -> Column:
    """Check whether a header ends with a total. The resource name may itself contain parentheses and colons."""
    return header.rlike(_TOTAL_SUFFIX_PATTERN)


def header_total(header: Column) -> Column:
    """Extract the trailing total from a statistic header, regardless of the statistic name."""
    return btrim(substring_index(header, ":", -1), lit(")")).try_cast("bigint")


def parse_statistic_header(header: Column) -> Column:
    """Parse a header that passes ``is_statistic_header`` into a (resource, statistic, header_total) struct."""
    return struct(
        regexp_replace(header, _TOTAL_SUFFIX_PATTERN, "").alias("resource"),
        regexp_extract(header, _TOTAL_SUFFIX_PATTERN, 1).alias("statistic"),
        header_total(header).alias("header_total"),
    )


def cell_status(cell_text: Column) -> Column:
    """Classify the text of a sheet cell as holiday, leave, booking or free."""
    return (
        when(cell_text.isNull(), "free")
        .when(cell_text == CLOSED_MARK, "holiday")
        .when(cell_text == LEAVE_MARK, "leave")
        .otherwise("booking")
    )
