"""Helpers for dates, teaching weeks and half-day slots.

A slot is a (date, session) pair. Within a calendar, slots are numbered chronologically from 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_format,
    datediff,
    dayofmonth,
    find_in_set,
    floor,
    greatest,
    lit,
    lower,
    nullif,
    shiftright,
    substring,
    substring_index,
    try_make_timestamp_ntz,
    weekday,
    when,
)

from termloom.functions.arrays import choice_at
from termloom.functions.clock import format_two_digits
from termloom.settings import DAY_NAMES, MONTH_NAMES

# Slot key format, e.g. 2023-09-01 00:00:00|AM.
SLOT_KEY_FORMAT = "yyyy-MM-dd '00:00:00'"
SLOT_KEY_SEPARATOR = "|"


def day_name(day: Column) -> Column:
    """Return the three-letter English weekday name for a date."""
    return choice_at(DAY_NAMES, weekday(day))


def format_date_label(day: Column) -> Column:
    """Format a date for display in sheets, e.g. 01-Sep-2023."""
    month = choice_at((f"-{name[:3]}-" for name in MONTH_NAMES), F.month(day) - 1)
    return concat(format_two_digits(dayofmonth(day)), month, F.year(day))


def parse_date_label(text: Column) -> Column:
    """Parse a date in the exact format produced by ``format_date_label``, or return null."""
    day = try_make_date(
        substring(text, 8, 4).try_cast("int"),
        month_number(substring(text, 4, 3)),
        substring(text, 1, 2).try_cast("int"),
    )
    return when(text.rlike(r"\A[0-9]{2}-[A-Z][a-z]{2}-[0-9]{4}\z"), day)


def month_number(name: Column) -> Column:
    """Map a month name to 1-12 by its first three letters (case-insensitive), or null if unrecognized."""
    months = lit(",".join(month[:3].lower() for month in MONTH_NAMES))
    return nullif(find_in_set(lower(substring(name, 1, 3)), months), lit(0))


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or return null if any part is null or the date is invalid."""
    zero = lit(0)
    midnight = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(year.between(1, 9999), midnight.cast("date"))


def week_number(day: Column, first_day: Column) -> Column:
    """Return the one-based teaching week, counted in seven-day periods from ``first_day``. Earlier dates are week 0."""
    return greatest(floor(datediff(day, first_day) / 7) + 1, lit(0)).cast("int")


def slot_number(day: Column, session: Column, first_day: Column) -> Column:
    """Return the slot number for a date and session; negative before ``first_day``."""
    return datediff(day, first_day) * 2 + (session == "PM").cast("int")


def slot_date(slot: Column, first_day: Column) -> Column:
    """Return the date for a slot number."""
    return date_add(first_day, shiftright(slot, 1))


def slot_session(slot: Column) -> Column:
    """Return the session (AM or PM) for a slot number."""
    return when(slot % 2 == 0, "AM").when(slot.isNotNull(), "PM")


def slot_key(day: Column, session: Column) -> Column:
    """Build a slot's composite string key, e.g. ``2023-09-04 00:00:00|AM``."""
    return concat(date_format(day, SLOT_KEY_FORMAT), lit(SLOT_KEY_SEPARATOR), session)


def split_slot_key(key: Column) -> tuple[Column, Column]:
    """Split a slot key into its date and session."""
    day = substring_index(key, SLOT_KEY_SEPARATOR, 1).try_cast("date")
    return day, substring_index(key, SLOT_KEY_SEPARATOR, -1)
