"""Helpers for times of day, represented as integer minutes since midnight."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    concat,
    floor,
    greatest,
    instr,
    lit,
    size,
    sort_array,
    substring,
    substring_index,
    try_element_at,
    when,
)

from termloom.functions.arrays import choice_at

NOON = 12 * 60

_CLOCK_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


def is_clock_time(text: Column) -> Column:
    """Check whether the text matches H:MM or HH:MM, with optional seconds. Never returns null."""
    return text.isNotNull() & text.rlike(_CLOCK_TIME_PATTERN)


def minutes_of_day(text: Column) -> Column:
    """Convert a string that passes ``is_clock_time`` to minutes since midnight. Seconds are ignored."""
    hour = substring_index(text, ":", 1)
    minute = substring(text, instr(text, ":") + 1, 2)
    return hour.try_cast("int") * 60 + minute.try_cast("int")


def format_two_digits(number: Column) -> Column:
    """Zero-pad the integer part of a number below 60 to two digits."""
    return choice_at((f"{value:02d}" for value in range(60)), number)


def format_clock_time(minutes: Column) -> Column:
    """Format minutes since midnight as HH:MM."""
    return concat(
        format_two_digits(minutes / 60), lit(":"), format_two_digits(minutes % 60)
    )


def session_of(start_min: Column) -> Column:
    """Return a class's session (AM or PM). Only the start time is used, so a class that runs past noon is AM."""
    return when(start_min < NOON, "AM").otherwise("PM")


def hours_between(start_min: Column, end_min: Column) -> Column:
    """Return the duration in hours, rounded to two decimal places; negative if the end precedes the start.

    Uses a decimal type so that sums do not depend on the order in which partitions are aggregated.
    """
    hundredths = floor(((end_min - start_min) * 100 + 30) / 60)
    return (hundredths.cast("decimal(5,0)") * lit(Decimal("0.01"))).cast("decimal(8,2)")


def merge_spans(spans: Column) -> Column:
    """Merge an array of (start_min, end_min) spans into disjoint intervals, sorted by start time.

    Both overlapping and adjacent spans are merged.
    """

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = last.withField("end_min", greatest(last.end_min, span.end_min))
        return when(
            span.start_min <= last.end_min,
            array_append(F.slice(acc, 1, size(acc) - 1), merged),
        ).otherwise(array_append(acc, span))

    return aggregate(
        sort_array(spans),
        array().cast("array<struct<start_min:int,end_min:int>>"),
        merge_span,
    )
