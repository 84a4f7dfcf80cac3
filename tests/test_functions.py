"""Test column expressions against plain Python, exhaustively where the input domain is small."""

from datetime import date, timedelta
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, struct

from termloom.functions import clock, dates, labels, text
from termloom.functions.arrays import sparse_to_dense

VALUE_COLUMN = "value"
few_examples = settings(max_examples=3, deadline=None, database=None, derandomize=True)


def evaluate_expression(
    spark, data_type: str, values: list, expression: Column
) -> list:
    df = spark.createDataFrame(
        [(value,) for value in values], f"{VALUE_COLUMN} {data_type}"
    )
    return [result for (result,) in df.select(expression).collect()]


def test_hours_between_rounds_every_duration_to_two_decimals(spark):
    durations = list(range(-1439, 1440))
    hours = evaluate_expression(
        spark,
        "int",
        durations,
        clock.hours_between(lit(0), col(VALUE_COLUMN)).cast("string"),
    )
    assert hours == [f"{duration / 60:.2f}" for duration in durations]


def test_clock_time_round_trips_for_every_minute_of_day(spark):
    minutes = list(range(1440))
    formatted = clock.format_clock_time(col(VALUE_COLUMN))
    round_trip = struct(
        formatted, clock.is_clock_time(formatted), clock.minutes_of_day(formatted)
    )
    assert evaluate_expression(spark, "int", minutes, round_trip) == [
        (f"{m // 60:02d}:{m % 60:02d}", True, m) for m in minutes
    ]


def test_dates_round_trip_over_four_years(spark):
    start_date = date(2023, 9, 1)
    date_col = col(VALUE_COLUMN)
    days = [start_date + timedelta(offset) for offset in range(-400, 1100)]
    slot = dates.slot_number(date_col, lit("PM"), lit(start_date))
    date_fields = struct(
        dates.format_date_label(date_col),
        dates.day_name(date_col),
        dates.week_number(date_col, lit(start_date)),
        dates.parse_date_label(dates.format_date_label(date_col)),
        *dates.split_slot_key(
            dates.slot_key(
                dates.slot_date(slot, lit(start_date)), dates.slot_session(slot)
            )
        ),
    )
    assert evaluate_expression(spark, "date", days, date_fields) == [
        (
            f"{day:%d-%b-%Y}",
            f"{day:%a}",
            max((day - start_date).days // 7 + 1, 0),
            day,
            day,
            "PM",
        )
        for day in days
    ]


def test_extract_first_year_returns_first_standalone_four_digit_number(spark):
    expected_years = {
        "2023/24": 2023,
        "x2020 2021_ 20222 é2023 (2024)": 2024,
        "Room 0042": 42,
        "no year": None,
    }
    assert evaluate_expression(
        spark,
        "string",
        list(expected_years),
        text.extract_first_year(col(VALUE_COLUMN)),
    ) == list(expected_years.values())


def test_statistic_header_round_trips_for_any_name(spark):
    names = ["R1", "", "Lab (East)", "After Hours", "a:b", "x(Hours:1)", "two\nlines"]
    header = labels.statistic_header(col(VALUE_COLUMN), "Hours", lit(-12))
    parsed = evaluate_expression(
        spark, "string", names, labels.parse_statistic_header(header)
    )
    assert parsed == [(name, "Hours", -12) for name in names]


@few_examples
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6)), max_size=8),
        min_size=50,
        max_size=50,
    )
)
def test_merge_spans_returns_contiguous_runs_of_covered_minutes(spark, daily_spans):
    def merge_spans_reference(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
        covered_minutes = sorted(
            {minute for start, end in spans for minute in range(start, end)}
        )
        runs = [
            list(run)
            for _, run in groupby(
                enumerate(covered_minutes), lambda pair: pair[1] - pair[0]
            )
        ]
        return [(run[0][1], run[-1][1] + 1) for run in runs]

    daily_spans = [
        [(start, start + duration) for start, duration in spans]
        for spans in daily_spans
    ]
    merged = evaluate_expression(
        spark,
        "array<struct<start_min:int,end_min:int>>",
        daily_spans,
        clock.merge_spans(col(VALUE_COLUMN)),
    )
    assert merged == [merge_spans_reference(spans) for spans in daily_spans]


@few_examples
@given(
    st.lists(
        st.dictionaries(st.integers(0, 9), st.none() | st.integers(0, 99)),
        min_size=50,
        max_size=50,
    )
)
def test_sparse_to_dense_places_each_value_at_its_position(spark, sparse):
    entries = [sorted(values.items()) for values in sparse]
    dense = evaluate_expression(
        spark,
        "array<struct<position:int,value:int>>",
        entries,
        sparse_to_dense(col(VALUE_COLUMN), lit(10)),
    )
    assert dense == [
        [values.get(position) for position in range(10)] for values in sparse
    ]
