"""Timetable tests for one small school, using manually calculated expected results."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from termloom import Output, Settings
from termloom.operators.cells import build_cells
from termloom.operators.sheets import (
    explode_filled_cells,
    get_sheet_view,
    build_wide_sheets,
)
from termloom.plans.calendars.jobs import (
    academic_calendar,
    class_suspensions,
    holiday_table,
    holiday_year_rollover,
)
from termloom.plans.inputs import read_bookings_and_holidays
from termloom.plans.scheduling.leave import leave_overlay
from termloom.plans.timetables.exports import timetable_wide_sheets
from termloom.plans.usage.jobs import venue_utilisation
from termloom.settings import DAY_NAMES
from tests.builders import booking, make_export_rows, pages, make_school
from tests.comparing import assert_matches_reference_query, collect_sorted_rows

FIELDS = ("subject", "task", "module_code", "gp", "venue", "staff", "students")
BOOKING_ROWS = [
    ("2023-09-01", "08:30", "12:15", "Art", "Lab", "M1", "A", "R2", "T2", "20"),
    ("2023-09-04", "09:00", "10:00", "Bio", "Lec", "M2", "A", "R1", "T1", "30"),
    ("2023-09-04", "10:00", "11:20", "Law", None, "M3", "B", "R2", "T1", "10"),
    ("2023-09-08", "12:00", "13:40", "Art", "Lab", "M1", "A", "R1", None, "25"),
    ("2023-09-03", "14:00", "16:00", "Bio", "Lec", "M2", "B", "R1", "T2", "15"),
    ("2023-10-02", "09:00", "11:00", "Law", "Tut", "M3", "A", "R2", "T1", "12"),
    ("2023-08-31", "09:00", "10:30", "Art", "Lab", "M1", "A", "R2", "T2", "8"),
    ("2024-02-01", "13:00", "14:00", "Bio", "Lec", "M2", "A", "R2", "T2", "5"),
    ("2024-02-02", "13:00", "15:00", "Bio", "Lec", "M2", "A", "R2", "T2", "5"),
    ("2023-09-05", "TBC", "15:00", "Bio", "Lec", "M2", "A", "R3", "T3", "5"),
]
CALENDAR = pages(
    "Cover 1999\n",
    "Contents\n",
    "Academic Calendar 2023/24\nSeptember\n4 Semester starts\n30 General holiday (Harvest Day)\nOctober\n",
    "2 General holiday (Founders Day)\n14 Oct: Open Day (classes suspended)\n23 General holiday (Hill Day)\n"
    "16 - 18 November: Graduation (classes suspended)\nDecember\n25 General holiday (Winter Day)\n"
    "26 General holiday (Winter Day)\n27 General holiday\n32 General holiday (Lost Day)\n"
    "January\n1 General holiday (New Year)\n",
    first=0,
)
DRAFT = [
    ["Date", "Session", "Week", "Day", "T1", "T1(Hours:3)", "T9"],
    ["04-Sep-2023", "AM", "1", "Mon", "L", "L", "L"],
    ["04-Sep-2023", "PM", "1", "Mon", "L"],
    ["03-Sep-2023", "AM", "1", "Sun", "L"],
    ["05-Sep-2023", "AM", "1", "Tue", "Leave"],
    ["5 Sept", "PM", "1", "Tue", "L"],
    ["05-Feb-2024", "AM", "23", "Mon", "L"],
]


@pytest.fixture(scope="module")
def inputs(tables):
    sheet_metadata = {"sheet_id": 1, "school_id": 1, "sheet_name": "Staff"}
    return tables(
        bookings=make_export_rows(
            *[booking(*row[:3], **dict(zip(FIELDS, row[3:]))) for row in BOOKING_ROWS]
        ),
        schools=[make_school(), make_school(2, start_month=0)],
        calendar_pages=CALENDAR,
        saved_sheets=[
            sheet_metadata | {"row_no": row_no, "cells": cells}
            for row_no, cells in enumerate(DRAFT, start=1)
        ],
    )


def test_settings_validation_reports_all_errors():
    with pytest.raises(ValueError, match="Sunday.*without a heading.*ends before"):
        Settings(weekends=("Sunday",), targets={"": ""}, calendar_end=date(2023, 9, 1))


def test_calendar_defaults_to_365_days_even_in_leap_year(spark, inputs):
    slots = collect_sorted_rows(academic_calendar(spark, inputs))
    assert (len(slots), slots[-1]) == (
        730,
        (1, date(2024, 8, 30), "PM", "30-Aug-2024", 53, "Fri"),
    )


def test_holidays_keep_last_line_per_name_and_use_single_year(spark, inputs, tmp_path):
    assert collect_sorted_rows(
        holiday_table(spark, inputs, str(tmp_path)), "holiday_date", "description"
    ) == [
        (date(2023, 1, 1), "New Year"),
        (date(2023, 9, 30), "Harvest Day"),
        (date(2023, 10, 2), "Founders Day"),
        (date(2023, 10, 23), "Hill Day"),
        (date(2023, 12, 26), "Winter Day"),
    ]
    assert collect_sorted_rows(
        Output(spark, str(tmp_path)).read("unusable_lines"), "line_text", "reason"
    ) == [
        ("27 General holiday", "no_name"),
        ("32 General holiday (Lost Day)", "impossible_date"),
    ]
    rollover_df = holiday_year_rollover(spark, inputs).filter("year_shift > 0")
    assert collect_sorted_rows(rollover_df, "description", "rolled_date") == [
        ("New Year", date(2024, 1, 1))
    ]


def test_suspension_ranges_expand_to_one_row_per_date(spark, inputs):
    assert collect_sorted_rows(
        class_suspensions(spark, inputs), "description", "suspended_date"
    ) == [
        *[(f"Graduation{n}", date(2023, 11, 15 + n)) for n in (1, 2, 3)],
        ("Open Day", date(2023, 10, 14)),
    ]


def test_wide_sheet_orders_columns_by_first_booking(spark, inputs, tmp_path):
    timetable_wide_sheets(spark, inputs, str(tmp_path))
    sheets_df = Output(spark, str(tmp_path)).read("sheets")
    assert [
        row.row_no for row in sheets_df.filter("target = 'Staff'").collect()
    ] == list(range(1, 310))

    view_df = get_sheet_view(sheets_df, 1, "Venue")
    assert view_df.columns == [
        *("Date", "Session", "Week", "Day"),
        *("R2", "R2(Hours:11)", "R2(Student Number:60)"),
        *("R1", "R1(Hours:4)", "R1(Student Number:70)"),
    ]
    rows = [tuple(row) for row in view_df.collect()]
    assert rows[5] == ("03-Sep-2023", "PM", "1", "Sun", *["PH"] * 6)
    assert rows[-1] == (
        "01-Feb-2024",
        "PM",
        "22",
        "Thu",
        "13:00-14:00\nM2\nLec\nA\nT2\nBio",
        "1.00",
        "5",
        *[None] * 3,
    )


def test_splitting_sheet_into_panels_preserves_cell_columns(spark, awkward):
    bookings_df, holidays_df = read_bookings_and_holidays(spark, awkward, Settings())
    cells_df = explode_filled_cells(
        build_wide_sheets(build_cells(bookings_df), holidays_df, n_columns=11),
        n_columns=11,
    )
    assert_matches_reference_query(cells_df, awkward, "timetable_wide_sheets")


def test_utilisation_is_null_for_venue_without_open_slots(spark, inputs):
    usage_df = venue_utilisation(spark, inputs, Settings(weekends=DAY_NAMES))
    assert (
        collect_sorted_rows(usage_df, "open_slots", "utilisation", "usage_rank")
        == [(0, None, 1)] * 2
    )
