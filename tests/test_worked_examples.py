"""Report tests for one small school, using manually calculated expected rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from termloom.catalog import JOBS
from tests.builders import (
    HEADINGS,
    booking,
    make_export,
    make_export_rows,
    pages,
    make_school,
)
from tests.comparing import collect_sorted_rows


def september_date(day: int) -> date:
    return date(2023, 9, day)


AUGUST_31 = date(2023, 8, 31)

OLDER_EXPORT_ROWS = make_export_rows(
    booking("2023-09-04", students="20"),
    booking("2023-09-05", subject="Bio", staff="t1 ", students="n/a", week_day="Mon"),
    booking("2023-09-05", "TBC"),
)
NEWER_EXPORT_ROWS = make_export_rows(
    booking("2023-09-04", "9:00", "10:00:30", students="20"),
    booking(
        "2023-09-04", "09:30", "11:00", subject="Law", gp="B", venue="R2", students="10"
    ),
    booking("2023-09-04", "11:30", "12:30", subject="Law", gp="B", venue="R2"),
    booking("2023-09-05", subject="Bio", staff="T2", students="30"),
    booking("2023-09-11", staff="T2", students="20"),
    booking("2023-09-25", students="20"),
    booking("2023-08-31", subject="Law", gp="B", venue=None),
    export_id=2,
)
CALENDAR = (
    "Year 2023\n September\t\n\n11-12 General holiday (Oak Day)\n",
    "24 - 25 Sep: Fair (classes suspended)\n11 Sep: Trip (no classes)",
)
DRAFT = [
    ["Date", "Session", "Week", "Day", "T1", "T1(Hours:4)"],
    ["25-Sep-2023", "AM", "4", "Mon", "L", "1.5"],
    ["24-Sep-2023", "PM", "4", "Sun", "PH", "PH"],
    ["5 Sept", "AM", "1", "Tue", "l", "1,5"],
    ["26-Sep-2023", "AM"],
]
VENUE_ROWS = [(1, "R1", "Room", 40), (2, "R1", "Lab", 25), (3, "Hall", "Hall", None)]

# Maps each job name to (filter condition, selected columns, expected rows).
EXAMPLES = {
    "booking_labels": (
        "export_id = 1",
        "row_no target resource detail",
        [
            (2, "Gp", "A", "2023-09-04 09:00 Art 20 [Room]"),
            (3, "Gp", "A", "2023-09-05 09:00 Bio n/a [Room]"),
        ],
    ),
    "distinct_bookings": (
        "true",
        "export_id row_no n_copies n_exports last_export_id",
        [
            (1, 2, 2, 2, 2),
            (1, 3, 1, 1, 1),
            *((2, row_no, 1, 1, 2) for row_no in range(3, 9)),
        ],
    ),
    "calendar_lines": (
        "true",
        "line_no line_text month_name doc_year",
        [
            (1, "Year 2023", None, 2023),
            (2, "September", "September", 2023),
            (4, "11-12 General holiday (Oak Day)", "September", 2023),
            (5, "24 - 25 Sep: Fair (classes suspended)", "September", 2023),
            (6, "11 Sep: Trip (no classes)", "September", 2023),
        ],
    ),
    "general_holiday_dates": (
        "true",
        "*",
        [
            (1, 4, 1, "Oak Day", "11", september_date(11), True),
            (1, 4, 2, "Oak Day", "12", september_date(12), False),
        ],
    ),
    "calendar_page_selection": ("true", "*", [(1, 1, 2, "".join(CALENDAR), 2023)]),
    "closed_days": (
        "true",
        "class_date is_weekend is_holiday is_suspended descriptions",
        [
            (september_date(3), True, False, False, None),
            (september_date(10), True, False, False, None),
            (september_date(11), False, True, True, "Oak Day; Trip"),
            (september_date(17), True, False, False, None),
            (september_date(24), True, False, True, "Fair1"),
            (september_date(25), False, False, True, "Fair2"),
        ],
    ),
    "calendar_coverage": (
        "target = 'Staff' AND (coverage != 'empty' OR class_date >= '2024-11-30')",
        "class_date session coverage n_resources hours week_no date_label",
        [
            (AUGUST_31, "AM", "off_calendar", 1, 1.0, 0, None),
            (september_date(4), "AM", "booked", 1, 1.0, 1, "04-Sep-2023"),
            (september_date(5), "AM", "booked", 2, 2.0, 1, "05-Sep-2023"),
            (september_date(11), "AM", "booked", 1, 1.0, 2, "11-Sep-2023"),
            (september_date(25), "AM", "booked", 1, 1.0, 4, "25-Sep-2023"),
            (date(2024, 11, 30), "AM", "empty", 0, 0.0, 66, "30-Nov-2024"),
            (date(2024, 11, 30), "PM", "empty", 0, 0.0, 66, "30-Nov-2024"),
        ],
    ),
    "export_header_audit": (
        "true",
        "*",
        [(1, 1, 2, "Staff,Room", "Staff", False), (2, 1, 0, "", None, True)],
    ),
    "export_quality_report": (
        "true",
        "*",
        [(1, 4, 0, 1, 2, False, 0, 0, 0, 1, 1), (2, 8, 0, 0, 7, False, 0, 1, 0, 0, 0)],
    ),
    "export_diff": (
        "true",
        "class_date subject change_kind n_before n_after time_changed venue_changed staff_changed",
        [
            (AUGUST_31, "Law", "added", 0, 1, False, False, False),
            (september_date(4), "Law", "added", 0, 2, False, False, False),
            (september_date(5), "Bio", "changed", 1, 1, False, False, True),
            (september_date(11), "Art", "added", 0, 1, False, False, False),
            (september_date(25), "Art", "added", 0, 1, False, False, False),
        ],
    ),
    "cell_history": (
        "resource = 'R1' AND class_date < '2023-09-06'",
        "class_date version_no detail from_export_id to_export_id n_exports",
        [
            (september_date(4), 1, "09:00-10:00\nM1\nLab\nA\nT1\nArt", 1, None, 2),
            (september_date(5), 1, "09:00-10:00\nM1\nLab\nA\nt1 \nBio", 1, 2, 1),
            (september_date(5), 2, "09:00-10:00\nM1\nLab\nA\nT2\nBio", 2, None, 1),
        ],
    ),
    "timetable_as_of": (
        "status = 'booking'",
        "resource class_date as_of_export_id version_no from_export_id to_export_id",
        [
            ("R1", september_date(4), 1, 1, 1, None),
            ("R1", september_date(5), 1, 1, 1, 2),
            ("T1", september_date(4), 1, 1, 1, 2),
            ("t1 ", september_date(5), 1, 1, 1, None),
        ],
    ),
    "suspension_conflicts": (
        "true",
        "row_no class_date descriptions",
        [(7, september_date(25), "Fair2")],
    ),
    "school_settings_audit": (
        "true",
        "*",
        [
            (1, "absent_calendar_page", False),
            (1, "cutoff_after_end", False),
            (1, "unknown_placeholder", False),
            (2, "no_calendar_document", False),
            (2, "no_calendar_page_chosen", False),
        ],
    ),
    "resource_name_variants": (
        "true",
        "*",
        [(1, "Staff", "T1", "t1", 2, 6, "T1"), (1, "Staff", "t1 ", "t1", 2, 1, "T1")],
    ),
    "overwritten_bookings": (
        "true",
        "export_id row_no resource hours winner_export_id winner_row_no loss_kind",
        [
            (1, 2, "R1", 1.0, 2, 2, "copy"),
            (1, 2, "T1", 1.0, 2, 4, "separate"),
            (1, 3, "R1", 1.0, 2, 5, "overlap"),
            (2, 2, "T1", 1.0, 2, 4, "separate"),
            (2, 3, "R2", 1.5, 2, 4, "separate"),
            (2, 3, "T1", 1.5, 2, 4, "separate"),
        ],
    ),
    "hours_reconciliation": (
        "true",
        "resource listed_hours overwritten_hours off_calendar_hours after_cutoff_hours closed_hours shown_hours",
        [
            ("R1", 6, 2, 0, 0, 1, 3),
            ("R2", 2.5, 1.5, 0, 0, 0, 1),
            ("T1", 6.5, 3.5, 1, 0, 0, 2),
            ("T2", 2, 0, 0, 0, 1, 1),
            ("t1 ", 1, 0, 0, 0, 0, 1),
        ],
    ),
    "sheet_cell_status": (
        "true",
        "row_no col_no resource class_date cell_text status",
        [
            (2, 5, "T1", september_date(25), "L", "leave"),
            (3, 5, "T1", september_date(24), "PH", "holiday"),
            (4, 5, "T1", None, "l", "booking"),
            (5, 5, "T1", september_date(26), None, "free"),
        ],
    ),
    "sheet_header_totals": ("true", "*", [(1, 6, "T1", "Hours", 4, 1.5, 3)]),
    "staff_weekly_load": (
        "true",
        "*",
        [
            (1, "T1", 0, 1, 60, 60, 60, 15.0),
            (1, "T1", 1, 3, 210, 270, 150, 67.5),
            (1, "T1", 4, 1, 60, 330, 60, 67.5),
            (1, "T2", 1, 1, 60, 60, 60, 15.0),
            (1, "T2", 2, 1, 60, 120, 0, 30.0),
        ],
    ),
    "staff_day_profile": (
        "n_bookings > 1",
        "*",
        [(1, "T1", september_date(4), 540, 750, 3, 2, 180, 120, 30, 2)],
    ),
    "peak_concurrency": (
        "class_date < '2023-09-05'",
        "*",
        [(1, AUGUST_31, 1, 540, 0, 0, 0), (1, september_date(4), 2, 570, 2, 30, 2)],
    ),
    "teaching_rollup": (
        "depth < 4",
        "*",
        [
            (0, None, None, None, None, 7, 450, 6300, 2),
            (1, 1, None, None, None, 7, 450, 6300, 2),
            (2, 1, "M1", None, None, 7, 450, 6300, 2),
            (3, 1, "M1", "Art", None, 3, 180, 3600, 2),
            (3, 1, "M1", "Bio", None, 1, 60, 1800, 1),
            (3, 1, "M1", "Law", None, 3, 210, 900, 1),
        ],
    ),
    "holiday_impact": (
        "true",
        "*",
        [(1, september_date(11), "Oak Day", 1, 60, 1, 1, 1200)],
    ),
    "class_series": (
        "subject = 'Art'",
        "day_name n_meetings first_date last_date n_skipped longest_run usual_venue usual_staff",
        [("Mon", 3, september_date(4), september_date(25), 1, 2, "R1", "T1")],
    ),
    "cover_candidates": (
        "true",
        "*",
        [(1, "T1", september_date(25), "AM", 1, "Art", "T2", 1)],
    ),
    "seat_occupancy": (
        "true",
        "*",
        [
            (1, "Hall", "unused", "Hall", None, 0, None, None, None),
            (1, "R1", "used", "Lab", 25, 4, 30, 1, 0.9),
            (1, "R2", "unlisted", None, None, 2, 10, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tables):
    group_targets = [
        {"heading": "Gp", "label_format": "[Date] [Start] [Subject] [Students] [Room]"}
    ]
    school_overrides = {
        "end_year": 2023,
        "end_month": 10,
        "pdf_pages": [2, 3, 7],
        "required_columns": ["Staff", "Room"],
    }
    sheet_metadata = {"sheet_id": 1, "school_id": 1, "sheet_name": "Staff"}
    inputs = tables(
        bookings=OLDER_EXPORT_ROWS + NEWER_EXPORT_ROWS,
        booking_exports=[
            make_export(
                1, headings=["staff", "Gp"], exported_at=datetime(2023, 11, 14, 23, 59)
            ),
            make_export(
                2, headings=[*HEADINGS, "Room"], exported_at=datetime(2023, 11, 15)
            ),
        ],
        schools=[
            make_school(targets=group_targets, **school_overrides),
            make_school(2, doc_id=404, weekends=[], pdf_pages=[]),
        ],
        calendar_pages=pages(*CALENDAR),
        saved_sheets=[
            sheet_metadata | {"row_no": row_no, "cells": cells}
            for row_no, cells in enumerate(DRAFT, start=1)
        ],
        venues=[
            dict(zip(("venue_id", "venue", "kind", "seats"), row), school_id=1)
            for row in VENUE_ROWS
        ],
    )

    def run_job(name: str) -> list[tuple]:
        condition, columns, _ = EXAMPLES[name]
        return collect_sorted_rows(
            JOBS[name](spark, inputs).filter(condition), *columns.split()
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name][-1]
