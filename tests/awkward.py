"""A small, randomly generated test dataset with many key collisions, nulls and malformed values."""

from datetime import date, datetime, timedelta
from random import Random

from tests.builders import (
    HEADINGS,
    make_export,
    pages,
    make_pdf,
    make_pdf_text_stream,
    make_school,
    make_sheet_row,
    make_upload,
    make_xlsx,
)

STAFF = [
    "Ann",
    "ann",
    " Ann",
    "A\u00a0 nn",
    "A nn",
    "Bo (PT)",
    "TBA",
    "",
    "Émile",
    "\U0001d49c",
    "～",
    "PH",
    None,
]
VENUES = [
    "R1",
    "r1",
    "Lab (East)",
    "After Hours:2",
    'The "Pit", a|b\\',
    "a.b",
    "x\r\ny",
    "Online",
    "TBA",
    "",
    None,
]
SUBJECTS = [
    "Art",
    "Bio",
    "Law",
    "[Venue]",
    "100% <&>",
    "two\nlines\x0b",
    "_x0041_",
    "",
    None,
]
TIMES = [
    "08:00",
    "8:20",
    "09:00",
    "09:00:59",
    "10:00",
    "11:59",
    "12:00",
    "12:00:00",
    "13:10",
    "15:00",
    "0:00",
    "23:59",
]
BAD_TIMES = [
    "24:00",
    "9.30",
    "TBC",
    " 09:00",
    "09:00\n",
    "9:5",
    "09:00:60",
    "٠٩:00",
    "",
    None,
]
SIZES = [
    "20",
    "35",
    " 30 ",
    "0",
    "007",
    "999999999",
    "1234567890",
    "12.5",
    "-3",
    "+4",
    "\t5",
    "n/a",
    "",
    None,
]
DAYS = [
    "2022-09-05",
    "2023-08-31",
    "2023-09-01",
    "2023-09-03",
    "2023-09-04",
    "2023-09-04 15:30",
    "2023-09-11",
    "2023-09-25",
    "2023-10-02",
    "2023-11-21",
    "2024-01-28",
    "2024-02-01",
    "2024-02-02",
    "2024-11-30",
    "2024-12-01",
]
CALENDAR_LINES = [
    "September",
    "\tOctober\u00a0\r",
    "December",
    "January",
    "February",
    "OCTOBER",
    "Oct",
    "",
    "\u2003",
    "2 General holiday (Oak Day)",
    "4 General holiday (Elm Day)",
    "4-6 General holiday (Ash Day (observed))",
    "29 General holiday (Leap Day)",
    "31 General holiday (Oak Day)",
    "General holiday (Day 11)",
    "1 General holiday ()",
    "004 General holiday (Yew Day)",
    "9 General holiday",
    "9 General holiday ) (",
    "General holiday (Fir Day)",
    "3 general holiday (Box Day)",
    "4 Sep: Fair (classes suspended)",
    "2 - 4 SEPTEMBER: Fair (no classes)",
    "29-31 Sep: Show: day classes",
    "0-2 Oct: Fair (classes)",
    "5-3 Oct: Back (classes)",
    "11 Sept : Fair2 (classes)",
    "4 Sep classes (at 9:00)",
    "123 Sep: Long (classes)",
    "4  Sep: Gap (classes)",
    "25-25 sep:(classes)",
]
TITLES = [
    "Calendar 2023/24\n",
    "Year 2023\n",
    "x2022 _2021 20230 é2020 2024-2025\n",
    "No year\n",
    "Room 0999\n",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    exports = _generate_exports(rng)
    single_holiday_page = make_pdf_text_stream(
        "2023\nMay\n1 General holiday (Oak Day)\n32 General holiday (Elm Day)"
    )
    return {
        "booking_exports": exports[1:],
        "bookings": [
            row for export in exports for row in _generate_bookings(rng, export)
        ],
        "schools": _generate_schools(),
        "calendar_pages": _generate_calendar_pages(rng),
        "saved_sheets": [
            row
            for sheet_id in range(1, 9)
            for row in _generate_saved_sheet(rng, sheet_id)
        ],
        "workbooks": [
            make_upload(1, make_xlsx([HEADINGS, make_sheet_row(), ["End"]])),
            make_upload(2, None),
            make_upload(3, make_xlsx([])),
        ],
        "calendar_files": [
            {
                "file_id": 1,
                "file_name": "a.pdf",
                "file_bytes": make_pdf(b"", b"", single_holiday_page),
            },
            {"file_id": 2, "file_name": "b.pdf", "file_bytes": None},
        ],
        "calendar_uploads": [
            {"file_id": n, "school_id": 1, "received_at": datetime(2023, 8, 1)}
            for n in (1, 2, 404)
        ],
        "venues": [_generate_venue(rng, venue_id) for venue_id in range(30)],
    }


def _generate_venue(rng: Random, venue_id: int) -> dict:
    venue = {
        "venue_id": venue_id,
        "school_id": rng.choice([1, 1, 2, 7]),
        "venue": rng.choice(VENUES[:-1]),
    }
    return venue | {
        "kind": rng.choice(["Lab", None]),
        "seats": rng.choice([0, 25, 30, None]),
    }


def _generate_exports(rng: Random) -> list[dict]:
    exports = []
    for export_id in range(1, 29):
        received_at = rng.choice(
            [
                "2023-09-01",
                "2023-10-14 23:59:59",
                "2023-10-15",
                "2023-11-05 03:00",
                "2023-12-01",
            ]
        )
        delay = timedelta(
            seconds=rng.choice([-1.5, 0, 86400, 86400.9, 86401, 3_000_000])
        )
        exported_at = rng.choice(
            [None, *[datetime.fromisoformat(received_at) - delay] * 5]
        )
        headings = rng.choice(
            [HEADINGS, None, [], [*HEADINGS[2:], None, "subject", "Gp"]]
        )
        values = {
            "list_name": rng.choice("aA"),
            "exported_at": exported_at,
            "headings": headings,
        }
        exports.append(
            make_export(
                export_id, rng.choice([1, 1, 1, 2, 3, 99]), received_at, **values
            )
        )
    return exports


def _generate_bookings(rng: Random, export: dict) -> list[dict]:
    choose, rows = rng.choice, []
    for row_no in rng.sample(range(2, 500), choose([0, 1, 40, 80, 80, 120])):
        start, end = sorted(
            rng.sample(range(len(TIMES)), 2), reverse=rng.random() < 0.1
        )
        new_row = {
            "class_date": (
                None if rng.random() < 0.03 else datetime.fromisoformat(choose(DAYS))
            ),
            "start_time": choose(BAD_TIMES) if rng.random() < 0.04 else TIMES[start],
            "end_time": choose(BAD_TIMES) if rng.random() < 0.04 else TIMES[end],
            "subject": choose(SUBJECTS),
            "task": choose(["Lab", "Lab", "", None]),
            "week_day": choose(["Mon", "mon", "Fri", "", None]),
            "module_code": choose(["M1", "M1", "M2", None]),
            "gp": choose(["A", "A", "B", "", None]),
            "venue": choose(VENUES),
            "staff": choose(STAFF),
            "students": choose(SIZES),
        }
        # Half the rows duplicate an earlier row with one column changed, to simulate co-teachers and weekly series.
        changed_column = choose(["staff", "gp", "class_date", "students", "venue"])
        row = (
            choose(rows) | {changed_column: new_row[changed_column]}
            if rows and rng.random() < 0.5
            else new_row
        )
        school_id = choose([1, 2, 3, 4]) if rng.random() < 0.05 else export["school_id"]
        rows.append(
            row
            | {
                "export_id": export["export_id"],
                "school_id": school_id,
                "row_no": row_no,
            }
        )
    return rows


def _generate_schools() -> list[dict]:
    def make_targets(*pairs: tuple[str | None, str | None]) -> list[dict | None]:
        return [
            None,
            *(
                {"heading": heading, "label_format": label_format}
                for heading, label_format in pairs
            ),
        ]

    edge_case_targets = make_targets(
        ("Gp", "[[Subject]] [start] 5% %s [Date] [Students] [Weekday] [Nope] ["),
        ("Gp", "second entry"),
        ("Venue", None),
        ("Date", "[Staff]"),
        (None, ""),
        ("Task", "$1 \\ [End]/[End]"),
    )
    return [
        make_school(
            1,
            student_column="((Students))",
            required_columns=["Gp", None, "Room", "Gp"],
        ),
        make_school(
            2,
            targets=edge_case_targets,
            pdf_pages=[3, None, 2, 2, 40],
            weekends=["Mon", None, "sun"],
            cutoff_date=None,
        ),
        make_school(
            3,
            doc_id=2,
            pdf_pages=None,
            weekends=None,
            student_column="Size",
            end_year=2023,
            end_month=11,
        ),
        make_school(4, doc_id=None, targets=None, end_year=2024),
        make_school(5, doc_id=404, start_month=13),
        make_school(6, pdf_pages=[], cutoff_date=date(2023, 8, 31)),
        make_school(7, start_year=1899, start_month=12),
        make_school(8, end_year=2023, end_month=9),
    ]


def _generate_calendar_text(rng: Random, title: str) -> str:
    return title + "\n".join(rng.choices(CALENDAR_LINES, k=25)) + rng.choice(["", "\n"])


def _generate_calendar_pages(rng: Random) -> list[dict]:
    fixed_holidays = "\nOctober\n2 General holiday (First Day)\n2 General holiday (Another Day)\n11 Sep: Trip (no classes)\n"
    rows = pages(
        "Founded 1999\n",
        None,
        _generate_calendar_text(rng, TITLES[0]),
        _generate_calendar_text(rng, "") + fixed_holidays,
        first=0,
    )
    for doc_id in range(2, 22):
        second_page = rng.choice(
            [
                None,
                "",
                _generate_calendar_text(rng, ""),
                _generate_calendar_text(rng, ""),
            ]
        )
        rows += pages(
            _generate_calendar_text(rng, TITLES[(doc_id - 1) % len(TITLES)]),
            second_page,
            doc_id=doc_id,
        )
    return rows + rows[::3]


def _generate_saved_sheet(rng: Random, sheet_id: int) -> list[dict]:
    header = [
        "Date",
        "Session",
        "Week",
        "Day(Hours:1)",
        None,
        "X(Hours:1)\n",
        "X(hours:2)",
        "(Student Number:-07)",
    ]
    for name in rng.sample(STAFF[:-1] + ["Nobody"], 5):
        header += [name, f"{name}(Hours:{rng.randint(-5, 60)})"]
    date_labels = [f"{datetime.fromisoformat(day):%d-%b-%Y}" for day in DAYS] + [
        "4-Sep-2023",
        "04-SEP-2023",
        "31-Sep-2023",
    ]
    cell_values = [
        "L",
        "L",
        "PH",
        "l",
        "L ",
        "",
        None,
        None,
        "1.5",
        "-0.75",
        "1,5",
        "1.234",
        "2",
        "note",
    ]
    rows = [header if sheet_id > 1 else None, None, []]
    for _ in range(20):
        cells = [
            rng.choice(date_labels),
            rng.choice(["AM", "AM", "PM", "PM", "am", None]),
            "1",
            "L",
        ]
        rows.append(cells + rng.choices(cell_values, k=rng.randint(0, len(header))))
    sheet_name = "Venue" if sheet_id == 2 else "Staff"
    sheet_metadata = {
        "sheet_id": sheet_id,
        "school_id": rng.choice([1, 1, 2]),
        "sheet_name": sheet_name,
    }
    numbered_rows = enumerate(rows, start=2 if sheet_id == 3 else 1)
    return [
        sheet_metadata | {"row_no": row_no, "cells": cells}
        for row_no, cells in numbered_rows
    ]
