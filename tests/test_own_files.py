"""Tests for building timetables from uploaded workbooks and PDF calendars. The corrupt files are synthetic."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest

from termloom import Output, Settings
from termloom.plans.timetables.uploads import (
    upload_timetable,
    workbook_timetable_export,
)
from termloom.sources.xlsx import Workbook
from tests.builders import (
    HEADINGS,
    booking,
    make_pdf,
    make_pdf_text_stream,
    make_school,
    make_sheet_row,
    make_upload,
    make_xlsx,
)
from tests.comparing import collect_sorted_rows

BOOKINGS_XLSX = make_xlsx(
    [
        [*HEADINGS[:10], "Campus", "Remarks", "../a]b (%s)", "Campus"],
        [*make_sheet_row(Date=45174)[:10], "North", "bring [Venue]", 7.0, "ignored"],
        [*make_sheet_row(Date=45175)[:10], "North"],
        ["End"],
    ]
)


def make_calendar_pdf(holiday_day: int) -> bytes:
    return make_pdf(
        b"",
        b"",
        make_pdf_text_stream(
            f"2023\nSeptember\n{holiday_day} General holiday (Oak Day)"
        ),
    )


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_upload_timetable_supports_any_heading_and_uses_latest_readable_school_calendar(
    spark, tables, tmp_path
):
    label_formats = {
        "Campus": "[Date] [Start] [../a]b (%s)] [Students] [[Campus]]",
        "Wing": "",
        "../a]b (%s)": None,
    }
    targets = [
        {"heading": heading, "label_format": label_format}
        for heading, label_format in label_formats.items()
    ]
    calendar_uploads = [
        (3, make_calendar_pdf(5), 1),
        (1, make_calendar_pdf(4), 2),
        (2, make_calendar_pdf(6), 2),
        (4, b"", 3),
    ]
    inputs = tables(
        workbooks=[
            make_upload(1, BOOKINGS_XLSX),
            make_upload(2, BOOKINGS_XLSX, school_id=2),
            make_upload(3, BOOKINGS_XLSX, 9),
            make_upload(4, b""),
        ],
        schools=[
            make_school(targets=targets, cutoff_date=date(2023, 9, 6), weekends=None),
            make_school(2, start_month=13),
        ],
        calendar_files=[
            {"file_id": file_id, "file_name": "year.pdf", "file_bytes": content}
            for file_id, content, _ in calendar_uploads
        ],
        calendar_uploads=[
            {"file_id": file_id, "school_id": 1, "received_at": datetime(2023, 8, day)}
            for file_id, _, day in calendar_uploads
        ],
    )
    timetable_df = upload_timetable(spark, inputs, str(tmp_path))
    output = Output(spark, str(tmp_path))
    assert (
        collect_sorted_rows(timetable_df, "workbook_id", "file_id") == [(1, 2)] * 3 * 12
    )
    assert collect_sorted_rows(
        timetable_df.filter("status = 'booking'"),
        "target",
        "resource",
        "class_date",
        "detail",
        "hours",
    ) == [
        ("../a]b (%s)", "7", date(2023, 9, 5), "", 1.5),
        (
            "Campus",
            "North",
            date(2023, 9, 5),
            "2023-09-05 09:00 7 [Students] [North]",
            1.5,
        ),
        ("Remarks", "bring [Venue]", date(2023, 9, 5), "Art: bring [Venue]", 1.5),
    ]
    assert set(
        collect_sorted_rows(timetable_df.filter("status = 'holiday'"), "class_date")
    ) == {(date(2023, 9, 6),)}

    assert collect_sorted_rows(output.read("totals").filter("target = 'Campus'")) == [
        (1, "Campus", "North", 2, 3.0, 3, None)
    ]
    assert collect_sorted_rows(output.read("quarantine"), "workbook_id", "reason") == [
        (4, "ValueError: the file is empty")
    ]
    assert collect_sorted_rows(output.read("calendar_quarantine")) == [
        (4, "year.pdf", "ValueError: the file is empty")
    ]
    assert collect_sorted_rows(output.read("problems")) == [
        (1, 1, "Wing", "target_not_in_workbook", False),
        (2, None, None, "no_calendar", True),
        (2, None, None, "no_readable_pdf", False),
        (9, 3, None, "unknown_school", True),
    ]
    pivots_dir = Path(output.paths("pivots")[0].removeprefix("file:"))
    assert len(list(pivots_dir.glob("*/workbook-1-1.csv"))) == 3
    with open(pivots_dir / "Campus" / "workbook-1-1.csv", newline="") as file:
        assert [record[::2] for record in csv.reader(file)] == [
            ["slot_key", "North(Hours)"],
            ["2023-09-05 00:00:00|AM", "1.50"],
            ["2023-09-06 00:00:00|AM", "1.50"],
        ]


def test_each_school_uses_holidays_from_its_own_folder(spark, tables, tmp_path):
    files = {f"school_id={n}/list.xlsx": BOOKINGS_XLSX for n in (1, 2, 3)}
    files |= {
        "school_id=1/year.pdf": make_calendar_pdf(5),
        "school_id=2/year.pdf": make_calendar_pdf(6),
        "school_id=3/year.pdf": b"",
    }
    folder = write_files(tmp_path / "sent in", files)
    inputs = tables(
        schools=[make_school(n, targets=None, weekends=[]) for n in (1, 2, 3)]
    )
    timetable_df = upload_timetable(
        spark,
        inputs,
        folder=folder,
        calendar_folder=folder,
        added_targets={"Campus": "[Gp]"},
    )
    booked_dates_df = (
        timetable_df.filter("status = 'booking'")
        .groupBy("workbook_id")
        .agg({"class_date": "collect_list"})
    )
    assert sorted(
        sorted(day.day for day in days) for _, days in booked_dates_df.collect()
    ) == [[5], [5, 6], [6]]


def test_workbook_export_preserves_file_name_and_writes_one_sheet_per_target(
    spark, tmp_path
):
    files = {
        "Term 1.xlsx": BOOKINGS_XLSX,
        "a/ok.xlsx": BOOKINGS_XLSX,
        "b/OK.XLSX": BOOKINGS_XLSX,
        "nil.xlsx": b"",
        "c.pdf": make_calendar_pdf(6),
    }
    folder = write_files(tmp_path / "in", files)
    output = Output(spark, str(tmp_path / "out"))
    settings = Settings(
        cutoff=date(2023, 9, 6), targets={"Campus": "[Remarks]", "../a]b (%s)": ""}
    )
    workbook_timetable_export(
        spark, {}, str(tmp_path / "out"), settings, folder, calendar_pdf=folder
    )

    exported_paths = sorted(
        Path(output.paths("workbooks")[0].removeprefix("file:")).iterdir()
    )
    assert [path.name.partition("(")[0] for path in exported_paths] == [
        "OK ",
        "Term 1.xlsx",
        "ok ",
    ]
    with open(exported_paths[1], "rb") as file:
        workbook = Workbook(file)
        assert workbook.sheet_names == [".._a_b (_s)", "Campus"]
        assert list(dict(workbook.rows("Campus"))[10].values()) == [
            "05-Sep-2023",
            "AM",
            1,
            "Tue",
            "bring [Venue]",
            1.5,
        ]
    assert collect_sorted_rows(
        output.read("uploads").filter("outcome != 'loaded'"), "file_name"
    ) == [("nil.xlsx",)]
