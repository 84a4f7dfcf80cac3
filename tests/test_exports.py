"""Tests for the contents and formatting of exported workbooks and CSV files."""

import csv
import zipfile
from datetime import date
from pathlib import Path
from xml.etree import ElementTree

import pytest

from termloom import Output, Settings
from termloom.cli import main
from termloom.operators.cells import build_cells
from termloom.operators.sheets import (
    pivot_booked_slots,
    parse_pivot_cells,
    build_wide_sheets,
)
from termloom.plans.inputs import read_bookings_and_holidays
from termloom.plans.timetables.exports import (
    pivot_csv_export,
    timetable_workbook_export,
)
from termloom.session import materialize
from termloom.sinks.pivot_csv import read_pivots, write_pivots
from termloom.sinks.task_files import create_file
from termloom.sinks.workbook_style import DEFAULT_STYLE
from termloom.sinks.workbooks import write_workbooks
from termloom.sources.tables import read_table
from termloom.sources.xlsx import Workbook
from tests.builders import (
    HEADINGS,
    booking,
    make_export_rows,
    make_pdf,
    make_pdf_text_stream,
    make_sheet_row,
    make_xlsx,
)
from tests.comparing import run_reference_query, collect_sorted_rows


def get_published_folder(spark, output_dir: Path, name: str) -> Path:
    return Path(Output(spark, str(output_dir)).paths(name)[0].removeprefix("file:"))


def test_workbook_uses_default_style(spark, tables, tmp_path):
    output_dir = tmp_path / "with space"
    timetable_workbook_export(
        spark,
        tables(bookings=make_export_rows(booking(students="20"))),
        str(output_dir),
    )
    folder = get_published_folder(spark, output_dir, "workbooks")
    assert [path.name for path in folder.iterdir()] == ["school-1.xlsx"]
    archive = zipfile.ZipFile(folder / "school-1.xlsx")
    assert archive.testzip() is None
    parts = {
        name: ElementTree.fromstring(archive.read(name)) for name in archive.namelist()
    }
    declared_parts = {
        part.get("PartName").lstrip("/")
        for part in parts["[Content_Types].xml"].findall("{*}Override")
    }
    assert declared_parts == {
        name for name in parts if name.startswith("xl/") and name.endswith(".xml")
    }
    assert [
        tab.get("name") for tab in parts["xl/workbook.xml"].findall(".//{*}sheet")
    ] == ["Staff", "Venue"]

    sheet = parts["xl/worksheets/sheet2.xml"]
    styles = parts["xl/styles.xml"]

    def get_fill_colour(xpath: str) -> str | None:
        cell_format = styles.find("{*}cellXfs")[int(sheet.find(xpath).get("s", 0))]
        assert {"horizontal": "center", "wrapText": "1"}.items() <= cell_format.find(
            "{*}alignment"
        ).attrib.items()
        fill = styles.find("{*}fills")[int(cell_format.get("fillId"))].find(
            ".//{*}fgColor"
        )
        return None if fill is None else fill.get("rgb")

    assert {
        cell: get_fill_colour(f".//{{*}}c[@r='{cell}']")
        for cell in ("E1", "A2", "A3", "G6", "E8", "F8")
    } == {
        "E1": DEFAULT_STYLE.header_colour,
        "A2": DEFAULT_STYLE.band_colour,
        "A3": None,
        "G6": DEFAULT_STYLE.holiday_colour,
        "E8": DEFAULT_STYLE.booking_colour,
        "F8": DEFAULT_STYLE.booking_colour,
    }
    assert [get_fill_colour(f".//{{*}}row[@r='{row_no}']") for row_no in (2, 3)] == [
        DEFAULT_STYLE.band_colour,
        None,
    ]
    assert [column.get("width") for column in sheet.find("{*}cols")] == ["20"] * 5 + [
        "5"
    ] * 2
    frozen_pane = {"xSplit": "4", "ySplit": "1", "topLeftCell": "E2", "state": "frozen"}
    assert frozen_pane.items() <= sheet.find(".//{*}pane").attrib.items()
    assert [
        sheet.findtext(f".//{{*}}c[@r='{cell}']/{{*}}v") for cell in ("F1", "G1")
    ] == ["1", "20"]


def test_resources_beyond_column_limit_overflow_to_second_sheet(spark, tables):
    bookings = [booking(venue=f"R{i}", staff=None, students="2") for i in range(5461)]
    inputs = tables(bookings=make_export_rows(*bookings))
    settings = Settings(cutoff=date(2023, 9, 4))
    assert collect_sorted_rows(
        timetable_workbook_export(spark, inputs, settings=settings)
    ) == [
        (1, "Venue", 9, 16384, 2 * 16380, 16380, 3 * 5460),
        (1, "Venue 2", 9, 7, 6, 3, 3),
    ]


def test_workbook_round_trip_preserves_cell_values(spark, awkward, tmp_path):
    bookings_df, holidays_df = read_bookings_and_holidays(spark, awkward, Settings())
    sheets_df = build_wide_sheets(build_cells(bookings_df), holidays_df, n_columns=13)
    saved_sheets = {}
    for sheet in write_workbooks(sheets_df, tmp_path.as_uri()).collect():
        with open(tmp_path / sheet.file_name, "rb") as file:
            saved_sheets[sheet.school_id, sheet.sheet_name] = dict(
                Workbook(file).rows(sheet.sheet_name)
            )

    for row in sheets_df.collect():
        values = saved_sheets[
            row.school_id, f"{row.target} {row.panel_no}".removesuffix(" 1")
        ].pop(row.row_no)
        assert values == {
            index: (
                float(text.rpartition(":")[2].rstrip(")"))
                if isinstance(values.get(index), float)
                else text
            )
            for index, text in enumerate(row.cells)
            if text is not None
        }
    assert len(saved_sheets) > 8 and not any(saved_sheets.values())


def test_workbook_writes_are_idempotent_when_tasks_rerun(spark, awkward, tmp_path):
    bookings_df, holidays_df = read_bookings_and_holidays(spark, awkward, Settings())
    manifest_df = write_workbooks(
        build_wide_sheets(build_cells(bookings_df), holidays_df), tmp_path.as_uri()
    )
    file_names = collect_sorted_rows(manifest_df, "file_name")
    assert collect_sorted_rows(manifest_df, "file_name") == file_names
    assert {(path.name,) for path in tmp_path.iterdir()} == set(file_names)
    assert all(zipfile.ZipFile(path).testzip() is None for path in tmp_path.iterdir())


def test_failed_write_leaves_no_file_at_target_path(tmp_path):
    with pytest.raises(OSError, match="lost"), create_file(
        f"file:{tmp_path}/a.xlsx"
    ) as file:
        file.write(b"half")
        raise OSError("executor lost")
    assert not list(tmp_path.glob("*.xlsx"))


def test_pivot_csv_has_header_and_one_record_per_booked_slot(spark, tables, tmp_path):
    bookings = make_export_rows(
        booking("2023-09-05", "14:00", "14:45", venue="", staff=None),
        booking("2023-09-03", venue='A,"B"', staff=None, students="20"),
    )
    pivot_csv_export(spark, tables(bookings=bookings), str(tmp_path))
    with open(
        get_published_folder(spark, tmp_path, "pivots") / "Venue" / "school-1-1.csv",
        newline="",
    ) as file:
        assert list(csv.reader(file)) == [
            [
                "slot_key",
                'A,"B"',
                'A,"B"(Hours)',
                'A,"B"(Student Number)',
                "",
                "(Hours)",
                "(Student Number)",
            ],
            [
                "2023-09-03 00:00:00|AM",
                "09:00-10:00\nM1\nLab\nA\n\nArt",
                "1.00",
                "20",
                "",
                "",
                "",
            ],
            [
                "2023-09-05 00:00:00|PM",
                "",
                "",
                "",
                "14:00-14:45\nM1\nLab\nA\n\nArt",
                "0.75",
                "",
            ],
        ]


def test_pivot_round_trips_across_multiple_files(spark, awkward, tmp_path):
    pivots_df = pivot_booked_slots(
        build_cells(read_table(spark, awkward, "bookings")), n_columns=8
    )
    manifest_df = materialize(write_pivots(pivots_df, tmp_path.as_uri()))
    columns = ("school_id", "target", "resource", "slot_key", "detail", "students")
    cells_df = parse_pivot_cells(read_pivots(manifest_df, tmp_path.as_uri()))
    assert manifest_df.filter("panel_no > 2").count() > 0
    expected = sorted(
        tuple(map(row.get, columns))
        for row in run_reference_query(awkward, "pivot_csv_export")
    )
    assert collect_sorted_rows(cells_df, *columns) == expected


def test_cli_builds_timetable_workbook_from_xlsx_and_pdf(spark, tmp_path, capsys):
    bookings_path = tmp_path / "list.xlsx"
    calendar_path = tmp_path / "calendar.pdf"
    output_dir = tmp_path / "out"
    headings = [
        {"Weekday": None, "Students": "Size"}.get(heading, heading)
        for heading in HEADINGS
    ]
    bookings_path.write_bytes(
        make_xlsx([headings, make_sheet_row(), make_sheet_row(Date=45174), ["End"]])
    )
    calendar_path.write_bytes(
        make_pdf(make_pdf_text_stream("2023\nSeptember\n5 General holiday (Oak Day)"))
    )
    path_args = [
        "--folder",
        str(bookings_path),
        "--calendar-pdf",
        str(calendar_path),
        "--output",
        str(output_dir),
    ]
    options = [
        "--all-pages",
        "--cutoff",
        "2023-09-05",
        "--weekends",
        "--targets",
        "Venue=[Subject]\\n[Staff]",
    ]
    options += [
        "--required-headings",
        "Date",
        "--size-heading",
        "Size",
        "--hours-title",
        "h",
        "--font-size",
        "14",
    ]
    (tmp_path / "wishes").write_text("\n".join(options))
    main(["workbook_timetable_export", *path_args, f"@{tmp_path}/wishes"])

    (workbook_path,) = get_published_folder(spark, output_dir, "workbooks").iterdir()
    assert str(workbook_path.parent) in capsys.readouterr().out
    assert b'<sz val="14"/>' in zipfile.ZipFile(workbook_path).read("xl/styles.xml")
    with open(workbook_path, "rb") as file:
        rows = {
            row_no: list(values.values())
            for row_no, values in Workbook(file).rows("Venue")
        }
    assert len(rows) == 11
    assert rows[1] == ["Date", "Session", "Week", "Day", "R1", 3, 40]
    assert rows[6] == ["03-Sep-2023", "AM", 1, "Sun"]
    assert rows[8] == ["04-Sep-2023", "AM", 1, "Mon", "Art\nT1", 1.5, 20]
    assert rows[10] == ["05-Sep-2023", "AM", 1, "Tue", "PH", "PH", "PH"]


def test_cli_publishes_report_under_job_name(spark, awkward, tmp_path):
    main(
        [
            "busiest_resources",
            "--input",
            awkward,
            "--output",
            str(tmp_path),
            "--top",
            "1",
        ]
    )
    assert set(
        collect_sorted_rows(
            Output(spark, str(tmp_path)).read("busiest_resources"), "load_rank"
        )
    ) == {(1,)}
