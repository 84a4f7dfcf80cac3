"""Tests for building timetables from folders of CSV and Parquet booking lists, with any column as the target."""

import csv
import gzip
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from termloom import Output, Settings
from termloom.sources.tables import read_tables
from tests.builders import booking, make_export_rows
from tests.comparing import collect_sorted_rows

CAMPUS_SETTINGS = Settings(
    cutoff=date(2023, 9, 5),
    targets={"Campus": "[Subject] [Room.Kind] [Seats] [Wing]", "Weekday": ""},
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " both ends ",
    'say "hi", twice',
    "two\nlines",
    "cr\rand\r\nlf",
    "Ünï 日本",
    "\\",
    "#",
    "[Seats]",
]


def make_list_rows(*bookings: dict, export_id: int) -> list[dict]:
    """Build the rows of one booking list, all with the same columns."""
    rows = make_export_rows(
        *[row | {"week_day": "Mon"} for row in bookings], export_id=export_id
    )
    return [dict.fromkeys(rows[0]) | row for row in rows]


def write_csv(
    rows: list[dict], path: Path, exclude_columns: tuple[str, ...] = ()
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    if path.suffix == ".parquet":
        pq.write_table(
            pa.Table.from_pylist(rows).drop_columns(list(exclude_columns)), path
        )
        return
    with (gzip.open if path.suffix == ".gz" else open)(
        path, "wt", encoding="utf-8-sig", newline=""
    ) as file:
        columns = [name for name in rows[0] if name not in exclude_columns]
        writer = csv.DictWriter(
            file,
            columns,
            extrasaction="ignore",
            quoting=csv.QUOTE_NOTNULL,
            lineterminator="\n",
        )
        writer.writeheader()
        writer.writerows(rows)


def test_text_is_preserved_in_csv_and_parquet_regardless_of_column_order(
    spark, tmp_path, either_storage
):
    file_names = ["a.csv", "deep/er/b b.CSV", "c.parquet"]
    for export_id, file_name in enumerate(file_names):
        rows = make_list_rows(
            *[booking(staff=text, Campus=text) for text in EDGE_CASE_TEXTS],
            export_id=export_id
        )
        write_csv(
            [dict(reversed(row.items())) for row in rows] if export_id == 1 else rows,
            tmp_path / file_name,
        )
    (raw_df,) = read_tables(
        spark, {}, "bookings", settings=CAMPUS_SETTINGS, lists=str(tmp_path)
    )
    assert collect_sorted_rows(
        raw_df.dropna(subset="class_date"),
        "export_id",
        "row_no",
        "staff",
        "further.Campus",
    ) == [
        (export_id, row_no, text, text)
        for export_id in range(3)
        for row_no, text in enumerate(EDGE_CASE_TEXTS, 2)
    ]
