"""Tests that incremental jobs read only the booking files that have arrived since their last run."""

import os
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from termloom import Output, Settings
from termloom.plans.timetables.history import timetable_as_of
from tests.builders import booking, make_export, make_export_rows
from tests.comparing import collect_sorted_rows

GROUP_SETTINGS = Settings(cutoff=date(2023, 9, 5), targets={"Gp": "[Subject]"})


def write_export_file(
    folder: Path, export_id: int, hour: int, excluded_columns: tuple[str, ...] = ()
) -> Path:
    """Write an export with one booking for a unique group, offsetting the file's mtime by `hour` hours."""
    table = pa.Table.from_pylist(
        make_export_rows(
            booking(gp=f"G{export_id}", week_day="Mon"), export_id=export_id
        )
    )
    file = folder / f"{export_id}{folder.suffix}"
    folder.mkdir(exist_ok=True)
    (pyarrow.csv.write_csv if folder.suffix == ".csv" else pq.write_table)(
        table.drop_columns(list(excluded_columns)), file
    )
    os.utime(file, (1_700_000_000 + 3600 * hour,) * 2)
    return file


def corrupt_file(file: Path) -> None:
    """Corrupt a file while preserving its size and timestamps, so that any job that reads it fails."""
    original_stat = file.stat()
    file.write_bytes(b"?" * original_stat.st_size)
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.mark.parametrize("job, table", [(timetable_as_of, "cell_history")])
def test_job_skips_already_processed_files(spark, tables, tmp_path, job, table):
    bookings_dir = tmp_path / "bookings.parquet"
    tables_dir = tables()
    inputs = {
        name: f"{tables_dir}/{name}.parquet"
        for name in ("booking_exports", "schools", "calendar_pages")
    }
    output = Output(spark, str(tmp_path / "out"))
    job_args = (
        spark,
        inputs | {"bookings": str(bookings_dir)},
        output.folder.uri,
        GROUP_SETTINGS,
    )

    first_file = write_export_file(bookings_dir, 1, hour=0)
    job(*job_args)
    corrupt_file(first_file)
    write_export_file(bookings_dir, 2, hour=1)
    job(*job_args)
    assert set(collect_sorted_rows(output.read(table), "resource")) == {
        ("G1",),
        ("G2",),
    }
