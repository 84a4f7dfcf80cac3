"""Tests for streaming queries that crash mid-batch, restart and replay the same rows."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from termloom import Output
from termloom.operators.calendars import school_holidays
from termloom.plans.intake.jobs import workbook_ingest
from termloom.plans.results import CELL_SCHEMA, TOTALS_SCHEMA, result
from termloom.session import materialize
from termloom.sources.tables import read_stream, read_tables
from termloom.streaming import streams
from termloom.streaming.jobs import (
    stream_booking_cells,
    stream_export_activity,
    stream_workbook_intake,
)
from tests.builders import (
    HEADINGS,
    booking,
    make_export_rows,
    make_sheet_row,
    make_upload,
    make_xlsx,
)
from tests.comparing import assert_matches_reference_query, collect_sorted_rows
from tests.stopping import crash_after_publishing, crash_before_publishing


def run_with_crashes(spark, inputs, table_name, build_query, base_dir) -> Output:
    """Stream a table as three files, newest rows first. The second and third batches each crash once and are retried."""
    source_table = pq.read_table(f"{inputs}/{table_name}.parquet")
    landing_dir = base_dir / "in"
    output = Output(spark, str(base_dir / "out"))
    landing_dir.mkdir()
    writer = build_query(
        read_stream(spark, str(landing_dir), table_name), output=output
    ).trigger(availableNow=True)
    batch_size = -(-len(source_table) // 3)
    for batch_no, crash_context in enumerate(
        [None, crash_after_publishing(2), crash_before_publishing(4)]
    ):
        pq.write_table(
            source_table.slice((2 - batch_no) * batch_size, batch_size),
            landing_dir / f"{batch_no}.parquet",
        )
        if crash_context:
            with crash_context, pytest.raises(StreamingQueryException):
                writer.start().awaitTermination()
        writer.start().awaitTermination()
    return output


def test_live_cells_recover_from_crashes(spark, awkward, tmp_path):
    output = run_with_crashes(spark, awkward, "bookings", streams.live_cells, tmp_path)
    assert_matches_reference_query(
        result(output.read("cells"), CELL_SCHEMA), awkward, "stream_booking_cells"
    )


def test_live_totals_do_not_double_count_replayed_batches(spark, awkward, tmp_path):
    output = run_with_crashes(spark, awkward, "bookings", streams.live_totals, tmp_path)
    assert_matches_reference_query(
        result(output.read("totals"), TOTALS_SCHEMA), awkward, "stream_resource_totals"
    )


def test_closed_day_alerts_are_not_duplicated_on_replay(spark, awkward, tmp_path):
    holidays_df = materialize(
        school_holidays(*read_tables(spark, awkward, "schools", "calendar_pages"))
    )
    output = run_with_crashes(
        spark,
        awkward,
        "bookings",
        partial(streams.closed_day_alerts, holidays=holidays_df),
        tmp_path,
    )
    assert_matches_reference_query(
        output.read("alerts"), awkward, "stream_closed_day_alerts"
    )


def test_export_windows_do_not_double_count_batches_in_non_utc_time_zone(
    spark, awkward, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    output = run_with_crashes(
        spark, awkward, "booking_exports", streams.export_activity, tmp_path
    )
    assert_matches_reference_query(
        output.read("windows"), awkward, "stream_export_activity"
    )


def test_each_workbook_loads_exactly_once(spark, tables, tmp_path):
    valid_xlsx = make_xlsx(
        [HEADINGS, make_sheet_row(), make_sheet_row(Start="TBC"), ["End"]]
    )
    # The corrupt files are synthetic test data.
    files = [
        valid_xlsx,
        None,
        valid_xlsx,
        make_xlsx([HEADINGS[1:], make_sheet_row(), ["End"]]),
        make_xlsx([HEADINGS]),
        valid_xlsx[:99],
    ]
    inputs = tables(
        workbooks=[
            make_upload(workbook_id, content)
            for workbook_id, content in enumerate(files, start=1)
        ]
    )
    output = run_with_crashes(
        spark, inputs, "workbooks", streams.workbook_intake, tmp_path
    )
    assert collect_sorted_rows(
        output.read("ledger"), "workbook_id", "outcome", "n_rows", "n_usable"
    ) == [
        (1, "loaded", 2, 1),
        (2, "unreadable", 0, 0),
        (3, "loaded", 2, 1),
        (4, "missing_headings", 0, 0),
        (5, "loaded", 0, 0),
        (6, "unreadable", 0, 0),
    ]
    assert collect_sorted_rows(
        output.read("workbook_rows"), "workbook_id", "row_no"
    ) == [(1, 2), (1, 3), (3, 2), (3, 3)]
    assert collect_sorted_rows(output.read("quarantine"), "workbook_id") == [
        (2,),
        (4,),
        (6,),
    ]


def test_backfill_stores_same_rows_as_batch_job(spark, sample, tmp_path):
    ledger_df = stream_workbook_intake(spark, sample, str(tmp_path), deliveries=2)
    stored_rows = collect_sorted_rows(
        Output(spark, str(tmp_path)).read("workbook_rows")
    )
    assert stored_rows == collect_sorted_rows(workbook_ingest(spark, sample))
    assert sum(n_rows for (n_rows,) in collect_sorted_rows(ledger_df, "n_rows")) == len(
        stored_rows
    )


def test_workbook_intake_streams_from_folder_and_quarantines_empty_files(
    spark, tmp_path
):
    def ingest_and_read_ledger(file_name: str, content: bytes) -> list[tuple]:
        (tmp_path / "in" / file_name).write_bytes(content)
        stream_workbook_intake(
            spark, {}, output.folder.uri, folder=str(tmp_path / "in")
        )
        return collect_sorted_rows(
            output.read("ledger"), "file_name", "outcome", "n_rows"
        )

    (tmp_path / "in" / "school_id=7").mkdir(parents=True)
    output = Output(spark)
    valid_xlsx = make_xlsx([HEADINGS, make_sheet_row(), ["End"]])
    expected = [
        ("a.xlsx", "loaded", 1),
        ("b.xlsx", "unreadable", 0),
        ("c.xlsx", "loaded", 1),
    ]
    assert ingest_and_read_ledger("a.xlsx", valid_xlsx) == expected[:1]
    assert ingest_and_read_ledger("school_id=7/b.xlsx", b"") == expected[:2]
    assert ingest_and_read_ledger("c.xlsx", valid_xlsx) == expected
    assert collect_sorted_rows(output.read("quarantine"), "school_id", "reason") == [
        (7, "ValueError: the file is empty")
    ]


@pytest.mark.parametrize("release_no", [2, 3])
def test_interrupted_backfill_resumes_without_duplicates(
    spark, awkward, tmp_path, release_no
):
    with crash_before_publishing(release_no), pytest.raises(StreamingQueryException):
        stream_export_activity(spark, awkward, str(tmp_path))
    assert_matches_reference_query(
        stream_export_activity(spark, awkward, str(tmp_path)),
        awkward,
        "stream_export_activity",
    )


def test_second_backfill_ingests_only_new_rows(spark, tables, tmp_path):
    first_export = make_export_rows(booking())
    second_export = make_export_rows(booking(staff="T2", venue="R2"), export_id=2)
    stream_booking_cells(
        spark, tables(bookings=first_export), str(tmp_path), deliveries=1
    )
    cells_df = stream_booking_cells(
        spark,
        tables(bookings=first_export + second_export),
        str(tmp_path),
        deliveries=1,
    )
    assert collect_sorted_rows(cells_df, "resource") == [
        ("R1",),
        ("R2",),
        ("T1",),
        ("T2",),
    ]
    assert spark.read.parquet(
        str(tmp_path / "arrivals"), recursiveFileLookup=True
    ).count() == len(first_export + second_export)
