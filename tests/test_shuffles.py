"""Test the shuffles and sorts in job plans, and that the separate code path for skewed groups returns the same rows."""

import gzip
import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from termloom import session
from termloom.catalog import JOBS
from termloom.operators import cells as cell_operators
from termloom.operators import skew
from termloom.operators.batches import map_records
from termloom.operators.cells import build_cells
from termloom.operators.history import versions_of
from termloom.operators.sheets import explode_filled_cells, build_wide_sheets
from termloom.plans.inputs import read_bookings_and_holidays
from termloom.plans.timetables import history
from termloom.session import WRITE_SETTINGS, materialize
from termloom.settings import DEFAULT_SETTINGS
from termloom.sinks import output, workbooks
from termloom.sources.tables import read_tables
from tests.builders import (
    HEADINGS,
    booking,
    make_export,
    make_export_rows,
    make_school,
    make_sheet_row,
    make_upload,
    make_xlsx,
)
from tests.comparing import assert_matches_reference_query, collect_sorted_rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


def assert_no_shuffle_by_date(*plans: str) -> None:
    assert not [
        keys
        for plan in plans
        for keys in extract_shuffle_keys(plan)
        if {"school_id", "class_date"} <= set(keys)
    ]


def assert_bucketed_in_single_write(
    store: output.Output, table_name: str, writes: list[tuple[str, str, bool]]
) -> None:
    """Assert that one shuffle and one write produce multiple buckets, and that reading by school returns all its rows."""
    (plan,) = [
        plan
        for path, plan, _ in writes
        if path.rpartition("/")[2].startswith(table_name)
    ]
    assert (
        len(store.paths(table_name)) > 1
        and plan.count("Exchange rangepartitioning(of_bucket") == 1
    )
    for school_id, n_rows in (
        store.read(table_name).groupBy("school_id").count().collect()
    ):
        assert (
            store.read(
                table_name,
                among=store.spark.range(school_id, school_id + 1).toDF("school_id"),
            ).count()
            == n_rows
        )


@pytest.fixture
def written(configure, monkeypatch) -> list[tuple[str, str, bool]]:
    """Record the path and plan of each Parquet write, and whether it sorts by partition columns.

    The session is configured to mimic how large tables are planned under Spark's default settings.
    """
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxConcurrentOutputFileWriters": "0",
        }
    )
    monkeypatch.setattr(skew, "_FEWEST_TASK_ROWS", 1, raising=False)
    original_parquet = DataFrameWriter.parquet
    writes = []

    def parquet_spy(writer: DataFrameWriter, path: str, **kwargs) -> None:
        uses_single_writer = (
            writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
        )
        writes.append(
            (
                path,
                get_executed_plan(writer._df),
                uses_single_writer and bool(kwargs.get("partitionBy")),
            )
        )
        original_parquet(writer, path, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return writes


@pytest.fixture
def shuffled(monkeypatch) -> list[DataFrame]:
    """Record the labelled bookings passed to each shuffle that builds cells."""
    shuffle_inputs = []

    def reduce_together_spy(df: DataFrame, *args) -> DataFrame:
        shuffle_inputs.append(df)
        return skew.reduce_together(df, *args)

    monkeypatch.setattr(cell_operators, "reduce_together", reduce_together_spy)
    return shuffle_inputs


@pytest.fixture(scope="module")
def around_the_calendar(tables) -> str:
    boundary_bookings = map(
        booking, ["2023-08-31", "2023-09-01", "2024-02-01", "2024-02-02"]
    )
    return tables(
        bookings=make_export_rows(
            *boundary_bookings, booking("2024-03-04", staff="Late")
        ),
        schools=[make_school()],
    )


@pytest.fixture(scope="module")
def two_exports(tables) -> str:
    first_export = make_export_rows(
        booking(), booking("2023-09-11"), booking(subject="Law")
    )
    return tables(
        bookings=first_export
        + make_export_rows(
            booking(subject="Bio"), booking(), booking("2023-09-12"), export_id=2
        ),
        booking_exports=[
            make_export(1, exported_at=first_export[0]["class_date"]),
            make_export(2, received="2023-12-24"),
        ],
        schools=[make_school()],
        workbooks=[make_upload(1, make_xlsx([HEADINGS, make_sheet_row(), ["End"]]))],
    )


def test_stream_booking_cells_uses_no_state_store(spark, two_exports, tmp_path):
    cells_df = JOBS["stream_booking_cells"](spark, two_exports, str(tmp_path))
    assert_matches_reference_query(cells_df, two_exports, "stream_booking_cells")
    assert (tmp_path / "_checkpoint").exists() and not (
        tmp_path / "_checkpoint" / "state"
    ).exists()


def test_timetable_as_of_avoids_shuffle_by_date_and_sort_on_write(
    spark, two_exports, written
):
    assert assert_matches_reference_query(
        JOBS["timetable_as_of"](spark, two_exports), two_exports, "timetable_as_of"
    )
    assert_no_shuffle_by_date(*[plan for _, plan, _ in written])
    assert not any(needs_sort for *_, needs_sort in written)


def test_pivot_partition_count_scales_with_cell_count(
    spark, awkward, written, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", 30)
    n_cells = assert_matches_reference_query(
        JOBS["pivot_csv_export"](spark, awkward), awkward, "pivot_csv_export"
    )
    assert re.search(
        rf"panel_no#\d+, {skew.estimate_partition_count(spark, n_cells)}\), REPARTITION_BY_NUM",
        written[-1][1],
    )


def test_cell_history_avoids_shuffle_by_date_and_sort_on_write(
    spark, two_exports, written
):
    result_df = JOBS["cell_history"](spark, two_exports)
    assert_matches_reference_query(result_df, two_exports, "cell_history")
    assert_no_shuffle_by_date(*[plan for _, plan, _ in written])
    assert not any(needs_sort for *_, needs_sort in written)


def test_workbook_export_avoids_shuffle_by_date_and_sort_on_write(
    spark, two_exports, written
):
    result_df = JOBS["timetable_workbook_export"](spark, two_exports)
    assert_matches_reference_query(result_df, two_exports, "timetable_workbook_export")
    assert_no_shuffle_by_date(*[plan for _, plan, _ in written])
    assert not any(needs_sort for *_, needs_sort in written)


def test_wide_sheets_avoid_shuffle_by_date_and_sort_on_write(
    spark, two_exports, written
):
    result_df = JOBS["timetable_wide_sheets"](spark, two_exports)
    assert_matches_reference_query(result_df, two_exports, "timetable_wide_sheets")
    assert_no_shuffle_by_date(*[plan for _, plan, _ in written])
    assert not any(needs_sort for *_, needs_sort in written)


def test_stream_resource_totals_avoids_shuffle_by_date(spark, two_exports, written):
    totals_df = JOBS["stream_resource_totals"](spark, two_exports, deliveries=2)
    assert_matches_reference_query(totals_df, two_exports, "stream_resource_totals")
    assert_no_shuffle_by_date(*[plan for _, plan, _ in written])


def test_overwritten_bookings_avoids_shuffle_by_date_and_handles_skewed_resources(
    spark, awkward, monkeypatch
):
    assert_no_shuffle_by_date(
        get_executed_plan(JOBS["overwritten_bookings"](spark, awkward))
    )
    monkeypatch.setattr(skew, "TASK_ROWS", 20)
    overwritten_df = JOBS["overwritten_bookings"](spark, awkward)
    assert "Union" in get_executed_plan(overwritten_df)
    assert_matches_reference_query(overwritten_df, awkward, "overwritten_bookings")


def test_unusual_bookings_broadcasts_small_lookup_tables(spark, two_exports, written):
    assert not extract_shuffle_keys(
        get_executed_plan(JOBS["unusual_bookings"](spark, two_exports))
    )


def test_current_bookings_avoids_shuffle_by_date_and_sort_on_write(
    spark, two_exports, written
):
    result_df = JOBS["current_bookings"](spark, two_exports)
    assert_matches_reference_query(result_df, two_exports, "current_bookings")
    assert_no_shuffle_by_date(*[plan for _, plan, _ in written])
    assert not any(needs_sort for *_, needs_sort in written)


def test_leave_overlay_uses_one_shuffle_by_resource(spark, two_exports, written):
    JOBS["leave_overlay"](spark, two_exports)
    assert extract_shuffle_keys(written[-1][1]) == [["school_id", "target", "resource"]]


def test_deduplication_avoids_shuffle_by_date_and_handles_skewed_subjects(
    spark, awkward, monkeypatch
):
    assert_no_shuffle_by_date(
        get_executed_plan(JOBS["distinct_bookings"](spark, awkward))
    )
    monkeypatch.setattr(skew, "TASK_ROWS", 20)
    distinct_df = JOBS["distinct_bookings"](spark, awkward)
    assert "Union" in get_executed_plan(distinct_df)
    assert_matches_reference_query(distinct_df, awkward, "distinct_bookings")


def test_peak_concurrency_partitions_by_school_and_handles_skewed_schools(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", 60)
    peaks_df = JOBS["peak_concurrency"](spark, awkward)
    assert ["school_id"] in extract_shuffle_keys(get_executed_plan(peaks_df))
    assert_matches_reference_query(peaks_df, awkward, "peak_concurrency")


def test_workbook_rows_are_aggregated_into_cells_in_one_shuffle(
    spark, two_exports, written
):
    assert JOBS["workbook_timetable_export"](spark, two_exports).count() == 2
    (cells_plan,) = [plan for _, plan, _ in written if "winner" in plan]
    assert extract_shuffle_keys(cells_plan) == [["school_id", "target", "resource"]]


def test_upload_timetable_does_not_sort_dense_rows(spark, two_exports, written):
    JOBS["upload_timetable"](spark, two_exports)
    assert written[-1][0].endswith("/timetable") and not any(
        needs_sort for *_, needs_sort in written
    )


def test_concurrent_writes_leave_session_config_unchanged(spark):
    original_config = list(map(spark.conf.get, WRITE_SETTINGS))
    with ThreadPoolExecutor(4) as pool:
        assert [
            df.count() for df in pool.map(materialize, map(spark.range, range(8)))
        ] == list(range(8))
    assert list(map(spark.conf.get, WRITE_SETTINGS)) == original_config


@pytest.mark.parametrize("exports_per_era", [1000, 2])
def test_cell_history_initial_load_is_bucketed_in_single_write(
    spark, awkward, written, monkeypatch, tmp_path, exports_per_era
):
    monkeypatch.setattr(output, "BUCKET_ROWS", 50, raising=False)
    monkeypatch.setattr(
        history, "versions_of", partial(versions_of, exports_per_era=exports_per_era)
    )
    assert_matches_reference_query(
        JOBS["cell_history"](spark, awkward, str(tmp_path)), awkward, "cell_history"
    )
    for table_name in ("export_labels", "cell_history"):
        assert_bucketed_in_single_write(
            output.Output(spark, str(tmp_path)), table_name, written
        )


def test_workbook_is_written_by_the_task_that_builds_its_sheets(
    spark, awkward, written, monkeypatch
):
    mapped_dfs = []

    def map_records_spy(*args, **kwargs) -> DataFrame:
        mapped_dfs.append(map_records(*args, **kwargs))
        return mapped_dfs[-1]

    monkeypatch.setattr(workbooks, "map_records", map_records_spy)
    result_df = JOBS["timetable_workbook_export"](spark, awkward)
    n_sheets = assert_matches_reference_query(
        result_df, awkward, "timetable_workbook_export"
    )
    assert [sheet.deflated for sheet in mapped_dfs[0].collect()] == [None] * n_sheets


def test_panel_lookup_shuffles_cells_only_when_sheets_exceed_column_limit(
    spark, awkward, written
):
    raw_df, holidays_df = read_bookings_and_holidays(spark, awkward, DEFAULT_SETTINGS)
    cells_df = materialize(build_cells(raw_df))
    for n_columns, exceeds_limit in ((16_384, False), (16, True)):
        sheets_df = build_wide_sheets(cells_df, holidays_df, n_columns=n_columns)
        sheets_df.collect()
        final_plan = get_executed_plan(sheets_df).partition("\n+- == Initial Plan ==")[
            0
        ]
        assert ("ShuffledHashJoin" in final_plan) == exceeds_limit
        assert_matches_reference_query(
            explode_filled_cells(sheets_df, n_columns), awkward, "timetable_wide_sheets"
        )


def test_gzipped_csv_files_are_read_without_text_scan_or_shuffle(
    spark, written, tmp_path
):
    column_names = "export_id row_no school_id subject start_time end_time task class_date week_day module_code gp venue staff"
    for export_id, headings in enumerate(
        [column_names.split(), column_names.split()[::-1]]
    ):
        values = {"export_id": str(export_id), "staff": f"Zoë {export_id}"}
        lines = ",".join(headings), ",".join(
            values.get(heading, "") for heading in headings
        )
        (tmp_path / f"{export_id}.csv.gz").write_bytes(
            gzip.compress("\n".join(lines).encode())
        )
    (raw_df,) = read_tables(spark, {}, "bookings", lists=str(tmp_path))
    assert collect_sorted_rows(raw_df, "export_id", "staff") == [
        (0, "Zoë 0"),
        (1, "Zoë 1"),
    ]
    assert not any("FileScan text" in plan for _, plan, _ in written)
    assert not extract_shuffle_keys(get_executed_plan(raw_df))


def test_current_bookings_initial_load_is_bucketed_in_single_write(
    spark, awkward, written, monkeypatch, tmp_path
):
    monkeypatch.setattr(output, "BUCKET_ROWS", 20, raising=False)
    assert_matches_reference_query(
        JOBS["current_bookings"](spark, awkward, str(tmp_path)),
        awkward,
        "current_bookings",
    )
    for table_name in ("listed_bookings", "current_bookings"):
        assert_bucketed_in_single_write(
            output.Output(spark, str(tmp_path)), table_name, written
        )


def test_upload_timetable_partition_count_scales_with_cell_count(
    spark, tables, written, monkeypatch
):
    uploads = [
        make_upload(workbook_id, make_xlsx([HEADINGS, make_sheet_row(), ["End"]]))
        for workbook_id in range(20)
    ]
    monkeypatch.setattr(skew, "TASK_ROWS", 1)
    n_cells = (
        JOBS["upload_timetable"](
            spark, tables(schools=[make_school()], workbooks=uploads)
        )
        .filter("hours > 0")
        .count()
    )
    plan = written[-1][1]
    assert n_cells >= 20 and re.search(
        rf"resource#\d+, {n_cells}\), REPARTITION_BY_NUM", plan
    )
    assert "SortMergeJoin" not in plan
