"""Tests for query plan properties that matter at cluster scale."""

import re
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from termloom import Settings
from termloom.catalog import JOBS
from termloom.operators import skew
from termloom.operators.bookings import split_bookings
from termloom.operators.cells import build_cells
from termloom.operators.history import build_cell_versions
from termloom.operators.skew import (
    with_membership_flag,
    lookup_join,
    number_rows,
    with_range_partition,
)
from termloom.operators.timetable import build_schedules, explode_schedules
from termloom.plans.inputs import read_bookings_and_holidays
from termloom.session import materialize, new_scratch_path
from termloom.sources.tables import read_table
from tests.builders import booking, make_export_rows
from tests.comparing import assert_matches_reference_query, collect_sorted_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(
    spark, configure, plan_of
):
    configure(
        NO_BROADCAST
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000).withColumn(
        "key", when(col("id") % 4 > 0, 0).otherwise(col("id") % 997)
    )
    joined_df = lookup_join(
        skewed_df, skewed_df.groupBy("key").agg(F.max("id").alias("last")), ["key"]
    )
    totals_df = joined_df.groupBy("key").agg(count_if(col("id") <= col("last")))
    assert sum(total for _, total in totals_df.collect()) == 60_000
    assert "skew=true" in plan_of(totals_df)


def test_trailer_detection_does_not_shuffle_bookings(
    spark, awkward, configure, plan_of
):
    configure(NO_BROADCAST)
    valid_df, rejected_df = split_bookings(read_table(spark, awkward, "bookings"))
    assert "Exchange hashpartitioning" not in plan_of(valid_df)
    assert re.search(
        r"Exchange hashpartitioning.*\n.*Project.*\n.*Filter .*is_last",
        plan_of(rejected_df),
    )


def test_membership_flag_uses_bloom_filter_when_keys_exceed_broadcast_limit(
    spark, configure, plan_of, monkeypatch
):
    configure(NO_BROADCAST)
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 10)
    monkeypatch.setattr(skew, "FILTER_WORDS", 16)
    flagged_df = with_membership_flag(
        spark.range(5000), materialize(spark.range(0, 9000, 70)), "is_listed"
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*Project.*\n.*Filter .*word",
        plan_of(flagged_df),
    )
    assert collect_sorted_rows(flagged_df) == [(n, n % 70 == 0) for n in range(5000)]


def test_number_rows_splits_skewed_group_across_partitions(spark, configure):
    configure(NO_COALESCING)
    values = Random(2).sample(range(10**6), 3000)
    groups = {
        "hot": values[:2000],
        **{f"g{n}": values[2000 + n :: 50] for n in range(50)},
    }
    df = spark.createDataFrame(
        [(name, value) for name in groups for value in groups[name]],
        "name string, value int",
    )
    assert collect_sorted_rows(number_rows(df, ["name"], ["value"], "place")) == [
        (name, value, row_number)
        for name in sorted(groups)
        for row_number, value in enumerate(sorted(groups[name]), start=1)
    ]
    partition_sizes_df = (
        with_range_partition(df, ["name"], ["value"]).groupBy("part").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 700


def test_cell_history_is_merged_across_eras(spark, awkward):
    history_df = build_cell_versions(
        read_table(spark, awkward, "bookings"), exports_per_era=2
    )
    assert_matches_reference_query(history_df, awkward, "cell_history")


def test_versions_spanning_multiple_eras_are_not_split(spark, tables):
    exports = [
        make_export_rows(booking(subject=subject), export_id=n)
        for n, subject in enumerate("aaaaabbabccca")
    ]
    inputs = tables(bookings=[row for rows in exports for row in rows])
    history_df = build_cell_versions(
        read_table(spark, inputs, "bookings"), exports_per_era=2
    )
    assert_matches_reference_query(history_df, inputs, "cell_history")


@pytest.mark.parametrize(
    "name", ["timetable_wide_sheets", "export_diff", "closed_days"]
)
def test_results_are_independent_of_session_config(spark, awkward, configure, name):
    config_overrides = {
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.ansi.enabled": "false",
    }
    configure(
        NO_BROADCAST
        | NO_COALESCING
        | config_overrides
        | {"spark.sql.shuffle.partitions": "13"}
    )
    assert_matches_reference_query(JOBS[name](spark, awkward), awkward, name)


@pytest.mark.parametrize(
    "name", ["booking_labels", "closed_days", "class_series", "sheet_cell_status"]
)
def test_core_jobs_avoid_python_udfs_cross_joins_and_single_partition_stages(
    spark, sample, plan_of, name
):
    assert not re.search(
        "Python|MapIn|Cartesian|NestedLoop|SinglePartition",
        plan_of(JOBS[name](spark, sample)),
    )


def test_dense_timetable_rows_are_never_shuffled(spark, sample, plan_of):
    raw_df, holidays_df = read_bookings_and_holidays(spark, sample, Settings())
    plan = plan_of(explode_schedules(build_schedules(build_cells(raw_df), holidays_df)))
    assert plan.index("Generate posexplode") < plan.index("Exchange")


def test_holidays_use_one_shuffle_and_push_down_page_filter(spark, sample, plan_of):
    holidays_df = JOBS["holiday_year_rollover"](spark, sample)
    assert plan_of(holidays_df).count("Exchange") == 1
    assert "PushedFilters: [In(page_no, [2,3])]" in plan_of(holidays_df, "formatted")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_new_scratch_path_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "step")
