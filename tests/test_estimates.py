"""Tests that compare sketches with exact counts and evaluate models on held-out rows."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from termloom import Output
from termloom.operators import models, sketches
from termloom.plans.estimates import jobs
from termloom.plans.estimates.jobs import TRAINING_CUTOFF
from termloom.plans.inputs import read_current_bookings
from tests.builders import booking, make_export, make_export_rows
from tests.comparing import run_reference_query, collect_sorted_rows

parametrize_datasets = pytest.mark.parametrize(
    "inputs", ["sample", "awkward"], indirect=True
)


@pytest.fixture
def inputs(request) -> str:
    return request.getfixturevalue(request.param)


@parametrize_datasets
def test_active_resource_estimates_are_within_five_percent(spark, inputs):
    weekly_resources = defaultdict(list)
    for row in run_reference_query(inputs, "booking_ingest"):
        week_no = max((row["class_date"] - date(2023, 9, 1)).days // 7 + 1, 0)
        for target in ("Staff", "Venue", "Gp"):
            if name := row[target.lower()]:
                weekly_resources[target, week_no].append((row["school_id"], name))

    estimates = collect_sorted_rows(jobs.approx_active_resources(spark, inputs))
    seen_resources = defaultdict(set)
    assert [row[:2] for row in estimates] == sorted(weekly_resources)
    for target, week_no, n_bookings, weekly_estimate, cumulative_estimate in estimates:
        seen_resources[target].update(weekly_resources[target, week_no])
        assert n_bookings == len(weekly_resources[target, week_no])
        assert weekly_estimate == pytest.approx(
            len(set(weekly_resources[target, week_no])), rel=0.05, abs=2
        )
        assert cumulative_estimate == pytest.approx(
            len(seen_resources[target]), rel=0.05, abs=2
        )


@parametrize_datasets
def test_quantile_rank_error_is_within_half_a_percent(spark, inputs):
    groups = defaultdict(list)
    for row in run_reference_query(inputs, "taught_bookings"):
        for metric in ("minutes", "students"):
            if row[metric] is not None:
                groups[row["task"], metric].append(row[metric])

    estimates = collect_sorted_rows(jobs.approx_class_quantiles(spark, inputs))
    assert [row[:2] for row in estimates] == sorted(groups)
    for task, metric, n_values, minimum, maximum, *quantiles in estimates:
        values = np.array(groups[task, metric])
        assert (n_values, minimum, maximum, quantiles) == (
            len(values),
            values.min(),
            values.max(),
            sorted(quantiles),
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert (
                (values < value).mean() - 0.005
                <= probability
                <= (values <= value).mean() + 0.005
            )


def assert_frequent_names(
    estimates: list[tuple], exact_counts: dict[str, Counter]
) -> None:
    for target, counts in exact_counts.items():
        total, reported = counts.total(), {
            row[1]: row[2:] for row in estimates if row[0] == target
        }
        assert {
            name for name, n in counts.items() if n >= 0.005 * total
        } <= reported.keys()
        for name, (n_total, estimate) in reported.items():
            assert (
                n_total == total
                and counts[name] >= 0.004 * total
                and abs(estimate - counts[name]) <= 0.001 * total
            )


@parametrize_datasets
def test_finds_all_frequent_names(spark, inputs):
    valid_rows = run_reference_query(inputs, "booking_ingest")
    exact_counts = {
        target: Counter(
            row[target.lower()] for row in valid_rows if row[target.lower()] is not None
        )
        for target in ("Staff", "Venue")
    }
    assert_frequent_names(
        collect_sorted_rows(jobs.approx_frequent_names(spark, inputs)), exact_counts
    )


def test_finds_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    name = (
        when(bucket < 5, "frequent")
        .when(bucket < 8, "too rare")
        .otherwise(col("id").cast("string"))
    )
    bookings_df = spark.range(400_000).select(
        name.alias("staff"), lit(None).cast("string").alias("venue")
    )
    estimates = collect_sorted_rows(
        sketches.estimate_frequent_names(bookings_df, 0.005),
        "target",
        "resource",
        "n_total",
        "estimated_bookings",
    )
    assert estimates == [("Staff", "frequent", 400_000, pytest.approx(2000, abs=400))]


def check_predictions_and_get_training_labels(
    inputs: str, label_col: str, predictions: list
) -> list:
    """Assert that every non-training booking has a prediction with the right role, and return the training labels."""
    expected_roles, training_labels = {}, []
    for row in run_reference_query(inputs, "current_bookings"):
        has_label = row[label_col] not in (None, "")
        if has_label and row["class_date"] < TRAINING_CUTOFF:
            training_labels.append(row[label_col])
        else:
            expected_roles[row["export_id"], row["row_no"]] = (
                "test" if has_label else "fill"
            )
    assert sorted((row[:2], row.row_role) for row in predictions) == sorted(
        expected_roles.items()
    )
    return training_labels


def test_class_size_model_beats_median_baseline_on_held_out_rows(spark, sample):
    predictions = jobs.class_size_model(spark, sample).collect()
    baseline = median(
        check_predictions_and_get_training_labels(sample, "students", predictions)
    )
    held_out = [row for row in predictions if row.row_role == "test"]
    assert all(0 <= row.predicted_students < 1e9 for row in predictions)
    mae = mean(abs(row.predicted_students - row.students) for row in held_out)
    assert mae <= 0.7 * mean(abs(baseline - row.students) for row in held_out)


def test_task_classifier_beats_majority_baseline_on_held_out_rows(spark, sample):
    predictions = jobs.task_classifier(spark, sample).collect()
    label_counts = Counter(
        check_predictions_and_get_training_labels(sample, "task", predictions)
    )
    held_out = [row for row in predictions if row.row_role == "test"]
    assert {row.predicted_task for row in predictions} <= label_counts.keys()
    n_errors = sum(row.predicted_task != row.task for row in held_out)
    assert n_errors <= 0.6 * sum(
        row.task != max(label_counts, key=label_counts.get) for row in held_out
    )


@pytest.mark.parametrize(
    ("predict", "label", "wrong"),
    [
        (models.predict_class_sizes, "students", 1),
        (models.predict_tasks, "task", "Nap"),
    ],
)
def test_held_out_labels_do_not_leak_and_empty_training_set_predicts_null(
    spark, awkward, predict, label, wrong
):
    bookings_df = read_current_bookings(spark, awkward)
    columns = ("export_id", "row_no", f"predicted_{label}")
    relabelled_df = bookings_df.withColumn(
        label, when(col("class_date") < TRAINING_CUTOFF, col(label)).otherwise(wrong)
    )
    predictions = collect_sorted_rows(predict(bookings_df, TRAINING_CUTOFF), *columns)
    assert (
        collect_sorted_rows(predict(relabelled_df, TRAINING_CUTOFF), *columns)
        == predictions
    )
    assert all(row[-1] is not None for row in predictions)
    assert set(
        collect_sorted_rows(predict(bookings_df, date(2000, 1, 1)), columns[-1])
    ) == {(None,)}


def test_forecast_does_not_leak_future_data(spark):
    mondays = [
        (1, TRAINING_CUTOFF + timedelta(weeks=week), "AM") for week in range(-6, 0)
    ]
    future = [
        (school_id, TRAINING_CUTOFF + timedelta(offset), "AM")
        for school_id in (1, 2)
        for offset in range(14)
    ] * 3
    cells_df = spark.createDataFrame(
        mondays + future, "school_id bigint, class_date date, session string"
    )
    nonzero_forecast_df = models.forecast_demand(
        cells_df, TRAINING_CUTOFF, n_weeks=2
    ).filter("predicted_venues > 0")
    assert collect_sorted_rows(
        nonzero_forecast_df,
        "school_id",
        "class_date",
        "actual_venues",
        "predicted_venues",
    ) == [
        (1, date(2023, 11, 20), 3, 1),
        (1, date(2023, 11, 27), 3, 1),
    ]


def test_flags_exactly_the_injected_typos(spark, tables):
    def make_term_bookings(first_hour: int) -> list[dict]:
        rows = []
        for i in range(20):
            hour = first_hour + i % 4
            fields = {"subject": f"S{i}", "venue": f"Room {i % 5}"}
            for week in range(13):
                day = date(2023, 9, 4) + timedelta(days=i % 5, weeks=week)
                class_size = 20 + 5 * i + week % 3
                times = day.isoformat(), f"{hour}:00", f"{hour + 1}:00"
                rows.append(
                    booking(
                        *times, week_day=f"{day:%a}", students=str(class_size), **fields
                    )
                )
        return rows

    # The typos are synthetic. Evening classes are normal for the second school, so they must not be flagged.
    typos = {
        0: ("class_date", {"class_date": datetime(2022, 9, 5)}),
        20: ("start_min", {"start_time": "20:00", "end_time": "21:00"}),
        40: ("minutes", {"end_time": "23:00"}),
        60: ("minutes", {"end_time": "08:00"}),
        80: ("students", {"students": "520"}),
        100: ("week_day", {"week_day": "Sat"}),
        120: ("venue", {"venue": "room  4"}),
        140: ("venue", {"venue": "Rooom 0"}),
    }
    bookings = [
        row | typos.get(index, ("", {}))[1]
        for index, row in enumerate(make_term_bookings(9))
    ]
    inputs = tables(
        bookings=make_export_rows(*bookings)
        + make_export_rows(*make_term_bookings(18), export_id=2, school_id=2),
        booking_exports=[make_export(), make_export(2, school_id=2)],
    )
    anomalies = collect_sorted_rows(
        jobs.unusual_bookings(spark, inputs),
        "export_id",
        "row_no",
        "field",
        "observed",
        "usual",
    )
    assert [row[:3] for row in anomalies] == [
        (1, index + 2, field) for index, (field, _) in typos.items()
    ]
    assert [row[3:] for row in anomalies[-3:]] == [
        ("Sat", "Wed"),
        ("room  4", "Room 4"),
        ("Rooom 0", "Room 0"),
    ]


def test_weekday_is_validated_against_date_even_when_most_rows_are_wrong(spark, tables):
    mondays = [date(2023, 9, 4) + timedelta(weeks=week) for week in range(13)]
    bookings = [
        booking(day.isoformat(), week_day="Tue" if week else "monday")
        for week, day in enumerate(mondays)
    ]
    anomalies_df = jobs.unusual_bookings(
        spark,
        tables(bookings=make_export_rows(*bookings), booking_exports=[make_export()]),
    )
    assert collect_sorted_rows(anomalies_df, "row_no", "observed", "usual") == [
        (row_no, "Tue", "Mon") for row_no in range(3, 15)
    ]


def test_flags_few_sample_bookings_but_most_with_wrong_year(spark, sample):
    flagged_keys = set(
        collect_sorted_rows(jobs.unusual_bookings(spark, sample), "export_id", "row_no")
    )
    dates_by_key = {
        (row["export_id"], row["row_no"]): row["class_date"]
        for row in run_reference_query(sample, "current_bookings")
    }
    wrong_year_keys = {
        key
        for key, day in dates_by_key.items()
        if not date(2023, 7, 1) < day < date(2024, 8, 1)
    }
    assert len(flagged_keys) < 0.03 * len(dates_by_key)
    assert len(wrong_year_keys & flagged_keys) > 0.9 * len(wrong_year_keys)
