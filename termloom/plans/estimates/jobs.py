"""Jobs for sketch-based aggregation, machine learning and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import models, sketches
from termloom.operators.anomalies import detect_anomalies
from termloom.operators.bookings import get_valid_bookings
from termloom.operators.cells import build_cells
from termloom.operators.exports import get_current_bookings
from termloom.plans.inputs import read_current_bookings
from termloom.plans.results import result
from termloom.settings import DEFAULT_SETTINGS, Settings
from termloom.sinks.output import Output
from termloom.sources.tables import InputError, Inputs, read_table, read_tables

# Default train/test split: models train on classes before this date and are evaluated on those on or after it.
TRAINING_CUTOFF = date(2023, 11, 20)


def _read_venue_cells(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return build_cells(
        read_table(spark, inputs, "bookings"), DEFAULT_SETTINGS.only("Venue"), []
    )


def approx_active_resources(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of active teachers, venues and groups across all schools."""
    return result(
        sketches.estimate_active_resources(
            get_valid_bookings(read_table(spark, inputs, "bookings")), settings
        ),
        "target string, week_no int, n_bookings bigint, week_resources bigint, resources_to_date bigint",
    )


def approx_class_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute approximate quantiles of class duration and size for each class type."""
    return result(
        sketches.estimate_class_quantiles(read_current_bookings(spark, inputs)),
        "task string, metric string, n_values bigint, min_value int, max_value int, p50 int, p90 int, p99 int",
    )


def approx_frequent_names(
    spark: SparkSession, inputs: Inputs, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters among staff and venue names by estimated share of all bookings. Most are placeholders."""
    return result(
        sketches.estimate_frequent_names(
            get_valid_bookings(read_table(spark, inputs, "bookings")), min_share
        ),
        "target string, resource string, n_total bigint, estimated_bookings bigint",
    )


def class_size_model(
    spark: SparkSession, inputs: Inputs, learn_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a model on bookings with a known class size to impute the sizes missing from student totals."""
    return result(
        models.predict_class_sizes(read_current_bookings(spark, inputs), learn_before),
        "export_id bigint, row_no bigint, school_id bigint, row_role string, students int, predicted_students double",
    )


def task_classifier(
    spark: SparkSession, inputs: Inputs, learn_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a class type classifier on series, duration, size and venue to suggest missing ``task`` values."""
    return result(
        models.predict_tasks(read_current_bookings(spark, inputs), learn_before),
        "export_id bigint, row_no bigint, school_id bigint, row_role string, task string, predicted_task string",
    )


def venue_demand_forecast(
    spark: SparkSession,
    inputs: Inputs,
    learn_before: date = TRAINING_CUTOFF,
    n_weeks: int = 2,
    pattern_weeks: int = models.PATTERN_WEEKS,
) -> DataFrame:
    """Forecast how many venues each school needs per half-day slot over the next ``n_weeks`` weeks.

    The lookback window is the last ``pattern_weeks`` weeks before ``learn_before``.
    """
    if not 1 <= pattern_weeks <= models.BASELINE_WEEKS:
        raise InputError(f"The forecast can follow 1 to {models.BASELINE_WEEKS} weeks")
    return result(
        models.forecast_demand(
            _read_venue_cells(spark, inputs), learn_before, n_weeks, pattern_weeks
        ),
        """school_id bigint, class_date date, session string, actual_venues bigint, baseline_venues double,
           predicted_venues double""",
    )


def venue_usage_clusters(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    n_clusters: int = 6,
) -> DataFrame:
    """Cluster venues across all schools by their weekly usage pattern.

    Publishes ``clusters`` with each cluster's size and mean usage profile.
    """
    venues, clusters = models.cluster_venues(
        _read_venue_cells(spark, inputs), n_clusters
    )
    with Output(spark, output_dir).release() as release:
        release.write("clusters", clusters)
    return result(
        venues,
        "school_id bigint, venue string, n_cells bigint, cluster_no int, squared_distance double",
    )


def unusual_bookings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag likely data entry errors in dates, times, rooms and class sizes, relative to each school's baseline."""
    current_bookings = get_current_bookings(
        *read_tables(spark, inputs, "bookings", "booking_exports"), carry=["week_day"]
    )
    return result(
        detect_anomalies(current_bookings),
        """export_id bigint, row_no bigint, school_id bigint, field string, observed string, usual string,
           score double, reason string""",
    )
