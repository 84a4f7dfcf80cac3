"""Approximate cross-school statistics using mergeable sketches, so each task shuffles kilobytes instead of rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from termloom.functions.dates import week_number
from termloom.operators.bookings import (
    explode_by_target,
    duration_minutes,
    has_positive_duration,
)
from termloom.settings import DEFAULT_SETTINGS, EXCLUSIVE_HEADINGS, Settings

# 2**15 registers give distinct counts a standard error of about 0.6 percent.
HLL_PRECISION = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_resources(
    bookings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the weekly and cumulative distinct count of booked resources per target and teaching week."""
    cumulative_window = (
        Window.partitionBy("target")
        .orderBy("week_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        explode_by_target(bookings, EXCLUSIVE_HEADINGS)
        .filter(col("resource") != "")
        .groupBy(
            "target",
            week_number(col("class_date"), lit(settings.first_day)).alias("week_no"),
        )
        .agg(
            count("*").alias("n_bookings"),
            hll_sketch_agg(xxhash64("school_id", "resource"), HLL_PRECISION).alias(
                "sketch"
            ),
        )
        .withColumns(
            {
                "week_resources": hll_sketch_estimate("sketch"),
                "resources_to_date": hll_sketch_estimate(
                    hll_union_agg("sketch").over(cumulative_window)
                ),
            }
        )
        .drop("sketch")
    )


def estimate_class_quantiles(current_bookings: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quantiles of class duration and size per class type (``task``)."""
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        current_bookings.filter(has_positive_duration())
        .unpivot(
            "task", [duration_minutes().alias("minutes"), "students"], "metric", "value"
        )
        .dropna(subset="value")
        .groupBy("task", "metric")
        .agg(
            count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def estimate_frequent_names(bookings: DataFrame, min_share: float) -> DataFrame:
    """Estimate which staff and venue names account for at least ``min_share`` of bookings across all schools.

    The count error is below 10% of ``min_share``, and the threshold is lowered by 10% to compensate. There are
    therefore no false negatives, and every returned name has a true share of at least 80% of ``min_share``.
    """
    threshold = 0.9 * min_share
    # The sketch's error is at most 3.5 times the total, divided by the number of names it tracks.
    top_k = call_function(
        "approx_top_k",
        col("resource"),
        lit(int(2 / threshold)),
        lit(int(50 / min_share)),
    )
    return (
        explode_by_target(bookings, ["Staff", "Venue"])
        .groupBy("target")
        .agg(count("*").alias("n_total"), top_k.alias("leaders"))
        .select(
            "target",
            "n_total",
            inline("leaders").alias("resource", "estimated_bookings"),
        )
        .filter(col("estimated_bookings") >= threshold * col("n_total"))
    )
