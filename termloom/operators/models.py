"""Lightweight models for imputing missing booking values, forecasting demand and clustering venues."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log2,
    median,
    mode,
    sequence,
    sort_array,
    substring_index,
    weekday,
    when,
    zip_with,
)

from termloom.functions.arrays import collect_sparse, sparse_to_dense
from termloom.functions.dates import slot_date, slot_number, slot_session
from termloom.functions.text import name_key
from termloom.operators.bookings import ROW_KEY, duration_minutes
from termloom.operators.cells import SLOT_KEY
from termloom.operators.skew import lookup_join
from termloom.session import materialize
from termloom.settings import SLOTS_PER_WEEK

# A context is a set of grouping columns used for prediction. Listed from most specific to most general.
SIZE_CONTEXTS = (
    ("school_id", "subject", "task", "gp", "minutes"),
    ("school_id", "venue", "task"),
    ("venue_kind", "task", "minutes"),
    ("task",),
)
TASK_CONTEXTS = (
    ("school_id", "subject", "gp", "venue", "minutes"),
    ("venue_kind", "minutes", "size_band"),
    ("minutes", "size_band"),
    ("minutes",),
)

# Minimum training rows per group, so that a single data entry error cannot determine the estimate.
MIN_EXAMPLES = 3

BASELINE_WEEKS = 10
PATTERN_WEEKS = 5


def _with_features(current: DataFrame) -> DataFrame:
    """Add the feature columns used by the contexts. All are non-null, so missing values form their own group."""
    venue = coalesce("venue", lit(""))
    return current.withColumns(
        {
            "venue": venue,
            "venue_kind": substring_index(name_key(venue), " ", 1),
            "minutes": duration_minutes(),
            # Log-scale bins, four per doubling of class size.
            "size_band": coalesce(floor(4 * log2(col("students") + 1)), lit(-1)),
        }
    )


def _predict_by_context(
    current: DataFrame,
    label: str,
    has_label: Column,
    contexts: Sequence[Sequence[str]],
    agg_func: Callable[[str], Column],
    learn_before: date,
) -> DataFrame:
    """Predict a label by applying ``agg_func`` within the most specific context that has enough training rows.

    Classes repeat weekly, so a booking's own series is far more predictive than a global model. The fitted
    model is one lookup table per context, which scales with the data and is never collected to the driver.
    """
    columns = dict.fromkeys(
        [
            *ROW_KEY,
            "school_id",
            label,
            *(column for context in contexts for column in context),
        ]
    )
    role = (
        when(~has_label, "fill")
        .when(col("class_date") < learn_before, "train")
        .otherwise("test")
    )
    dataset = materialize(
        _with_features(current).select(*columns, role.alias("row_role"))
    )
    training = dataset.filter(col("row_role") == "train")
    scored = dataset.filter(col("row_role") != "train")

    estimate_cols = [f"estimate_{level}" for level in range(len(contexts))]
    for estimate_col, context in zip(estimate_cols, contexts):
        fitted = training.groupBy(*context).agg(
            when(count("*") >= MIN_EXAMPLES, agg_func(label)).alias(estimate_col)
        )
        scored = lookup_join(scored, fitted, context, "left")
    prediction = coalesce(*estimate_cols, training.agg(agg_func(label)).scalar())
    return scored.select(
        *ROW_KEY, "school_id", "row_role", label, prediction.alias(f"predicted_{label}")
    )


def predict_class_sizes(current: DataFrame, learn_before: date) -> DataFrame:
    """Predict ``students`` for bookings that lack it (fill) or fall on or after the training cut-off (test)."""
    has_label = col("students").isNotNull()
    return _predict_by_context(
        current, "students", has_label, SIZE_CONTEXTS, median, learn_before
    )


def predict_tasks(current: DataFrame, learn_before: date) -> DataFrame:
    """Predict ``task`` for bookings that lack it (fill) or fall on or after the training cut-off (test)."""
    deterministic_mode = partial(mode, deterministic=True)
    return _predict_by_context(
        current,
        "task",
        col("task") != "",
        TASK_CONTEXTS,
        deterministic_mode,
        learn_before,
    )


def forecast_demand(
    venue_cells: DataFrame,
    start_date: date,
    n_weeks: int,
    pattern_weeks: int = PATTERN_WEEKS,
) -> DataFrame:
    """Forecast how many venues each school uses per half-day from ``start_date``, using only earlier weeks.

    The forecast is the median of the same half-day over the last ``pattern_weeks`` weeks, which captures weekly
    seasonality and is robust to an occasional holiday. The baseline is the school's recent mean across all slots.
    """
    n_history_slots = BASELINE_WEEKS * SLOTS_PER_WEEK
    n_forecast_slots = n_weeks * SLOTS_PER_WEEK
    origin = lit(start_date - timedelta(weeks=BASELINE_WEEKS))
    slot_index = slot_number(col("class_date"), col("session"), origin)
    slot, demand = col("slot"), col("demand")
    last_week_slot = n_history_slots - SLOTS_PER_WEEK + slot % SLOTS_PER_WEEK
    recent_demand = array(
        *[
            demand[last_week_slot - week * SLOTS_PER_WEEK]
            for week in range(pattern_weeks)
        ]
    )
    return (
        venue_cells.groupBy("school_id", *SLOT_KEY)
        .count()
        .groupBy("school_id")
        .agg(
            collect_sparse(
                when(
                    slot_index.between(0, n_history_slots + n_forecast_slots - 1),
                    slot_index,
                ),
                col("count"),
            ).alias("booked"),
            F.min("class_date").alias("first_date"),
        )
        .filter(col("first_date") < start_date)
        .withColumn(
            "demand",
            sparse_to_dense(
                col("booked"),
                lit(n_history_slots + n_forecast_slots),
                lit(0).cast("bigint"),
            ),
        )
        .withColumn(
            "past_total",
            aggregate(
                F.slice(demand, 1, n_history_slots), lit(0.0), lambda acc, x: acc + x
            ),
        )
        .withColumn(
            "slot",
            explode(
                sequence(
                    lit(n_history_slots), lit(n_history_slots + n_forecast_slots - 1)
                )
            ),
        )
        .select(
            "school_id",
            slot_date(slot, origin).alias("class_date"),
            slot_session(slot).alias("session"),
            demand[slot].alias("actual_venues"),
            (col("past_total") / n_history_slots).alias("baseline_venues"),
            sort_array(recent_demand)[pattern_weeks // 2]
            .cast("double")
            .alias("predicted_venues"),
        )
    )


def cluster_venues(
    venue_cells: DataFrame, n_clusters: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster venues with k-means on their usage distribution over the half-days of the week, Monday AM first.

    Returns the venues with ``cluster_no`` and ``squared_distance``, and the clusters with size and mean profile.
    """
    half_day = weekday("class_date") * 2 + (col("session") == "PM").cast("int")
    usage_shares = [
        count_if(col("half_day") == index) / count("*")
        for index in range(SLOTS_PER_WEEK)
    ]
    venues = materialize(
        venue_cells.withColumn("half_day", half_day)
        .groupBy("school_id", col("resource").alias("venue"))
        .agg(count("*").alias("n_cells"), array(*usage_shares).alias("profile"))
    )
    if venues.isEmpty():
        venues = venues.withColumn("cluster_no", lit(1))
    else:
        features = venues.withColumn("features", array_to_vector("profile"))
        predictions = (
            KMeans(k=n_clusters, seed=1, tol=0.01).fit(features).transform(features)
        )
        venues = predictions.select(
            *venues.columns, (col("prediction") + 1).alias("cluster_no")
        )

    mean_profile = array(
        *[avg(col("profile")[index]) for index in range(SLOTS_PER_WEEK)]
    )
    clusters = materialize(
        venues.groupBy("cluster_no").agg(
            count("*").alias("n_venues"), mean_profile.alias("mean_profile")
        )
    )
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda share, mean: (share - mean) ** 2
    )
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    # Safe to broadcast: there are at most n_clusters rows.
    clustered_venues = venues.join(broadcast(clusters), "cluster_no")
    return (
        clustered_venues.select(
            "school_id",
            "venue",
            "n_cells",
            "cluster_no",
            squared_distance.alias("squared_distance"),
        ),
        clusters,
    )
