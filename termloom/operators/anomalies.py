"""Detect likely data entry errors by comparing bookings with per-school baselines.

Nothing is assumed about term dates, teaching hours or room names; all of it is learned from the school's
own bookings. Baselines use quantiles and modes throughout, so they are robust to the errors being detected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_from_unix_date,
    greatest,
    initcap,
    inline,
    lit,
    max_by,
    mode,
    percentile_approx,
    struct,
    substring,
    trim,
    unix_date,
    when,
)

from termloom.functions.clock import format_clock_time
from termloom.functions.dates import day_name
from termloom.functions.text import name_key
from termloom.operators.bookings import ROW_KEY, SCHOOL_KEY, duration_minutes
from termloom.operators.skew import broadcast_if_small, lookup_join
from termloom.session import materialize

CLASS_COLUMNS = [*SCHOOL_KEY, "subject", "task", "gp"]

# Minimum number of bookings needed to establish a baseline.
MIN_BOOKINGS = 6

# A value is an outlier if another is at least this many times as frequent in the same group.
OUTLIER_RATIO = 10

# Score for values that are invalid regardless of the school's baselines.
IMPOSSIBLE_SCORE = 1000


def detect_anomalies(current_bookings: DataFrame) -> DataFrame:
    """Return one row per booking and anomalous ``field``, with the observed value, the usual value and the reason.

    A ``score`` of 1 is the reporting threshold, and higher is more anomalous. The input must include ``week_day``.
    """
    derived_columns = {
        "day": unix_date("class_date"),
        "day_name": day_name(col("class_date")),
        "week_day": initcap(substring(trim("week_day"), 1, 3)),
        "minutes": duration_minutes(),
    }
    bookings = materialize(
        current_bookings.withColumns(derived_columns).drop(
            "end_min", "session", "hours", "module_code", "staff"
        )
    )
    for join_key, baseline in [
        *_build_numeric_baselines(bookings),
        *_find_rare_venues(bookings),
    ]:
        bookings = lookup_join(
            bookings, broadcast_if_small(materialize(baseline)), join_key, "left"
        )
    return bookings.select(
        *ROW_KEY, *SCHOOL_KEY, inline(array(*_anomaly_checks()))
    ).dropna(subset="field")


def _anomaly_checks() -> list[Column]:
    """Return one expression per field, giving an anomaly struct or null. The baselines must already be joined."""
    day_range, start_range, duration_range, size_range = (
        col(f"usual_{name}") for name in ("days", "starts", "lengths", "sizes")
    )
    start = col("start_min")
    duration = col("minutes")
    regular_start = col("regular_start")

    # A start time or duration that recurs for a class is intentional, however rare it is across the school.
    day_score = _outlier_score(col("day"), day_range, widths=0.5, slack=120)
    start_score = when(
        ~start.eqNullSafe(regular_start),
        _outlier_score(start, start_range, widths=0, slack=120),
    )
    duration_score = when(
        regular_start.isNull(),
        _outlier_score(duration, duration_range, widths=1, slack=60),
    )
    size_score = _outlier_score(col("students"), size_range, widths=6, slack=15)
    weekday_score = when(~col("week_day").isin("", col("day_name")), IMPOSSIBLE_SCORE)

    def check_rare_value(field: str, struct_col: str, reason: str) -> Column:
        return _build_anomaly(
            field, col(struct_col).usual, col(struct_col).score, reason
        )

    return [
        _build_anomaly(
            "class_date",
            date_from_unix_date(day_range[1]),
            day_score,
            "far outside the school's terms",
        ),
        _build_anomaly(
            "start_min",
            format_clock_time(start_range[1]),
            start_score,
            "far outside teaching hours",
            format_clock_time(start),
        ),
        coalesce(
            _build_anomaly(
                "minutes",
                duration_range[1],
                when(duration <= 0, IMPOSSIBLE_SCORE),
                "does not end after it starts",
            ),
            _build_anomaly(
                "minutes",
                duration_range[1],
                duration_score,
                "unusual length for this kind of class",
            ),
        ),
        _build_anomaly(
            "students", size_range[1], size_score, "unusual size for this class"
        ),
        _build_anomaly(
            "week_day", col("day_name"), weekday_score, "weekday and date disagree"
        ),
        coalesce(
            check_rare_value(
                "venue", "stray_spelling", "room usually spelt differently"
            ),
            check_rare_value("venue", "stray_room", "room named only here"),
        ),
    ]


def _build_anomaly(
    field: str,
    expected: Column,
    score: Column,
    reason: str,
    observed: Column | None = None,
) -> Column:
    anomaly = struct(
        lit(field).alias("field"),
        (col(field) if observed is None else observed).cast("string").alias("observed"),
        expected.cast("string").alias("usual"),
        F.round(score.cast("double"), 2).alias("score"),
        lit(reason).alias("reason"),
    )
    return when(score >= 1, anomaly)


def _outlier_score(
    value: Column, quantiles: Column, widths: float, slack: int
) -> Column:
    """Return the distance outside the [low, median, high] range, divided by ``max((high - low) * widths, slack)``."""
    low, high = quantiles[0], quantiles[2]
    return greatest(low - value, value - high) / greatest(
        (high - low) * float(widths), lit(slack)
    )


def _build_numeric_baselines(bookings: DataFrame) -> list[tuple[list[str], DataFrame]]:
    """Return (join key, lookup table) pairs with the baseline ranges of the numeric fields."""

    def require_min_bookings(field: str, aggregate: Column) -> Column:
        return when(count(field) >= MIN_BOOKINGS, aggregate)

    def quantiles(field: str, tail: float) -> Column:
        return require_min_bookings(
            field, percentile_approx(field, [tail, 0.5, 1 - tail])
        )

    def aggregate_by(
        key: list[str], **aggregates: Column
    ) -> tuple[list[str], DataFrame]:
        return key, bookings.groupBy(*key).agg(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()]
        )

    regular_start = require_min_bookings(
        "start_min", mode("start_min", deterministic=True)
    )
    return [
        aggregate_by(
            SCHOOL_KEY,
            usual_days=quantiles("day", 0.05),
            usual_starts=quantiles("start_min", 0.02),
        ),
        aggregate_by([*SCHOOL_KEY, "task"], usual_lengths=quantiles("minutes", 0.05)),
        aggregate_by(
            [*CLASS_COLUMNS, "minutes"],
            usual_sizes=quantiles("students", 0.25),
            regular_start=regular_start,
        ),
    ]


def _find_rare_venues(bookings: DataFrame) -> list[tuple[list[str], DataFrame]]:
    """Return (join key, lookup table) pairs for rare venue spellings and single-use venues."""
    venue_key = [*SCHOOL_KEY, "venue"]
    class_venue_counts = materialize(
        bookings.dropna(subset="venue").groupBy(*CLASS_COLUMNS, "venue").count()
    )
    venue_counts = (
        class_venue_counts.groupBy(*venue_key)
        .agg(F.sum("count").alias("count"))
        .withColumn("name_key", name_key(col("venue")))
    )
    single_use_venues = lookup_join(
        _find_rare_values(class_venue_counts, CLASS_COLUMNS, "venue"),
        venue_counts.filter(col("count") == 1),
        venue_key,
        "left_semi",
    )

    def build_lookup(
        key: list[str], rare_values: DataFrame, struct_col: str
    ) -> tuple[list[str], DataFrame]:
        return key, rare_values.select(*key, struct("usual", "score").alias(struct_col))

    return [
        build_lookup(
            venue_key,
            _find_rare_values(venue_counts, [*SCHOOL_KEY, "name_key"], "venue"),
            "stray_spelling",
        ),
        build_lookup([*CLASS_COLUMNS, "venue"], single_use_venues, "stray_room"),
    ]


def _find_rare_values(counts: DataFrame, group_key: list[str], field: str) -> DataFrame:
    """Return the values that are far less frequent than their group's mode (``usual``), with a ``score``."""
    modes = counts.groupBy(*group_key).agg(
        max_by(field, struct("count", field)).alias("usual"),
        F.max("count").alias("n_usual"),
    )
    score = col("n_usual") / col("count") / OUTLIER_RATIO
    return (
        lookup_join(counts, modes, group_key)
        .withColumn("score", score)
        .filter(col("score") >= 1)
    )
