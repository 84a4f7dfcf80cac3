"""Teaching workload metrics. All operators take the current bookings as input."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    bit_count,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    greatest,
    grouping_id,
    lit,
    min_by,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from termloom.functions.clock import merge_spans
from termloom.functions.dates import day_name, week_number
from termloom.operators.bookings import duration_minutes, has_positive_duration
from termloom.operators.skew import lookup_join
from termloom.settings import DEFAULT_SETTINGS, Settings

SERIES_KEY = [
    "school_id",
    "subject",
    "task",
    "module_code",
    "gp",
    "day_name",
    "start_min",
    "end_min",
]
ROLLUP_LEVELS = ["school_id", "module_code", "subject", "task"]


def _student_minutes() -> Column:
    return zeroifnull(F.sum(duration_minutes().cast("bigint") * col("students"))).alias(
        "student_minutes"
    )


def compute_weekly_load(
    current_bookings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each teacher's weekly minutes, with running total, week-over-week change and four-week rolling mean.

    The windows use range frames over week numbers, so a week without classes counts as zero without needing a row.
    """
    staff_window = Window.partitionBy("school_id", "staff").orderBy("week_no")

    def sum_minutes(start: int, end: int) -> Column:
        return zeroifnull(
            F.sum("taught_minutes").over(staff_window.rangeBetween(start, end))
        )

    return (
        current_bookings.filter(col("staff").isNotNull() & has_positive_duration())
        .groupBy(
            "school_id",
            "staff",
            week_number(col("class_date"), lit(settings.first_day)).alias("week_no"),
        )
        .agg(
            count("*").alias("n_bookings"),
            F.sum(duration_minutes()).alias("taught_minutes"),
        )
        .withColumns(
            {
                "running_minutes": sum_minutes(Window.unboundedPreceding, 0),
                "change_minutes": col("taught_minutes") - sum_minutes(-1, -1),
                "mean_4_weeks": sum_minutes(-3, 0) / 4,
            }
        )
    )


def build_day_profiles(current_bookings: DataFrame) -> DataFrame:
    """Summarise each teacher's working day, merging overlapping or adjacent classes into blocks.

    Only distinct time spans are collected, so the array size is bounded by the possible start and end times in a day.
    """
    block_lengths = transform(
        merge_spans(col("spans")), lambda block: block.end_min - block.start_min
    )
    return (
        current_bookings.filter(col("staff").isNotNull() & has_positive_duration())
        .groupBy("school_id", "staff", "class_date")
        .agg(
            F.min("start_min").alias("first_start_min"),
            F.max("end_min").alias("last_end_min"),
            count("*").alias("n_bookings"),
            count_distinct("venue").alias("n_venues"),
            collect_set(struct("start_min", "end_min")).alias("spans"),
        )
        .withColumn("lengths", block_lengths)
        .withColumns(
            {
                "n_blocks": size("lengths"),
                "busy_minutes": aggregate(
                    "lengths", lit(0), lambda total, length: total + length
                ),
                "longest_block_minutes": array_max("lengths"),
            }
        )
        .withColumn(
            "idle_minutes",
            col("last_end_min") - col("first_start_min") - col("busy_minutes"),
        )
        .drop("spans", "lengths")
    )


def compute_volume_rollup(current_bookings: DataFrame) -> DataFrame:
    """Roll up teaching volume by school, module, subject and task. ``depth`` is a row's number of grouping levels."""
    additive_measures = ("n_bookings", "taught_minutes", "student_minutes")
    # Pre-aggregate to one row per leaf group and teacher so that the rollup expands far fewer rows.
    return (
        current_bookings.filter(has_positive_duration())
        .groupBy(*ROLLUP_LEVELS, "staff")
        .agg(
            count("*").alias("n_bookings"),
            F.sum(duration_minutes()).alias("taught_minutes"),
            _student_minutes(),
        )
        .withColumn("staff_school", col("school_id"))
        .rollup(*ROLLUP_LEVELS)
        .agg(
            (len(ROLLUP_LEVELS) - bit_count(grouping_id())).alias("depth"),
            *[F.sum(measure).alias(measure) for measure in additive_measures],
            count_distinct("staff_school", "staff").alias("n_staff"),
        )
    )


def compute_lost_teaching(
    current_bookings: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Aggregate the teaching booked on each holiday from ``calendars.school_holidays``, defaulting to zero."""
    join_keys = ["school_id", "class_date"]
    holiday_totals = (
        lookup_join(
            current_bookings.filter(has_positive_duration()),
            holidays.select(*join_keys),
            join_keys,
            "left_semi",
        )
        .groupBy(*join_keys)
        .agg(
            count("*").alias("n_bookings"),
            F.sum(duration_minutes()).alias("lost_minutes"),
            count_distinct("staff").alias("n_staff"),
            count_distinct(nullif("gp", lit(""))).alias("n_groups"),
            _student_minutes(),
        )
    )
    return (
        holidays.join(holiday_totals, join_keys, "left")
        .fillna(0)
        .withColumnRenamed("class_date", "holiday_date")
    )


def build_weekly_series(current_bookings: DataFrame) -> DataFrame:
    """Group dated bookings into weekly series, with their skipped weeks and most frequent venue and teacher."""
    roles = ("venue", "staff")
    name, dates = col("name"), col("dates")

    def get_most_frequent(role: str) -> Column:
        sort_key = when(
            (col("role") == role) & name.isNotNull(), struct(-col("n_dates"), name)
        )
        return min_by(name, sort_key).alias(f"usual_{role}")

    return (
        current_bookings.withColumn("day_name", day_name(col("class_date")))
        .unpivot([*SERIES_KEY, "class_date"], list(roles), "role", "name")
        .groupBy(*SERIES_KEY, "role", name)
        .agg(collect_set("class_date").alias("dates"))
        .select(
            *SERIES_KEY,
            "role",
            name,
            size(dates).alias("n_dates"),
            explode(dates).alias("class_date"),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_set("class_date")).alias("dates"),
            *map(get_most_frequent, roles),
        )
        .withColumns(
            {
                "n_meetings": size(dates),
                "first_date": array_min(dates),
                "last_date": array_max(dates),
            }
        )
        .withColumns(
            {
                "n_skipped": (datediff("last_date", "first_date") / 7).cast("int")
                + 1
                - col("n_meetings"),
                "longest_run": _longest_weekly_run(dates),
            }
        )
        .drop("dates")
    )


def _longest_weekly_run(dates: Column) -> Column:
    def build_state(day: Column, run_length: Column, longest: Column) -> Column:
        return struct(
            day.alias("day"), run_length.alias("run"), longest.alias("longest")
        )

    def update_state(acc: Column, day: Column) -> Column:
        run_length = when(datediff(day, acc.day) == 7, acc.run + 1).otherwise(1)
        return build_state(day, run_length, greatest(run_length, acc.longest))

    return aggregate(
        dates, build_state(lit(None).cast("date"), lit(0), lit(0)), update_state
    ).longest
