"""Parse, validate and deduplicate raw booking rows.

Rows are ordered by (export_id, row_no). No operator depends on the physical order of its input.
"""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, max_by, min_by, struct, when

from termloom.functions.clock import (
    hours_between,
    is_clock_time,
    minutes_of_day,
    session_of,
)
from termloom.functions.dates import day_name
from termloom.functions.labels import select_by_target, heading_value
from termloom.functions.text import parse_class_size
from termloom.operators.skew import (
    broadcast_if_small,
    with_membership_flag,
    lookup_join,
    reduce_together,
)
from termloom.session import materialize
from termloom.settings import EXTRA_COLUMNS_FIELD, HEADING_COLUMNS
from termloom.sources.tables import InputError

ROW_KEY = ["export_id", "row_no"]
SCHOOL_KEY = ["school_id"]

# Deduplication key: bookings that match on these columns are duplicates.
BOOKING_KEY = [
    "school_id",
    "class_date",
    "start_min",
    "end_min",
    "subject",
    "task",
    "module_code",
    "gp",
    "venue",
    "staff",
]

# Grouping in this order keeps a class's weekly rows adjacent, which improves downstream file and shuffle compression.
_SUBJECT_KEY = [*SCHOOL_KEY, "subject"]
_SERIES_ORDER = [
    *_SUBJECT_KEY,
    "task",
    "module_code",
    "gp",
    "venue",
    "staff",
    "start_min",
    "end_min",
    "class_date",
]


def _has_valid_times() -> Column:
    return is_clock_time(col("start_time")) & is_clock_time(col("end_time"))


def with_measures(bookings: DataFrame) -> DataFrame:
    """Derive session and hours from start_min and end_min, and parse students as a number."""
    start, end = col("start_min"), col("end_min")
    return bookings.withColumnRenamed("students", "students_text").withColumns(
        {
            "session": session_of(start),
            "hours": hours_between(start, end),
            "students": parse_class_size(col("students_text")),
        }
    )


def parse_bookings(raw: DataFrame) -> DataFrame:
    """Parse rows that have a date and valid times into typed bookings. Text columns are left unchanged."""
    return with_measures(
        raw.filter(col("class_date").isNotNull() & _has_valid_times())
        .withColumns(
            {
                "class_date": col("class_date").cast("date"),
                "start_min": minutes_of_day(col("start_time")),
                "end_min": minutes_of_day(col("end_time")),
            }
        )
        .drop("start_time", "end_time")
    )


def split_bookings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into valid bookings and rejected rows with a reason: trailer, no_date or bad_time.

    An export's last row is expected to be a footer and is always rejected as a trailer. The date filter already drops
    real footers, so bookings are checked only against the few dated trailers. Only rejected rows join to all trailers.
    """
    is_dated = max_by(col("class_date").isNotNull(), "row_no").alias("is_dated")
    trailers = materialize(
        raw.groupBy("export_id").agg(F.max("row_no").alias("row_no"), is_dated)
    )
    flagged = with_membership_flag(
        raw, trailers.filter("is_dated").select(*ROW_KEY), "is_last"
    )
    is_last = col("is_last")
    has_no_date = col("class_date").isNull()
    reason = (
        when(col("is_dated").isNotNull(), "trailer")
        .when(has_no_date, "no_date")
        .otherwise("bad_time")
    )
    rejected = flagged.filter(is_last | has_no_date | ~_has_valid_times()).join(
        trailers, ROW_KEY, "left"
    )
    return parse_bookings(flagged.filter(~is_last).drop(is_last)), rejected.select(
        *raw.columns, reason.alias("reason")
    )


def get_valid_bookings(raw: DataFrame) -> DataFrame:
    """Return the typed bookings, excluding each export's last row; see ``split_bookings``."""
    return split_bookings(raw)[0]


def get_valid_bookings_for_exports(raw: DataFrame, exports: DataFrame) -> DataFrame:
    """Return the valid bookings of ``exports``, including its extra columns. Bookings are joined only once."""
    export_bounds = materialize(
        raw.groupBy("export_id")
        .agg(F.max("row_no").alias("last_row_no"))
        .join(exports, "export_id")
    )
    joined = lookup_join(raw, broadcast_if_small(export_bounds), ["export_id"])
    return parse_bookings(
        joined.filter(col("row_no") < col("last_row_no")).drop("last_row_no")
    )


def fill_null_text(bookings: DataFrame) -> DataFrame:
    """Fill null descriptive columns with empty strings. A null venue or staff means unassigned and is preserved."""
    return bookings.fillna("", ["subject", "task", "week_day", "module_code", "gp"])


def has_positive_duration() -> Column:
    """Return whether a booking ends after it starts."""
    return col("end_min") > col("start_min")


def duration_minutes() -> Column:
    """Return a booking's duration in minutes."""
    return col("end_min") - col("start_min")


def get_extra_columns(bookings: DataFrame) -> Column | None:
    """Return the map of extra columns, or None if the bookings were read without any."""
    return col(EXTRA_COLUMNS_FIELD) if EXTRA_COLUMNS_FIELD in bookings.columns else None


def with_resource(bookings: DataFrame, targets: Collection[str]) -> DataFrame:
    """Add ``resource`` from the heading named in ``target``, and drop rows where it is null."""
    extra_columns = get_extra_columns(bookings)
    if extra_columns is None and (
        missing_targets := [
            target for target in targets if target not in HEADING_COLUMNS
        ]
    ):
        raise InputError(
            f"The bookings have no target {', '.join(missing_targets)}; read them with the same settings"
        )
    resource = select_by_target(
        {target: heading_value(target, extra_columns) for target in targets}
    )
    return bookings.withColumn("resource", resource).filter(col("resource").isNotNull())


def explode_by_target(bookings: DataFrame, targets: Iterable[str]) -> DataFrame:
    """Return one row per booking and target with a non-null resource, so all timetables share a single scan."""
    targets = list(targets)
    target = lit(targets[0]) if len(targets) == 1 else explode(lit(targets))
    return with_resource(bookings.withColumn("target", target), targets)


def compute_export_quality(raw: DataFrame) -> DataFrame:
    """Count the data quality issues in each export, excluding its trailer.

    Counting all rows and then subtracting the last row's contribution takes a single pass and avoids a join.
    """
    class_date = col("class_date").cast("date")
    is_valid = col("is_valid")
    checks = {
        "n_no_date": class_date.isNull(),
        "n_bad_time": class_date.isNotNull() & ~is_valid,
        "n_valid": is_valid,
        "n_no_staff": is_valid & col("staff").isNull(),
        "n_no_venue": is_valid & col("venue").isNull(),
        "n_not_positive": is_valid
        & (minutes_of_day(col("end_time")) <= minutes_of_day(col("start_time"))),
        "n_bad_students": is_valid
        & col("students").isNotNull()
        & parse_class_size(col("students")).isNull(),
        "n_wrong_weekday": is_valid & (col("week_day") != day_name(class_date)),
    }
    counts = [(F.sum(name) - max_by(name, "row_no")).alias(name) for name in checks]
    return (
        raw.withColumn("is_valid", class_date.isNotNull() & _has_valid_times())
        .select(
            *ROW_KEY,
            *[
                when(check, 1).otherwise(0).alias(name)
                for name, check in checks.items()
            ],
        )
        .groupBy("export_id")
        .agg(
            count("*").alias("n_rows"),
            (max_by("n_valid", "row_no") == 1).alias("trailer_was_booking"),
            *counts,
        )
    )


def summarise_duplicates(bookings: DataFrame) -> DataFrame:
    """Return one row per distinct booking, with its first occurrence, occurrence count and export count."""

    def aggregate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*_SERIES_ORDER, "export_id")
            .agg(F.min("row_no").alias("first_row_no"), count("*").alias("n_rows"))
            .withColumnRenamed("export_id", "listed_in")
            .groupBy(*BOOKING_KEY)
            .agg(
                F.min("listed_in").alias("export_id"),
                min_by("first_row_no", "listed_in").alias("row_no"),
                F.sum("n_rows").alias("n_copies"),
                count("*").alias("n_exports"),
                F.max("listed_in").alias("last_export_id"),
            )
        )

    return reduce_together(bookings, _SUBJECT_KEY, aggregate)


def deduplicate_bookings(
    bookings: DataFrame, carry: Iterable[str] = (), along: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate bookings, keeping the latest row of each. ``carry`` lists additional columns to keep from that row.

    For ``along``, see ``skew.reduce_together``.
    """
    start, end = col("start_min"), col("end_min")
    latest = F.max(struct(*ROW_KEY, "students", *carry)).alias("last")
    deduplicated = reduce_together(
        bookings,
        _SUBJECT_KEY,
        lambda df: df.groupBy(*_SERIES_ORDER, *along).agg(latest),
        along=along,
    )
    measures = session_of(start).alias("session"), hours_between(start, end).alias(
        "hours"
    )
    return deduplicated.select(*BOOKING_KEY, "last.*", *measures)
