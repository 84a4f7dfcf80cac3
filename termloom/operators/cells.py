"""Build cells, the sparse representation of a timetable: one booking per resource and half-day.

When several bookings map to the same cell, the last one listed wins, even if their times do not overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from termloom.functions.labels import format_label_by_target
from termloom.operators.bookings import (
    ROW_KEY,
    explode_by_target,
    get_extra_columns,
    get_valid_bookings,
)
from termloom.operators.skew import lookup_join, reduce_together
from termloom.settings import DEFAULT_SETTINGS, Settings

SHEET_KEY = ["school_id", "target"]
RESOURCE_KEY = [*SHEET_KEY, "resource"]
SLOT_KEY = ["class_date", "session"]
CELL_KEY = [*RESOURCE_KEY, *SLOT_KEY]
CELL_VALUE_COLUMNS = ["detail", "hours", "students"]


def venue_students(count_students: Column) -> Column:
    """Return the class size for venue cells (0 if ``count_students`` is false), and null for other targets."""
    return when(
        col("target") == "Venue", when(count_students, col("students")).otherwise(0)
    )


def label_bookings(
    bookings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Explode typed bookings by target and add the cell's display values to each row."""
    return explode_by_target(bookings, settings.targets).withColumns(
        {
            "detail": format_label_by_target(
                settings.targets, get_extra_columns(bookings)
            ),
            "students": venue_students(lit(settings.count_students)),
        }
    )


def mask_outside_calendar(
    labelled: DataFrame, columns: Sequence[str], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Set ``columns`` to null outside the timetable's date range to reduce shuffle size."""
    is_in_range = col("class_date").between(settings.first_day, settings.last_shown_day)
    return labelled.withColumns(
        {column: when(is_in_range, col(column)) for column in columns}
    )


def get_latest_per_cell(
    labelled: DataFrame,
    value_columns: Sequence[str] = CELL_VALUE_COLUMNS,
    cell: Sequence[str] = CELL_KEY,
) -> DataFrame:
    """Return one row per cell, with the row key and ``value_columns`` of its latest booking.

    ``n_bookings``, ``listed_hours`` and ``first_row`` aggregate all of the cell's bookings; Spark prunes them
    when unused. A resource's cells end up in one partition, so grouping them needs no further shuffle. The rows
    of a skewed resource are pre-aggregated before the shuffle instead, so a hot cell cannot overload a task.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*cell).agg(
            F.max(struct(*ROW_KEY, *value_columns)).alias("winner"),
            count("*").alias("n_bookings"),
            F.sum("hours").alias("listed_hours"),
            F.min(struct(*ROW_KEY)).alias("first_row"),
        )

    cells = reduce_together(labelled, RESOURCE_KEY, aggregate)
    return cells.select(*cell, "winner.*", "n_bookings", "listed_hours", "first_row")


def build_cells(
    raw: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    value_columns: Sequence[str] = CELL_VALUE_COLUMNS,
    masked_columns: Sequence[str] = (),
) -> DataFrame:
    """Build cells from raw booking rows. Selecting fewer ``value_columns`` avoids rendering and shuffling labels.

    ``masked_columns`` are set to null outside the timetable's date range; see ``mask_outside_calendar``.
    """
    return get_latest_per_cell(
        mask_outside_calendar(
            label_bookings(get_valid_bookings(raw), settings), masked_columns, settings
        ),
        value_columns,
    )


def merge_cells(
    incoming: DataFrame,
    stored: DataFrame | None,
    value_columns: Sequence[str] = CELL_VALUE_COLUMNS,
) -> DataFrame:
    """Compute the upsert of labelled bookings into the stored cells, if any, returning one row per incoming cell.

    ``outcome`` is inserted, updated, or stale if the stored booking is the same or newer.
    ``previous`` holds the stored values. The merge is idempotent and independent of load order.
    """
    fields = [*ROW_KEY, *value_columns]
    latest = col("latest")
    previous = col("previous")
    combined = incoming.select(*CELL_KEY, *fields, lit(False).alias("is_stored"))
    is_stored = col("is_stored")
    if stored is not None:
        combined = combined.union(stored.select(*CELL_KEY, *fields, lit(True)))

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(CELL_KEY).agg(
            F.max(when(~is_stored, struct(fields))).alias("latest"),
            F.max(when(is_stored, struct(fields))).alias("previous"),
        )

    def get_row_key(record: Column) -> Column:
        return struct(*[record[column].alias(column) for column in ROW_KEY])

    is_stale = previous.isNotNull() & (get_row_key(previous) >= get_row_key(latest))
    merged = reduce_together(combined, RESOURCE_KEY, aggregate).filter(
        latest.isNotNull()
    )
    return merged.select(
        *CELL_KEY,
        *[
            when(is_stale, previous[column]).otherwise(latest[column]).alias(column)
            for column in fields
        ],
        when(previous.isNull(), "inserted")
        .when(is_stale, "stale")
        .otherwise("updated")
        .alias("outcome"),
        previous,
    )


def find_overwritten_bookings(labelled: DataFrame) -> DataFrame:
    """Return the labelled bookings overwritten in their cell, with the winning row's key and a ``loss_kind``.

    A ``copy`` has the same label as the winner. An ``overlap`` is a double booking. A ``separate`` class does
    not overlap the winner, and is missing from the timetable only because a cell holds one booking.
    """
    labelled = labelled.select(
        *CELL_KEY, *ROW_KEY, "detail", "start_min", "end_min", "hours"
    ).dropna(subset=CELL_KEY)
    latest = F.max(struct(*ROW_KEY, "detail", "start_min", "end_min"))
    winner = col("winner")

    def add_winner_by_window(df: DataFrame) -> DataFrame:
        return df.withColumn("winner", latest.over(Window.partitionBy(CELL_KEY)))

    def add_winner_by_join(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, df.groupBy(CELL_KEY).agg(latest.alias("winner")), CELL_KEY
        )

    overlaps = (col("start_min") < winner.end_min) & (winner.start_min < col("end_min"))
    loss_kind = (
        when(col("detail") == winner.detail, "copy")
        .when(overlaps, "overlap")
        .otherwise("separate")
    )
    return (
        reduce_together(
            labelled, RESOURCE_KEY, add_winner_by_window, add_winner_by_join
        )
        .filter(
            (col("export_id") != winner.export_id) | (col("row_no") != winner.row_no)
        )
        .withColumns(
            {
                "winner_export_id": winner.export_id,
                "winner_row_no": winner.row_no,
                "loss_kind": loss_kind,
            }
        )
        .drop("winner")
    )
