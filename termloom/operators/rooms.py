"""Compare class sizes with the capacities in the room register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from termloom.operators.bookings import duration_minutes, has_positive_duration
from termloom.settings import NO_ROOM

ROOM_KEY = ["school_id", "venue"]


def compute_seat_usage(
    current_bookings: DataFrame, room_register: DataFrame
) -> DataFrame:
    """Return one row of occupancy metrics for each booked or registered room.

    Co-taught bookings count as one lesson with their maximum class size. A refitted room uses its latest entry.
    """
    size = col("size")
    seats = col("seats")
    n_lessons = col("n_lessons")
    lessons = (
        current_bookings.filter(
            has_positive_duration() & ~col("venue").isin("", NO_ROOM)
        )
        .groupBy(*ROOM_KEY, "class_date", "start_min", "end_min", "subject")
        .agg(F.max("students").alias("size"))
    )
    # Each room has few distinct class sizes, so pre-aggregate to a histogram to keep busy rooms from skewing the join.
    size_histogram = lessons.groupBy(*ROOM_KEY, "size").agg(
        count("*").alias("n_lessons"), F.sum(duration_minutes()).alias("minutes")
    )
    rooms = room_register.groupBy(*ROOM_KEY).agg(
        F.max(struct("venue_id", "kind", "seats")).alias("entry")
    )
    listing_status = (
        when(col("venue_id").isNull(), "unlisted")
        .when(F.sum(n_lessons).isNull(), "unused")
        .otherwise("used")
    )
    weighted_mean_size = F.sum(size.cast("double") * col("minutes")) / F.sum(
        when(size.isNotNull(), col("minutes"))
    )
    return (
        size_histogram.join(rooms.select(*ROOM_KEY, "entry.*"), ROOM_KEY, "full")
        .groupBy(*ROOM_KEY, "venue_id", "kind", "seats")
        .agg(
            listing_status.alias("listing"),
            zeroifnull(F.sum(n_lessons)).alias("n_lessons"),
            F.max(size).alias("max_students"),
            when(
                seats.isNotNull(), zeroifnull(F.sum(when(size > seats, n_lessons)))
            ).alias("n_overfull"),
            when(seats > 0, weighted_mean_size / seats).alias("occupancy"),
        )
    )
