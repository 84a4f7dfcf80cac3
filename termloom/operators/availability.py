"""Resource availability and utilisation.

These operators answer queries about the dense timetable without materializing it. Each resource's state is an
array of slot numbers whose size is bounded by the calendar.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_min,
    array_position,
    array_prepend,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    count_if,
    datediff,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from termloom.functions.arrays import ascending_sequence
from termloom.functions.dates import slot_date, slot_number, slot_session
from termloom.operators.bookings import ROW_KEY, explode_by_target
from termloom.operators.calendars import is_closed, with_calendar
from termloom.operators.cells import RESOURCE_KEY
from termloom.operators.skew import lookup_join, build_rank_histogram
from termloom.operators.timetable import visible_slot
from termloom.session import materialize
from termloom.settings import DEFAULT_SETTINGS, SESSIONS, SLOTS_PER_WEEK, Settings


def _open_slots(settings: Settings) -> Column:
    """Return the sorted slot numbers, excluding weekends and the row's ``holidays``."""
    first_day = lit(settings.first_day)
    working_slots = expr(
        f"array({', '.join(map(str, settings.working_slots()))})"
    ).cast("array<int>")
    holiday_slots = [
        transform("holidays", lambda day: slot_number(day, lit(session), first_day))
        for session in SESSIONS
    ]
    return array_except(working_slots, concat(*holiday_slots))


def _with_free_slots(
    df: DataFrame, holidays: DataFrame, settings: Settings
) -> DataFrame:
    return (
        with_calendar(df, holidays, settings)
        .select(*df.columns, _open_slots(settings).alias("open_slots"))
        .withColumn("free_slots", array_except("open_slots", "booked_slots"))
    )


def _slot_columns(slot: Column, prefix: str, settings: Settings) -> list[Column]:
    return [
        slot_date(slot, lit(settings.first_day)).alias(f"{prefix}_date"),
        slot_session(slot).alias(f"{prefix}_session"),
    ]


def compute_availability(
    bookings: DataFrame,
    targets: Iterable[str],
    holidays: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate typed bookings to one row per resource, with ``booked_slots``, ``open_slots`` and ``free_slots``."""
    booked_slots = collect_set(visible_slot(settings)).alias("booked_slots")
    return _with_free_slots(
        explode_by_target(bookings, targets).groupBy(*RESOURCE_KEY).agg(booked_slots),
        holidays,
        settings,
    )


def find_free_intervals(
    availability: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each resource's contiguous free intervals. Closed days neither split an interval nor add to its length."""
    # Each interval lies between two boundaries: booked slots or the ends of the timetable. Positions are 1-based
    # indices into open_slots.
    boundaries = array_prepend(array_intersect("open_slots", "booked_slots"), -1)
    position = array_position("open_slots", col("fence"))
    next_position = array_position("open_slots", get("fences", col("index") + 1))
    length = coalesce(next_position, size("open_slots") + 1) - position - 1
    return (
        availability.withColumn("fences", boundaries)
        .select("*", posexplode("fences").alias("index", "fence"))
        .filter(length > 0)
        .select(
            *RESOURCE_KEY,
            "fence",
            *_slot_columns(get("open_slots", position), "first", settings),
            *_slot_columns(get("open_slots", position + length - 1), "last", settings),
            length.cast("int").alias("n_slots"),
        )
        .withColumn(
            "run_no",
            row_number().over(Window.partitionBy(*RESOURCE_KEY).orderBy("fence")),
        )
        .drop("fence")
    )


def find_meeting_slots(
    bookings: DataFrame, holidays: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each module and teaching week, count the half-days when all its staff are free and return the earliest."""
    staff_key = ["school_id", "staff"]
    module_key = ["school_id", "module_code"]
    staff_module_slots = materialize(
        bookings.dropna(subset="staff")
        .groupBy(*staff_key, "module_code")
        .agg(collect_set(visible_slot(settings)).alias("booked_slots"))
    )
    exploded_slot = explode_outer("booked_slots")
    booked_slots = collect_set("slot").alias("booked_slots")
    staff_slots = (
        staff_module_slots.withColumn("slot", exploded_slot)
        .groupBy(*staff_key)
        .agg(booked_slots)
    )
    module_staff = staff_module_slots.filter(col("module_code") != "").drop(
        "booked_slots"
    )
    module_slots = (
        lookup_join(module_staff, staff_slots, staff_key)
        .withColumn("slot", exploded_slot)
        .groupBy(*module_key)
        .agg(booked_slots, count_distinct("staff").alias("n_staff"))
    )
    week_slots = sequence(
        (col("week_no") - 1) * SLOTS_PER_WEEK, col("week_no") * SLOTS_PER_WEEK - 1
    )
    return (
        _with_free_slots(module_slots, holidays, settings)
        .withColumn(
            "week_no", explode(ascending_sequence(lit(1), lit(settings.n_weeks)))
        )
        .withColumn("suitable", array_intersect("free_slots", week_slots))
        .select(
            *module_key,
            "week_no",
            "n_staff",
            size("suitable").alias("n_slots"),
            *_slot_columns(array_min("suitable"), "first", settings),
        )
    )


def propose_makeup_slots(
    current_bookings: DataFrame,
    availability: DataFrame,
    holidays: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """For each class on a closed day, propose the next slot in which both its teacher and its venue are free.

    Proposed slots are not reserved, so two classes may get the same one.
    """
    free_slots = materialize(availability.select(*RESOURCE_KEY, "free_slots"))
    closed_day_bookings = (
        with_calendar(
            current_bookings.dropna(subset=["staff", "venue"]), holidays, settings
        )
        .withColumn("slot", visible_slot(settings))
        .filter(col("slot").isNotNull() & is_closed(col("class_date")))
    )
    for target, resource_col in (("Staff", "staff"), ("Venue", "venue")):
        resource_slots = free_slots.filter(col("target") == target).select(
            "school_id",
            col("resource").alias(resource_col),
            col("free_slots").alias(f"{resource_col}_slots"),
        )
        closed_day_bookings = lookup_join(
            closed_day_bookings, resource_slots, ["school_id", resource_col], "left"
        )
    candidate_slots = F.filter(
        array_intersect("staff_slots", "venue_slots"), lambda slot: slot > col("slot")
    )
    makeup_columns = _slot_columns(col("makeup_slot"), "makeup", settings)
    return (
        closed_day_bookings.withColumn("makeup_slot", array_min(candidate_slots))
        .select(*ROW_KEY, "school_id", "class_date", "staff", "venue", *makeup_columns)
        .withColumn("wait_days", datediff("makeup_date", "class_date"))
    )


def compute_utilisation(
    venue_cells: DataFrame, holidays: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the fraction of each venue's open slots that are booked, and its usage rank within its school."""
    is_shown = col("is_shown")
    venues = (
        with_calendar(venue_cells, holidays, settings)
        .withColumn(
            "is_shown",
            visible_slot(settings).isNotNull() & ~is_closed(col("class_date")),
        )
        .groupBy("school_id", col("resource").alias("venue"))
        .agg(
            count_if(is_shown).alias("booked_slots"),
            count_if(is_shown & (col("session") == "AM")).alias("booked_am"),
            count_if(is_shown & (col("session") == "PM")).alias("booked_pm"),
            zeroifnull(F.sum(when(is_shown, col("hours")))).alias("shown_hours"),
            avg(when(is_shown, col("students"))).alias("mean_students"),
            F.max(when(is_shown, col("students"))).alias("max_students"),
        )
    )
    n_open_slots = size(_open_slots(settings)).cast("bigint").alias("open_slots")
    venues = materialize(
        with_calendar(venues, holidays, settings).select(*venues.columns, n_open_slots)
    )
    ranks = build_rank_histogram(venues, ["school_id"], "booked_slots").select(
        "school_id",
        "booked_slots",
        (col("n_above") + 1).cast("int").alias("usage_rank"),
    )
    ranked_venues = lookup_join(venues, ranks, ["school_id", "booked_slots"])
    return ranked_venues.withColumn(
        "utilisation", try_divide("booked_slots", "open_slots")
    )
