"""Expand sparse cells into a dense timetable with one row per resource and half-day.

Most slots are free or closed, so the dense rows are never shuffled. Cells are first aggregated into one
*schedule* per resource: an array bounded by the calendar length, regardless of the number of bookings.
Calendar columns are added to the schedules before they are exploded into rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
    zeroifnull,
)

from termloom.functions.arrays import (
    ascending_sequence,
    collect_sparse,
    sparse_to_dense,
)
from termloom.functions.dates import slot_date, slot_number, slot_session
from termloom.operators.calendars import day_columns, is_closed, with_calendar
from termloom.operators.cells import (
    CELL_KEY,
    CELL_VALUE_COLUMNS,
    RESOURCE_KEY,
    SHEET_KEY,
    get_latest_per_cell,
)
from termloom.operators.resources import total_aggregates
from termloom.operators.schools import labelled_by_school, timetable_settings
from termloom.operators.skew import (
    broadcast_if_small,
    lookup_join,
    estimate_partition_count,
)
from termloom.session import materialize
from termloom.settings import (
    CLOSED_MARK,
    DAY_NAMES,
    DEFAULT_SETTINGS,
    SESSIONS,
    SLOTS_PER_WEEK,
    Settings,
)


def _slot_in_range(first_day: Column, n_slots: Column) -> Column:
    slot = slot_number(col("class_date"), col("session"), first_day)
    return when((slot >= 0) & (slot < n_slots), slot)


def visible_slot(settings: Settings) -> Column:
    """Return a row's slot number, or null if its date is outside the timetable's range."""
    return _slot_in_range(lit(settings.first_day), lit(settings.n_slots))


def _aggregate_by_resource(
    cells: DataFrame, slot: Column, carry: Sequence[str] = ()
) -> DataFrame:
    status = col("status") if "status" in cells.columns else lit("booking")
    booked = collect_sparse(
        slot, struct(status.alias("status"), *CELL_VALUE_COLUMNS, *carry)
    )
    return cells.groupBy(*RESOURCE_KEY).agg(booked.alias("booked"), *total_aggregates())


def _materialize_calendars(calendars: DataFrame) -> DataFrame:
    """Materialize calendars that have a ``holidays`` column, and add a broadcast hint if they are small enough."""
    return broadcast_if_small(
        materialize(calendars), 16 * len(calendars.columns) + 4 * size("holidays")
    )


def build_schedules(
    cells: DataFrame,
    holidays: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build one schedule, with totals, for every resource that has a cell on any date.

    ``status`` defaults to "booking" if ``cells`` has no such column. ``carry`` lists additional columns to keep.
    """
    return with_calendar(
        _aggregate_by_resource(cells, visible_slot(settings), carry),
        _materialize_calendars(holidays),
        settings,
    )


def build_schedules_from_school_settings(
    bookings: DataFrame, schools: DataFrame, pages: DataFrame
) -> DataFrame:
    """Build schedules from typed bookings using each school's calendar, pages, targets and label formats."""
    cells = get_latest_per_cell(
        labelled_by_school(bookings, schools), cell=[*CELL_KEY, "first_day", "n_slots"]
    )
    schedules = _aggregate_by_resource(
        cells, _slot_in_range(col("first_day"), col("n_slots"))
    )
    return lookup_join(
        schedules,
        _materialize_calendars(timetable_settings(schools, pages)),
        ["school_id"],
    )


def build_schedules_from_calendars(cells: DataFrame, calendars: DataFrame) -> DataFrame:
    """Build schedules from materialized cells and a materialized table of calendar columns per school_id.

    The cells are counted first so that each partition can be sorted in memory.
    """
    slot_ranges = broadcast_if_small(
        calendars.select("school_id", "first_day", "n_slots")
    )
    n_partitions = estimate_partition_count(cells.sparkSession, cells.count())
    cells_with_ranges = lookup_join(cells, slot_ranges, ["school_id"]).repartition(
        n_partitions, *RESOURCE_KEY
    )
    schedules = _aggregate_by_resource(
        cells_with_ranges, _slot_in_range(col("first_day"), col("n_slots"))
    )
    return lookup_join(schedules, broadcast_if_small(calendars), ["school_id"])


def _display_columns(cell: Column, closed: Column) -> dict[str, Column]:
    """Return a slot's display columns, masking any booking on a closed day."""
    return {
        "status": when(closed, "holiday").otherwise(coalesce(cell.status, lit("free"))),
        "detail": when(closed, CLOSED_MARK).otherwise(cell.detail),
        "hours": when(~closed, cell.hours),
        "students": when(~closed, cell.students),
    }


def explode_schedules(
    schedules: DataFrame,
    keep_cols: Sequence[str] = RESOURCE_KEY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Explode each schedule into one row per slot, with its ``keep_cols`` and the cell's ``carry`` columns."""
    slot = col("slot")
    first_day = col("first_day")
    day = col("class_date")
    columns = day_columns(day, first_day) | _display_columns(col("cell"), col("closed"))
    columns |= {name: when(~col("closed"), col("cell")[name]) for name in carry}
    return (
        schedules.select(
            "*",
            posexplode(sparse_to_dense(col("booked"), col("n_slots"))).alias(
                "slot", "cell"
            ),
        )
        .withColumns(
            {"class_date": slot_date(slot, first_day), "session": slot_session(slot)}
        )
        .withColumn("closed", is_closed(day))
        .select(
            *keep_cols,
            day,
            "session",
            *[column.alias(name) for name, column in columns.items()],
        )
    )


def weekday_columns(settings: Settings) -> list[str]:
    """Return the day column names of ``pivot_by_week``, starting with the weekday of the first day."""
    return [
        DAY_NAMES[(settings.first_day.weekday() + offset) % 7].lower()
        for offset in range(7)
    ]


def pivot_by_week(
    schedules: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per schedule, teaching week and session, with the days of the week as columns."""
    week = col("week_no")
    first_day = col("first_day")
    columns_by_day = {}
    for offset, name in enumerate(weekday_columns(settings)):
        slot = (week - 1) * SLOTS_PER_WEEK + offset * len(SESSIONS) + col("half")
        closed = (slot < col("n_slots")) & is_closed(slot_date(slot, first_day))
        columns_by_day[name] = _display_columns(get("cells", slot), closed)
    return (
        schedules.withColumn("cells", sparse_to_dense(col("booked"), col("n_slots")))
        .select(
            "*",
            explode(ascending_sequence(lit(1), lit(settings.n_weeks))).alias("week_no"),
        )
        .select("*", posexplode(lit(list(SESSIONS))).alias("half", "session"))
        .select(
            *RESOURCE_KEY,
            week,
            "session",
            date_add(first_day, (week - 1) * 7).alias("week_start"),
            *[
                columns["detail"].alias(name)
                for name, columns in columns_by_day.items()
            ],
            sum(
                zeroifnull(columns["hours"]) for columns in columns_by_day.values()
            ).alias("hours"),
        )
    )


def count_changes(schedules: DataFrame, old_schedules: DataFrame) -> DataFrame:
    """Count the timetable rows per sheet that are new or whose display values differ from ``old_schedules``.

    Only changed schedules are exploded, and no dense rows are joined.
    """
    state = struct("booked", "first_day", "n_slots", "weekends", "holidays")
    old_state = col("before")
    slot = col("slot")
    first_day = col("first_day")
    day = slot_date(slot, first_day)
    old_slot = slot + len(SESSIONS) * datediff(first_day, old_state.first_day)

    def build_display_struct(cell: Column, closed: Column) -> Column:
        return struct(
            *[
                value.alias(name)
                for name, value in _display_columns(cell, closed).items()
            ]
        )

    new_values = build_display_struct(col("cell"), is_closed(day))
    old_values = when(
        old_slot.between(0, old_state.n_slots - 1),
        build_display_struct(get("old_cells", old_slot), is_closed(day, old_state)),
    )
    n_changed = when(old_state.isNull(), col("n_slots")).otherwise(
        (slot.isNotNull() & ~new_values.eqNullSafe(old_values)).cast("int")
    )
    cells = when(state != old_state, sparse_to_dense(col("booked"), col("n_slots")))
    return (
        schedules.join(
            old_schedules.select(*RESOURCE_KEY, state.alias("before")).hint("merge"),
            RESOURCE_KEY,
            "left",
        )
        .withColumn(
            "old_cells",
            when(
                state != old_state, sparse_to_dense(old_state.booked, old_state.n_slots)
            ),
        )
        .select("*", posexplode_outer(cells).alias("slot", "cell"))
        .groupBy(*SHEET_KEY)
        .agg(F.sum(n_changed).alias("n_changed"))
    )


def reconcile_hours(
    cells: DataFrame, holidays: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down each resource's listed hours into overwritten, off-calendar, after-cutoff, closed and shown hours."""
    day = col("class_date")
    category = (
        when(
            ~day.between(settings.first_day, settings.last_calendar_day), "off_calendar"
        )
        .when(day > settings.last_shown_day, "after_cutoff")
        .when(is_closed(day), "closed")
        .otherwise("shown")
    )
    return (
        with_calendar(cells, holidays, settings)
        .withColumn("fate", category)
        .groupBy(*RESOURCE_KEY)
        .agg(
            F.sum("listed_hours").alias("listed_hours"),
            (F.sum("listed_hours") - F.sum("hours")).alias("overwritten_hours"),
            *[
                zeroifnull(F.sum(when(col("fate") == name, col("hours")))).alias(
                    f"{name}_hours"
                )
                for name in ("off_calendar", "after_cutoff", "closed", "shown")
            ],
        )
    )
