"""Totals, column order and name variants for resources: the teachers and venues in a timetable's columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from termloom.functions.labels import statistic_header
from termloom.functions.text import name_key
from termloom.operators.cells import RESOURCE_KEY, SHEET_KEY, SLOT_KEY
from termloom.operators.skew import lookup_join, number_rows, build_rank_histogram
from termloom.session import materialize
from termloom.settings import DEFAULT_SETTINGS, Settings


def total_aggregates() -> list[Column]:
    """Return aggregate expressions that total a resource's cells, including cells hidden from the timetable."""
    return [
        count("*").alias("n_cells"),
        F.sum("hours").alias("exact_hours"),
        F.sum("hours").cast("bigint").alias("total_hours"),
        when(col("target") == "Venue", zeroifnull(F.sum("students"))).alias(
            "total_students"
        ),
    ]


def compute_totals(cells: DataFrame) -> DataFrame:
    """Return one row of totals per resource. ``total_hours`` is ``exact_hours`` truncated toward zero."""
    return cells.groupBy(*RESOURCE_KEY).agg(*total_aggregates())


def adjust_totals(totals: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Return incrementally updated totals for resources with changed cells. ``changes`` is from ``cells.merge_cells``."""
    previous = col("previous")
    deltas = changes.groupBy(*RESOURCE_KEY).agg(
        count_if(previous.isNull()).alias("n_cells"),
        F.sum(col("hours") - zeroifnull(previous.hours)).alias("exact_hours"),
        F.sum(zeroifnull("students") - zeroifnull(previous.students)).alias(
            "total_students"
        ),
    )
    stored_totals = (deltas.filter(lit(False)) if totals is None else totals).select(
        *RESOURCE_KEY, struct("*").alias("stored")
    )

    def apply_delta(col_name: str) -> Column:
        return col(col_name) + zeroifnull(col("stored")[col_name])

    return deltas.join(stored_totals, RESOURCE_KEY, "left").select(
        *RESOURCE_KEY,
        apply_delta("n_cells").alias("n_cells"),
        apply_delta("exact_hours").cast("decimal(18,2)").alias("exact_hours"),
        apply_delta("exact_hours").cast("bigint").alias("total_hours"),
        when(col("target") == "Venue", apply_delta("total_students")).alias(
            "total_students"
        ),
    )


def with_headers(totals: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add the headers of each resource's statistic columns, like ``R1(Hours:4)``."""
    resource = col("resource")
    return totals.withColumns(
        {
            "hours_header": statistic_header(
                resource, settings.hours_title, col("total_hours")
            ),
            "students_header": statistic_header(
                resource, settings.students_title, col("total_students")
            ),
        }
    )


def rank_resource_columns(cells: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per resource with its position in the sheet as ``column_rank``, plus any extra aggregates.

    Columns are ordered by first booked slot, then by row order in the booking list, rather than alphabetically.
    """
    resources = cells.groupBy(*RESOURCE_KEY).agg(
        F.min(struct(*SLOT_KEY, "first_row")).alias("first"), *aggregates
    )
    resources = resources.withColumns(
        {
            "first_date": col("first.class_date"),
            "first_session": col("first.session"),
            "first_row": col("first.first_row"),
        }
    ).drop("first")
    return number_rows(
        resources,
        SHEET_KEY,
        ["first_date", "first_session", "first_row"],
        "column_rank",
    ).drop("first_row")


def find_name_variants(target_bookings: DataFrame) -> DataFrame:
    """Return resource names in per-target bookings that differ from another only in case or whitespace."""
    spellings = materialize(
        target_bookings.groupBy(*RESOURCE_KEY)
        .agg(count("*").alias("n_bookings"))
        .withColumn("name_key", name_key(col("resource")))
    )
    variant_groups = (
        spellings.groupBy(*SHEET_KEY, "name_key")
        .agg(
            count("*").alias("n_variants"),
            min_by("resource", struct(-col("n_bookings"), "resource")).alias(
                "preferred_name"
            ),
        )
        .filter(col("n_variants") > 1)
    )
    return lookup_join(spellings, variant_groups, [*SHEET_KEY, "name_key"])


def get_busiest_resources(totals: DataFrame, top_n: int) -> DataFrame:
    """Return each sheet's ``top_n`` resources by hours, including ties, with the sheet's median for comparison."""
    totals = materialize(totals.select(*RESOURCE_KEY, "exact_hours"))
    sheet_window = Window.partitionBy(*SHEET_KEY)
    hours = col("exact_hours")
    n_equal = col("n_equal")
    n_above = col("n_above")
    # A value contributes to the median if its rank range includes the midpoint of the resources sorted by hours.
    midpoint_hours = when(
        col("n_resources").between(2 * n_above, 2 * (n_above + n_equal)), hours
    )
    top_ranks = (
        build_rank_histogram(totals, SHEET_KEY, "exact_hours")
        .withColumn("n_resources", F.sum(n_equal).over(sheet_window))
        .select(
            *SHEET_KEY,
            hours,
            (n_above + 1).alias("load_rank"),
            avg(midpoint_hours).over(sheet_window).alias("median_hours"),
            try_divide(
                hours.cast("double"),
                F.sum(hours * n_equal).over(sheet_window).cast("double"),
            ).alias("hours_share"),
        )
        .filter(col("load_rank") <= top_n)
    )
    return lookup_join(totals, top_ranks, [*SHEET_KEY, "exact_hours"])
