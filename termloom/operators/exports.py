"""Select, validate and diff exports, the files in which schools send booking lists. Each is a full snapshot of a list."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_union,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    get,
    least,
    lit,
    size,
    when,
)

from termloom.operators.bookings import (
    fill_null_text,
    deduplicate_bookings,
    get_valid_bookings_for_exports,
)
from termloom.operators.skew import lookup_join, number_rows
from termloom.session import materialize
from termloom.settings import REQUIRED_HEADINGS

LIST_KEY = ["school_id", "list_name"]
LESSON_KEY = ["class_date", "subject", "task", "module_code", "gp"]


def get_latest_exports(exports: DataFrame) -> DataFrame:
    """Return the latest export of each list. IDs increase with export time, so arrival order does not matter."""
    return exports.groupBy(*LIST_KEY).agg(F.max("export_id").alias("export_id"))


def get_current_bookings(
    raw: DataFrame, exports: DataFrame, carry: Iterable[str] = ()
) -> DataFrame:
    """Return the valid, distinct bookings of each list's latest export. For ``carry``, see ``deduplicate_bookings``."""
    return deduplicate_bookings(
        fill_null_text(
            get_valid_bookings_for_exports(
                raw, get_latest_exports(exports).select("export_id")
            )
        ),
        carry,
    )


def missing_headings(exports: DataFrame, schools: DataFrame) -> DataFrame:
    """For each export, report which of its school's required and timetable target headings are missing."""

    def coalesce_to_empty_array(column: str) -> Column:
        return coalesce(column, array())

    required_headings = schools.select(
        "school_id",
        array_compact(
            array_union(
                coalesce_to_empty_array("required_columns"),
                coalesce_to_empty_array("targets.heading"),
            )
        ).alias("needed"),
    )
    missing = array_except(
        coalesce("needed", lit(list(REQUIRED_HEADINGS))),
        coalesce_to_empty_array("headings"),
    )
    return lookup_join(exports, required_headings, ["school_id"], "left").select(
        "export_id",
        "school_id",
        size(missing).alias("n_missing"),
        array_join(missing, ",").alias("missing_headings"),
        get(missing, 0).alias("first_missing"),
        (size(missing) == 0).alias("is_ok"),
    )


def pair_consecutive_exports(exports: DataFrame) -> DataFrame:
    """Pair each export with its ``previous_export_id`` in the same list, omitting each list's first export."""
    numbered = number_rows(
        exports.select(*LIST_KEY, "export_id"), LIST_KEY, ["export_id"], "export_no"
    )
    previous = numbered.select(
        *LIST_KEY,
        (col("export_no") + 1).alias("export_no"),
        col("export_id").alias("previous_export_id"),
    )
    return numbered.join(previous, [*LIST_KEY, "export_no"]).select(
        "export_id", "previous_export_id"
    )


def diff_lessons(raw: DataFrame, exports: DataFrame) -> DataFrame:
    """Return the lessons added, removed or changed between consecutive exports of a list.

    A lesson's placements are its distinct (time, venue, staff) combinations. They are compared row by row
    through aggregation and never collected into arrays, so a lesson may have any number of them.
    """
    pair_members = pair_consecutive_exports(exports).select(
        col("export_id").alias("after_id"),
        "previous_export_id",
        explode(array("previous_export_id", "export_id")).alias("export_id"),
    )
    diff_key = ["after_id", "previous_export_id", *LESSON_KEY]
    is_after = col("export_id") == col("after_id")
    placements = materialize(
        fill_null_text(get_valid_bookings_for_exports(raw, pair_members))
        .groupBy(*diff_key, "start_min", "end_min", "venue", "staff")
        .agg(bool_or(~is_after).alias("before"), bool_or(is_after).alias("after"))
    )
    is_changed = col("before") != col("after")
    attributes = {
        "time": concat_ws("-", "start_min", "end_min"),
        "venue": col("venue"),
        "staff": col("staff"),
    }
    n_before = col("n_before")
    n_after = col("n_after")
    attribute = col("facet")
    changes = (
        lookup_join(
            placements,
            placements.filter(is_changed).select(*diff_key).distinct(),
            diff_key,
            "left_semi",
        )
        .unpivot(
            [*diff_key, "before", "after"],
            [value.alias(name) for name, value in attributes.items()],
            "facet",
            "value",
        )
        .groupBy(*diff_key, "facet", "value")
        .agg(count_if("before").alias("before"), count_if("after").alias("after"))
        .groupBy(*diff_key)
        .agg(
            *[
                F.sum(when(attribute == "time", col(side))).alias(f"n_{side}")
                for side in ("before", "after")
            ],
            *[
                bool_or((attribute == name) & (least("before", "after") == 0)).alias(
                    name
                )
                for name in attributes
            ],
        )
    )
    return changes.select(
        col("after_id").alias("export_id"),
        *LESSON_KEY,
        "previous_export_id",
        when(n_before == 0, "added")
        .when(n_after == 0, "removed")
        .otherwise("changed")
        .alias("change_kind"),
        n_before,
        n_after,
        *[
            (col(name) & (n_before > 0) & (n_after > 0)).alias(f"{name}_changed")
            for name in attributes
        ],
    )
