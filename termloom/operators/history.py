"""Track the version history of timetable cells across exports (SCD Type 2)."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
)

from termloom.operators.bookings import get_valid_bookings
from termloom.operators.cells import CELL_KEY, RESOURCE_KEY, label_bookings
from termloom.operators.skew import lookup_join, number_rows, reduce_together
from termloom.session import materialize
from termloom.settings import DEFAULT_SETTINGS, Settings

# Maximum number of a school's exports in one window partition of a cell's history.
EXPORTS_PER_EPOCH = 50_000

VERSION_COLUMNS = ["version_no", "from_export_id", "to_export_id"]


def build_cell_versions(
    raw: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    exports_per_era: int = EXPORTS_PER_EPOCH,
) -> DataFrame:
    """Build each cell's version history from raw bookings; see ``versions_of``."""
    exports = materialize(raw.select("school_id", "export_id").distinct())
    return versions_of(
        export_labels(get_valid_bookings(raw), settings), exports, exports_per_era
    )


def export_labels(
    bookings: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    along: Sequence[str] = (),
) -> DataFrame:
    """Return the latest label per cell and export from typed bookings. For ``along``, see ``skew.reduce_together``."""
    labelled = label_bookings(bookings, settings)
    latest_detail = max_by("detail", "row_no").alias("detail")
    grouping_key = [*CELL_KEY, "export_id", *along]
    return reduce_together(
        labelled,
        RESOURCE_KEY,
        lambda df: df.groupBy(grouping_key).agg(latest_detail),
        along=along,
    )


def versions_of(
    labels: DataFrame,
    exports: DataFrame,
    exports_per_era: int = EXPORTS_PER_EPOCH,
    along: Sequence[str] = (),
) -> DataFrame:
    """Collapse each cell's consecutive identical labels into versions. ``exports`` holds (school_id, export_id).

    A cell has at most one value per export of its school. Long export histories are split into epochs (the
    ``era`` column) to bound window partition size; versions that span epochs are merged afterwards.
    For ``along``, see ``skew.reduce_together``.
    """
    cell_key = [*CELL_KEY, *along]
    build_versions = partial(_build_epoch_versions, cell=cell_key)
    multi_epoch_schools = (
        exports.groupBy("school_id")
        .count()
        .filter(col("count") > exports_per_era)
        .select("school_id")
    )
    if multi_epoch_schools.isEmpty():
        return reduce_together(
            labels.withColumn("era", lit(0)), RESOURCE_KEY, build_versions, along=along
        ).drop("era")

    numbered = number_rows(exports, ["school_id"], ["export_id"], "export_no")
    epochs = numbered.select(
        *exports.columns, floor((col("export_no") - 1) / exports_per_era).alias("era")
    )
    versions = materialize(build_versions(lookup_join(labels, epochs, exports.columns)))
    single_epoch_versions = lookup_join(
        versions, multi_epoch_schools, ["school_id"], "left_anti"
    ).drop("era")
    combined = single_epoch_versions.unionByName(
        _merge_epochs(
            lookup_join(versions, multi_epoch_schools, ["school_id"], "left_semi"),
            cell_key,
        )
    )
    return (
        combined.repartitionByRange(*along, *CELL_KEY, "version_no")
        if along
        else combined
    )


def get_versions_as_of(history: DataFrame, export_id: Column) -> DataFrame:
    """Return the cell versions active as of an export. Only labels are tracked, so hours and students are null."""
    has_ended = col("to_export_id").isNotNull() & (col("to_export_id") <= export_id)
    active_versions = history.filter((col("from_export_id") <= export_id) & ~has_ended)
    return active_versions.withColumns(
        dict.fromkeys(["hours", "students"], lit(None).cast("int"))
    )


def _build_epoch_versions(labels: DataFrame, cell: Sequence[str]) -> DataFrame:
    history_window = Window.partitionBy(*cell, "era").orderBy("export_id")
    unbounded_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        labels.withColumns(
            {
                "starts_version": ~col("detail").eqNullSafe(
                    lag("detail").over(history_window)
                ),
                "exports_left": count("*").over(unbounded_window)
                - row_number().over(history_window)
                + 1,
            }
        )
        .filter("starts_version")
        .select(
            *cell,
            "era",
            row_number().over(history_window).alias("version_no"),
            "detail",
            col("export_id").alias("from_export_id"),
            lead("export_id").over(history_window).alias("to_export_id"),
            (
                col("exports_left")
                - lead("exports_left", default=0).over(history_window)
            ).alias("n_exports"),
        )
    )


def _merge_epochs(versions: DataFrame, cell: Sequence[str]) -> DataFrame:
    epoch_window = Window.partitionBy(*cell).orderBy("era")
    epoch_boundaries = (
        versions.groupBy(*cell, "era")
        .agg(
            count("*").alias("n_versions"),
            F.min("from_export_id").alias("first_export_id"),
            min_by("detail", "version_no").alias("first_detail"),
            max_by("detail", "version_no").alias("last_detail"),
        )
        .withColumn(
            "continues",
            col("first_detail")
            .eqNullSafe(lag("last_detail").over(epoch_window))
            .cast("int"),
        )
        .select(
            *cell,
            "era",
            (
                F.sum(col("n_versions") - col("continues")).over(epoch_window)
                - col("n_versions")
            ).alias("offset"),
            lead("first_export_id").over(epoch_window).alias("next_export_id"),
        )
    )
    return (
        versions.join(epoch_boundaries, [*cell, "era"])
        .groupBy(
            *cell,
            (col("version_no") + col("offset")).cast("int").alias("version_no"),
            "detail",
        )
        .agg(
            F.min("from_export_id").alias("from_export_id"),
            max_by(coalesce("to_export_id", "next_export_id"), "era").alias(
                "to_export_id"
            ),
            F.sum("n_exports").alias("n_exports"),
        )
    )
