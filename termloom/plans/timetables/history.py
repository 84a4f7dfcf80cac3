"""Jobs for cell version history and point-in-time timetable queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from termloom.operators.bookings import SCHOOL_KEY
from termloom.operators.calendars import collect_holiday_lists
from termloom.operators.cells import CELL_KEY
from termloom.operators.history import (
    VERSION_COLUMNS,
    export_labels,
    get_versions_as_of,
    versions_of,
)
from termloom.operators.timetable import build_schedules, explode_schedules
from termloom.plans.results import result
from termloom.plans.timetables.coverage import (
    COVERED,
    bookings_in,
    cover,
    has_same_rules,
    list_booking_files,
    pending_exports,
    read_arrivals,
)
from termloom.settings import DEFAULT_SETTINGS, Settings
from termloom.sinks.output import Output, Release
from termloom.sources.tables import Inputs, read_tables

_HISTORY_SCHEMA = """
    school_id bigint, target string, resource string, class_date date, session string, version_no int,
    detail string, from_export_id bigint, to_export_id bigint, n_exports bigint"""

_LABEL_KEY = [*CELL_KEY, "export_id"]


def cell_history(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain an SCD Type 2 history of every cell, so the timetable can be queried as of any export.

    Publishes ``cell_history``, with versions valid from ``from_export_id`` (inclusive) to ``to_export_id`` (exclusive).
    Each export's cell labels are stored in ``export_labels``, so the input may be the full history or an incremental
    batch. A late-arriving export is merged in export order, and only its school's versions are recomputed.
    """
    output = Output(spark, output_dir)
    raw_bookings, files = read_arrivals(output, inputs, settings)
    with output.release() as release:
        exports = pending_exports(output, raw_bookings, settings, "cell_history")
        exports = cover(
            release, exports, files, settings, ["export_labels", "cell_history"]
        )
        if "cell_history" in release:
            _upsert_history(
                release,
                bookings_in(raw_bookings, exports),
                exports.select(*SCHOOL_KEY).distinct(),
                settings,
            )
        else:
            _create_history(release, bookings_in(raw_bookings, exports), settings)
        return release.read("cell_history")


def _create_history(release: Release, bookings: DataFrame, settings: Settings) -> None:
    def build_history(labels: DataFrame, along: Sequence[str]) -> DataFrame:
        return result(
            versions_of(labels, release.read(COVERED), along=along), _HISTORY_SCHEMA
        )

    labels = release.create(
        "export_labels",
        bookings,
        _LABEL_KEY,
        lambda df, along: export_labels(df, settings, along),
    )
    release.create("cell_history", labels, SCHOOL_KEY, build_history)


def _upsert_history(
    release: Release, bookings: DataFrame, schools: DataFrame, settings: Settings
) -> None:
    release.upsert("export_labels", export_labels(bookings, settings), _LABEL_KEY)
    versions = versions_of(
        release.read("export_labels", among=schools),
        release.read(COVERED, among=schools),
    )
    release.upsert(
        "cell_history", result(versions, _HISTORY_SCHEMA), SCHOOL_KEY, schools
    )


def timetable_as_of(
    spark: SparkSession,
    inputs: Inputs,
    history_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    export_id: int | None = None,
    made_before: date = date(2023, 11, 15),
) -> DataFrame:
    """Reconstruct every teacher's and venue's timetable as of a given export from the stored cell history.

    Uses ``export_id``, defaulting to the latest export before ``made_before``. ``history_dir`` is an output directory
    of ``cell_history``. Bookings are read only if their files have changed, to ingest new exports of any age. If no
    bookings are provided, the history must already cover every listed export up to the requested one.
    """
    exports, schools, pages = read_tables(
        spark, inputs, "booking_exports", "schools", "calendar_pages"
    )
    if export_id is None:
        export_id = (
            exports.filter(col("exported_at").cast("date") < made_before)
            .agg(F.max("export_id"))
            .first()[0]
        )
    as_of = lit(export_id).cast("bigint")
    output = Output(spark, history_dir)
    required_exports = exports.filter(
        col("headings").isNotNull() & (col("export_id") <= as_of)
    )
    if not _is_up_to_date(output, inputs, required_exports, settings):
        cell_history(spark, inputs, output.folder.uri, settings)

    cells = get_versions_as_of(output.read("cell_history"), as_of)
    schedules = build_schedules(
        cells,
        collect_holiday_lists(schools, pages, settings),
        settings,
        carry=VERSION_COLUMNS,
    )
    return result(
        explode_schedules(schedules, carry=VERSION_COLUMNS).withColumn(
            "as_of_export_id", as_of
        ),
        """school_id bigint, target string, resource string, class_date date, session string, as_of_export_id bigint,
           status string, detail string, version_no int, from_export_id bigint, to_export_id bigint""",
    )


def _is_up_to_date(
    output: Output, inputs: Inputs, required_exports: DataFrame, settings: Settings
) -> bool:
    if "cell_history" not in output or not has_same_rules(output, settings):
        return False
    if (files := list_booking_files(output, inputs, settings)) is not None:
        return files.filter("is_new").isEmpty()
    return required_exports.join(
        output.read(COVERED), "export_id", "left_anti"
    ).isEmpty()
