"""Ingestion jobs for booking lists and workbooks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termloom.operators.bookings import (
    BOOKING_KEY,
    ROW_KEY,
    summarise_duplicates,
    fill_null_text,
    deduplicate_bookings,
    split_bookings,
    get_valid_bookings,
    get_valid_bookings_for_exports,
)
from termloom.operators.exports import LIST_KEY, get_latest_exports
from termloom.operators.schools import labelled_by_school
from termloom.operators.skew import estimate_partition_count
from termloom.operators.workbooks import get_rejected_uploads, parse_workbook_bookings
from termloom.plans.inputs import read_sheet_rows
from termloom.plans.results import result
from termloom.session import materialize
from termloom.settings import DEFAULT_SETTINGS, Settings
from termloom.sinks.output import Output, Release
from termloom.sources.tables import Inputs, read_table, read_tables

_BOOKING_SCHEMA = """
    export_id bigint, row_no bigint, school_id bigint, class_date date, session string, start_min int,
    end_min int, hours double, subject string, task string, module_code string, gp string, venue string,
    staff string, students int"""

_EXPORT_KEY = ["school_id", "export_id"]


def booking_ingest(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw booking lists into a single typed table.

    Publishes ``bookings``, and ``quarantine`` for trailer rows and rows with a missing date or unparseable times.
    """
    valid_bookings, rejected_rows = split_bookings(
        read_table(spark, inputs, "bookings")
    )
    bookings = result(
        fill_null_text(valid_bookings), f"{_BOOKING_SCHEMA}, week_day string"
    )
    with Output(spark, output_dir).release() as release:
        release.write("quarantine", rejected_rows)
        return release.write("bookings", bookings)


def workbook_ingest(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Parse uploaded booking workbooks into a single table, preserving each file's row numbers.

    Reads the XLSX files in ``folder`` if one is given. Publishes ``workbook_rows``, and ``quarantine`` for
    files that are unreadable or have missing headings.
    """
    sheet_rows = read_sheet_rows(spark, inputs, folder)
    with Output(spark, output_dir).release() as release:
        release.write("quarantine", get_rejected_uploads(sheet_rows, settings))
        return release.write(
            "workbook_rows", parse_workbook_bookings(sheet_rows, settings)
        )


def current_bookings(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the valid, deduplicated bookings from the latest export of each booking list.

    The inputs may be the full history or an incremental batch. An export replaces its list in the published
    ``current_bookings`` only if it is newer than the stored export, so stale or replayed exports are ignored.
    """
    raw_bookings, exports = read_tables(spark, inputs, "bookings", "booking_exports")
    with Output(spark, output_dir).release() as release:
        _apply_exports(release, raw_bookings, exports)
        return release.read("current_bookings")


def _repartition_by_source_order(listed: DataFrame, along: Sequence[str]) -> DataFrame:
    if not along:
        return listed
    return listed.repartitionByRange(
        estimate_partition_count(listed.sparkSession, listed.count()), *along, *ROW_KEY
    )


def _build_current_bookings(listed: DataFrame, along: Sequence[str] = ()) -> DataFrame:
    return result(deduplicate_bookings(listed, along=along), _BOOKING_SCHEMA)


def _apply_exports(
    release: Release, raw_bookings: DataFrame, exports: DataFrame
) -> None:
    # A booking in two lists is deduplicated to one row, but must remain if only one list drops it. So listed_bookings
    # stores the lists before deduplication, which is rerun for the schools affected by each batch.
    # senders maps each export to the schools in its rows, so deleting an export reads only those schools' buckets.
    def get_listed_bookings(latest_exports: DataFrame) -> DataFrame:
        return fill_null_text(
            get_valid_bookings_for_exports(
                raw_bookings, latest_exports.select("export_id")
            )
        ).select(*ROW_KEY, *BOOKING_KEY, "students")

    if "lists" not in release:
        lists = release.upsert("lists", get_latest_exports(exports), LIST_KEY)
        listed_bookings = release.create(
            "listed_bookings",
            get_listed_bookings(lists),
            _EXPORT_KEY,
            _repartition_by_source_order,
        )
        release.upsert(
            "senders", listed_bookings.select(*_EXPORT_KEY).distinct(), ["export_id"]
        )
        release.create(
            "current_bookings", listed_bookings, ["school_id"], _build_current_bookings
        )
        return

    stored_lists = release.read(
        "lists", exports.select("school_id").distinct()
    ).withColumnRenamed("export_id", "stored_id")
    is_newer = col("stored_id").isNull() | (col("export_id") > col("stored_id"))
    new_exports = materialize(
        get_latest_exports(exports)
        .join(stored_lists, LIST_KEY, "left")
        .filter(is_newer)
    )
    superseded_ids = new_exports.select(col("stored_id").alias("export_id")).dropna()
    new_bookings = materialize(get_listed_bookings(new_exports))
    superseded_keys = materialize(release.read("senders", among=superseded_ids))
    affected_schools = materialize(
        new_bookings.select("school_id")
        .union(superseded_keys.select("school_id"))
        .distinct()
    )

    release.upsert("lists", new_exports.drop("stored_id"), LIST_KEY)
    release.upsert(
        "senders",
        new_bookings.select(*_EXPORT_KEY).distinct(),
        ["export_id"],
        replaced=superseded_ids,
    )
    release.upsert(
        "listed_bookings", new_bookings, _EXPORT_KEY, replaced=superseded_keys
    )
    listed_bookings = release.read("listed_bookings", among=affected_schools)
    release.upsert(
        "current_bookings",
        _build_current_bookings(listed_bookings),
        ["school_id"],
        replaced=affected_schools,
    )


def distinct_bookings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Deduplicate bookings within and across exports, counting the occurrences of each."""
    return result(
        summarise_duplicates(
            fill_null_text(get_valid_bookings(read_table(spark, inputs, "bookings")))
        ),
        """export_id bigint, row_no bigint, school_id bigint, class_date date, start_min int, end_min int,
           subject string, task string, module_code string, gp string, venue string, staff string,
           n_copies bigint, n_exports bigint, last_export_id bigint""",
    )


def booking_labels(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Label every valid booking for each of its school's configured targets, using that school's label format."""
    raw_bookings, schools = read_tables(spark, inputs, "bookings", "schools")
    return result(
        labelled_by_school(get_valid_bookings(raw_bookings), schools),
        "export_id bigint, row_no bigint, target string, school_id bigint, resource string, detail string",
    )
