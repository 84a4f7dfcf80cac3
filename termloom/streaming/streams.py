"""Streaming queries. Each takes a stream and an output, and returns a writer that only needs a trigger.

Each micro-batch publishes all of its tables in a single release, and batch processing is idempotent. A stream
can therefore be stopped at any time and restarted from its checkpoint, which is stored in the output folder.

No query uses a watermark: exports can arrive weeks late and must still be counted, so late rows are never dropped.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    lit,
    pmod,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from termloom.functions.dates import day_name
from termloom.operators.bookings import (
    ROW_KEY,
    SCHOOL_KEY,
    fill_null_text,
    parse_bookings,
)
from termloom.operators.cells import (
    CELL_KEY,
    CELL_VALUE_COLUMNS,
    RESOURCE_KEY,
    label_bookings,
    get_latest_per_cell,
    merge_cells,
)
from termloom.operators.resources import adjust_totals
from termloom.operators.skew import BROADCAST_KEYS, lookup_join
from termloom.operators.workbooks import (
    has_date_and_times,
    get_rejected_uploads,
    classify_uploads,
    parse_workbook_bookings,
)
from termloom.settings import DEFAULT_SETTINGS, Settings
from termloom.sinks.output import Output, Release
from termloom.sources.uploads import (
    read_first_sheet_rows,
    repartition_files,
    stream_workbook_folder,
)

ALERT_KEY = ["school_id", "class_date", "start_min", "subject", "gp"]

# An export is late if it arrives more than a day after it was created.
ALLOWED_LATENESS_SECONDS = 24 * 60 * 60


def _build_stream_writer(
    stream: DataFrame,
    output: Output,
    process_batch: Callable[[Release, DataFrame], None],
) -> DataStreamWriter:
    def publish_batch(batch: DataFrame, _batch_id: int) -> None:
        with output.release() as release:
            process_batch(release, batch)

    return stream.writeStream.foreachBatch(publish_batch).option(
        "checkpointLocation", f"{output.folder.uri}/_checkpoint"
    )


@contextmanager
def _cache_for_batch(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for one micro-batch. Results materialized as in batch jobs would accumulate in a long-running query."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def workbook_intake(
    uploads: DataFrame, output: Output, settings: Settings = DEFAULT_SETTINGS
) -> DataStreamWriter:
    """Append the rows of incoming workbooks to ``workbook_rows`` and each file's ingestion status to ``ledger``.

    Rejected files are also written to ``quarantine``. Workbooks already in the ledger are never reloaded.
    """
    return _build_stream_writer(
        uploads, output, partial(_load_workbooks, settings=settings)
    )


def build_folder_intake_writer(
    spark: SparkSession,
    folder: str,
    output: Output,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataStreamWriter:
    """Like ``workbook_intake``, for XLSX files arriving in a folder or its subfolders. Zero-byte files are quarantined.

    Each file is read once, when it first appears, so it should only get its final name once it is fully written.
    """
    uploads, list_empty_files = stream_workbook_folder(spark, folder)

    def process_batch(release: Release, batch: DataFrame) -> None:
        with _cache_for_batch(list_empty_files()) as empty_files:
            _load_workbooks(release, batch.union(empty_files), settings)

    return _build_stream_writer(uploads, output, process_batch)


def _load_workbooks(release: Release, batch: DataFrame, settings: Settings) -> None:
    new_uploads = repartition_files(batch, "workbook_id").dropDuplicates(
        ["workbook_id"]
    )
    if "ledger" in release:
        new_uploads = new_uploads.join(
            _get_ingested_ids(release, batch), "workbook_id", "left_anti"
        )
    with ExitStack() as caches:
        sheet_rows = read_first_sheet_rows(
            new_uploads,
            keep=lambda decoded: caches.enter_context(_cache_for_batch(decoded)),
        )
        rows = release.append(
            "workbook_rows", parse_workbook_bookings(sheet_rows, settings)
        )
        n_rows = count("*").alias("n_rows")
        n_usable = count_if(has_date_and_times()).alias("n_usable")
        counts = rows.groupBy("workbook_id").agg(n_rows, n_usable)
        ledger = classify_uploads(sheet_rows, settings).join(
            counts, "workbook_id", "left"
        )
        release.append("ledger", ledger.fillna(0, ["n_rows", "n_usable"]))
        release.append("quarantine", get_rejected_uploads(sheet_rows, settings))


def _get_ingested_ids(release: Release, batch: DataFrame) -> DataFrame:
    """Return the batch's workbook IDs already in the ledger. Out-of-range row groups are pruned; the rest are not shuffled."""
    ids = batch.select("workbook_id")
    workbook_id = col("workbook_id")
    n_ids, min_id, max_id = ids.agg(
        count("*"), F.min(workbook_id), F.max(workbook_id)
    ).first()
    ledger = release.read(
        "ledger", among=broadcast(ids) if n_ids <= BROADCAST_KEYS else ids
    )
    return ledger.filter(workbook_id.between(min_id, max_id)).select(workbook_id)


def live_cells(
    raw: DataFrame, output: Output, settings: Settings = DEFAULT_SETTINGS
) -> DataStreamWriter:
    """Upsert the cells affected by incoming bookings into ``cells``. The result is independent of arrival order.

    The table itself stores the latest record for each cell, so executors keep no state. A batch reads only the buckets
    for its schools. Trailer rows are not dropped, because a stream cannot identify the last row of an export.
    """
    version_columns = [*ROW_KEY, *CELL_VALUE_COLUMNS]

    def process_batch(release: Release, batch: DataFrame) -> None:
        latest_cells = get_latest_per_cell(
            label_bookings(parse_bookings(batch), settings)
        )
        release.upsert(
            "cells",
            latest_cells.select(*CELL_KEY, *version_columns),
            CELL_KEY,
            version=version_columns,
        )

    return _build_stream_writer(raw, output, process_batch)


def live_totals(
    raw: DataFrame, output: Output, settings: Settings = DEFAULT_SETTINGS
) -> DataStreamWriter:
    """Incrementally update each resource's ``totals`` from changes to its cells. Trailer rows are not dropped.

    Retracting an overwritten booking requires the cell's value before the batch, which a streaming aggregation does
    not expose. Per-cell metrics are therefore stored in the ``counted`` table, published together with the totals.
    """
    metric_columns = ["hours", "students"]

    def process_batch(release: Release, batch: DataFrame) -> None:
        incoming = label_bookings(parse_bookings(batch), settings)
        merged = merge_cells(
            incoming,
            release.lookup("counted", batch.select(SCHOOL_KEY).distinct()),
            metric_columns,
        )
        changes = release.upsert(
            "counted",
            merged.filter(col("outcome") != "stale").drop("outcome"),
            CELL_KEY,
        )
        totals = release.lookup("totals", changes.select(SCHOOL_KEY).distinct())
        release.upsert("totals", adjust_totals(totals, changes), RESOURCE_KEY)

    return _build_stream_writer(raw, output, process_batch)


def closed_day_alerts(
    raw: DataFrame,
    holidays: DataFrame,
    output: Output,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataStreamWriter:
    """Append one row to ``alerts`` for each class on a holiday or weekend, in the batch where it first appears.

    ``holidays`` is a materialized result of ``calendars.school_holidays``. A class can reappear at any time, so
    alerts are deduplicated against the table itself to avoid unbounded executor state.
    """
    is_weekend = day_name(col("class_date")).isin(*settings.weekends)
    reason = when(col("description").isNotNull(), "holiday").when(is_weekend, "weekend")

    def process_batch(release: Release, batch: DataFrame) -> None:
        alerts = (
            lookup_join(
                fill_null_text(parse_bookings(batch)),
                holidays,
                ["school_id", "class_date"],
                "left",
            )
            .select(*ALERT_KEY, reason.alias("reason"), "description")
            .dropna(subset="reason")
            .distinct()
        )
        existing_alerts = release.lookup("alerts", batch.select(SCHOOL_KEY).distinct())
        new_alerts = (
            alerts
            if existing_alerts is None
            else alerts.join(existing_alerts, ALERT_KEY, "left_anti")
        )
        release.upsert("alerts", new_alerts, ALERT_KEY)

    return _build_stream_writer(raw, output, process_batch)


def export_activity(
    exports: DataFrame, output: Output, settings: Settings = DEFAULT_SETTINGS
) -> DataStreamWriter:
    """Upsert export counts and arrival delays into ``windows``, grouped by school and the week of ``exported_at``.

    Weeks start on the weekday of the calendar's first day. The state is one small row per school and week.
    """
    export_date = col("exported_at").cast("date")
    week_start = date_sub(
        export_date, pmod(datediff(export_date, lit(settings.first_day)), 7)
    )
    delay = (col("received_at") - col("exported_at")).cast("bigint")
    windows = (
        exports.dropna(subset="exported_at")
        .groupBy("school_id", week_start.alias("week_start"))
        .agg(
            count("*").alias("n_exports"),
            count_if(delay > ALLOWED_LATENESS_SECONDS).alias("n_late"),
            F.max(delay).alias("max_delay_seconds"),
            F.max("export_id").alias("newest_export_id"),
        )
    )

    def process_batch(release: Release, updated_windows: DataFrame) -> None:
        release.upsert("windows", updated_windows, ["school_id", "week_start"])

    return _build_stream_writer(windows, output, process_batch).outputMode("update")
