"""Backfill jobs that replay a stored table through a streaming query in several batches (``deliveries``).

A backfill produces the output and checkpoint from which the live query resumes, reading from the output's
``arrivals`` folder. Every source row is replayed unchanged. Rerunning a job on the same output first completes
any batches left by an interrupted run, then processes the rows whose keys have not been ingested yet.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from termloom.operators.calendars import school_holidays
from termloom.plans.results import CELL_SCHEMA, TOTALS_SCHEMA, result
from termloom.session import materialize, task_count
from termloom.settings import DEFAULT_SETTINGS, Settings
from termloom.sinks.output import Output
from termloom.sources.tables import Inputs, read_stream, read_table, read_tables
from termloom.streaming import streams

ARRIVALS = "arrivals"
DELIVERIES = 3

_ROW_KEYS = {
    "bookings": ["export_id", "row_no"],
    "booking_exports": ["export_id"],
    "workbooks": ["workbook_id"],
}


def _session_sized_for(df: DataFrame) -> SparkSession:
    """Return a copy of the session with its shuffle partition count sized for ``df``.

    Adaptive query execution cannot resize streaming state, and the first micro-batch fixes the count permanently.
    """
    spark = df.sparkSession
    stream_session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            stream_session.conf.set(name, value)
    stream_session.conf.set("spark.sql.shuffle.partitions", task_count(df))
    return stream_session


def _backfill(
    spark: SparkSession,
    inputs: Inputs,
    table: str,
    query: Callable[..., DataStreamWriter],
    output_dir: str | None,
    deliveries: int,
) -> Output:
    """Hash-partition a table's new rows into ``deliveries`` batches and run the query to completion on each."""
    source_df = read_table(spark, inputs, table)
    output = Output(spark, output_dir)
    key_columns = _ROW_KEYS[table]
    folder = output.folder
    staging = Output(spark, f"{output.folder.uri}/backfill")
    arrivals_path = f"{folder.uri}/{ARRIVALS}"
    folder.make(ARRIVALS)
    writer = query(
        read_stream(_session_sized_for(source_df), arrivals_path, table), output=output
    ).trigger(availableNow=True)

    def process_staged_batches() -> None:
        staged_path = staging.paths(table)[0].removeprefix(f"{folder.uri}/")
        pending_batches = [
            name
            for name in folder.names_in(staged_path)
            if name.startswith("delivery=")
        ]
        for name in pending_batches:
            folder.move(
                f"{staged_path}/{name}",
                f"{ARRIVALS}/backfill-{staging.n_releases}-{name.replace('=', '-')}",
            )
            writer.start().awaitTermination()
        if not pending_batches:
            # An empty batch completes any interrupted micro-batch and creates the tables if there are no rows.
            source_df.filter(lit(False)).write.parquet(arrivals_path, mode="append")
            writer.start().awaitTermination()

    new_df = source_df
    if table in staging:
        process_staged_batches()
        ingested_df = spark.read.schema(source_df.schema).parquet(
            arrivals_path, recursiveFileLookup=True
        )
        new_df = source_df.join(ingested_df, key_columns, "left_anti")
    with staging.release() as release:
        release.write(
            table,
            new_df.withColumn("delivery", pmod(xxhash64(*key_columns), deliveries)),
            ["delivery"],
        )
    process_staged_batches()
    return output


def stream_workbook_intake(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    deliveries: int = DELIVERIES,
    folder: str | None = None,
) -> DataFrame:
    """Ingest each workbook exactly once as it arrives and return the ledger of ingestion outcomes.

    If ``folder`` is set, read the XLSX files added to it since the last run instead of the workbooks table.
    """
    if folder:
        output = Output(spark, output_dir)
        streams.build_folder_intake_writer(spark, folder, output, settings).trigger(
            availableNow=True
        ).start().awaitTermination()
    else:
        query = partial(streams.workbook_intake, settings=settings)
        output = _backfill(spark, inputs, "workbooks", query, output_dir, deliveries)
    return result(
        output.read("ledger"),
        "workbook_id bigint, school_id bigint, outcome string, n_rows bigint, n_usable bigint",
    )


def stream_booking_cells(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Incrementally update timetable cells from booking rows, which may arrive out of order."""
    query = partial(streams.live_cells, settings=settings)
    return result(
        _backfill(spark, inputs, "bookings", query, output_dir, deliveries).read(
            "cells"
        ),
        CELL_SCHEMA,
    )


def stream_resource_totals(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain running totals per teacher and venue, retracting the contributions of overwritten bookings."""
    query = partial(streams.live_totals, settings=settings)
    return result(
        _backfill(spark, inputs, "bookings", query, output_dir, deliveries).read(
            "totals"
        ),
        TOTALS_SCHEMA,
    )


def stream_closed_day_alerts(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Emit one alert per class booked on a weekend or holiday, as booking rows arrive."""
    holidays = materialize(
        school_holidays(
            *read_tables(spark, inputs, "schools", "calendar_pages"), settings
        )
    )
    query = partial(streams.closed_day_alerts, holidays=holidays, settings=settings)
    return result(
        _backfill(spark, inputs, "bookings", query, output_dir, deliveries).read(
            "alerts"
        ),
        """school_id bigint, class_date date, start_min int, subject string, gp string, reason string,
           description string""",
    )


def stream_export_activity(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Aggregate export activity per school and week, including late-arriving files."""
    query = partial(streams.export_activity, settings=settings)
    return result(
        _backfill(spark, inputs, "booking_exports", query, output_dir, deliveries).read(
            "windows"
        ),
        """school_id bigint, week_start date, n_exports bigint, n_late bigint, max_delay_seconds bigint,
           newest_export_id bigint""",
    )
