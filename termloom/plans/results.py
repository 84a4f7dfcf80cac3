"""Shared output schemas and the final schema projection applied by every job."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

TARGET_PARTITION_COLUMNS = ["target"]

CELL_SCHEMA = """
    school_id bigint, target string, resource string, class_date date, session string,
    export_id bigint, row_no bigint, detail string, hours double, students int"""
TIMETABLE_SCHEMA = """
    school_id bigint, target string, resource string, class_date date, session string, date_label string,
    week_no int, day_name string, status string, detail string, hours double, students int"""
TOTALS_SCHEMA = """
    school_id bigint, target string, resource string, n_cells bigint, exact_hours double, total_hours bigint,
    total_students bigint"""
SAVED_SHEET_SCHEMA = """
    sheet_name string, n_rows int, n_columns int, n_holiday_cells bigint, n_booking_cells bigint, header_sum bigint"""


def result(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match a job's output schema, given as a DDL string.

    Hours are exact decimals within the jobs and are only cast to double here.
    """
    return df.to(StructType.fromDDL(schema))
