"""Parse manually edited, wide-format timetable sheets."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, inline, struct, transform, when, zeroifnull

from termloom.functions.dates import parse_date_label
from termloom.functions.labels import (
    cell_status,
    is_statistic_header,
    parse_statistic_header,
)
from termloom.functions.text import parse_decimal
from termloom.operators.skew import lookup_join
from termloom.session import materialize
from termloom.settings import CALENDAR_HEADERS


def _unpivot(
    rows: DataFrame, sheets: DataFrame, header_predicate: Callable[[Column], Column]
) -> DataFrame:
    """Unpivot the non-calendar columns matching ``header_predicate`` into one row per cell with its ``cell_text``."""
    indexed_headers = transform(
        "cells",
        lambda text, index: struct((index + 1).alias("col_no"), text.alias("header")),
    )
    selected_headers = F.filter(
        indexed_headers,
        lambda column: (column.col_no > len(CALENDAR_HEADERS))
        & header_predicate(column.header),
    )
    headers = materialize(
        sheets.filter(col("row_no") == 1).select(
            "sheet_id", selected_headers.alias("columns")
        )
    )
    return (
        lookup_join(rows, headers, ["sheet_id"])
        .select("*", inline("columns"))
        .withColumn("cell_text", get("cells", col("col_no") - 1))
        .drop("cells", "columns")
    )


def classify_cells(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet row and resource column, classified as holiday, leave, booking or free."""
    data_rows = sheets.filter(col("row_no") > 1).withColumns(
        {"class_date": parse_date_label(get("cells", 0)), "session": get("cells", 1)}
    )
    cells = _unpivot(data_rows, sheets, lambda header: ~is_statistic_header(header))
    return cells.withColumnRenamed("header", "resource").withColumn(
        "status", cell_status(col("cell_text"))
    )


def reconcile_header_totals(sheets: DataFrame) -> DataFrame:
    """Compare each statistic header's total with the sum of the visible values in its column.

    The two differ by design: totals also count bookings on closed days and past the cut-off.
    """
    # Include the header row so that a column with no data rows still appears in the result.
    cells = _unpivot(sheets, sheets, is_statistic_header)
    visible_value = when(col("row_no") > 1, parse_decimal(col("cell_text")))
    return (
        cells.groupBy("sheet_id", "col_no", "header")
        .agg(zeroifnull(F.sum(visible_value)).alias("visible_total"))
        .withColumn("parts", parse_statistic_header(col("header")))
        .select("sheet_id", "col_no", "parts.*", "visible_total")
        .withColumn(
            "unseen_total", col("header_total") - col("visible_total").cast("bigint")
        )
    )
