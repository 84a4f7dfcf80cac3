"""Wide-format timetables, with one row per slot and a group of columns per resource.

Resources differ between schools, so sheet columns cannot be DataFrame columns. Each sheet row is an array of
strings instead, which also lets resource names contain any character. A sheet that exceeds the column limit is
split into *panels*, so row and group sizes stay bounded regardless of how many resources a school has.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    flatten,
    floor,
    lit,
    nullif,
    posexplode,
    sequence,
    when,
)

from termloom.functions.arrays import collect_sparse, sparse_to_dense
from termloom.functions.dates import slot_date, slot_key, slot_session, split_slot_key
from termloom.functions.labels import statistic_header
from termloom.operators.calendars import day_columns, is_closed, with_calendar
from termloom.operators.cells import (
    CELL_VALUE_COLUMNS,
    RESOURCE_KEY,
    SHEET_KEY,
    SLOT_KEY,
)
from termloom.operators.resources import (
    rank_resource_columns,
    total_aggregates,
    with_headers,
)
from termloom.operators.skew import (
    broadcast_if_small,
    lookup_join,
    estimate_partition_count,
)
from termloom.operators.timetable import visible_slot
from termloom.session import materialize
from termloom.settings import CALENDAR_HEADERS, CLOSED_MARK, DEFAULT_SETTINGS, Settings

PANEL_KEY = [*SHEET_KEY, "panel_no"]

# A school's single-panel sheets share a partition. Multi-panel sheets set ``wide_target`` to partition by panel.
_PARTITION_KEY = ["school_id", "wide_target", "panel_no"]
_SORT_COLUMNS = [*PANEL_KEY, "wide_target"]

# Maximum number of columns in a spreadsheet.
MAX_SHEET_COLUMNS = 16_384

SLOT_KEY_HEADER = "slot_key"


def columns_per_resource() -> Column:
    """Return the number of sheet columns per resource: label and hours, plus students for a venue."""
    return when(col("target") == "Venue", 3).otherwise(2)


def _resources_per_panel(n_columns: int) -> Column:
    return floor(n_columns / columns_per_resource()).cast("int")


def _resource_values_array(detail: Column, hours: Column, students: Column) -> Column:
    return F.slice(
        array(detail, hours.cast("string"), students.cast("string")),
        1,
        columns_per_resource(),
    )


def _assign_resource_positions(cells: DataFrame, n_columns: int) -> DataFrame:
    """Return each resource's totals, panel and position, given ``n_columns`` resource columns per panel."""
    index = col("column_rank") - 1
    per_panel = _resources_per_panel(n_columns)
    positioned = rank_resource_columns(cells, *total_aggregates()).withColumns(
        {
            "panel_no": floor(index / per_panel).cast("int") + 1,
            "position": index % per_panel,
        }
    )
    return materialize(
        positioned.select(
            *RESOURCE_KEY, "panel_no", "position", "total_hours", "total_students"
        )
    )


def _build_panels(resources: DataFrame, headers: Column) -> DataFrame:
    return resources.groupBy(*PANEL_KEY).agg(
        flatten(collect_sparse(col("position"), headers).value).alias("headers"),
        count("*").cast("int").alias("n_resources"),
    )


def _find_multi_panel_sheets(resources: DataFrame) -> DataFrame:
    """Return the keys of the few sheets with multiple panels, with ``target`` copied to ``wide_target``."""
    second_panels = resources.filter((col("panel_no") == 2) & (col("position") == 0))
    return broadcast_if_small(
        second_panels.select(*SHEET_KEY, col("target").alias("wide_target"))
    )


def _build_sheet_rows(
    spine: DataFrame, cells: DataFrame, resources: DataFrame, row_key: list[str]
) -> DataFrame:
    """Collect each sheet row's cells into ``booked``, alongside the columns of the matching ``spine`` row.

    One shuffle co-locates the spine and cells by panel, and serves both the aggregation and the output order.
    Cell positions are resolved after that shuffle; only cells of multi-panel sheets need a panel lookup before it.
    Spark eliminates the final sort when the aggregation preserves the preceding sort order.
    """
    group_key = [*_SORT_COLUMNS, *row_key]
    multi_panel_sheets = _find_multi_panel_sheets(resources)
    cell_values = _resource_values_array(col("detail"), col("hours"), col("students"))
    cells = cells.select(*RESOURCE_KEY, *row_key, *CELL_VALUE_COLUMNS).dropna(
        subset=RESOURCE_KEY
    )
    # Each resource has at most one cell per slot, so there are no hot keys.
    n_partitions = estimate_partition_count(cells.sparkSession, cells.count())
    wide_cells, wide_resources = (
        df.join(multi_panel_sheets, SHEET_KEY, "left_semi").repartition(
            n_partitions, *RESOURCE_KEY
        )
        for df in (cells, resources.select(*RESOURCE_KEY, "panel_no"))
    )
    union_inputs = [
        cells.join(multi_panel_sheets, SHEET_KEY, "left_anti").withColumn(
            "panel_no", lit(1)
        ),
        wide_cells.join(wide_resources.hint("shuffle_hash"), RESOURCE_KEY),
        resources.select(*RESOURCE_KEY, "panel_no", col("position").alias("place")),
        spine,
    ]
    spine_aggs = [
        first(name, ignorenulls=True).alias(name)
        for name in spine.columns
        if name not in group_key
    ]
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), union_inputs
        )
        .join(multi_panel_sheets, SHEET_KEY, "left")
        .repartition(n_partitions, *_PARTITION_KEY)
        .withColumn(
            "position",
            F.max("place").over(Window.partitionBy(*_SORT_COLUMNS, "resource")),
        )
        .filter(col("place").isNull())
        .sortWithinPartitions(*group_key)
        .groupBy(*group_key)
        .agg(collect_sparse(col("position"), cell_values).alias("booked"), *spine_aggs)
        .sortWithinPartitions(*group_key)
    )


def _booked_texts() -> Column:
    blank = array_repeat(lit(None).cast("string"), columns_per_resource())
    return flatten(sparse_to_dense(col("booked"), col("n_resources"), blank))


def build_wide_sheets(
    cells: DataFrame,
    holidays: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    n_columns: int = MAX_SHEET_COLUMNS,
) -> DataFrame:
    """Build timetable sheets as (school_id, target, panel_no, row_no, cells, n_panels), sorted within each panel.

    Row 1 is the header and includes the totals. Every panel starts with the calendar columns and has at most
    ``n_columns`` columns. ``n_panels`` is the panel count across all of a school's sheets. ``cells`` is read several
    times, so pass a materialized DataFrame.
    """
    resources = with_headers(
        _assign_resource_positions(cells, n_columns - len(CALENDAR_HEADERS)), settings
    )
    headers = _resource_values_array(
        col("resource"), col("hours_header"), col("students_header")
    )
    visible_cells = cells.withColumn("slot", visible_slot(settings)).dropna(
        subset="slot"
    )
    panel_counts = (
        resources.filter(col("position") == 0)
        .groupBy("school_id")
        .agg(count("*").alias("n_panels"))
    )

    slot = col("slot")
    first_day = lit(settings.first_day)
    day = slot_date(slot, first_day)
    spine = (
        with_calendar(
            lookup_join(
                _build_panels(resources, headers), panel_counts, ["school_id"], "left"
            ),
            holidays,
            settings,
        )
        .withColumn("slot", explode(sequence(lit(-1), col("n_slots") - 1)))
        .withColumns(
            {"headers": when(slot == -1, col("headers")), "closed": is_closed(day)}
        )
        .select(*PANEL_KEY, "slot", "n_panels", "n_resources", "headers", "closed")
    )
    sheet_rows = _build_sheet_rows(spine, visible_cells, resources, ["slot"])

    day_cols = day_columns(day, first_day)
    calendar = array(
        day_cols["date_label"],
        slot_session(slot),
        day_cols["week_no"].cast("string"),
        day_cols["day_name"],
    )
    closed_values = array_repeat(
        lit(CLOSED_MARK), col("n_resources") * columns_per_resource()
    )
    row_values = when(
        slot == -1, concat(lit(list(CALENDAR_HEADERS)), "headers")
    ).otherwise(
        concat(calendar, when(col("closed"), closed_values).otherwise(_booked_texts()))
    )
    return sheet_rows.select(
        *PANEL_KEY, (slot + 2).alias("row_no"), row_values.alias("cells"), "n_panels"
    )


def explode_filled_cells(
    sheets: DataFrame, n_columns: int = MAX_SHEET_COLUMNS
) -> DataFrame:
    """Return one row per non-null cell of ``build_wide_sheets``, numbering columns from 1 across a sheet's panels."""
    n_calendar = len(CALENDAR_HEADERS)
    panel_width = _resources_per_panel(n_columns - n_calendar) * columns_per_resource()
    index = col("index")
    panel_no = col("panel_no")
    return (
        sheets.select(
            *PANEL_KEY, "row_no", posexplode("cells").alias("index", "cell_text")
        )
        .filter(
            col("cell_text").isNotNull() & ((panel_no == 1) | (index >= n_calendar))
        )
        .select(
            *SHEET_KEY,
            "row_no",
            ((panel_no - 1) * panel_width + index + 1).alias("col_no"),
            "cell_text",
        )
    )


def get_sheet_view(
    sheets: DataFrame, school_id: int, target: str, panel_no: int = 1
) -> DataFrame:
    """Return one panel of ``build_wide_sheets`` with its headers as column names, for inspection or downstream use.

    Only the header row is collected to the driver, and its size is bounded by the panel width.
    """
    panel = sheets.filter(
        (sheets.school_id == school_id)
        & (sheets.target == target)
        & (sheets.panel_no == panel_no)
    )
    header = panel.filter(col("row_no") == 1).first()
    if header is None:
        raise LookupError(
            f"School {school_id} has no panel {panel_no} of a {target} sheet"
        )
    columns = [col("cells")[index] for index in range(len(header.cells))]
    return (
        panel.filter(col("row_no") > 1)
        .orderBy("row_no")
        .select(columns)
        .toDF(*header.cells)
    )


def summarise_saved_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return the dimensions, filled cell counts and header totals per sheet of ``sinks.workbooks.read_workbooks``."""
    is_header = col("row_no") == 1
    n_closed = col("n_closed")
    n_booked = col("n_filled") - len(CALENDAR_HEADERS) - n_closed
    header_sum = aggregate(
        "numbers",
        lit(0).cast("bigint"),
        lambda total, number: total + number.cast("bigint"),
    )
    return sheet_rows.groupBy("file_name", "sheet_name").agg(
        F.max("row_no").alias("n_rows"),
        F.max("n_columns").alias("n_columns"),
        F.sum(n_closed).alias("n_holiday_cells"),
        F.sum(when(is_header, 0).otherwise(n_booked)).alias("n_booking_cells"),
        F.sum(when(is_header, header_sum).otherwise(0)).alias("header_sum"),
    )


def pivot_booked_slots(
    cells: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    n_columns: int = MAX_SHEET_COLUMNS,
) -> DataFrame:
    """Pivot cells into sorted (school_id, target, panel_no, cells) rows, without a calendar or masking.

    Each panel has a header, then one row per booked slot that starts with the slot key. Pass materialized ``cells``.
    """
    resources = _assign_resource_positions(cells, n_columns - 1)
    name = col("resource")
    titles = (settings.hours_title, settings.students_title)
    panels = _build_panels(
        resources,
        _resource_values_array(
            name, *[statistic_header(name, title) for title in titles]
        ),
    )
    # The header row has a null slot key, so it sorts first.
    panel_window = (
        Window.partitionBy(*_SORT_COLUMNS)
        .orderBy(*SLOT_KEY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sheet_rows = _build_sheet_rows(panels, cells, resources, SLOT_KEY).withColumn(
        "n_resources", F.max("n_resources").over(panel_window)
    )
    header_row = array_prepend("headers", SLOT_KEY_HEADER)
    slot_row = array_prepend(
        _booked_texts(), slot_key(col("class_date"), col("session"))
    )
    return sheet_rows.select(*PANEL_KEY, coalesce(header_row, slot_row).alias("cells"))


def parse_pivot_cells(raw_cells: DataFrame) -> DataFrame:
    """Parse the slot key and cast the numeric columns of the string cells from ``sinks.pivot_csv.read_pivots``."""
    day, session = split_slot_key(col(SLOT_KEY_HEADER))
    return raw_cells.withColumns(
        {
            "class_date": day,
            "session": session,
            "hours": col("hours").try_cast("decimal(8,2)"),
            "students": nullif("students", lit("")).try_cast("int"),
        }
    )
