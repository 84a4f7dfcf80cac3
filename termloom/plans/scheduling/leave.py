"""Jobs for staff leave and cover assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from termloom.operators import leave
from termloom.operators.bookings import get_valid_bookings
from termloom.operators.cells import CELL_KEY, CELL_VALUE_COLUMNS, build_cells
from termloom.operators.timetable import build_schedules, explode_schedules
from termloom.plans.inputs import read_bookings_and_holidays
from termloom.plans.results import TIMETABLE_SCHEMA, result
from termloom.session import materialize
from termloom.settings import DEFAULT_SETTINGS, Settings
from termloom.sinks.output import Output
from termloom.sources.tables import Inputs, read_table


def leave_overlay(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Apply manually entered leave to the rebuilt staff timetable and report the classes it displaces.

    Publishes ``staff_timetable``, and ``unmatched_marks`` with each unmatched leave mark and the reason.
    """
    raw_bookings, holidays = read_bookings_and_holidays(spark, inputs, settings)
    leave_marks = leave.extract_leave_marks(read_table(spark, inputs, "saved_sheets"))
    cells = materialize(
        build_cells(raw_bookings, settings.only("Staff")).select(
            *CELL_KEY, *CELL_VALUE_COLUMNS
        )
    )
    match_results = materialize(
        leave.match_leave_marks(leave_marks, cells, holidays, settings)
    )
    valid_marks = match_results.filter(col("problem").isNull())
    timetable = explode_schedules(
        build_schedules(leave.apply_leave_marks(cells, valid_marks), holidays, settings)
    )
    with Output(spark, output_dir).release() as release:
        release.write(
            "unmatched_marks",
            match_results.dropna(subset="problem").select(*CELL_KEY, "problem"),
        )
        release.write("staff_timetable", result(timetable, TIMETABLE_SCHEMA))

    displaced_cells = valid_marks.withColumn(
        "previous_status", when(col("was_booked"), "booking").otherwise("free")
    )
    return result(
        displaced_cells.withColumnsRenamed(
            {
                "resource": "staff",
                "detail": "displaced_detail",
                "hours": "displaced_hours",
            }
        ),
        """school_id bigint, staff string, class_date date, session string, previous_status string,
           displaced_detail string, displaced_hours double""",
    )


def _read_vacancies_and_candidates(
    spark: SparkSession, inputs: Inputs, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    raw_bookings, holidays = read_bookings_and_holidays(spark, inputs, settings)
    leave_marks = leave.extract_leave_marks(read_table(spark, inputs, "saved_sheets"))
    return leave.find_vacancies_and_candidates(
        leave_marks, get_valid_bookings(raw_bookings), holidays, settings
    )


def cover_candidates(
    spark: SparkSession,
    inputs: Inputs,
    settings: Settings = DEFAULT_SETTINGS,
    top: int = 3,
) -> DataFrame:
    """For each class whose teacher is on leave, list the top-ranked available teachers of its subject."""
    return result(
        leave.get_top_candidates(
            *_read_vacancies_and_candidates(spark, inputs, settings), top
        ),
        """school_id bigint, staff string, class_date date, session string, candidate_rank int, subject string,
           candidate string, days_taught bigint""",
    )


def cover_assignment(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign available teachers to cover for staff on leave, with at most one class per teacher per half-day."""
    return result(
        leave.assign_cover(*_read_vacancies_and_candidates(spark, inputs, settings)),
        """school_id bigint, staff string, class_date date, session string, subject string, n_candidates bigint,
           cover_staff string""",
    )
