"""Data quality audits of school inputs, and reconciliation of those inputs with the timetable."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators.bookings import (
    explode_by_target,
    compute_export_quality,
    get_valid_bookings,
)
from termloom.operators.calendars import compute_slot_coverage
from termloom.operators.cells import (
    build_cells,
    label_bookings,
    find_overwritten_bookings,
)
from termloom.operators.exports import diff_lessons, missing_headings
from termloom.operators.resources import find_name_variants
from termloom.operators.saved_sheets import classify_cells, reconcile_header_totals
from termloom.operators.schools import days_without_teaching, settings_problems
from termloom.operators.skew import lookup_join
from termloom.operators.timetable import reconcile_hours
from termloom.plans.inputs import read_bookings_and_holidays, read_current_bookings
from termloom.plans.results import result
from termloom.session import materialize
from termloom.settings import DEFAULT_SETTINGS, Settings
from termloom.sources.tables import Inputs, read_table, read_tables


def export_header_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Validate each export's header row against its school's required headings and report all missing ones."""
    return result(
        missing_headings(*read_tables(spark, inputs, "booking_exports", "schools")),
        """export_id bigint, school_id bigint, n_missing int, missing_headings string, first_missing string,
           is_ok boolean""",
    )


def export_quality_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count data quality issues per export and flag whether the dropped trailer row was a real booking."""
    return result(
        compute_export_quality(read_table(spark, inputs, "bookings")),
        """export_id bigint, n_rows bigint, n_no_date bigint, n_bad_time bigint, n_valid bigint,
           trailer_was_booking boolean, n_no_staff bigint, n_no_venue bigint, n_not_positive bigint,
           n_bad_students bigint, n_wrong_weekday bigint""",
    )


def school_settings_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report all validation errors in school settings. A school with a fatal error gets no timetable."""
    problems = settings_problems(
        *read_tables(spark, inputs, "schools", "calendar_pages")
    )
    return result(problems, "school_id bigint, problem string, is_fatal boolean")


def suspension_conflicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List bookings on working days when classes are suspended. Timetables still show these as scheduled."""
    non_teaching_days = days_without_teaching(
        *read_tables(spark, inputs, "schools", "calendar_pages")
    )
    suspended_days = non_teaching_days.filter(
        "is_suspended AND NOT is_weekend AND NOT is_holiday"
    )
    return result(
        lookup_join(
            read_current_bookings(spark, inputs),
            materialize(suspended_days),
            ["school_id", "class_date"],
        ),
        """export_id bigint, row_no bigint, school_id bigint, class_date date, start_min int, end_min int,
           subject string, gp string, venue string, staff string, descriptions string""",
    )


def resource_name_variants(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find teachers and venues that are split across timetable columns by inconsistent name spellings."""
    return result(
        find_name_variants(
            explode_by_target(
                get_valid_bookings(read_table(spark, inputs, "bookings")),
                settings.targets,
            )
        ),
        """school_id bigint, target string, resource string, name_key string, n_variants bigint, n_bookings bigint,
           preferred_name string""",
    )


def overwritten_bookings(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List bookings overwritten in the timetable by a later row, distinguishing duplicates from lost classes."""
    return result(
        find_overwritten_bookings(
            label_bookings(
                get_valid_bookings(read_table(spark, inputs, "bookings", settings)),
                settings,
            )
        ),
        """export_id bigint, row_no bigint, target string, school_id bigint, resource string, class_date date,
           session string, hours double, winner_export_id bigint, winner_row_no bigint, loss_kind string""",
    )


def hours_reconciliation(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile each resource's listed hours, header total and visible hours."""
    raw_bookings, holidays = read_bookings_and_holidays(spark, inputs, settings)
    return result(
        reconcile_hours(
            build_cells(raw_bookings, settings, ["hours"]), holidays, settings
        ),
        """school_id bigint, target string, resource string, listed_hours double, overwritten_hours double,
           off_calendar_hours double, after_cutoff_hours double, closed_hours double, shown_hours double""",
    )


def calendar_coverage(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare all calendar slots with booked slots to find empty slots and bookings outside the calendar."""
    return result(
        compute_slot_coverage(
            build_cells(
                read_table(spark, inputs, "bookings", settings), settings, ["hours"]
            ),
            settings,
        ),
        """school_id bigint, target string, class_date date, session string, coverage string, n_resources bigint,
           hours double, week_no int, date_label string""",
    )


def export_diff(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List lessons added, removed, moved or restaffed between consecutive exports of a booking list."""
    return result(
        diff_lessons(*read_tables(spark, inputs, "bookings", "booking_exports")),
        """export_id bigint, class_date date, subject string, task string, module_code string, gp string,
           previous_export_id bigint, change_kind string, n_before bigint, n_after bigint, time_changed boolean,
           venue_changed boolean, staff_changed boolean""",
    )


def sheet_cell_status(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Unpivot manually edited wide sheets and classify each cell as holiday, leave, booking or free."""
    return result(
        classify_cells(read_table(spark, inputs, "saved_sheets")),
        """sheet_id bigint, row_no bigint, col_no int, school_id bigint, sheet_name string, resource string,
           class_date date, session string, cell_text string, status string""",
    )


def sheet_header_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Parse the header totals of saved sheets and reconcile them with the visible cell values."""
    return result(
        reconcile_header_totals(read_table(spark, inputs, "saved_sheets")),
        """sheet_id bigint, col_no int, resource string, statistic string, header_total bigint,
           visible_total double, unseen_total bigint""",
    )
