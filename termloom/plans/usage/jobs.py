"""Jobs that report teacher workload and venue utilisation."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import workload
from termloom.operators.availability import compute_utilisation
from termloom.operators.calendars import school_holidays
from termloom.operators.cells import build_cells
from termloom.operators.clashes import daily_peaks
from termloom.operators.resources import get_busiest_resources, compute_totals
from termloom.operators.rooms import compute_seat_usage
from termloom.plans.inputs import read_bookings_and_holidays, read_current_bookings
from termloom.plans.results import result
from termloom.settings import DEFAULT_SETTINGS, Settings
from termloom.sources.tables import Inputs, read_table, read_tables


def venue_utilisation(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of open slots booked for each venue, and rank venues within each school."""
    raw_bookings, holidays = read_bookings_and_holidays(spark, inputs, settings)
    return result(
        compute_utilisation(
            build_cells(raw_bookings, settings.only("Venue"), ["hours", "students"]),
            holidays,
            settings,
        ),
        """school_id bigint, venue string, open_slots bigint, booked_slots bigint, booked_am bigint, booked_pm bigint,
           utilisation double, shown_hours double, mean_students double, max_students int, usage_rank int""",
    )


def seat_occupancy(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare class sizes with the venues table to find rooms that are over capacity, underused, unused or unlisted.

    ``occupancy`` is the mean share of seats taken, weighted by duration, over lessons with a known class size.
    """
    venues = read_table(spark, inputs, "venues")
    return result(
        compute_seat_usage(read_current_bookings(spark, inputs), venues),
        """school_id bigint, venue string, listing string, kind string, seats int, n_lessons bigint, max_students int,
           n_overfull bigint, occupancy double""",
    )


def busiest_resources(
    spark: SparkSession,
    inputs: Inputs,
    settings: Settings = DEFAULT_SETTINGS,
    top: int = 5,
) -> DataFrame:
    """Return each school's busiest teachers and venues, compared with its median load."""
    raw_bookings = read_table(spark, inputs, "bookings", settings)
    return result(
        get_busiest_resources(
            compute_totals(build_cells(raw_bookings, settings, ["hours", "students"])),
            top,
        ),
        """school_id bigint, target string, resource string, load_rank int, exact_hours double, median_hours double,
           hours_share double""",
    )


def staff_weekly_load(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each teacher's minutes per teaching week, with a running total and moving average."""
    return result(
        workload.compute_weekly_load(read_current_bookings(spark, inputs), settings),
        """school_id bigint, staff string, week_no int, n_bookings bigint, taught_minutes bigint,
           running_minutes bigint, change_minutes bigint, mean_4_weeks double""",
    )


def staff_day_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute busy time, idle time and the longest continuous block per teacher and day."""
    return result(
        workload.build_day_profiles(read_current_bookings(spark, inputs)),
        """school_id bigint, staff string, class_date date, first_start_min int, last_end_min int, n_bookings bigint,
           n_blocks int, busy_minutes int, longest_block_minutes int, idle_minutes int, n_venues bigint""",
    )


def peak_concurrency(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each school's daily peak time and the number of rooms it needs concurrently."""
    return result(
        daily_peaks(read_current_bookings(spark, inputs)),
        """school_id bigint, class_date date, peak_bookings bigint, peak_min int, peak_venues bigint,
           peak_students bigint, venues_used bigint""",
    )


def teaching_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Roll up teaching volume by school, module, subject and class type, with subtotals and a grand total."""
    return result(
        workload.compute_volume_rollup(read_current_bookings(spark, inputs)),
        """depth int, school_id bigint, module_code string, subject string, task string, n_bookings bigint,
           taught_minutes bigint, student_minutes bigint, n_staff bigint""",
    )


def holiday_impact(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the teaching time lost per school and holiday."""
    holidays = school_holidays(
        *read_tables(spark, inputs, "schools", "calendar_pages"), settings
    )
    return result(
        workload.compute_lost_teaching(read_current_bookings(spark, inputs), holidays),
        """school_id bigint, holiday_date date, description string, n_bookings bigint, lost_minutes bigint,
           n_staff bigint, n_groups bigint, student_minutes bigint""",
    )


def class_series(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate dated bookings into weekly series, with their skipped weeks and most frequent room and teacher."""
    return result(
        workload.build_weekly_series(read_current_bookings(spark, inputs)),
        """school_id bigint, subject string, task string, module_code string, gp string, day_name string,
           start_min int, end_min int, n_meetings int, first_date date, last_date date, n_skipped int,
           longest_run int, usual_venue string, usual_staff string""",
    )
