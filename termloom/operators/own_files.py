"""Operators for timetabling a workbook with the uploading school's own settings and PDF calendar."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
)

from termloom.operators.bookings import SCHOOL_KEY
from termloom.operators.schools import (
    calendar_problems,
    counts_students,
    first_per_heading,
)
from termloom.operators.skew import lookup_join


def get_latest_readable_files(files: DataFrame, parse_results: DataFrame) -> DataFrame:
    """Return the ``file_id`` of the latest PDF with no problem in ``parse_results``, per school (including null)."""
    readable_files = files.join(
        parse_results.dropna(subset="problem"), "file_id", "left_anti"
    )
    return readable_files.groupBy(*SCHOOL_KEY).agg(
        F.max(struct("received_at", "file_id")).file_id.alias("file_id")
    )


def get_requested_targets(
    headers: DataFrame, schools: DataFrame, extra_targets: Mapping[str, str]
) -> DataFrame:
    """Return one row per workbook header row and target, appending ``extra_targets`` to the school's own targets."""
    extra_array = array(
        *[struct(lit(heading), lit(text)) for heading, text in extra_targets.items()]
    )
    all_targets = concat(
        coalesce("targets", array()),
        extra_array.cast(schools.schema["targets"].dataType),
    )
    school_targets = schools.withColumn("targets", all_targets).select(
        *SCHOOL_KEY,
        counts_students().alias("count_students"),
        inline(first_per_heading())
    )
    return lookup_join(
        headers, school_targets.withColumnRenamed("heading", "target"), SCHOOL_KEY
    )


def find_upload_problems(
    headers: DataFrame,
    requested_targets: DataFrame,
    schools: DataFrame,
    calendars: DataFrame,
) -> DataFrame:
    """Return problems affecting requested timetables. A fatal one blocks all timetables for the school or workbook."""

    def tag_problem(
        df: DataFrame, problem_code: str, is_fatal: bool, *detail_cols: str
    ) -> DataFrame:
        return df.select(
            *SCHOOL_KEY,
            *detail_cols,
            lit(problem_code).alias("problem"),
            lit(is_fatal).alias("is_fatal")
        )

    missing_targets = requested_targets.filter(
        array_position("headings", col("target")) == 0
    )
    problems = tag_problem(
        missing_targets, "target_not_in_workbook", False, "workbook_id", "target"
    )
    for check_result in (
        tag_problem(
            lookup_join(headers, schools, SCHOOL_KEY, "left_anti"),
            "unknown_school",
            True,
            "workbook_id",
        ),
        tag_problem(
            schools.join(calendars, SCHOOL_KEY, "left_anti"), "no_readable_pdf", False
        ),
        calendar_problems(schools),
    ):
        problems = problems.unionByName(check_result, allowMissingColumns=True)
    return problems
