"""Process leave marked manually in saved sheets and assign cover for the affected classes."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_set,
    desc,
    explode,
    lit,
    max_by,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from termloom.operators.bookings import ROW_KEY, fill_null_text
from termloom.operators.calendars import is_closed, with_calendar
from termloom.operators.cells import (
    CELL_KEY,
    CELL_VALUE_COLUMNS,
    RESOURCE_KEY,
    SLOT_KEY,
)
from termloom.operators.saved_sheets import classify_cells
from termloom.operators.skew import lookup_join, number_rows, reduce_together
from termloom.operators.timetable import visible_slot
from termloom.session import materialize
from termloom.settings import (
    DEFAULT_SETTINGS,
    LEAVE_MARK,
    SESSIONS,
    UNASSIGNED_STAFF,
    Settings,
)

# Vacancies with the same subject and slot share their candidates, so they are grouped into one cover request.
COVER_REQUEST_KEY = ["school_id", "slot", "subject"]


def extract_leave_marks(sheets: DataFrame) -> DataFrame:
    """Return the distinct staff cells marked as leave in any saved sheet."""
    relevant_rows = sheets.filter(
        (col("row_no") == 1) | array_contains("cells", LEAVE_MARK)
    )
    leave_cells = classify_cells(relevant_rows).filter(
        (col("sheet_name") == "Staff") & (col("status") == "leave")
    )
    return (
        leave_cells.withColumnRenamed("sheet_name", "target")
        .select(*CELL_KEY)
        .distinct()
    )


def match_leave_marks(
    marks: DataFrame,
    cells: DataFrame,
    holidays: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Left join each leave mark to its timetable cell and add its ``slot``.

    ``problem`` is null for a valid mark, and otherwise holds the rejection reason. ``cells`` is read twice.
    """
    known_resources = (
        cells.select(*RESOURCE_KEY).distinct().withColumn("is_known", lit(True))
    )
    # Joining by teacher keeps each teacher's cells co-located. Only cells on leave dates reach the join by date.
    leave_dates = marks.groupBy(RESOURCE_KEY).agg(
        collect_set("class_date").alias("days")
    )
    leave_day_cells = (
        lookup_join(cells, leave_dates, RESOURCE_KEY)
        .filter(array_contains("days", col("class_date")))
        .drop("days")
    )
    problem = (
        when(col("class_date").isNull(), "unreadable_date")
        .when(
            col("session").isNull() | ~col("session").isin(*SESSIONS),
            "unreadable_session",
        )
        .when(col("is_known").isNull(), "unknown_staff")
        .when(col("slot").isNull(), "outside_timetable")
        .when(is_closed(col("class_date")), "closed_day")
    )
    return (
        with_calendar(
            lookup_join(marks, known_resources, RESOURCE_KEY, "left"),
            holidays,
            settings,
        )
        .withColumn("slot", visible_slot(settings))
        .select(*CELL_KEY, "slot", problem.alias("problem"))
        .join(
            leave_day_cells.withColumn("was_booked", lit(True)).hint("merge"),
            CELL_KEY,
            "left",
        )
        .fillna(False, "was_booked")
    )


def apply_leave_marks(cells: DataFrame, valid_marks: DataFrame) -> DataFrame:
    """Upsert valid leave marks into the cells and add a ``status`` column."""
    booked = cells.select(
        *CELL_KEY, *CELL_VALUE_COLUMNS, lit("booking").alias("status")
    )
    leave = valid_marks.select(
        *CELL_KEY, lit(LEAVE_MARK).alias("detail"), lit("leave").alias("status")
    )
    combined = booked.unionByName(leave, allowMissingColumns=True)
    resolved_cell = max_by(
        struct(*CELL_VALUE_COLUMNS, "status"), col("status") == "leave"
    ).alias("shown")
    return reduce_together(
        combined, RESOURCE_KEY, lambda df: df.groupBy(CELL_KEY).agg(resolved_cell)
    ).select(*CELL_KEY, "shown.*")


def find_vacancies_and_candidates(
    marks: DataFrame,
    bookings: DataFrame,
    holidays: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> tuple[DataFrame, DataFrame]:
    """Return the classes whose teacher is on leave, and each cover request's candidates with ``days_taught``.

    A candidate teaches the subject and is neither booked nor on leave in the slot, which excludes the absent teacher.
    Teachers are joined to the set of slots in which their subject needs cover rather than to individual vacancies,
    so the number of candidate rows scales only with the teachers and the calendar.
    """
    teacher_key = ["school_id", "staff"]
    subject_key = ["school_id", "subject"]
    absences = materialize(
        with_calendar(marks.filter(col("session").isin(*SESSIONS)), holidays, settings)
        .filter(~is_closed(col("class_date")))
        .select(
            "school_id",
            col("resource").alias("staff"),
            *SLOT_KEY,
            visible_slot(settings).alias("slot"),
        )
        .dropna(subset="slot")
    )
    affected_school_bookings = lookup_join(
        bookings, absences.select("school_id").distinct(), ["school_id"], "left_semi"
    )
    lessons = materialize(
        fill_null_text(affected_school_bookings.dropna(subset="staff")).select(
            *ROW_KEY, *teacher_key, "subject", *SLOT_KEY
        )
    )
    vacancies = materialize(
        lookup_join(lessons, absences, [*teacher_key, *SLOT_KEY])
        .groupBy(*teacher_key, *SLOT_KEY, "slot")
        .agg(max_by("subject", struct(*ROW_KEY)).alias("subject"))
    )

    requested_slots = (
        vacancies.filter(col("subject") != "")
        .groupBy(*subject_key)
        .agg(collect_set("slot").alias("wanted_slots"))
    )
    unavailable_slots = (
        lessons.select(*teacher_key, visible_slot(settings).alias("slot"))
        .union(absences.select(*teacher_key, "slot"))
        .groupBy(*teacher_key)
        .agg(collect_set("slot").alias("taken_slots"))
    )
    experience = (
        lessons.filter(~col("staff").isin("", UNASSIGNED_STAFF))
        .groupBy(*subject_key, "staff")
        .agg(size(collect_set("class_date")).alias("days_taught"))
    )
    candidates = lookup_join(
        lookup_join(experience, requested_slots, subject_key),
        unavailable_slots,
        teacher_key,
    ).select(
        *subject_key,
        explode(array_except("wanted_slots", "taken_slots")).alias("slot"),
        col("staff").alias("candidate"),
        "days_taught",
    )
    return vacancies, candidates


def get_top_candidates(
    vacancies: DataFrame, candidates: DataFrame, top_n: int
) -> DataFrame:
    """Return each vacancy's most experienced candidates. Each task keeps only its local top N before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(*COVER_REQUEST_KEY).orderBy(desc("days_taught"), "candidate")
    )
    return lookup_join(
        vacancies,
        candidates.withColumn("candidate_rank", rank).filter(
            col("candidate_rank") <= top_n
        ),
        COVER_REQUEST_KEY,
    )


def assign_cover(vacancies: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``n_candidates`` and ``cover_staff`` to each vacancy; no teacher covers two classes in one slot.

    In each iteration, every available teacher proposes to one cover request, and each request assigns its vacancies
    to the most experienced proposers. Matching repeats until no unfilled vacancy has an available candidate.
    """
    vacancy_key = ["school_id", "slot", "staff"]
    candidate_key = ["school_id", "slot", "candidate"]
    candidates = materialize(candidates)
    candidate_counts = candidates.groupBy(*COVER_REQUEST_KEY).agg(
        F.count("*").alias("n_candidates")
    )

    unfilled = vacancies.select(*COVER_REQUEST_KEY, "staff")
    matches = []
    for iteration in count():
        # Teachers first try the subject they teach most. Later preferences are hashed, so that unmatched
        # teachers do not all compete for the same request.
        preference = (
            xxhash64("candidate", "subject", lit(iteration))
            if iteration
            else -col("days_taught")
        )
        choice = F.min(struct(preference.alias("preference"), "subject", "days_taught"))
        proposals = (
            candidates.groupBy(*candidate_key)
            .agg(choice.alias("choice"))
            .select(*candidate_key, "choice.*")
        )
        paired = materialize(_match_by_rank(unfilled, proposals))
        matches.append(paired.dropna(subset="candidate"))
        unfilled = paired.filter(col("candidate").isNull()).drop("candidate")
        open_request_candidates = lookup_join(
            candidates,
            unfilled.select(*COVER_REQUEST_KEY).distinct(),
            COVER_REQUEST_KEY,
            "left_semi",
        )
        candidates = materialize(
            lookup_join(
                open_request_candidates,
                matches[-1].select(*candidate_key),
                candidate_key,
                "left_anti",
            )
        )
        if candidates.isEmpty():
            break

    assignments = reduce(DataFrame.union, matches).select(
        *vacancy_key, col("candidate").alias("cover_staff")
    )
    return (
        lookup_join(vacancies, candidate_counts, COVER_REQUEST_KEY, "left")
        .fillna(0, "n_candidates")
        .join(assignments, vacancy_key, "left")
    )


def _match_by_rank(vacancies: DataFrame, proposals: DataFrame) -> DataFrame:
    """Match the n-th vacancy of each cover request to its n-th ranked proposal, or null if there is none."""

    def to_ranking_schema(
        df: DataFrame, is_vacancy: bool, name_col: str, days_taught: Column
    ) -> DataFrame:
        flag = lit(is_vacancy).alias("is_vacancy")
        return df.select(
            *COVER_REQUEST_KEY,
            flag,
            col(name_col).alias("name"),
            (-days_taught).alias("precedence"),
        )

    combined = to_ranking_schema(vacancies, True, "staff", lit(0)).union(
        to_ranking_schema(proposals, False, "candidate", col("days_taught"))
    )
    is_vacancy = col("is_vacancy")
    name = col("name")
    return (
        number_rows(
            combined,
            [*COVER_REQUEST_KEY, "is_vacancy"],
            ["precedence", "name"],
            "place",
        )
        .groupBy(*COVER_REQUEST_KEY, "place")
        .agg(
            F.max(when(is_vacancy, name)).alias("staff"),
            F.max(when(~is_vacancy, name)).alias("candidate"),
        )
        .dropna(subset="staff")
        .drop("place")
    )
