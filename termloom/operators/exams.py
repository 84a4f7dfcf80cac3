"""Assign exam periods by greedy graph colouring. Subjects that share a student group conflict and need different periods.

The conflict graph is never built, since a group with n subjects would produce O(n^2) edges. Both conflict
counting and period assignment operate on the (subject, group) memberships.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    max_by,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from termloom.operators.bookings import SCHOOL_KEY
from termloom.operators.pieces import MAX_CHUNK_ROWS, solve_pieces
from termloom.operators.skew import lookup_join, number_rows
from termloom.operators.turns import settle, with_turn
from termloom.session import materialize

SUBJECT_KEY = [*SCHOOL_KEY, "subject"]
GROUP_KEY = [*SCHOOL_KEY, "gp"]

# A subject with at most this many groups is "narrow": all subsets of its groups can be enumerated.
MAX_NARROW_GROUPS = 8

# Number of bits in a bigint, excluding the sign bit.
_WORD_BITS = 63


def assign_periods(
    bookings: DataFrame,
    piece_rows: int = MAX_CHUNK_ROWS,
    narrow_groups: int = MAX_NARROW_GROUPS,
) -> DataFrame:
    """Return one row per subject with ``n_conflicts`` and ``period_no``, its first conflict-free period.

    Subjects in a school's largest group are assigned first, and highly conflicting subjects take priority, which tends
    to keep the number of periods low. Neither ``piece_rows`` nor ``narrow_groups`` changes the result.
    """
    subject_groups = materialize(
        bookings.filter(col("subject") != "").select(*SUBJECT_KEY, "gp").distinct()
    )
    shared_groups = (
        subject_groups.filter(col("gp") != "")
        .groupBy(*GROUP_KEY)
        .agg(count("*").alias("n_subjects"))
        .filter(col("n_subjects") > 1)
    )
    memberships = lookup_join(subject_groups, shared_groups, GROUP_KEY)
    narrow_flags = memberships.groupBy(*SUBJECT_KEY).agg(
        (count("*") <= narrow_groups).alias("is_narrow")
    )
    memberships = materialize(lookup_join(memberships, narrow_flags, SUBJECT_KEY))
    return (
        subject_groups.select(*SUBJECT_KEY)
        .distinct()
        .join(_count_conflicts(memberships), SUBJECT_KEY, "left")
        .join(_assign_first_fit(memberships, piece_rows), SUBJECT_KEY, "left")
        .fillna({"n_conflicts": 0, "period_no": 1})
    )


def _count_conflicts(memberships: DataFrame) -> DataFrame:
    is_narrow = col("is_narrow")
    narrow = memberships.filter(is_narrow)
    wide = memberships.filter(~is_narrow)
    partial_counts = [_count_narrow_conflicts(narrow)]
    if not wide.isEmpty():
        overlapping = lookup_join(
            memberships, wide.select(*GROUP_KEY).distinct(), GROUP_KEY, "left_semi"
        )
        subject_indexes = number_rows(
            overlapping.select(*SUBJECT_KEY).distinct(),
            SCHOOL_KEY,
            ["subject"],
            "number",
        )
        indexed = materialize(lookup_join(overlapping, subject_indexes, SUBJECT_KEY))
        partial_counts.append(
            _count_overlapping_subjects(narrow, indexed.filter(~is_narrow))
        )
        partial_counts.append(
            _count_overlapping_subjects(wide, indexed).withColumn(
                "term", col("term") - 1
            )
        )
    return (
        reduce(DataFrame.union, partial_counts)
        .groupBy(*SUBJECT_KEY)
        .agg(F.sum("term").alias("n_conflicts"))
    )


def _count_narrow_conflicts(narrow: DataFrame) -> DataFrame:
    """Count conflicts among narrow subjects as inclusion-exclusion terms over the subsets of each subject's groups."""
    subsets = (
        narrow.groupBy(*SUBJECT_KEY)
        .agg(sort_array(collect_list("gp")).alias("groups"))
        .withColumn(
            "choice", explode(sequence(lit(1), expr("shiftleft(1, size(groups)) - 1")))
        )
        .select(
            *SUBJECT_KEY,
            F.filter("groups", lambda _, index: bit_get("choice", index) == 1).alias(
                "subset"
            ),
        )
    )
    subset_counts = subsets.groupBy(*SCHOOL_KEY, "subset").agg(
        (count("*") - 1).alias("n_others")
    )
    sign = when(size("subset") % 2 == 1, 1).otherwise(-1)
    shared_subsets = lookup_join(
        subsets, subset_counts.filter(col("n_others") > 0), [*SCHOOL_KEY, "subset"]
    )
    return shared_subsets.select(*SUBJECT_KEY, (sign * col("n_others")).alias("term"))


def _count_overlapping_subjects(
    memberships: DataFrame, indexed: DataFrame
) -> DataFrame:
    """For each subject, count the subjects in ``indexed`` that share a group with it, including itself if present.

    Each group is encoded as a bitmap of its subjects (32768 bits per row), and the bitmaps are ORed per subject.
    """
    bitmaps = indexed.groupBy(
        *GROUP_KEY, bitmap_bucket_number("number").alias("bucket")
    ).agg(bitmap_construct_agg(bitmap_bit_position("number")).alias("bitmap"))
    grouped_bitmaps = lookup_join(
        memberships, bitmaps.hint("merge"), GROUP_KEY
    ).groupBy(*SUBJECT_KEY, "bucket")
    return grouped_bitmaps.agg(
        bitmap_count(bitmap_or_agg("bitmap")).alias("term")
    ).drop("bucket")


def _assign_first_fit(memberships: DataFrame, piece_rows: int) -> DataFrame:
    """Assign each subject the lowest period that is free for all of its groups."""
    largest_groups = memberships.groupBy(*SCHOOL_KEY).agg(
        max_by("gp", struct("n_subjects", "gp")).alias("largest")
    )
    in_largest_group = col("gp") == col("largest")
    n_subjects = col("n_subjects")
    pending = lookup_join(memberships, largest_groups, SCHOOL_KEY)
    pending, preassigned = (
        materialize(
            with_turn(
                pending, SUBJECT_KEY, -count_if(in_largest_group), F.sum(1 - n_subjects)
            )
        ),
        [],
    )

    # All subjects in the largest group conflict, so numbering them in priority order matches the first-fit result
    # and avoids processing them one chunk per iteration.
    oversized_group_subjects = pending.filter(
        in_largest_group & (n_subjects > piece_rows)
    ).select(*SUBJECT_KEY, "turn")
    if not oversized_group_subjects.isEmpty():
        preassigned = [
            materialize(
                number_rows(
                    oversized_group_subjects,
                    SCHOOL_KEY,
                    ["turn", "subject"],
                    "period_no",
                ).drop("turn")
            )
        ]
        pending = lookup_join(pending, preassigned[0], SUBJECT_KEY, "left_anti")

    def assign_batch(chunked: DataFrame, assigned: DataFrame | None) -> DataFrame:
        # Deduplicate groups with the same subjects in a chunk into one cohort, so a subject in many groups stays cheap.
        groups = (
            chunked.groupBy(*GROUP_KEY, "piece", "is_owned")
            .agg(sort_array(collect_list(struct("turn", "subject"))).alias("subjects"))
            .withColumn("cohort", sha2(to_json("subjects.subject"), 256))
        )
        solver_input = groups.drop("gp").distinct()
        prior_assignments = (
            preassigned if assigned is None else [*preassigned, assigned]
        )
        if prior_assignments:
            occupied_periods = _get_occupied_periods(
                memberships,
                reduce(DataFrame.unionByName, prior_assignments),
                groups.drop("subjects"),
            )
            solver_input = solver_input.unionByName(
                occupied_periods, allowMissingColumns=True
            )
        return solve_pieces(
            solver_input,
            SCHOOL_KEY,
            _assign_first_fit_in_chunk,
            "subject string, period_no int",
        )

    assignments = settle(
        pending.select(*SUBJECT_KEY, "gp", "turn"),
        SCHOOL_KEY,
        "subject",
        "gp",
        assign_batch,
        piece_rows,
    )
    return reduce(DataFrame.unionByName, preassigned, assignments)


def _get_occupied_periods(
    memberships: DataFrame, periods: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Return the periods already assigned to each cohort as a bitset, with one row per word."""
    cohort_periods = lookup_join(
        lookup_join(memberships, cohorts, GROUP_KEY), periods, SUBJECT_KEY
    )
    word_no = floor((col("period_no") - 1) / _WORD_BITS).alias("word_no")
    bit = expr(f"shiftleft(1L, (period_no - 1) % {_WORD_BITS})")
    return cohort_periods.groupBy(*SCHOOL_KEY, "piece", "cohort", word_no).agg(
        bit_or(bit).alias("word")
    )


def _assign_first_fit_in_chunk(rows: list[Any]) -> Iterator[tuple[str, int]]:
    """Run first fit within a chunk, deferring subjects that depend on an earlier chunk and the rest of their groups."""
    occupied_masks = defaultdict(int)
    cohorts_by_subject = defaultdict(set)
    deferred_cohorts = set()
    for row in rows:
        if row.subjects is None:
            occupied_masks[row.cohort] |= row.word << (row.word_no * _WORD_BITS)
        elif not row.is_owned:
            deferred_cohorts.add(row.cohort)
        for entry in row.subjects or ():
            cohorts_by_subject[*entry["turn"], entry["subject"]].add(row.cohort)

    for (*_, subject), cohorts in sorted(cohorts_by_subject.items()):
        if deferred_cohorts & cohorts:
            deferred_cohorts |= cohorts
            continue
        conflict_mask = reduce(
            int.__or__, (occupied_masks[cohort] for cohort in cohorts)
        )
        lowest_free_bit = ~conflict_mask & (conflict_mask + 1)
        for cohort in cohorts:
            occupied_masks[cohort] |= lowest_free_bit
        yield subject, lowest_free_bit.bit_length()
