"""Brute-force constraint checks for scheduling jobs that have multiple valid solutions.

Each job also runs with very small partitions to exercise the code path for schools too large for one task.
"""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest
from termloom.operators import exams
from termloom.operators.exams import assign_periods
from termloom.operators.graphs import connected_components
from termloom.operators.leave import assign_cover
from termloom.plans.scheduling.leave import cover_assignment
from tests.builders import pages, make_school
from tests.comparing import run_reference_query, collect_sorted_rows


def test_connected_components_finds_chain_star_and_isolated_node_across_partitions(
    spark,
):
    chain = [(1, f"c{n:03d}", f"c{n + 1:03d}") for n in range(200)]
    star = [(1, f"s{n}", "s~hub") for n in range(100)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (1, "alone", "alone"), (2, "c000", "s0")],
        "school_id bigint, one string, other string",
    )
    components = defaultdict(list)
    for school_id, node, component in collect_sorted_rows(
        connected_components(edges_df, ["school_id"], piece_rows=40)
    ):
        components[school_id, component].append(node)
    assert sorted((nodes[0], len(nodes)) for nodes in components.values()) == [
        ("alone", 1),
        ("c000", 2),
        ("c000", 201),
        ("s0", 101),
    ]


def assert_first_fit(periods: list[tuple], booking_rows: list[tuple]) -> None:
    subjects_by_group = defaultdict(set)
    conflicts = {}
    for school_id, subject, group in booking_rows:
        if subject:
            conflicts[school_id, subject] = set()
            subjects_by_group[school_id, group].add((school_id, subject))
    for (_, group), group_subjects in subjects_by_group.items():
        for subject in group_subjects if group else ():
            conflicts[subject] |= group_subjects - {subject}

    period_by_subject = {
        (school_id, subject): period_no for school_id, subject, _, period_no in periods
    }
    assert len(periods) == len(conflicts)
    for school_id, subject, n_conflicts, period_no in periods:
        neighbor_periods = {
            period_by_subject[neighbor] for neighbor in conflicts[school_id, subject]
        }
        assert n_conflicts == len(conflicts[school_id, subject])
        assert (
            period_no >= 1
            and period_no not in neighbor_periods
            and neighbor_periods >= set(range(1, period_no))
        )


def test_assign_periods_handles_large_groups_and_high_degree_subject(spark):
    rng = Random(3)
    booking_rows = [
        (1, f"S{n}", f"G{rng.randrange(40)}")
        for n in range(150)
        for _ in range(rng.randint(0, 3))
    ]
    booking_rows += [(1, f"S{n}", "huge") for n in range(100)] + [
        (1, f"S{n}", "large") for n in range(60, 145)
    ]
    booking_rows += [(1, "everyone", f"G{n}") for n in range(40)] + [
        (2, "S1", "huge"),
        (2, "S2", ""),
        (2, "", "huge"),
    ]
    bookings_df = spark.createDataFrame(
        booking_rows, "school_id bigint, subject string, gp string"
    )
    periods = collect_sorted_rows(
        assign_periods(bookings_df, piece_rows=60, narrow_groups=2)
    )
    assert_first_fit(periods, booking_rows)
    assert collect_sorted_rows(assign_periods(bookings_df.repartition(3))) == periods


def test_oversized_school_with_independent_components_is_solved_in_one_pass(spark):
    booking_rows = [
        (1, f"S{component}.{n}", f"G{component}.{n + offset}")
        for component in range(60)
        for n in range(5)
        for offset in (0, 1)
    ]
    bookings_df = spark.createDataFrame(
        booking_rows, "school_id bigint, subject string, gp string"
    )
    with patch.object(exams, "solve_pieces", wraps=exams.solve_pieces) as solve_spy:
        assert_first_fit(
            collect_sorted_rows(assign_periods(bookings_df, piece_rows=20)),
            booking_rows,
        )
    assert solve_spy.call_count == 1
    assert solve_spy.call_args.args[0].select("piece").distinct().count() == 24


def assert_maximal_matching(
    assignments: list[tuple], candidates: dict[tuple, set[str]]
) -> None:
    """Assert that the cover assignments form a maximal matching of vacancies to candidates.

    ``assignments`` rows are (slot, staff, n_candidates, cover_staff), and ``candidates`` is keyed by (slot, staff).
    """
    cover_counts = Counter(
        (slot, cover_staff)
        for slot, _, _, cover_staff in assignments
        if cover_staff is not None
    )
    assert set(cover_counts.values()) == {1}
    for slot, staff, n_candidates, cover_staff in assignments:
        eligible_staff = candidates[slot, staff]
        assert n_candidates == len(eligible_staff)
        assert (
            cover_staff in eligible_staff
            if cover_staff is not None
            else all((slot, name) in cover_counts for name in eligible_staff)
        )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_cover_assignment_is_maximal_matching(spark, request, data):
    def get_vacancy_key(row) -> tuple:
        return (row["school_id"], row["class_date"], row["session"]), row["staff"]

    inputs = request.getfixturevalue(data)
    subject_by_vacancy = {
        get_vacancy_key(row): row["subject"]
        for row in run_reference_query(inputs, "vacancies")
    }
    candidates = defaultdict(set)
    for row in run_reference_query(inputs, "vacancy_candidates"):
        candidates[get_vacancy_key(row)].add(row["candidate"])
    assignments = cover_assignment(spark, inputs).collect()
    assert sorted((get_vacancy_key(row), row.subject) for row in assignments) == sorted(
        subject_by_vacancy.items()
    )
    assert_maximal_matching(
        [
            (*get_vacancy_key(row), row.n_candidates, row.cover_staff)
            for row in assignments
        ],
        candidates,
    )


def run_cover_assignment(
    spark, vacancies: list[tuple], candidate_rows: list[tuple]
) -> list[tuple]:
    assignments_df = assign_cover(
        spark.createDataFrame(
            vacancies, "school_id bigint, slot int, subject string, staff string"
        ),
        spark.createDataFrame(
            candidate_rows,
            "school_id bigint, slot int, subject string, candidate string, days_taught int",
        ),
    )
    return collect_sorted_rows(
        assignments_df, "slot", "staff", "n_candidates", "cover_staff"
    )


@pytest.mark.parametrize("coalescing", ["true", "false"])
def test_assign_cover_prefers_most_experienced_candidates_across_partitions(
    spark, configure, coalescing
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": coalescing})
    assignments = run_cover_assignment(
        spark,
        [(1, 0, "A", name) for name in "abcd"],
        [(1, 0, "A", f"T{n}", n) for n in range(30)],
    )
    assert assignments == [
        (0, "a", 30, "T29"),
        (0, "b", 30, "T28"),
        (0, "c", 30, "T27"),
        (0, "d", 30, "T26"),
    ]


def test_assign_cover_handles_vacancies_with_shared_candidates(spark):
    rng = Random(5)
    vacancies = [(1, n % 2, rng.choice("AAAABCD"), f"absent {n}") for n in range(70)]
    candidate_rows = [
        (1, slot, subject, f"T{n}", n % 5)
        for n in range(33)
        for slot in (0, 1)
        for subject in rng.sample("ABCE", 2)
    ]
    assignments = run_cover_assignment(spark, vacancies, candidate_rows)
    candidates = {
        (row[1], row[3]): {
            candidate[3] for candidate in candidate_rows if candidate[:3] == row[:3]
        }
        for row in vacancies
    }
    assert len(assignments) == len(vacancies)
    assert_maximal_matching(assignments, candidates)


def get_week_index(day: date) -> int:
    return (day - date(2023, 9, 1)).days // 7


def assert_repaired(rows: list, inputs: str) -> None:
    holidays = {
        (row["school_id"], row["class_date"])
        for row in run_reference_query(inputs, "school_holidays")
    }
    current_bookings = run_reference_query(inputs, "current_bookings")
    assert sorted(row[:2] for row in rows) == sorted(
        (row["export_id"], row["row_no"]) for row in current_bookings
    )

    def is_closed(school_id: int, day: date) -> bool:
        return day.weekday() == 6 or (school_id, day) in holidays

    def get_resource_day_keys(row, day: date, venue: str | None) -> list[tuple]:
        resources = enumerate((row.staff, venue, row.gp))
        return [
            (row.school_id, day, resource_type, name)
            for resource_type, name in resources
            if name not in (None, "", "TBA", "Online")
        ]

    def spans_overlap(left: tuple, right: tuple) -> bool:
        return max(left[0], right[0]) < min(left[1], right[1])

    lessons = defaultdict(list)
    placements = defaultdict(set)
    for row in rows:
        before = (row.class_date, row.start_min, row.end_min, row.venue)
        after = (row.new_class_date, row.new_start_min, row.new_end_min, row.new_venue)
        lessons[row.school_id, row.subject, before].append((row, after))
        expected_action = (
            "unplaced"
            if not any(after)
            else "moved" if before[:3] != after[:3] else "reroomed"
        )
        assert row.action == ("kept" if before == after else expected_action)
        if row.action != "unplaced":
            assert not is_closed(row.school_id, row.new_class_date)
            assert row.new_end_min - row.new_start_min == row.end_min - row.start_min
            assert get_week_index(row.new_class_date) >= get_week_index(row.class_date)
            for key in get_resource_day_keys(row, row.new_class_date, row.new_venue):
                placements[key].add(
                    (
                        row.new_start_min,
                        row.new_end_min,
                        row.action,
                        row.subject,
                        before,
                    )
                )
    assert not any(
        spans_overlap(*pair)
        for entries in placements.values()
        for pair in combinations(entries, 2)
    )

    for (school_id, _, (day, *span, venue)), lesson_bookings in lessons.items():
        assert len({after for _, after in lesson_bookings}) == 1
        resource_placements = [
            entry
            for row, _ in lesson_bookings
            for key in get_resource_day_keys(row, day, venue)
            for entry in placements[key]
        ]
        has_clash = any(
            spans_overlap(span, entry) and entry[2] == "kept"
            for entry in resource_placements
        )
        row = lesson_bookings[0][0]
        if row.action != "kept":
            assert row.reason == (
                "closed_day"
                if is_closed(school_id, day)
                else "clash" if has_clash else None
            )
