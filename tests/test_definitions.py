"""Tests that compare jobs with their reference SQL on sample and edge-case data, and run every job on empty tables."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from termloom.catalog import JOBS
from termloom.plans.definitions import SQL_FILES
from tests.comparing import assert_matches_reference_query

JOBS_WITH_REFERENCE_QUERY = [name for name in JOBS if name in SQL_FILES]


def run_concurrently(
    job_names: Iterable[str], run_job: Callable[[str], int]
) -> dict[str, Future]:
    """Run small jobs in a thread pool, since each spends most of its time in single-threaded query planning."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def get_selected_jobs(request: pytest.FixtureRequest) -> list[str]:
    """Return the names of the jobs whose tests were selected and use the requesting fixture."""
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]


@pytest.fixture(scope="module")
def on_sample(request, spark, sample):
    return run_concurrently(
        get_selected_jobs(request),
        lambda name: assert_matches_reference_query(
            JOBS[name](spark, sample), sample, name
        ),
    )


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward):
    def run_job(name: str) -> int:
        result_df = JOBS[name](spark, awkward)
        return (
            assert_matches_reference_query(result_df, awkward, name)
            if name in SQL_FILES
            else len(result_df.collect())
        )

    return run_concurrently(get_selected_jobs(request), run_job)


@pytest.fixture(scope="module")
def on_nothing(request, spark, tables):
    empty_inputs = tables()
    return run_concurrently(
        get_selected_jobs(request),
        lambda name: len(JOBS[name](spark, empty_inputs).collect()),
    )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_QUERY)
def test_job_matches_reference_query_on_sample_data(on_sample, name):
    assert on_sample[name].result() > 0


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_edge_case_rows(on_awkward, name):
    assert on_awkward[name].result() > 0


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(on_nothing, name):
    assert on_nothing[name].result() == 0
