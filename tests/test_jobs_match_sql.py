"""Check that each job with a reference SQL file returns the same result as that query."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import (
    assert_tables_equal,
    large_data_paths,
    sample_dir,
    run_duckdb_query,
)
from yearweave import plans, streaming
from yearweave.cli import JOBS

SQL_STATEMENTS = {
    file.stem: file.read_text(encoding="utf-8")
    for package in (plans, streaming)
    for file in sorted(Path(package.__file__).parent.rglob("*.sql"))
}


def run_all(spark, job_names: Iterable[str], data_dir: str) -> dict[str, Future]:
    """Run jobs concurrently, since small jobs are dominated by single-threaded query planning."""

    def run_job(job: str):
        return JOBS[job](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {job: pool.submit(run_job, job) for job in job_names}


def selected_jobs(request) -> list[str]:
    """Return the job names of the selected tests that use the requesting fixture."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return [item.callspec.params["job"] for item in test_items]


@pytest.fixture(scope="module")
def on_sample(spark, request):
    return run_all(spark, selected_jobs(request), sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def on_awkward(spark, request, awkward_dir):
    with large_data_paths(spark):
        return run_all(spark, selected_jobs(request), awkward_dir)


@pytest.fixture(scope="module")
def on_empty(spark, request, empty_dir):
    return run_all(spark, selected_jobs(request), empty_dir)


@pytest.mark.parametrize("job", SQL_STATEMENTS)
def test_job_matches_sql_on_sample_tables(on_sample, job):
    expected = run_duckdb_query(sample_dir("sf0.01"), SQL_STATEMENTS[job])
    assert expected.num_rows, "two empty results prove nothing"
    assert_tables_equal(on_sample[job].result(), expected)


@pytest.mark.parametrize("job", SQL_STATEMENTS)
def test_job_matches_sql_on_edge_cases_with_large_data_paths(
    on_awkward, awkward_dir, job
):
    expected = run_duckdb_query(awkward_dir, SQL_STATEMENTS[job])
    assert expected.num_rows, "two empty results prove nothing"
    assert_tables_equal(on_awkward[job].result(), expected)
