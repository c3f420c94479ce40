"""Tests that every job with an exact result matches its equivalent SQL, run independently in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from closebell.catalog import equivalent_sql, discover_jobs
from tests.comparison import assert_same_rows, run_sql

JOBS_WITH_EQUIVALENT_SQL = {
    name: job for name, job in discover_jobs().items() if equivalent_sql(job)
}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future for each selected test case. Jobs run concurrently because small ones leave most cores idle."""

    def run_job(name: str, folder: str) -> pa.Table:
        return JOBS_WITH_EQUIVALENT_SQL[name](spark, folders[folder]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["folder"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_EQUIVALENT_SQL)
@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
def test_job_matches_equivalent_sql(results, folders, name, folder):
    expected = run_sql(equivalent_sql(JOBS_WITH_EQUIVALENT_SQL[name]), folders[folder])
    assert_same_rows(results[name, folder].result(), expected)
