"""Check that every job with reference SQL returns the same results as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchlake.jobs import discover_jobs, load_reference_sql
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if load_reference_sql(job)
}

# Maps each dataset fixture to the Spark session fixture it runs with.
SESSION_FIXTURE_BY_DATASET = {
    "sample_dir": "spark",
    "awkward_dir": "spark_without_broadcasts",
    "empty_dir": "spark",
}


def compare(spark, job, folder):
    assert_matches_sql(job(spark, folder), job, folder)


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons concurrently, since query planning dominates runtime on tables this small."""
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for case in cases:
        name, tables = case["name"], case["tables"]
        spark = request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[tables])
        folder = request.getfixturevalue(tables)
        futures[name, tables] = pool.submit(compare, spark, JOBS_WITH_SQL[name], folder)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", SESSION_FIXTURE_BY_DATASET)
def test_job_matches_reference_sql(comparisons, tables, name):
    comparisons[name, tables].result()
