"""Test that every job with an exact result matches its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from platewise.jobs import JOBS
from tests.support import (
    LARGE_DATA_CONF,
    SQL_DEFINITIONS,
    assert_matches_sql_definition,
    configured,
    collect_rows,
)


@pytest.fixture(
    scope="class", params=["sample", "awkward", "awkward_as_if_large", "empty"]
)
def comparisons(request, spark, awkward_dir, empty_dir):
    """Run the selected jobs' comparisons concurrently, since jobs on small tables mostly wait."""
    data_dir = empty_dir if request.param == "empty" else awkward_dir
    if request.param == "sample":
        data_dir = str(request.getfixturevalue("sample_data") / "sf0.01")
    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    cases = [test.callspec.params for test in tests]
    jobs = [case["job"] for case in cases if case["comparisons"] == request.param]

    def compare(job: str) -> None:
        assert_matches_sql_definition(JOBS[job](spark, data_dir), job, data_dir)

    spark_conf = LARGE_DATA_CONF if request.param == "awkward_as_if_large" else {}
    with configured(spark, spark_conf), ThreadPoolExecutor(6) as pool:
        yield {job: pool.submit(compare, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


class TestExactJobs:
    @pytest.mark.parametrize("job", SQL_DEFINITIONS)
    def test_job_matches_its_definition(self, comparisons, job):
        comparisons[job].result()


@pytest.mark.parametrize("job", [job for job in JOBS if job not in SQL_DEFINITIONS])
def test_jobs_without_sql_definition_return_no_rows_for_empty_input(
    spark, empty_dir, job
):
    assert collect_rows(JOBS[job](spark, empty_dir)) == []
