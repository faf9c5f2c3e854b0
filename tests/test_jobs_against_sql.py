"""Check that each job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.registry import get_all_jobs, get_reference_sql
from tests.support import assert_matches_sql

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in get_all_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, because a single job on small tables leaves most cores idle."""

    def compare_with_sql(name, folder):
        assert_matches_sql(
            JOBS_WITH_REFERENCE_SQL[name](spark, folder),
            folder,
            get_reference_sql(JOBS_WITH_REFERENCE_SQL[name]),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    futures = {}
    for fixture_name in dict.fromkeys(case["tables"] for case in selected_cases):
        folder = request.getfixturevalue(fixture_name)
        with ThreadPoolExecutor(4) as pool:
            job_names = [
                case["name"]
                for case in selected_cases
                if case["tables"] == fixture_name
            ]
            futures[fixture_name] = {
                name: pool.submit(compare_with_sql, name, folder) for name in job_names
            }
    return futures


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(comparisons, tables, name):
    comparisons[tables][name].result()
