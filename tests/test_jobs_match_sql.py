"""Test that each job with a DuckDB reference query returns the same rows and column types."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql, settings, write_tables
from viewledger.operators.validation import InvalidInput
from viewledger.plans import loads
from viewledger.plans.catalog import JOBS

DST_CONF = {"spark.sql.session.timeZone": "America/New_York"}
SCENARIOS = {
    "sample": {},
    "awkward": DST_CONF,
    "awkward_as_if_large": DST_CONF | LARGE_DATA_CONF,
    "empty": {},
}


def get_reference_sql(job_name):
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def comparisons(
    request, spark, scenario, data_dir, awkward_dir, empty_dir
) -> dict[str, Future]:
    """Compare selected jobs concurrently, since one job on small tables leaves most cores idle."""
    input_dir = {"sample": str(data_dir / "sf0.01"), "empty": empty_dir}.get(
        scenario, awkward_dir
    )
    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def compare_job(name):
        assert_matches_sql(
            JOBS[name](spark, input_dir), get_reference_sql(name), input_dir
        )

    with settings(spark, SCENARIOS[scenario]), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_job, name) for name in job_names}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, scenario, name):
    if scenario == "empty" and JOBS[name].__module__ == loads.__name__:
        with pytest.raises(InvalidInput, match="no rows"):
            comparisons[name].result()
    else:
        comparisons[name].result()


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_jobs_without_reference_sql_accept_empty_tables(spark, empty_dir, name):
    expected_count = 4 if name == "engagement_drivers" else 0
    assert len(JOBS[name](spark, empty_dir).collect()) == expected_count
