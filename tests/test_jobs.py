"""Tests for the built-in jobs: parity with SQL definitions, empty inputs and physical plan checks."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql_definition, sample_data_dir
from tillhouse.definitions import has_sql_definition
from tillhouse.jobs import all_jobs

JOBS_WITH_SQL = [name for name in all_jobs() if has_sql_definition(name)]

# These jobs report on the tables themselves, so they return rows even for empty inputs.
EMPTY_INPUT_ROW_COUNTS = {
    "check_integrity": 11,
    "load_audit": 8,
    "refresh_all_marts": 6,
    "estimate_market_share": 1,
}

COSTLY_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def checks(request, spark, odd_data, empty_data):
    """Submit the selected cases to a thread pool up front, since query planning dominates on tables this small."""
    fixture_dirs = {"odd": odd_data, "empty": empty_data}

    def check_job(name, data):
        data_dir = fixture_dirs.get(data) or sample_data_dir(0.001)
        result = all_jobs()[name](spark.newSession(), data_dir)
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not [operator for operator in COSTLY_OPERATORS if operator in plan]
        if data == "empty":
            assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
        else:
            assert_matches_sql_definition(result, name, data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(check_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", all_jobs())
def test_job_runs_on_empty_tables(checks, name, data):
    checks[name, data].result()


def test_every_job_has_a_one_line_docstring():
    assert [
        name
        for name, job in all_jobs().items()
        if not job.__doc__ or "\n" in job.__doc__
    ] == []
