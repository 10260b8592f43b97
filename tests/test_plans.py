"""Test every plan against its reference SQL on recorded, edge-case and empty tables."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from ratebreaker.plans.catalog import all_plans
from ratebreaker.storage.scratch import scratch_scope
from tests.comparison import assert_same_table, run_sql

PLANS = all_plans()
SQL_BY_PLAN = {
    name: getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None)
    for name, plan in PLANS.items()
}

# On small tables Spark would broadcast every join and coalesce every shuffle into one partition.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module")
def folders(small_dir, awkward_dir, empty_dir):
    return {"recorded": small_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected tests' plans in a thread pool and yield futures keyed by (plan, dataset)."""

    def run_plan(name, dataset):
        session = spark.newSession()
        if dataset == "awkward":
            for key, value in LARGE_DATA_CONF.items():
                session.conf.set(key, value)
        with scratch_scope(session):
            return PLANS[name](session, folders[dataset]).toArrow()

    tests = [test for test in request.session.items if "results" in test.fixturenames]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_plan, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["recorded", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in PLANS if SQL_BY_PLAN[name]])
def test_plan_matches_reference_sql(results, folders, name, tables):
    assert_same_table(
        results[name, tables].result(), run_sql(SQL_BY_PLAN[name], folders[tables])
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", [name for name in PLANS if not SQL_BY_PLAN[name]])
def test_plan_without_sql_returns_no_rows_for_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == 0
