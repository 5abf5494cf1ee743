"""Run every query on sample, edge-case and empty tables, and compare with any reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tallyhaul.plans.catalog import get_all_queries
from tests.support import assert_same_rows, get_physical_plan, run_sql

QUERIES = get_all_queries()

# Fixture names for each scenario: (data directory, Spark session).
SCENARIOS = {
    "sample": ("sample_dir", "spark"),
    "awkward": ("awkward_dir", "as_if_large"),
    "empty": ("empty_dir", "spark"),
}


def get_reference_sql(name: str) -> str | None:
    sql_module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(sql_module), name.upper(), None)
        if find_spec(sql_module)
        else None
    )


def check(name: str, data_dir: str, spark) -> None:
    result = QUERIES[name](spark, data_dir)
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|from_json", get_physical_plan(result)
    )
    if sql := get_reference_sql(name):
        assert_same_rows(result, run_sql(sql, data_dir))
    else:
        result.toArrow()


@pytest.fixture(scope="module")
def checks(request):
    """Yield futures for the selected checks, run concurrently as each leaves most cores idle."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check,
            case["name"],
            *map(request.getfixturevalue, SCENARIOS[case["tables"]]),
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", SCENARIOS)
def test_query(checks, name, tables):
    checks[name, tables].result()
