"""Check that each plan with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reeldex.cli import available_plans
from tests.support import assert_matches_sql, get_plan_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir):
    """Run the selected comparisons on edge-case data concurrently, as each is too small to saturate a core."""
    selected_tests = [
        item for item in request.session.items if item.function is test_on_odd_rows
    ]
    plan_names = [item.callspec.params["plan_name"] for item in selected_tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(assert_matches_sql, spark, name, odd_dir)
            for name in plan_names
        }


@pytest.mark.parametrize(
    "plan_name", [name for name in available_plans() if get_plan_sql(name)]
)
def test_on_odd_rows(comparisons, plan_name):
    comparisons[plan_name].result()
