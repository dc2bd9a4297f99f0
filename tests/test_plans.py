"""Tests that plans match their equivalent SQL on recorded, edge-case and empty tables."""

from __future__ import annotations

import pytest

from actiontally.catalog import PLANS, get_equivalent_sql, summary
from tests.comparing import assert_matches_sql
from tests.running import side_by_side

EXACT_PLANS = [name for name, plan in PLANS.items() if get_equivalent_sql(plan)]


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, awkward_dir, empty_dir):
    data_dirs = {"recorded": small_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare_with_sql(name, tables):
        plan, data_dir = PLANS[name], data_dirs[tables]
        assert_matches_sql(plan(spark, data_dir), get_equivalent_sql(plan), data_dir)

    with side_by_side(request, compare_with_sql) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["recorded", "awkward", "empty"])
@pytest.mark.parametrize("name", EXACT_PLANS)
def test_plan_matches_equivalent_sql(request, comparisons, name, tables):
    comparisons[request.node.nodeid].result()


def test_every_plan_has_a_summary():
    assert all(summary(plan).endswith(".") for plan in PLANS.values())
