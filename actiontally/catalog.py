"""Registry of runnable plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from actiontally.plans import (
    behaviour,
    counter,
    estimates,
    intake,
    publishing,
    queue,
    store,
    users,
    windows,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: plan
    for module in (
        counter,
        publishing,
        intake,
        windows,
        users,
        store,
        queue,
        behaviour,
        estimates,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and name[0] != "_"
}


def summary(plan: Plan) -> str:
    """Return the first line of the plan's docstring."""
    return inspect.getdoc(plan).splitlines()[0]


def get_equivalent_sql(plan: Plan) -> str | None:
    """Return the DuckDB query equivalent to the plan, or None if there is none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
