"""Queries over the state log of totals saved by previous runs of the counter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from actiontally.operators.ordered import BalancedWindow


def latest_states(state_log: DataFrame, *keys: str) -> DataFrame:
    """Return the latest ``saved_at`` and its ``num_actions`` per key; ties use the larger total."""
    state = struct("saved_at", col("num_actions").cast("bigint").alias("num_actions"))
    return (
        state_log.groupBy(*keys)
        .agg(F.max(state).alias("latest"))
        .select(*keys, "latest.*")
    )


def lifetime_totals(state_log: DataFrame) -> DataFrame:
    """Sum each user's final totals across runs, since every run counts from zero."""
    return (
        latest_states(state_log, "user_id", "run_id")
        .groupBy("user_id")
        .agg(
            F.sum("num_actions").alias("num_actions"),
            count("*").alias("num_runs"),
            F.max("saved_at").alias("last_saved_at"),
        )
    )


def find_total_decreases(state_log: DataFrame) -> DataFrame:
    """Find saved totals that are lower than the user's previous total, with the likely ``cause``."""
    states = state_log.select(
        "user_id", "run_id", "saved_at", col("num_actions").cast("bigint")
    )
    order_by = ["saved_at", "run_id", "num_actions"]
    total = col("num_actions")
    previous_total = col("previous.num_actions")
    cause = (
        when(col("run_id") != col("previous.run_id"), "restart")
        .when((previous_total >= 0) & (total < 0), "overflow")
        .otherwise("other")
    )
    return (
        BalancedWindow(states.distinct(), ["user_id"], order_by, unmerged=states)
        .with_previous("previous")
        .filter(total < previous_total)
        .select(
            *states.columns,
            previous_total.alias("previous_actions"),
            (previous_total - total).alias("lost"),
            cause.alias("cause"),
        )
    )
