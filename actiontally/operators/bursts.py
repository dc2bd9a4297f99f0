"""Detect bursts of user activity using sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    posexplode,
    sequence,
    timestamp_seconds,
)

from actiontally.functions import clock
from actiontally.operators.counting import drop_null_users


def detect_bursts(
    actions: DataFrame, step_secs: int, num_steps: int, threshold: int
) -> DataFrame:
    """Find sliding windows of ``num_steps`` steps where a user has at least ``threshold`` actions.

    Supports batch and streaming input. Windows that start in the same aligned, window-length period
    are aggregated in a single row, so each action updates at most two rows instead of ``num_steps``.
    """
    step = clock.window_index("arrived_at", step_secs)
    periods = sequence(
        clock.floor_div(step + 1, num_steps) - 1, clock.floor_div(step, num_steps)
    )
    first_step = col("period") * num_steps
    offset = step - first_step
    counts = [count_if(offset.between(n, n + num_steps - 1)) for n in range(num_steps)]
    window_start = timestamp_seconds((first_step + col("number")) * step_secs)
    return (
        drop_null_users(actions)
        .withColumn("period", explode(periods))
        .groupBy("user_id", "period")
        .agg(array(*counts).alias("counts"))
        .select(
            "user_id", "period", posexplode("counts").alias("number", "num_actions")
        )
        .filter(col("num_actions") >= threshold)
        .select(window_start.alias("window_start"), "user_id", "num_actions")
    )
