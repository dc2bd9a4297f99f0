"""Per-user action counts: overall totals, counts per arrival window, and running totals."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from actiontally.functions import clock
from actiontally.functions.messages import EVENT_TYPES
from actiontally.operators.ordered import BlockedWindow, top_n_per_group
from actiontally.settings import DEFAULT_WINDOW_SECS

PREVIEW_SIZE = 10


def drop_null_users(actions: DataFrame) -> DataFrame:
    """Drop actions with a null ``user_id``, which cannot be counted."""
    return actions.filter(col("user_id").isNotNull())


def user_totals(actions: DataFrame) -> DataFrame:
    """Return ``num_actions`` per ``user_id`` for batch or streaming input."""
    return (
        drop_null_users(actions).groupBy("user_id").agg(count("*").alias("num_actions"))
    )


def counts_by_type(actions: DataFrame) -> DataFrame:
    """Return ``num_views``, ``num_likes``, ``num_comments``, ``num_other`` and the total per user."""
    known_counts = {
        f"num_{name}s": count_if(col("event_type") == name) for name in EVENT_TYPES
    }
    counts = known_counts | {
        "num_other": count("*") - sum(known_counts.values()),
        "num_actions": count("*"),
    }
    return (
        drop_null_users(actions)
        .groupBy("user_id")
        .agg(*(c.alias(name) for name, c in counts.items()))
    )


def window_counts(
    actions: DataFrame,
    window_secs: int = DEFAULT_WINDOW_SECS,
    time_column: str = "arrived_at",
) -> DataFrame:
    """Return ``num_actions`` per ``window_start`` and ``user_id`` for batch or streaming input."""
    window_start = clock.window_start(time_column, window_secs).alias("window_start")
    return (
        drop_null_users(actions)
        .groupBy(window_start, "user_id")
        .agg(count("*").alias("num_actions"))
    )


def sum_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that merges partial counts by ``keys``, summing all other columns."""

    def merge(partial_counts: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in partial_counts.columns
            if name not in keys
        ]
        return partial_counts.groupBy(*keys).agg(*sums)

    return merge


def running_totals(counts: DataFrame, hot_user_hashes: Collection[int]) -> DataFrame:
    """Compute the updates that the counter emits from window counts.

    ``window_actions`` is the user's count in the window and ``num_actions`` is the running total.
    Users in ``hot_user_hashes`` (from ``sample_hot_keys``) are summed in weekly blocks to limit skew.
    """
    windows = counts.withColumnRenamed("num_actions", "window_actions")
    week = clock.window_index("window_start", clock.WEEK)
    is_hot = xxhash64("user_id").isin(list(hot_user_hashes))
    user_window = BlockedWindow(windows, ["user_id"], ["window_start"], week, is_hot)
    return user_window.with_running_sum("num_actions", col("window_actions")).select(
        "window_start", "user_id", "window_actions", "num_actions"
    )


def preview_windows(counts: DataFrame, limit: int = PREVIEW_SIZE) -> DataFrame:
    """Return the counts for each window's lowest user IDs and the number of users omitted."""
    # Reading num_actions on both sides of the join lets them share one scan of the input.
    num_omitted = greatest(count_if(col("num_actions") > 0) - limit, lit(0))
    omitted_counts = counts.groupBy("window_start").agg(
        num_omitted.alias("users_not_shown")
    )
    return (
        top_n_per_group(counts, ["window_start"], [col("user_id")], limit)
        .join(omitted_counts, "window_start")
        .select("window_start", "place", "user_id", "num_actions", "users_not_shown")
    )


def writes_by_window_length(
    actions: DataFrame, window_lengths: Sequence[int]
) -> DataFrame:
    """Count the store writes the counter would make for each of ``window_lengths``, in seconds.

    Each length must divide the next, so that each level can be rolled up from the previous one
    and the actions are scanned only once.
    """
    if any(
        longer % shorter for shorter, longer in zip(window_lengths, window_lengths[1:])
    ):
        raise ValueError("each window length must divide the next")
    writes = window_counts(actions, window_lengths[0])
    rollups = [writes.withColumn("window_secs", lit(window_lengths[0]))]
    for secs in window_lengths[1:]:
        rebucketed = writes.withColumn(
            "window_start", clock.window_start("window_start", secs)
        )
        writes = sum_by("window_start", "user_id")(rebucketed)
        rollups.append(writes.withColumn("window_secs", lit(secs)))
    return (
        reduce(DataFrame.unionByName, rollups)
        .groupBy("window_secs", "window_start")
        .agg(count("*").alias("writes"), F.sum("num_actions").alias("num_actions"))
        .groupBy("window_secs")
        .agg(
            count("*").alias("num_windows"),
            F.sum("writes").alias("num_writes"),
            F.max("writes").alias("peak_writes"),
            (F.sum("num_actions") / F.sum("writes")).alias("actions_per_write"),
        )
    )


def partition_balance(counts: DataFrame, partition_counts: Sequence[int]) -> DataFrame:
    """Compute the peak state partition load from window counts for each of ``partition_counts``.

    User assignment matches Spark's hash partitioning. A partition holds one row per user and makes
    one write per user and window; ``write_skew`` is the ratio of max to mean writes per partition.
    """
    user_writes = counts.groupBy("user_id").agg(count("*").alias("writes"))
    partition_id = pmod(F.hash(col("user_id").cast("bigint")), "num_partitions")
    return (
        user_writes.withColumn("num_partitions", explode(lit(list(partition_counts))))
        .groupBy("num_partitions", partition_id)
        .agg(count("*").alias("users"), F.sum("writes").alias("writes"))
        .groupBy("num_partitions")
        .agg(
            F.max("users").alias("peak_users"),
            F.max("writes").alias("peak_writes"),
            (F.max("writes") * col("num_partitions") / F.sum("writes")).alias(
                "write_skew"
            ),
        )
    )
