"""User behaviour metrics: activity, retention, funnels and action transitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lead,
    least,
    length,
    lit,
    sequence,
    stack,
    when,
)

from actiontally.functions import clock
from actiontally.functions.messages import EVENT_TYPES
from actiontally.operators.counting import drop_null_users
from actiontally.operators.joins import hot_keys_from_counts, salted_join
from actiontally.operators.ordered import BalancedWindow
from actiontally.operators.sessions import VISIT_GAP_SECS
from actiontally.workspace import materialize


def daily_user_counts(actions: DataFrame) -> DataFrame:
    """Return one row with ``num_actions`` per ``user_id`` and UTC ``arrival_day``."""
    day = clock.utc_day("arrived_at").alias("arrival_day")
    return (
        drop_null_users(actions)
        .groupBy("user_id", day)
        .agg(count("*").alias("num_actions"))
    )


def total_histogram(totals: DataFrame) -> DataFrame:
    """Count users and actions in power-of-two buckets of per-user action totals."""
    highest_bit = length(F.bin("num_actions")) - 1
    bucket_floor = call_function("shiftleft", lit(1).cast("bigint"), highest_bit)
    buckets = totals.groupBy(bucket_floor.alias("bucket_floor")).agg(
        count("*").alias("num_users"), F.sum("num_actions").alias("num_actions")
    )
    # Unpartitioned windows are safe here because there are at most 63 rows.
    cumulative_actions = F.sum("num_actions").over(Window.orderBy(desc("bucket_floor")))
    total_actions = F.sum("num_actions").over(Window.partitionBy())
    return buckets.withColumn("share_at_or_above", cumulative_actions / total_actions)


def trailing_active_users(
    daily_counts: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """Return each active day's action count and exact distinct users per trailing window.

    On any given day, a user is counted once, via their most recent active day. That day stays the
    most recent until their next one, so rows are aggregated by that gap before exploding over days.
    """
    day = col("arrival_day")
    max_window = max(window_days)
    next_day = lead(day).over(Window.partitionBy("user_id").orderBy(day))
    gap_counts = (
        daily_counts.withColumn("gap", least(datediff(next_day, day), lit(max_window)))
        .groupBy(day, "gap")
        .agg(count("*").alias("num_users"), F.sum("num_actions").alias("num_actions"))
    )

    def sum_trailing(column: str, days: int) -> Column:
        return F.sum(when(col("age") < days, col(column)))

    return (
        gap_counts.withColumn("age", explode(sequence(lit(0), col("gap") - 1)))
        .groupBy(date_add(day, "age").alias("arrival_day"))
        .agg(
            sum_trailing("num_actions", 1).alias("num_actions"),
            *(
                sum_trailing("num_users", days).alias(f"users_{days}d")
                for days in window_days
            ),
        )
        .filter(col("num_actions").isNotNull())
    )


def cohort_retention(actions: DataFrame) -> DataFrame:
    """Compute retention for each weekly cohort of new users, by weeks since first activity."""
    week = clock.week_start(clock.utc_day("arrived_at")).alias("week")
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        drop_null_users(actions)
        .select("user_id", week)
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_later)
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_week",
            "weeks_later",
            cohort_users.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def daily_funnel(actions: DataFrame, folder: str) -> DataFrame:
    """Count users at each step of the view -> like -> comment funnel, for each day with a view.

    A user completes the funnel if any like falls between their first view and last comment of the
    day, so no per-user sort is needed. Checking the first and last like is enough unless they
    straddle that interval; only then are the other likes checked. These four timestamps are
    materialized in ``folder``.
    """
    keys = ["user_id", "arrival_day"]
    event_ms = col("event_ms")
    events = drop_null_users(actions).select(
        "user_id",
        "event_type",
        clock.utc_day("arrived_at").alias("arrival_day"),
        clock.trusted_event_ms("event_ms", "arrived_at").alias("event_ms"),
    )
    is_view, is_like, is_comment = (col("event_type") == name for name in EVENT_TYPES)
    bounds = {
        "first_view": F.min(when(is_view, event_ms)),
        "first_like": F.min(when(is_like, event_ms)),
        "last_like": F.max(when(is_like, event_ms)),
        "last_comment": F.max(when(is_comment, event_ms)),
    }
    first_view, first_like, last_like, last_comment = map(col, bounds)
    aggs = [
        count_if(is_like).alias("num_likes"),
        *(c.alias(name) for name, c in bounds.items()),
    ]
    user_days = materialize(events.groupBy(*keys).agg(*aggs), folder)

    def is_in_funnel_order(like_ms: Column) -> Column:
        return (first_view < like_ms) & (like_ms < last_comment)

    funnel_flags = user_days.filter(first_view.isNotNull()).select(
        "arrival_day",
        lit(True).alias("viewed"),
        (last_like > first_view).alias("liked"),
        (is_in_funnel_order(first_like) | is_in_funnel_order(last_like)).alias(
            "commented"
        ),
    )
    ambiguous_user_days = user_days.filter(
        (first_like <= first_view)
        & (first_view < last_comment)
        & (last_comment <= last_like)
    )
    hot_keys = hot_keys_from_counts(user_days, keys, "num_likes")
    resolved_flags = (
        salted_join(
            events.filter(is_like).drop("event_type"),
            ambiguous_user_days,
            keys,
            hot_keys,
        )
        .groupBy(*keys)
        .agg(bool_or(is_in_funnel_order(event_ms)).alias("commented"))
    )
    return (
        funnel_flags.unionByName(resolved_flags, allowMissingColumns=True)
        .groupBy("arrival_day")
        .agg(*(count_if(step).alias(step) for step in ("viewed", "liked", "commented")))
    )


def transition_probabilities(
    actions: DataFrame, gap_secs: int = VISIT_GAP_SECS
) -> DataFrame:
    """Compute counts and probabilities of transitions between action types within a session.

    A row representing n duplicate actions contributes n - 1 self-transitions.
    """
    known_type = when(col("event_type").isin(*EVENT_TYPES), col("event_type"))
    events = drop_null_users(actions).select(
        "user_id",
        clock.trusted_event_ms("event_ms", "arrived_at").alias("event_ms"),
        "arrived_at",
        coalesce(known_type, lit("other")).alias("to_type"),
    )
    deduped = events.groupBy(*events.columns).agg(count("*").alias("num_copies"))
    same_session = col("event_ms") <= col("previous.event_ms") + gap_secs * clock.MILLIS
    transitions = stack(
        lit(2),
        *(col("previous.to_type"), same_session.cast("bigint")),
        *(col("to_type"), col("num_copies") - 1),
    )
    total_outgoing = F.sum("num_transitions").over(Window.partitionBy("from_type"))
    return (
        BalancedWindow(
            deduped, ["user_id"], ["event_ms", "arrived_at", "to_type"], unmerged=events
        )
        .with_previous("previous")
        .select("to_type", transitions.alias("from_type", "num_steps"))
        .filter(col("num_steps") > 0)
        .groupBy("from_type", "to_type")
        .agg(F.sum("num_steps").alias("num_transitions"))
        .withColumn("probability", col("num_transitions") / total_outgoing)
    )
