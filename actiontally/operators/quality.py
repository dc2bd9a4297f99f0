"""Data quality profiling of published messages: fields, event types and late arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    unix_millis,
)

from actiontally.functions import clock
from actiontally.functions.messages import EVENT_TYPES, MESSAGE_FIELDS, field_types
from actiontally.operators.counting import drop_null_users
from actiontally.operators.joins import hot_keys_from_counts, salted_join
from actiontally.operators.ordered import BlockedWindow
from actiontally.operators.parsing import decode_deliveries, parse_messages
from actiontally.settings import DEFAULT_WINDOW_SECS


def profile_fields(deliveries: DataFrame) -> DataFrame:
    """Return delivery counts and first/last seen times per topic, top-level field and JSON type."""
    return (
        parse_messages(decode_deliveries(deliveries))
        .filter(~col("reason").eqNullSafe("not_object"))
        .select("topic", "received_at", inline(field_types(col("message"))))
        .groupBy("topic", "field_name", "json_type")
        .agg(
            count("*").alias("num_deliveries"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("known", col("field_name").isin(*MESSAGE_FIELDS))
    )


def event_type_distribution(actions: DataFrame) -> DataFrame:
    """Return a ``known`` flag, action count, distinct user count and share per ``event_type``."""
    user_actions = drop_null_users(actions)
    return user_actions.groupBy("event_type").agg(
        coalesce(col("event_type").isin(*EVENT_TYPES), lit(False)).alias("known"),
        count("*").alias("num_actions"),
        count_distinct("user_id").alias("num_users"),
        (count("*") / user_actions.agg(count("*")).scalar()).alias("share"),
    )


def _select_event_times(actions: DataFrame, window_secs: int) -> DataFrame:
    return actions.select(
        clock.window_start("arrived_at", window_secs).alias("window_start"),
        clock.trusted_event_ms("event_ms", "arrived_at").alias("event_ms"),
    )


def window_event_times(
    actions: DataFrame, window_secs: int = DEFAULT_WINDOW_SECS
) -> DataFrame:
    """Return ``num_actions`` and the maximum event time, ``latest_ms``, per arrival window."""
    return (
        _select_event_times(actions, window_secs)
        .groupBy("window_start")
        .agg(count("*").alias("num_actions"), F.max("event_ms").alias("latest_ms"))
    )


def count_late_actions(
    actions: DataFrame,
    window_stats: DataFrame,
    delays_secs: Sequence[int],
    window_secs: int = DEFAULT_WINDOW_SECS,
) -> DataFrame:
    """Count the actions that a watermark would drop, per arrival day and allowed delay.

    ``window_stats`` is the materialized output of ``window_event_times``. A window's watermark is
    the maximum event time of the preceding windows minus the delay, so only actions that occurred
    well before their own window began can be late. Nearly all rows are thus filtered out before
    the join.
    """
    blocked_window = BlockedWindow(
        window_stats, [], ["window_start"], clock.utc_day("window_start")
    )
    watermarks = blocked_window.with_max_before("mark_ms", col("latest_ms"))
    min_delay_ms = min(delays_secs) * clock.MILLIS
    late_candidates = _select_event_times(actions, window_secs).filter(
        col("event_ms") < unix_millis("window_start") - min_delay_ms
    )
    hot_keys = hot_keys_from_counts(window_stats, ["window_start"], "num_actions")
    joined = salted_join(
        late_candidates,
        watermarks.select("window_start", "mark_ms"),
        ["window_start"],
        hot_keys,
    )
    delay_ms = col("delay_secs").cast("bigint") * clock.MILLIS
    return (
        window_stats.unionByName(joined, allowMissingColumns=True)
        .withColumn("delay_secs", explode(lit(list(delays_secs))))
        .groupBy(clock.utc_day("window_start").alias("arrival_day"), "delay_secs")
        .agg(
            F.sum("num_actions").alias("num_actions"),
            count_if(col("event_ms") + delay_ms < col("mark_ms")).alias("num_late"),
        )
    )
