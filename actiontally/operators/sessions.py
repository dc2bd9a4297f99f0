"""Sessionization: group each user's actions into sessions separated by an inactivity gap.

A session (span) is a row of ``user_id``, ``first_action``, ``last_action`` and ``num_actions``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from actiontally.functions import clock

SPAN_SCHEMA = (
    "user_id BIGINT, first_action TIMESTAMP, last_action TIMESTAMP, num_actions BIGINT"
)

# Maximum inactivity gap within a session.
VISIT_GAP_SECS = 30 * clock.MINUTE


def build_partial_sessions(
    actions: DataFrame, time_col: Column | str, gap_secs: int
) -> DataFrame:
    """Pre-aggregate actions into one mergeable span per user and ``gap_secs`` time bucket.

    Actions in the same bucket always share a session, so a plain aggregation is enough. Even a
    hot key produces only one row per bucket.
    """
    return (
        actions.groupBy("user_id", clock.window_index(time_col, gap_secs).alias("slot"))
        .agg(
            F.min(time_col).alias("first_action"),
            F.max(time_col).alias("last_action"),
            count("*").alias("num_actions"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap_secs: int) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``gap_secs`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("first_action")
    prev_end = F.max("last_action").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", col("first_action") > clock.add_seconds(prev_end, gap_secs)
        )
        .withColumn("number", count_if("opens").over(user_window))
        .groupBy("user_id", "number")
        .agg(
            F.min("first_action").alias("first_action"),
            F.max("last_action").alias("last_action"),
            F.sum("num_actions").alias("num_actions"),
        )
        .drop("number")
    )
