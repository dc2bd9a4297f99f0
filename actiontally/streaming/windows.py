"""Streaming jobs that compute windowed counts without dropping late data.

Without a watermark, a streaming aggregation would keep every window in executor state indefinitely.
Jobs that don't need running totals therefore append each batch's partial counts to a table, exactly
once. In all jobs, a batch's cost depends only on its size, and actions count however late they arrive.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from actiontally.functions import clock
from actiontally.operators import parsing
from actiontally.operators.counting import sum_by, window_counts, drop_null_users
from actiontally.operators.ordered import BlockedWindow, top_n_per_group
from actiontally.settings import DEFAULT_WINDOW_SECS
from actiontally.sinks.tables import AppendTable, RollupTable
from actiontally.sources.tables import SCHEMAS
from actiontally.streaming.job import StatefulJob, StreamJob

log = logging.getLogger(__name__)


class WindowCounts(StreamJob):
    """Counts actions per user and arrival-time window in ``counts``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        window_secs: int = DEFAULT_WINDOW_SECS,
    ):
        super().__init__(spark, folder)
        self.window_secs = window_secs
        self.counts = RollupTable(
            spark,
            f"{self.folder}/counts",
            "window_start TIMESTAMP, user_id BIGINT, num_actions BIGINT",
            sum_by("window_start", "user_id"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return drop_null_users(stream_df).select("user_id", "arrived_at")

    def write_batch(self, batch_df: DataFrame, batch_token: str) -> None:
        self.counts.add(window_counts(batch_df, self.window_secs), batch_token)


class EventTimeWindows(WindowCounts):
    """Counts actions by event time, routing those outside the tolerance to ``set_aside``.

    Event time is compared with the action's own arrival time rather than a watermark, so results
    don't depend on batch boundaries and one bad timestamp can't make other actions late.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        window_secs: int = DEFAULT_WINDOW_SECS,
        tolerance_secs: int = 10 * clock.MINUTE,
    ):
        super().__init__(spark, folder, window_secs)
        self.tolerance_secs = tolerance_secs
        self.set_aside = AppendTable(
            spark, f"{self.folder}/set_aside", SCHEMAS["action_log"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return drop_null_users(stream_df).select(
            "user_id", "event_type", "event_ms", "arrived_at"
        )

    def write_batch(self, batch_df: DataFrame, batch_token: str) -> None:
        arrival_ms = unix_millis("arrived_at")
        tolerance_ms = self.tolerance_secs * clock.MILLIS
        event_ms = coalesce("event_ms", arrival_ms)
        is_within_tolerance = event_ms.between(
            arrival_ms - tolerance_ms, arrival_ms + tolerance_ms
        )
        self.set_aside.append(batch_df.filter(~is_within_tolerance), batch_token)
        valid_df = batch_df.filter(is_within_tolerance).withColumn(
            "happened", timestamp_millis(event_ms)
        )
        self.counts.add(
            window_counts(valid_df, self.window_secs, "happened"), batch_token
        )


class HourlyLeaders(StatefulJob):
    """Maintains the top N users by action count for each hour in ``leaderboard``.

    Each batch ranks only the totals it updated. Totals never decrease, so a user in the hourly top N
    was also in the top N of the last batch that updated their total. Merging the per-batch results
    is therefore sufficient.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, size: int = 10):
        super().__init__(spark, folder)
        self.size = size
        self.leaderboard = RollupTable(
            spark,
            f"{self.folder}/leaderboard",
            "hour_start TIMESTAMP, place INT, user_id BIGINT, num_actions BIGINT",
            self._merge,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return window_counts(stream_df, clock.HOUR).withColumnRenamed(
            "window_start", "hour_start"
        )

    def write_batch(self, batch_df: DataFrame, batch_token: str) -> None:
        # Omit the token because a replayed batch must rerun its aggregation. The merge deduplicates.
        self.leaderboard.add(self._leaders(batch_df))

    def _merge(self, top_users_df: DataFrame) -> DataFrame:
        latest_total = F.max("num_actions").alias("num_actions")
        return self._leaders(
            top_users_df.groupBy("hour_start", "user_id").agg(latest_total)
        )

    def _leaders(self, totals_df: DataFrame) -> DataFrame:
        order_by = [desc("num_actions"), asc("user_id")]
        top_users_df = top_n_per_group(totals_df, ["hour_start"], order_by, self.size)
        return top_users_df.select("hour_start", "place", "user_id", "num_actions")


class Heartbeat(WindowCounts):
    """Logs the number of users updated by each batch of deliveries and stores per-window counts.

    Invalid deliveries are recorded in ``counts`` with a null ``user_id``.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = parsing.parse_messages(parsing.with_message(stream_df))
        window_start = clock.window_start("received_at", self.window_secs).alias(
            "window_start"
        )
        return parsed_df.select(window_start, "user_id")

    def write_batch(self, batch_df: DataFrame, batch_token: str) -> None:
        counts_df = batch_df.groupBy("window_start", "user_id").agg(
            count("*").alias("num_actions")
        )
        updated_users = (
            self.counts.add(counts_df, batch_token)
            .agg(count_distinct("user_id"))
            .first()[0]
        )
        log.info("batch %s: %d users updated", batch_token, updated_users)

    def read(self) -> DataFrame:
        """Return each non-empty window's metrics and the number of idle windows just before it."""
        num_valid = when(col("user_id").isNotNull(), col("num_actions")).otherwise(0)
        metrics_df = (
            self.counts.read()
            .groupBy("window_start")
            .agg(
                F.sum("num_actions").alias("num_deliveries"),
                F.sum(num_valid).alias("num_actions"),
                count("user_id").alias("updated_users"),
            )
        )
        window_index = clock.window_index("window_start", self.window_secs)
        blocked_window = BlockedWindow(
            metrics_df, [], ["window_start"], clock.utc_day("window_start")
        )
        return (
            blocked_window.with_max_before("previous", window_index)
            .withColumn(
                "idle_before", coalesce(window_index - col("previous") - 1, lit(0))
            )
            .drop("previous")
        )
