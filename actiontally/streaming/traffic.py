"""Streaming jobs that aggregate traffic by receiver, topic and user tier, and find heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit

from actiontally.functions import clock
from actiontally.functions.messages import payload_size
from actiontally.operators import sketches
from actiontally.operators.counting import sum_by, drop_null_users
from actiontally.operators.parsing import parse_deliveries
from actiontally.settings import DEFAULT_RECEIVERS, SUBSCRIPTION_SUFFIX
from actiontally.sinks.quarantine import Quarantine
from actiontally.sinks.tables import KeyedTable, RollupTable
from actiontally.sources.receivers import receive
from actiontally.streaming.job import StatefulJob, StreamJob
from actiontally.streaming.rejects import (
    group_with_rejects,
    build_reject_column,
    quarantine_rejects,
)
from actiontally.workspace import cached


class ReceiverLoad(StatefulJob):
    """Unions the receiver streams and upserts hourly metrics per receiver into ``load``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        num_streams: int = DEFAULT_RECEIVERS,
    ):
        super().__init__(spark, folder)
        self.num_streams = num_streams
        self.load = KeyedTable(
            spark,
            f"{self.folder}/load",
            "subscription STRING, receiver INT, hour_start TIMESTAMP, num_deliveries BIGINT, "
            "num_dropped BIGINT, payload_bytes BIGINT",
            key=["subscription", "receiver", "hour_start"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            receive(stream_df, self.num_streams)
            .groupBy(
                concat("topic", lit(SUBSCRIPTION_SUFFIX)).alias("subscription"),
                "receiver",
                clock.window_start("received_at", clock.HOUR).alias("hour_start"),
            )
            .agg(
                count("*").alias("num_deliveries"),
                count_if(col("payload").isNull()).alias("num_dropped"),
                F.sum(payload_size(col("payload"))).alias("payload_bytes"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_token: str) -> None:
        self.load.upsert(batch_df)


class TopicTotals(StatefulJob):
    """Counts valid deliveries per topic and user in ``totals``, and quarantines invalid ones."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.quarantine = Quarantine(spark, f"{self.folder}/quarantine")
        self.totals = KeyedTable(
            spark,
            f"{self.folder}/totals",
            "topic STRING, user_id BIGINT, num_actions BIGINT",
            key=["topic", "user_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = parse_deliveries(stream_df, "ack_id", "topic")
        tagged_df = parsed_df.select("topic", "user_id", build_reject_column(parsed_df))
        return group_with_rejects(tagged_df, "topic", "user_id").agg(
            count("*").alias("num_actions")
        )

    def write_batch(self, batch_df: DataFrame, batch_token: str) -> None:
        with cached(batch_df):
            self.totals.upsert(
                quarantine_rejects(
                    batch_df, "num_actions", self.quarantine, batch_token
                )
            )


class ActionsByTier(StreamJob):
    """Maintains daily action ``counts`` by user tier and locale, looked up in ``entities``.

    Each batch is pre-aggregated to one row per user and day to avoid skew in the join.
    """

    def __init__(
        self, spark: SparkSession, entities: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self._entities = entities.select(
            "user_id", lit(True).alias("known"), "tier", "locale"
        )
        self._merge = sum_by("arrival_day", "known", "tier", "locale")
        self.counts = RollupTable(
            spark,
            f"{self.folder}/counts",
            "arrival_day DATE, known BOOLEAN, tier STRING, locale STRING, num_actions BIGINT",
            self._merge,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return drop_null_users(stream_df).select(
            "user_id", clock.utc_day("arrived_at").alias("arrival_day")
        )

    def write_batch(self, batch_df: DataFrame, batch_token: str) -> None:
        user_counts_df = batch_df.groupBy("user_id", "arrival_day").agg(
            count("*").alias("num_actions")
        )
        enriched_df = user_counts_df.join(self._entities, "user_id", "left").fillna(
            {"known": False}
        )
        self.counts.add(self._merge(enriched_df.drop("user_id")), batch_token)


class HeavyUsers(StreamJob):
    """Finds heavy hitters: users who account for at least ``1 / one_in`` of all actions.

    ``summary`` holds a fixed-size frequency sketch whose error is below 15% of that threshold.
    Every heavy hitter is therefore reported, and any false positives are close to the threshold.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, one_in: int = 500
    ):
        super().__init__(spark, folder)
        self.one_in = one_in
        self._capacity = 20 * one_in
        self.summary = RollupTable(
            spark, f"{self.folder}/summary", sketches.FREQUENCY_SKETCH_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(col("user_id").cast("bigint"))

    def write_batch(self, batch_df: DataFrame, batch_token: str) -> None:
        batch_sketch = sketches.frequency_sketch(batch_df, self._capacity)
        merged_sketch = sketches.combine_frequency_sketches(
            batch_sketch, self.summary.read(), self._capacity
        )
        self.summary.replace(merged_sketch, batch_token)

    def read(self) -> DataFrame:
        """Return the heavy hitters with their ``approx_actions`` and the exact ``total_actions``."""
        return sketches.frequent_users(self.summary.read(), self.one_in)
