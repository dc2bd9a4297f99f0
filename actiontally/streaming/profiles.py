"""User profile properties, aggregated in the state store and upserted like the totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, struct, unix_millis

from actiontally.functions import clock
from actiontally.functions.keys import EntityScope
from actiontally.operators.counting import counts_by_type, drop_null_users
from actiontally.sinks.entities import EntityStore
from actiontally.streaming.job import StatefulJob


class ProfileJob(StatefulJob):
    """Upserts each batch of a streaming aggregation by ``user_id`` into an entity store.

    If ``store`` is omitted, the job creates one in its own folder.
    """

    properties: str

    def __init__(
        self,
        spark: SparkSession,
        scope: EntityScope,
        folder: str | None = None,
        store: EntityStore | None = None,
    ):
        super().__init__(spark, folder)
        self.scope = scope
        self.store = store or EntityStore(spark, f"{self.folder}/store")

    def write_batch(self, batch: DataFrame, token: str) -> None:
        self.store.put(self.scope, batch)

    def read(self) -> DataFrame:
        """Return the job's stored properties per ``user_id``."""
        return self.store.properties(self.scope, self.properties)


class TypeTotals(ProfileJob):
    """Maintains running totals of views, likes, comments and all other actions."""

    properties = (
        "num_views BIGINT, num_likes BIGINT, num_comments BIGINT, num_other BIGINT, "
        "num_actions BIGINT"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return counts_by_type(stream)


class LatestAction(ProfileJob):
    """Tracks each user's latest action by event time; late or duplicate ones don't overwrite it."""

    properties = "last_event_ms BIGINT, last_event_type STRING, last_arrived TIMESTAMP"

    def prepare(self, stream: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() identifies the micro-batch. Ties go to the earliest
        # batch, so the latest action has this batch's timestamp only if this batch changed it.
        batch_ms = unix_millis(current_timestamp())
        action = struct(
            clock.trusted_event_ms("event_ms", "arrived_at").alias("last_event_ms"),
            col("arrived_at").alias("last_arrived"),
            col("event_type").alias("last_event_type"),
            (-batch_ms).alias("earliness"),
        )
        return (
            drop_null_users(stream)
            .withColumn("action", action)
            .groupBy("user_id")
            .agg(F.max("action").alias("latest"))
            .filter(-col("latest.earliness") == batch_ms)
            .select("user_id", "latest.*")
            .drop("earliness")
        )


class FirstSeen(ProfileJob):
    """Tracks the UTC date of each user's earliest action, used to measure state growth."""

    properties = "first_day DATE"

    def prepare(self, stream: DataFrame) -> DataFrame:
        first_day = clock.utc_day(F.min("arrived_at")).alias("first_day")
        return drop_null_users(stream).groupBy("user_id").agg(first_day)

    def growth(self) -> DataFrame:
        """Return the new and cumulative user counts for each day that has new users."""
        daily_counts = (
            self.read()
            .filter(col("first_day").isNotNull())
            .groupBy(col("first_day").alias("arrival_day"))
            .agg(count("*").alias("new_users"))
        )
        # An unpartitioned window is safe here because there is only one row per calendar day.
        window_spec = Window.orderBy("arrival_day")
        return daily_counts.withColumn(
            "total_users", F.sum("new_users").over(window_spec)
        )
