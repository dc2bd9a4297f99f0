"""Deduplicated message counts for a queue with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod

from actiontally.functions.keys import EntityScope
from actiontally.operators import parsing
from actiontally.sinks.quarantine import Quarantine
from actiontally.streaming.profiles import ProfileJob
from actiontally.streaming.rejects import (
    group_with_rejects,
    build_reject_column,
    quarantine_rejects,
)
from actiontally.workspace import cached

# Caps the rows per message that reach the final deduplication task, however many redeliveries.
_NUM_SALT_BUCKETS = 4096


class DeduplicatingCounter(ProfileJob):
    """Maintains raw (``delivered_actions``) and deduplicated (``num_actions``) totals per user.

    Message IDs and totals are kept in the state store, so a batch looks up only its own keys. A
    redelivery can arrive arbitrarily late, so IDs never expire and state grows with each message.
    """

    properties = "delivered_actions BIGINT, num_actions BIGINT"

    def __init__(
        self, spark: SparkSession, scope: EntityScope, folder: str | None = None
    ):
        super().__init__(spark, scope, folder)
        self.quarantine = Quarantine(spark, f"{self.folder}/quarantine")

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = parsing.parse_deliveries(stream, "ack_id", "topic", "message_id")
        has_id = col("message_id").isNotNull()
        deliveries = parsed.select(
            "user_id",
            build_reject_column(parsed),
            lit(True).alias("is_delivery"),
            (~has_id).alias("is_new"),
        )
        unique_messages = (
            parsing.select_valid(parsed)
            .filter(has_id)
            .select(
                "message_id",
                "user_id",
                pmod(F.hash("ack_id"), lit(_NUM_SALT_BUCKETS)).alias("salt"),
            )
            .dropDuplicates()
            .drop("salt")
            .dropDuplicates()
            .select("user_id", lit(True).alias("is_new"))
        )
        combined = deliveries.unionByName(unique_messages, allowMissingColumns=True)
        return group_with_rejects(combined, "user_id").agg(
            count_if("is_delivery").alias("delivered_actions"),
            count_if("is_new").alias("num_actions"),
        )

    def write_batch(self, batch: DataFrame, token: str) -> None:
        with cached(batch):
            totals = quarantine_rejects(
                batch, "delivered_actions", self.quarantine, token
            )
            super().write_batch(totals, token)
