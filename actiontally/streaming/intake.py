"""Ingestion jobs that spool, acknowledge, quarantine and archive deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from actiontally.functions.clock import utc_day
from actiontally.functions.messages import has_invalid_utf8
from actiontally.operators import parsing
from actiontally.operators.counting import drop_null_users
from actiontally.operators.joins import lookup_join
from actiontally.sinks.quarantine import Quarantine
from actiontally.sinks.tables import AppendTable, RollupTable
from actiontally.sources.tables import SCHEMAS
from actiontally.streaming.job import StreamJob
from actiontally.workspace import cached


class Spooler(StreamJob):
    """Persists each delivery's text before recording its acknowledgement.

    Envelopes without a payload are acknowledged but not stored. After a crash between the two
    writes, the batch is retried and appends only the acknowledgements.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.spool = AppendTable(
            spark,
            f"{self.folder}/spool",
            "ack_id STRING, message STRING, repaired BOOLEAN",
        )
        self.acknowledgements = AppendTable(
            spark, f"{self.folder}/acknowledged", "ack_id STRING"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        repaired = has_invalid_utf8(col("payload")).alias("repaired")
        return parsing.with_message(stream).select("ack_id", "message", repaired)

    def write_batch(self, batch: DataFrame, token: str) -> None:
        with cached(batch):
            self.spool.append(batch.filter(col("message").isNotNull()), token)
            self.acknowledgements.append(batch.select("ack_id"), token)

    def read(self) -> DataFrame:
        """Return each acknowledged delivery with its spooled message, if any."""
        acknowledged = self.acknowledgements.read().join(
            self.spool.read(), "ack_id", "left"
        )
        return acknowledged.select(
            "ack_id",
            col("message").isNotNull().alias("stored"),
            "message",
            coalesce("repaired", lit(False)).alias("repaired"),
        )


class DeliveryValidator(StreamJob):
    """Quarantines deliveries that the counter can't parse, without counting the valid ones."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.quarantine = Quarantine(spark, f"{self.folder}/quarantine")

    def prepare(self, stream: DataFrame) -> DataFrame:
        rejects = parsing.invalid_messages(parsing.decode_deliveries(stream))
        return rejects.select(Quarantine.columns(rejects))

    def write_batch(self, batch: DataFrame, token: str) -> None:
        self.quarantine.put(batch, token)


class Archiver(StreamJob):
    """Archives valid deliveries as typed events, partitioned by UTC arrival date.

    Tasks write their input without a shuffle, so a high-volume day is spread over many files.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.quarantine = Quarantine(spark, f"{self.folder}/quarantine")
        self.events = AppendTable(
            spark,
            f"{self.folder}/events",
            "ack_id STRING, arrival_day DATE, user_id BIGINT, event_type STRING, event_ms BIGINT",
            partition_by=["arrival_day"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = parsing.parse_deliveries(stream, "ack_id", "topic", "received_at")
        events = parsing.with_default_time(parsed, "received_at")
        return events.withColumn("arrival_day", utc_day("received_at")).drop(
            "received_at", "defaulted"
        )

    def write_batch(self, batch: DataFrame, token: str) -> None:
        with cached(batch):
            self.quarantine.put(parsing.select_invalid(batch), token)
            self.events.append(parsing.select_valid(batch).drop("topic"), token)


class ActionArchive(StreamJob):
    """Archives every typed action with a non-null user in ``actions`` so totals can be rebuilt."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.actions = RollupTable(
            spark, f"{self.folder}/actions", SCHEMAS["action_log"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_null_users(stream).select(
            "user_id", "event_type", "event_ms", "arrived_at"
        )

    def write_batch(self, batch: DataFrame, token: str) -> None:
        self.actions.add(batch, token)

    def erase(self, users: DataFrame) -> None:
        """Rewrite the archive without ``users``, which must be distinct. Stop the job first."""
        self.actions.replace(
            lookup_join(self.actions.read(), users, ["user_id"], "left_anti")
        )
