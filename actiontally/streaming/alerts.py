"""Streaming alert jobs for activity bursts, milestones and missed delivery deadlines."""

from __future__ import annotations

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    size,
    unix_micros,
    when,
)

from actiontally.functions import clock
from actiontally.operators.bursts import detect_bursts
from actiontally.operators.counting import user_totals, drop_null_users
from actiontally.operators.joins import hot_keys_from_counts, salted_join
from actiontally.operators.ordered import BalancedWindow
from actiontally.settings import DEFAULT_WINDOW_SECS
from actiontally.sinks.tables import AppendTable, KeyedTable, RollupTable
from actiontally.streaming.job import StatefulJob
from actiontally.workspace import cached

# All powers of ten, starting at 10, that fit in a 64-bit total.
MILESTONES = [10**power for power in range(1, 19)]


class BurstAlerts(StatefulJob):
    """Upserts into ``alerts`` each sliding window where a user has at least ``threshold`` actions.

    A window spans ``num_steps`` steps. Counts are kept in the state store, so a batch looks up
    only the windows it affects, no matter how late its data arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        threshold: int = 30,
        step_secs: int = DEFAULT_WINDOW_SECS,
        num_steps: int = 6,
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.step_secs = step_secs
        self.num_steps = num_steps
        self.alerts = KeyedTable(
            spark,
            f"{self.folder}/alerts",
            "window_start TIMESTAMP, user_id BIGINT, num_actions BIGINT",
            key=["window_start", "user_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return detect_bursts(stream, self.step_secs, self.num_steps, self.threshold)

    def write_batch(self, batch: DataFrame, token: str) -> None:
        self.alerts.upsert(batch)


class Milestones(StatefulJob):
    """Appends one row to ``notices`` when a user's total reaches 10, 100, 1000 and so on.

    Batches must arrive in ``arrived_at`` order. Totals are kept in the state store, and only the
    actions of users who cross a milestone in the batch are sorted.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.notices = AppendTable(
            spark,
            f"{self.folder}/notices",
            "user_id BIGINT, milestone BIGINT, reached_at TIMESTAMP",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union each batch's actions with the updated totals of their users."""
        actions = drop_null_users(stream).select(
            "user_id", col("arrived_at").alias("reached_at")
        )
        return actions.unionByName(user_totals(stream), allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, token: str) -> None:
        increment = count("reached_at")
        user_counts = batch.groupBy("user_id").agg(
            increment.alias("added"), (F.max("num_actions") - increment).alias("before")
        )
        with cached(batch), cached(user_counts):
            hot_keys = hot_keys_from_counts(user_counts, ["user_id"], "added")
            milestone_users = user_counts.filter(
                size(_get_crossed_milestones(col("before"), col("added"))) > 0
            )
            actions = batch.filter(col("reached_at").isNotNull())
            joined = salted_join(actions, milestone_users, ["user_id"], hot_keys)
            with cached(
                joined.groupBy("user_id", "reached_at", "before").count()
            ) as action_counts:
                self.notices.append(self._reached(action_counts), token)

    @staticmethod
    def _reached(action_counts: DataFrame) -> DataFrame:
        increment = col("count")
        crossed = _get_crossed_milestones(
            col("before") + col("so_far") - increment, increment
        )
        return (
            BalancedWindow(action_counts, ["user_id"], ["reached_at"])
            .with_running_sum("so_far", increment)
            .select("user_id", explode(crossed).alias("milestone"), "reached_at")
        )


def _get_crossed_milestones(total: Column, increment: Column) -> Column:
    """Return the milestones in ``(total, total + increment]``; empty unless a digit is gained."""
    crossed = F.filter(
        lit(MILESTONES), lambda x: (x > total) & (x <= total + increment)
    )
    gains_digit = length((total + increment).cast("string")) > length(
        total.cast("string")
    )
    return when(gains_digit, crossed).otherwise(array())


class DeliveryDeadlineAlerts(StatefulJob):
    """Tracks in ``alerts`` the published messages not delivered within ``deadline_secs``.

    A stream-stream join would require both streams to be in event-time order. Here either may lag:
    a receipt stays pending until event time passes its deadline, and its alert is retracted if an
    on-time delivery is read afterwards. Receipts and deliveries are matched in the state store, so
    a batch processes only its own messages and the pending ones.
    """

    _RECEIPT = "message_id BIGINT, topic STRING, published_at TIMESTAMP"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        deadline_secs: int = clock.MINUTE,
    ):
        super().__init__(spark, folder)
        self.deadline_secs = deadline_secs
        self.alerts = KeyedTable(
            spark, f"{self.folder}/alerts", self._RECEIPT, ["message_id"]
        )
        self._unmet = RollupTable(
            spark, f"{self.folder}/unmet", f"{self._RECEIPT}, due BOOLEAN"
        )
        self._clock = RollupTable(
            spark, f"{self.folder}/clock", "before BIGINT, now BIGINT"
        )

    @staticmethod
    def watch(receipts: DataFrame, deliveries: DataFrame) -> DataFrame:
        """Union publish receipts and deliveries into the job's single input stream."""
        return receipts.select("message_id", "topic", "published_at").unionByName(
            deliveries.select("message_id", "received_at"), allowMissingColumns=True
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return the receipt, if any, and a deadline ``met`` flag per message and time slot.

        A slot is twice as long as the deadline. The publish times for which a delivery is on time
        span the end of one slot and the start of the next, so two timestamps per slot summarize
        any number of deliveries.
        """
        slot_secs = 2 * self.deadline_secs
        lower_bound = clock.add_seconds("received_at", -self.deadline_secs)
        upper_bound = clock.add_seconds("received_at", self.deadline_secs)
        timestamps = array_compact(array("published_at", lower_bound, upper_bound))
        published_at = F.max("published_at")
        timestamp = col("time")
        is_on_time = (
            published_at >= F.min(when(timestamp == lower_bound, timestamp))
        ) | (published_at <= F.max(when(timestamp == upper_bound, timestamp)))
        return (
            stream.filter(col("message_id").isNotNull())
            .withColumn("time", explode(timestamps))
            .groupBy(
                "message_id", clock.window_index(timestamp, slot_secs).alias("slot")
            )
            .agg(
                F.max("topic").alias("topic"),
                published_at.alias("published_at"),
                is_on_time.eqNullSafe(True).alias("met"),
                F.max(coalesce("published_at", "received_at")).alias("seen_at"),
            )
        )

    def write_batch(self, batch: DataFrame, token: str) -> None:
        # Coalesce only to clear the sort order, which stops Spark 4.1 from pruning a cached table.
        batch = batch.coalesce(2**31 - 1)
        with cached(batch):
            was_due, is_due = self._advance_clock(batch, token)
            receipts = batch.filter(col("published_at").isNotNull()).drop(
                "slot", "seen_at"
            )
            still_unmet = (
                receipts.filter(~was_due)
                .unionByName(self._waiting().withColumn("met", lit(False)))
                .groupBy("message_id", "topic", "published_at")
                .agg(bool_or("met").alias("met"))
                .filter("NOT met")
            )
            unmet = self._unmet.replace(
                still_unmet.drop("met").withColumn("due", is_due), token
            )
            overdue = receipts.filter(was_due & ~col("met")).drop("met")
            self.alerts.upsert(unmet.filter("due").drop("due").unionByName(overdue))
            retractions = receipts.filter(was_due & col("met"))
            if not retractions.isEmpty():
                self.alerts.delete(retractions)

    def close(self) -> Self:
        """Treat both streams as finished and raise an alert for every pending receipt."""
        self.alerts.upsert(self._waiting())
        return self

    def _waiting(self) -> DataFrame:
        return self._unmet.read().filter(~col("due")).drop("due")

    def _advance_clock(self, batch: DataFrame, token: str) -> list[Column]:
        """Advance event time monotonically; return overdue flags for before and after the batch."""
        batch_max = lit(batch.agg(unix_micros(F.max("seen_at"))).first()[0]).cast(
            "bigint"
        )
        previous_clock = self._clock.read().agg(F.max("now").alias("before"))
        updated_clock = previous_clock.withColumn("now", greatest("before", batch_max))
        deadline = unix_micros(clock.add_seconds("published_at", self.deadline_secs))
        clock_row = self._clock.replace(updated_clock, token).first()
        return [(deadline < lit(micros)).eqNullSafe(True) for micros in clock_row]
