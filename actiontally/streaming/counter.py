"""Streaming counters that maintain a running total per user in an entity store.

Totals are a streaming sum backed by Spark's state store. Tasks aggregate map-side before the single
shuffle, so a hot key costs one row per task. Each batch emits absolute totals for only the users it
updated, which makes the writes idempotent.
"""

from __future__ import annotations

import logging
from typing import Self

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, raise_error, when
from pyspark.sql.streaming import StreamingQuery

from actiontally.files import HadoopFileSystem
from actiontally.functions.messages import extract_user_id
from actiontally.operators.counting import drop_null_users
from actiontally.operators.joins import lookup_join
from actiontally.operators.parsing import decode_deliveries, parse_messages
from actiontally.settings import CounterSettings
from actiontally.sinks.entities import EntitySink
from actiontally.sinks.quarantine import Quarantine
from actiontally.sinks.tables import BATCH
from actiontally.sources.feeds import SEGMENT, Feed
from actiontally.sources.topics import encode_folder_name
from actiontally.streaming.job import StatefulJob, stop_gracefully
from actiontally.streaming.pulse import HeartbeatLogger
from actiontally.streaming.rejects import (
    group_with_rejects,
    build_reject_column,
    quarantine_rejects,
)
from actiontally.workspace import cached, get_shared_root

log = logging.getLogger(__name__)

_HANDOFF_MARKER = "handed-over"
_INITIAL_POSITION = -1


def get_counter_folder(spark: SparkSession, settings: CounterSettings) -> str:
    """Return ``checkpoint_path`` if set, or a per-deployment folder under the shared root."""
    name = encode_folder_name(
        settings.project, settings.subscription, settings.namespace, settings.kind
    )
    return settings.checkpoint_path or f"{get_shared_root(spark)}/{name}"


def _bigint_col_or_null(df: DataFrame, name: str) -> Column:
    return (col(name) if name in df.columns else lit(None)).cast("bigint")


class EventCounter(StatefulJob):
    """Counts rows per ``user_id`` and writes the totals to ``store``. Null users are ignored."""

    def __init__(
        self, spark: SparkSession, settings: CounterSettings, store: EntitySink
    ):
        super().__init__(spark, get_counter_folder(spark, settings))
        self.settings = settings
        self.store = store
        self.pulse = HeartbeatLogger(settings.subscription)
        self._seed = Feed(
            spark,
            f"{self.folder}/seed",
            "user_id BIGINT, num_actions BIGINT, position BIGINT",
        )

    @property
    def num_partitions(self) -> int:
        return self.settings.num_partitions

    def run(self, stream: DataFrame) -> StreamingQuery:
        """Start the long-running query, with a batch or an idle heartbeat every ``window_secs``."""
        query = self.start(stream, self.settings.window_secs)
        self.pulse.keep_beating(query, self.settings.window_secs)
        return query

    def seed(self, totals: DataFrame) -> Self:
        """Set the initial ``num_actions`` per ``user_id`` instead of starting from zero.

        The totals are copied once, before the first start. Later calls are no-ops.
        """
        if self._seed.is_empty():
            if self.has_started():
                raise RuntimeError(
                    f"the counter at {self.folder} already counts from zero"
                )
            columns = ("user_id", "num_actions", "position")
            self._seed.append(
                totals.select(
                    *(_bigint_col_or_null(totals, c).alias(c) for c in columns)
                )
            )
        return self

    def starting_totals(self) -> DataFrame:
        """Return the ``num_actions`` per ``user_id`` that this counter was seeded with."""
        return drop_null_users(self._seed.read()).select("user_id", "num_actions")

    def take_over(
        self,
        predecessor: EventCounter,
        stream: DataFrame,
        without: DataFrame | None = None,
    ) -> Self:
        """Migrate state from a stopped counter of the feed ``stream``, e.g. to add partitions.

        Rate-limited batches may have left segments partially read, so ``predecessor`` first
        finishes those; it never reads later segments. Its totals then seed this counter, excluding
        every ``user_id`` in ``without``.
        """
        position = lit(predecessor._finish_segments(stream)).alias("position")
        totals = predecessor.state().select("user_id", "num_actions")
        if without is not None:
            totals = totals.join(without, "user_id", "left_anti")
        resume_position = self.spark.range(1, numPartitions=1).select(position)
        return self.seed(totals.unionByName(resume_position, allowMissingColumns=True))

    def rewrite_store(self) -> int:
        """Rewrite all counted totals and return the number written. The job must be stopped.

        Batches write only the users they update, so a store restored from a backup would
        otherwise remain stale for users with no further actions.
        """
        return self._put(self.state())

    def state(self) -> DataFrame:
        """Return the checkpointed state per ``user_id`` as of the last committed batch.

        ``counted`` is ``num_actions`` excluding the seed. If the stream was a feed, ``position``
        is the last segment containing an action by the user.
        """
        if not self.has_finished_a_batch():
            defaults = {
                "counted": lit(0).cast("bigint"),
                "position": lit(None).cast("bigint"),
            }
            return self.starting_totals().withColumns(defaults)
        raw_state = self.spark.read.format("statestore").load(self.checkpoint)
        aggregates = raw_state.select("key.user_id", "value.*")
        return drop_null_users(
            aggregates.toDF("user_id", "num_actions", "counted", "position")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        increments = _to_increments(drop_null_users(self._unread(stream)))
        return _aggregate_running_totals(self._with_seed(increments).groupBy("user_id"))

    def write_batch(self, batch: DataFrame, token: str) -> None:
        self.pulse.beat(token, self._put(batch))

    def _put(self, user_states: DataFrame) -> int:
        totals = user_states.filter(col("counted") > 0).select("user_id", "num_actions")
        return self.store.put(self.settings.scope, totals)

    def _seeded_position(self) -> int:
        if self._seed.is_empty():
            return _INITIAL_POSITION
        position = coalesce(F.max("position"), lit(_INITIAL_POSITION))
        return self._seed.read().agg(position).first()[0]

    def _finish_segments(self, stream: DataFrame) -> int:
        """Process the stream through the end of the last started segment and return its number."""
        if self.has_an_unfinished_batch():
            # The batch's state may already be saved, so it must be retried with identical rows.
            query = self.start(stream)
            stop_gracefully(query)
            query.awaitTermination()
        position = col("position")
        seed_position = self._seeded_position()
        error = raise_error("only a counter of a feed can be taken over")
        validated = when((col("counted") > 0) & position.isNull(), error).otherwise(
            position
        )
        last_segment = (
            self.state().agg(greatest(F.max(validated), lit(seed_position))).first()[0]
        )
        HadoopFileSystem(self.spark, self.folder).make_folder(
            f"{self.folder}/{_HANDOFF_MARKER}/{last_segment}"
        )
        if self.has_finished_a_batch():
            self.drain(stream)
        return last_segment

    def _unread(self, stream: DataFrame) -> DataFrame:
        """Prune segments owned by a predecessor or successor, without opening their files."""
        if SEGMENT not in stream.columns:
            return stream
        for last_segment in HadoopFileSystem(self.spark, self.folder).names(
            f"{self.folder}/{_HANDOFF_MARKER}"
        ):
            log.info(
                "the counter at %s is handed over after segment %s",
                self.folder,
                last_segment,
            )
            stream = stream.filter(col(SEGMENT) <= int(last_segment))
        return stream.filter(col(SEGMENT) > self._seeded_position())

    def _with_seed(self, increments: DataFrame) -> DataFrame:
        if self._seed.is_empty():
            return increments
        seed = drop_null_users(self._seed.stream()).select("user_id", "num_actions")
        return increments.unionByName(seed, allowMissingColumns=True)


def _to_increments(events: DataFrame, *extra_cols: Column) -> DataFrame:
    return events.select(
        col("user_id").cast("bigint"),
        lit(1).cast("bigint").alias("num_actions"),
        _bigint_col_or_null(events, SEGMENT).alias("position"),
        lit(True).alias("is_action"),
        *extra_cols,
    )


def _aggregate_running_totals(grouped_increments: GroupedData) -> DataFrame:
    return grouped_increments.agg(
        F.sum("num_actions").alias("num_actions"),
        count("is_action").alias("counted"),
        F.max("position").alias("position"),
    )


class MessageCounter(EventCounter):
    """Counts a stream of JSON messages, given as ``payload`` bytes or as ``message`` text.

    Each message is read once. A single aggregation emits both the totals and the invalid
    messages, so they share a checkpoint.
    """

    def __init__(
        self, spark: SparkSession, settings: CounterSettings, store: EntitySink
    ):
        super().__init__(spark, settings, store)
        self.quarantine = Quarantine(spark, f"{self.folder}/quarantine")
        self.salvaged = Feed(
            spark, f"{self.folder}/salvaged", f"user_id BIGINT, {BATCH} STRING"
        )

    def salvage(self) -> int:
        """Requeue quarantined messages with a recoverable user ID and return their count.

        They are counted in the next batch, whether the counter is running or resumes later. Each
        quarantine batch is recovered only once, so repeated calls add only new messages.
        """
        user_id = extract_user_id(col("message")).alias("user_id")
        with cached(
            self.quarantine.read(with_batch=True).select(user_id, BATCH)
        ) as quarantined:
            recovered_batches = self.salvaged.read().select(BATCH).distinct()
            pending = lookup_join(
                drop_null_users(quarantined), recovered_batches, [BATCH], "left_anti"
            )
            return self.salvaged.append(pending, skip_empty=True).count()

    def beyond_salvage(self) -> DataFrame:
        """Return the quarantined messages with no recoverable user ID."""
        return self.quarantine.read().filter(extract_user_id(col("message")).isNull())

    def prepare(self, stream: DataFrame) -> DataFrame:
        received = self._unread(stream)
        messages = (
            decode_deliveries(received) if "payload" in stream.columns else received
        )
        parsed = parse_messages(messages.filter(col("message").isNotNull()))
        recovered = self.salvaged.stream().withColumn(SEGMENT, lit(_INITIAL_POSITION))
        increments = _to_increments(parsed, build_reject_column(parsed)).unionByName(
            _to_increments(recovered), allowMissingColumns=True
        )
        return _aggregate_running_totals(
            group_with_rejects(self._with_seed(increments), "user_id")
        )

    def write_batch(self, batch: DataFrame, token: str) -> None:
        with cached(batch):
            totals = quarantine_rejects(batch, "num_actions", self.quarantine, token)
            super().write_batch(totals, token)
