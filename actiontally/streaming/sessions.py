"""Streaming jobs for sessionization and for per-user totals that expire after inactivity."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
)

from actiontally.functions import clock
from actiontally.operators.counting import drop_null_users
from actiontally.operators.sessions import (
    SPAN_SCHEMA,
    VISIT_GAP_SECS,
    merge_spans,
    build_partial_sessions,
)
from actiontally.sinks.tables import RollupTable
from actiontally.streaming.job import StreamJob
from actiontally.workspace import cached


class UserSessions(StreamJob):
    """Groups actions into ``sessions`` by event time, regardless of arrival order.

    Each batch appends its sessions to a table that merges those within the session gap, so a late
    action can connect two stored sessions. Actions older than ``max_delay_secs`` on arrival are
    dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        gap_secs: int = VISIT_GAP_SECS,
        max_delay_secs: int = clock.DAY,
    ):
        super().__init__(spark, folder)
        self.gap_secs = gap_secs
        self.max_delay_secs = max_delay_secs
        self.sessions = RollupTable(
            spark,
            f"{self.folder}/sessions",
            SPAN_SCHEMA,
            partial(merge_spans, gap_secs=gap_secs),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        event_ms = clock.trusted_event_ms("event_ms", "arrived_at")
        cutoff_ms = unix_millis("arrived_at") - self.max_delay_secs * clock.MILLIS
        on_time_df = drop_null_users(stream_df).filter(event_ms >= cutoff_ms)
        return on_time_df.select(
            "user_id", timestamp_millis(event_ms).alias("happened")
        )

    def write_batch(self, batch_df: DataFrame, batch_token: str) -> None:
        partial_sessions_df = build_partial_sessions(
            batch_df, "happened", self.gap_secs
        )
        self.sessions.add(merge_spans(partial_sessions_df, self.gap_secs), batch_token)


class ExpiringTotals(StreamJob):
    """Maintains per-user totals in ``state`` that expire after more than ``idle_secs`` of inactivity.

    Expiry uses ``arrived_at``, never the wall clock, and batches must be in arrival order. Each
    batch appends spans only for its own users. The first batch of each day also evicts expired spans.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        idle_secs: int = clock.WEEK,
    ):
        super().__init__(spark, folder)
        self.idle_secs = idle_secs
        self._merge = partial(merge_spans, gap_secs=idle_secs)
        self._swept_on: dt.date | None = None
        self.state = RollupTable(
            spark, f"{self.folder}/state", SPAN_SCHEMA, self._merge
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return drop_null_users(stream_df).select("user_id", "arrived_at")

    def write_batch(self, batch_df: DataFrame, batch_token: str) -> None:
        with cached(
            build_partial_sessions(batch_df, "arrived_at", self.idle_secs)
        ) as partial_sessions_df:
            latest_arrival = F.max("last_action")
            now_micros, day = partial_sessions_df.agg(
                unix_micros(latest_arrival), clock.utc_day(latest_arrival)
            ).first()
            if day in (None, self._swept_on):
                self.state.add(self._merge(partial_sessions_df), batch_token)
            else:
                spans_df = self._merge(
                    partial_sessions_df.unionByName(self.state.read())
                )
                self.state.replace(
                    self._alive(spans_df, timestamp_micros(lit(now_micros))),
                    batch_token,
                )
                self._swept_on = day

    def read(self) -> DataFrame:
        """Return the unexpired per-user totals and the time range each one covers."""
        spans_df = self.state.read()
        return self._alive(
            spans_df, spans_df.agg(F.max("last_action")).scalar()
        ).select(
            "user_id",
            "num_actions",
            col("first_action").alias("counted_since"),
            col("last_action").alias("last_arrived"),
        )

    def _alive(self, spans_df: DataFrame, as_of: Column) -> DataFrame:
        return spans_df.filter(
            clock.add_seconds("last_action", self.idle_secs) >= as_of
        )
