"""Tests that streaming jobs match a single-pass run regardless of batching, restarts or crashes.

Each job receives its input in three segments and is recreated for each. The second run crashes
after writing a micro-batch, so the third replays that batch. Two extra batches precede the last
segment: one containing the rows with a null user or message ID, and one that is empty.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rand, when

from actiontally.catalog import PLANS, get_equivalent_sql
from actiontally.plans.common import (
    SCOPE,
    read_scoped_entities,
    create_seeded_store,
    read_store_snapshot,
)
from actiontally.settings import CounterSettings
from actiontally.sources.feeds import Feed, assign_time_slice
from actiontally.sources.tables import read_table
from actiontally.streaming.alerts import BurstAlerts, DeliveryDeadlineAlerts, Milestones
from actiontally.streaming.counter import EventCounter, MessageCounter
from actiontally.streaming.deduplication import DeduplicatingCounter
from actiontally.streaming.intake import Archiver, DeliveryValidator, Spooler
from actiontally.streaming.job import StreamJob
from actiontally.streaming.profiles import FirstSeen, LatestAction, TypeTotals
from actiontally.streaming.sessions import ExpiringTotals, UserSessions
from actiontally.streaming.traffic import ActionsByTier, ReceiverLoad
from actiontally.streaming.windows import (
    EventTimeWindows,
    Heartbeat,
    HourlyLeaders,
    WindowCounts,
)
from actiontally.workspace import make_unique_path
from tests.comparing import assert_matches_sql
from tests.running import drain_and_crash, side_by_side

VOID, EMPTY = -1, -2


def actions(spark, data_dir):
    return read_table(spark, data_dir, "action_log")


def deliveries(spark, data_dir):
    return read_table(spark, data_dir, "queue_deliveries")


def receipts_and_deliveries(spark, data_dir):
    receipts_df = read_table(spark, data_dir, "publish_receipts")
    return DeliveryDeadlineAlerts.watch(receipts_df, deliveries(spark, data_dir))


def in_folder(spark, data_dir):
    return {"folder": make_unique_path(spark, "job")}


def in_scope(spark, data_dir):
    return {"scope": SCOPE, **in_folder(spark, data_dir)}


def with_entities(spark, data_dir):
    return {
        "entities": read_scoped_entities(spark, data_dir),
        **in_folder(spark, data_dir),
    }


def with_store(spark, data_dir):
    settings = CounterSettings(
        "main", "t", checkpoint_path=make_unique_path(spark, "job")
    )
    return {"settings": settings, "store": create_seeded_store(spark, data_dir)}


class BatchingCase(NamedTuple):
    job: type[StreamJob]
    rows: Callable[[SparkSession, str], DataFrame]
    result: Callable[[StreamJob], DataFrame] = lambda job: job.read()
    arguments: Callable[[SparkSession, str], dict] = in_folder
    in_time_order: bool = False


CASES = {
    "count_actions_to_store": BatchingCase(
        MessageCounter,
        deliveries,
        lambda job: read_store_snapshot(job.store),
        with_store,
    ),
    "count_event_stream_to_store": BatchingCase(
        EventCounter, actions, lambda job: read_store_snapshot(job.store), with_store
    ),
    "stream_deduplicated_totals": BatchingCase(
        DeduplicatingCounter, deliveries, arguments=in_scope
    ),
    "union_receiver_streams": BatchingCase(
        ReceiverLoad, deliveries, lambda job: job.load.read()
    ),
    "store_then_acknowledge": BatchingCase(Spooler, deliveries),
    "quarantine_invalid_messages": BatchingCase(
        DeliveryValidator, deliveries, lambda job: job.quarantine.read().drop("file")
    ),
    "archive_events_by_day": BatchingCase(
        Archiver, deliveries, lambda job: job.events.read()
    ),
    "heartbeat_updated_users": BatchingCase(Heartbeat, deliveries),
    "window_action_counts": BatchingCase(
        WindowCounts, actions, lambda job: job.counts.read()
    ),
    "stream_event_time_windows": BatchingCase(
        EventTimeWindows, actions, lambda job: job.counts.read()
    ),
    "stream_burst_alerts": BatchingCase(
        BurstAlerts, actions, lambda job: job.alerts.read()
    ),
    "stream_hourly_top_users": BatchingCase(
        HourlyLeaders, actions, lambda job: job.leaderboard.read()
    ),
    "stream_counts_by_type": BatchingCase(TypeTotals, actions, arguments=in_scope),
    "stream_latest_action": BatchingCase(LatestAction, actions, arguments=in_scope),
    "stream_state_growth": BatchingCase(FirstSeen, actions, FirstSeen.growth, in_scope),
    "stream_user_sessions": BatchingCase(
        UserSessions, actions, lambda job: job.sessions.read()
    ),
    "stream_state_expiry": BatchingCase(ExpiringTotals, actions, in_time_order=True),
    "stream_milestones": BatchingCase(
        Milestones, actions, lambda job: job.notices.read(), in_time_order=True
    ),
    "stream_actions_by_tier": BatchingCase(
        ActionsByTier, actions, lambda job: job.counts.read(), with_entities
    ),
    "stream_delivery_deadline": BatchingCase(
        DeliveryDeadlineAlerts,
        receipts_and_deliveries,
        lambda job: job.close().alerts.read(),
    ),
}


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward_dir):
    def run_case(name):
        case = CASES[name]
        input_df = case.rows(spark, awkward_dir)
        job_kwargs = case.arguments(spark, awkward_dir)
        segment = (
            assign_time_slice(input_df, "arrived_at", 3)
            if case.in_time_order
            else rand(1) * 3
        )
        has_null_key = col(
            "user_id" if "user_id" in input_df.columns else "message_id"
        ).isNull()
        segmented_df = input_df.withColumn(
            "number", when(has_null_key, VOID).otherwise(segment.cast("int"))
        )
        feed = Feed(spark, make_unique_path(spark, "feed"), input_df.schema)

        def append_segments(*segment_ids):
            for segment_id in segment_ids:
                appended_df = feed.append(
                    segmented_df.filter(col("number") == segment_id).drop("number")
                )
                assert appended_df.isEmpty() == (segment_id == EMPTY)
            return feed.stream(max_files=1)

        case.job(spark, **job_kwargs).drain(append_segments(0))
        drain_and_crash(case.job(spark, **job_kwargs), append_segments(1))
        job = case.job(spark, **job_kwargs).drain(append_segments(VOID, EMPTY, 2))
        assert_matches_sql(
            case.result(job), get_equivalent_sql(PLANS[name]), awkward_dir
        )

    with side_by_side(request, run_case) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_results_are_unaffected_by_batching_restarts_and_crashes(
    request, interrupted_runs, name
):
    interrupted_runs[request.node.nodeid].result()
