"""Tests for the intermediate state and side outputs of streaming jobs not covered elsewhere."""

from __future__ import annotations

import logging
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from actiontally.functions.clock import DAY
from actiontally.plans.common import SCOPE
from actiontally.session import session_conf
from actiontally.sources.feeds import Feed
from actiontally.sources.tables import BATCH_BYTES_SETTING, SCHEMAS, stream_table
from actiontally.streaming.alerts import DeliveryDeadlineAlerts
from actiontally.streaming.decay import DecayedActivity
from actiontally.streaming.intake import Archiver, Spooler
from actiontally.streaming.profiles import LatestAction
from actiontally.streaming.sessions import ExpiringTotals, UserSessions
from actiontally.streaming.traffic import HeavyUsers
from actiontally.streaming.windows import EventTimeWindows, Heartbeat
from actiontally.workspace import make_unique_path
from tests.comparing import collect_sorted_rows
from tests.running import timestamp_at, drain_and_crash

ACTIONS_SCHEMA = SCHEMAS["action_log"]
ARRIVALS_SCHEMA = "user_id BIGINT, arrived_at TIMESTAMP"
DELIVERIES_SCHEMA = "ack_id STRING, topic STRING, received_at TIMESTAMP, payload BINARY"


def make_batch_sender(job, schema):
    """Return a function that runs the given rows through the job as one micro-batch."""
    feed = Feed(job.spark, make_unique_path(job.spark, "feed"), schema)

    def send(*rows):
        feed.append(job.spark.createDataFrame(rows, schema).coalesce(1))
        job.drain(feed.stream())

    return send


def epoch_millis_at(secs):
    return round(timestamp_at(secs).timestamp() * 1000)


def test_messages_are_acknowledged_only_after_being_persisted(spark):
    job = Spooler(spark)
    send = make_batch_sender(job, DELIVERIES_SCHEMA)
    with patch.object(job.spool, "append", side_effect=OSError("spool is full")):
        with pytest.raises(StreamingQueryException, match="spool is full"):
            send(("a", "t", timestamp_at(0), b"x"), ("b", "t", timestamp_at(0), None))
    assert job.acknowledgements.read().isEmpty()
    send(("c", "t", timestamp_at(1), b""))
    assert collect_sorted_rows(job.spool.read().drop("repaired")) == [
        ("a", "x"),
        ("c", ""),
    ]
    assert collect_sorted_rows(job.acknowledgements.read()) == [("a",), ("b",), ("c",)]


def test_archiver_partitions_by_utc_day_and_reports_rejects(spark, caplog):
    caplog.set_level(logging.INFO, "actiontally")
    job = Archiver(spark)
    valid_payload = b'{"userId":1}'
    send = make_batch_sender(job, DELIVERIES_SCHEMA)
    send(
        ("a", "t", timestamp_at(-1), valid_payload),
        ("b", "t", timestamp_at(0), valid_payload),
        ("c", "t", timestamp_at(0), b"{}"),
    )
    partitions = {path.name for path in Path(job.events.path).glob("*/arrival_day=*")}
    assert partitions == {"arrival_day=2024-02-25", "arrival_day=2024-02-26"}
    assert collect_sorted_rows(job.quarantine.read().select("ack_id", "reason")) == [
        ("c", "no_user")
    ]
    assert caplog.messages[-1].endswith(": 1 messages rejected")


def test_heartbeat_is_logged_when_no_users_are_updated(spark, caplog):
    caplog.set_level(logging.INFO, "actiontally")
    make_batch_sender(Heartbeat(spark), DELIVERIES_SCHEMA)(
        ("a", "t", timestamp_at(0), None), ("b", "t", timestamp_at(0), b"{}")
    )
    assert caplog.messages[-1].endswith(": 0 users updated")


def test_actions_with_event_time_far_from_arrival_time_are_quarantined(spark):
    job = EventTimeWindows(spark)
    in_range = [
        (1, "view", epoch_millis_at(-600), timestamp_at(0)),
        (1, "view", None, timestamp_at(0)),
    ]
    out_of_range = [
        (2, "view", epoch_millis_at(600) + 1, timestamp_at(0)),
        (3, "view", 2**63 - 1, timestamp_at(0)),
    ]
    make_batch_sender(job, ACTIONS_SCHEMA)(*in_range, *out_of_range)
    assert collect_sorted_rows(job.counts.read()) == [
        (timestamp_at(-600), 1, 1),
        (timestamp_at(0), 1, 1),
    ]
    assert collect_sorted_rows(job.set_aside.read()) == out_of_range


def test_latest_action_skips_writes_for_late_and_duplicate_actions(spark):
    job = LatestAction(spark, SCOPE)
    send = make_batch_sender(job, ACTIONS_SCHEMA)
    send(*[(user, "view", epoch_millis_at(10), timestamp_at(10)) for user in (1, 2, 3)])
    send(
        (1, "view", epoch_millis_at(10), timestamp_at(10)),
        (2, "like", epoch_millis_at(5), timestamp_at(20)),
        (3, "like", epoch_millis_at(15), timestamp_at(20)),
    )
    stored = job.store.read(with_version=True).select(
        "user_id", "last_event_type", "_version"
    )
    assert collect_sorted_rows(stored) == [
        (1, "view", 0),
        (2, "view", 0),
        (3, "like", 1),
    ]


def test_late_action_merges_two_stored_sessions(spark):
    job = UserSessions(spark)
    send = make_batch_sender(job, ACTIONS_SCHEMA)
    send((1, "view", None, timestamp_at(0)), (1, "view", None, timestamp_at(3600)))
    assert job.sessions.read().count() == 2
    send((1, "like", epoch_millis_at(1800), timestamp_at(9000)))
    assert collect_sorted_rows(job.sessions.read()) == [
        (1, timestamp_at(0), timestamp_at(3600), 3)
    ]


def test_idle_users_are_evicted_from_state_and_restart_from_zero(spark):
    job = ExpiringTotals(spark)
    send = make_batch_sender(job, "user_id BIGINT, arrived_at TIMESTAMP")
    send(
        (1, timestamp_at(0)),
        (1, timestamp_at(0)),
        (2, timestamp_at(DAY)),
        (3, timestamp_at(0)),
    )
    send((2, timestamp_at(8 * DAY)))
    assert collect_sorted_rows(job.state.read().select("user_id", "num_actions")) == [
        (2, 2)
    ]
    send((1, timestamp_at(9 * DAY)))
    assert collect_sorted_rows(job.state.read().select("user_id", "num_actions")) == [
        (1, 1),
        (2, 2),
    ]


def test_live_stream_resumes_from_replay_and_second_replay_raises(spark):
    schema = "user_id BIGINT, arrived_at TIMESTAMP"
    history = spark.createDataFrame(
        [(1, timestamp_at(0)), (1, timestamp_at(1))], schema
    )
    job = ExpiringTotals(spark).replay(history, "arrived_at")
    make_batch_sender(job, schema)((1, timestamp_at(2)))
    assert collect_sorted_rows(job.read()) == [(1, 3, timestamp_at(0), timestamp_at(2))]
    with pytest.raises(RuntimeError, match="has run before"):
        job.replay(history, "arrived_at")


def test_alert_fires_after_deadline_and_is_retracted_on_delivery(spark):
    job = DeliveryDeadlineAlerts(spark)
    send = make_batch_sender(
        job, f"{SCHEMAS['publish_receipts']}, received_at TIMESTAMP"
    )
    send((1, "t", timestamp_at(0), None), (2, "t", timestamp_at(60), None))
    assert job.alerts.read().isEmpty()
    send((9, None, None, timestamp_at(61)))
    assert collect_sorted_rows(job.alerts.read()) == [(1, "t", timestamp_at(0))]
    send((1, None, None, timestamp_at(30)))
    assert job.alerts.read().isEmpty()
    assert collect_sorted_rows(job.close().alerts.read()) == [
        (2, "t", timestamp_at(60))
    ]


def test_null_message_id_does_not_drop_receipts_or_regress_watermark(spark):
    job = DeliveryDeadlineAlerts(spark)
    send = make_batch_sender(
        job, f"{SCHEMAS['publish_receipts']}, received_at TIMESTAMP"
    )
    send(
        (1, "t", timestamp_at(0), None),
        (2, "t", timestamp_at(0), None),
        (2, None, None, timestamp_at(1)),
    )
    send((None, None, None, timestamp_at(2)))
    send((3, "t", timestamp_at(-100), None))
    assert collect_sorted_rows(job.alerts.read()) == [(3, "t", timestamp_at(-100))]
    assert collect_sorted_rows(job.close().alerts.read()) == [
        (1, "t", timestamp_at(0)),
        (3, "t", timestamp_at(-100)),
    ]


def test_only_updated_users_are_written_and_idle_users_expire_between_evictions(spark):
    job = ExpiringTotals(spark, idle_secs=60)
    send = make_batch_sender(job, "user_id BIGINT, arrived_at TIMESTAMP")
    send(
        (1, timestamp_at(0)),
        (2, timestamp_at(1)),
        (3, timestamp_at(0)),
        (4, timestamp_at(1)),
    )
    send((1, timestamp_at(61)), (2, timestamp_at(61)))
    assert collect_sorted_rows(job.read().select("user_id", "num_actions")) == [
        (1, 1),
        (2, 2),
        (4, 1),
    ]
    [delta_path] = Path(job.state.path).glob("v1-1-*")
    assert spark.read.parquet(str(delta_path)).count() == 2


def test_decayed_scores_include_late_actions_and_survive_restarts(spark):
    job = DecayedActivity(spark, SCOPE, half_life_secs=10)
    send = make_batch_sender(job, "user_id BIGINT, arrived_at TIMESTAMP")
    send((1, timestamp_at(10)), (2, timestamp_at(10)), (3, timestamp_at(0)))
    send((1, timestamp_at(30)), (2, timestamp_at(0)))
    stored = job.store.read(with_version=True).select(
        "user_id", "as_of", "score", "_version"
    )
    assert collect_sorted_rows(stored) == [
        (1, timestamp_at(30), 1.25, 1),
        (2, timestamp_at(10), 1.5, 1),
        (3, timestamp_at(0), 1.0, 0),
    ]


def test_decayed_scores_avoid_per_user_state_updates(spark):
    num_users = 200_000
    actions = spark.range(3 * num_users, numPartitions=1).selectExpr(
        f"id % {num_users} * 8192 AS user_id",
        f"timestamp_seconds(id div {num_users} * {DAY}) AS arrived_at",
    )
    job = DecayedActivity(spark, SCOPE)
    feed = Feed(spark, make_unique_path(spark, "feed"), ARRIVALS_SCHEMA)
    feed.append(actions)
    query = job.start(feed.stream())
    query.awaitTermination()
    [state_metrics] = query.lastProgress.stateOperators
    assert num_users / 100 < state_metrics.numRowsUpdated < num_users / 10
    assert collect_sorted_rows(job.read().groupBy("score").count()) == [
        (1.75, num_users)
    ]


def test_shard_keeps_per_user_scores_and_writes_only_updated_users(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    job = DecayedActivity(spark, SCOPE, half_life_secs=10, num_shards=1)
    send = make_batch_sender(job, ARRIVALS_SCHEMA)
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        send(
            (min_id, timestamp_at(0)),
            (max_id - 1, timestamp_at(10)),
            (max_id, timestamp_at(10)),
            (1, timestamp_at(0)),
            (1, timestamp_at(0)),
        )
        send(
            (max_id, timestamp_at(0)),
            (2, timestamp_at(5)),
            (2, None),
            (None, timestamp_at(5)),
            (min_id, timestamp_at(5000 * DAY)),
        )
    stored = job.store.read(with_version=True).select(
        "user_id", "as_of", "score", "_version"
    )
    assert set(collect_sorted_rows(stored)) == {
        (min_id, timestamp_at(5000 * DAY), 1.0, 1),
        (1, timestamp_at(0), 2.0, 0),
        (2, timestamp_at(5), 1.0, 1),
        (max_id - 1, timestamp_at(10), 1.0, 0),
        (max_id, timestamp_at(10), 1.5, 1),
    }


def test_decayed_scores_survive_crash_and_restart_with_different_shard_count(spark):
    job_dir = make_unique_path(spark, "job")
    feed = Feed(spark, make_unique_path(spark, "feed"), ARRIVALS_SCHEMA)

    def append_and_stream(secs):
        feed.append(
            spark.createDataFrame(
                [(user, timestamp_at(secs)) for user in range(20)], ARRIVALS_SCHEMA
            )
        )
        return feed.stream()

    DecayedActivity(spark, SCOPE, job_dir, num_shards=3).drain(append_and_stream(0))
    drain_and_crash(
        DecayedActivity(spark, SCOPE, job_dir, num_shards=3), append_and_stream(2 * DAY)
    )
    job = DecayedActivity(spark, SCOPE, job_dir, num_shards=7).drain(
        append_and_stream(DAY)
    )
    assert set(collect_sorted_rows(job.read())) == {
        (user, timestamp_at(2 * DAY), 1.75) for user in range(20)
    }


def test_detects_heavy_users_across_batches_with_bounded_state(spark, tmp_path):
    # User 1 is a heavy hitter overall, but every batch has its own short-lived users that rank higher.
    batches = [
        [None]
        + [1] * 300
        + [-start_id, 1 - start_id, 2 - start_id] * 310
        + list(range(start_id, start_id + 1500))
        for start_id in (10_000, 20_000, 30_000, 40_000)
    ]
    for users in batches:
        batch_df = spark.createDataFrame(
            [(user, None, None, timestamp_at(0)) for user in users], ACTIONS_SCHEMA
        )
        batch_df.coalesce(1).write.mode("append").parquet(
            str(tmp_path / "action_log.parquet")
        )
    with session_conf(spark, {BATCH_BYTES_SETTING: "1"}):
        file_per_batch_stream = stream_table(spark, str(tmp_path), "action_log")
    job = HeavyUsers(spark, one_in=10).drain(file_per_batch_stream)

    exact_counts = Counter(
        user for users in batches for user in users if user is not None
    )
    [(user, estimate, total)] = job.read().collect()
    assert (user, total) == (1, exact_counts.total())
    assert abs(estimate - exact_counts[1]) <= total / 20
    [summary] = job.summary.read().collect()
    assert job.summary.version == 3 and len(summary.sketch.sketch) < 7000
