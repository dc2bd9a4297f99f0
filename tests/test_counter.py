"""Tests for the streaming counter's per-batch writes, logging, shutdown and recovery."""

from __future__ import annotations

import logging
import os
import threading
import time
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from actiontally.jobs.erasure import erase_users
from actiontally.jobs.publisher import publish_random
from actiontally.plans.common import create_empty_store
from actiontally.settings import CounterSettings, InvalidSettingsError
from actiontally.sinks.external import ExternalStore
from actiontally.sources.feeds import Feed
from actiontally.sources.receivers import split_across_receivers
from actiontally.sources.tables import SCHEMAS, read_table, stream_table
from actiontally.sources.topics import (
    kafka_records_to_deliveries,
    build_kafka_options,
    stream_topic,
    get_topic_feed,
)
from actiontally.streaming.backlog import drain_backlog
from actiontally.streaming.counter import (
    EventCounter,
    MessageCounter,
    get_counter_folder,
)
from actiontally.streaming.deployments import (
    Deployments,
    deduplicate_jobs_by_scope,
    load_valid_settings,
)
from actiontally.streaming.intake import ActionArchive
from actiontally.streaming.job import stop_gracefully
from actiontally.workspace import make_unique_path
from tests.comparing import collect_sorted_rows
from tests.running import timestamp_at, drain_and_crash


class RecordingStore:
    """Fake store that records the per-user totals of each write."""

    def __init__(self):
        self.writes = []

    def put(self, scope, properties):
        self.writes.append(dict(properties.select("user_id", "num_actions").collect()))
        return len(self.writes[-1])


@pytest.fixture
def store():
    return RecordingStore()


@pytest.fixture
def feed(spark):
    return Feed(spark, make_unique_path(spark, "feed"), "user_id INT")


@pytest.fixture
def settings(spark):
    return make_settings(spark, num_partitions=2)


def make_settings(spark, **overrides):
    return CounterSettings(
        "p", "t", checkpoint_path=make_unique_path(spark, "counter"), **overrides
    )


def append_user_events(feed, *user_ids):
    feed.append(
        feed.spark.createDataFrame(
            [(user_id,) for user_id in user_ids], "user_id INT"
        ).coalesce(1)
    )
    return feed.stream()


def publish_lines(topic, *lines, max_file_rows=None):
    messages_df = topic.spark.createDataFrame(
        [(line,) for line in lines], "message STRING"
    )
    topic.append(messages_df.coalesce(1), max_file_rows=max_file_rows)
    return topic.stream()


def test_batch_writes_and_logs_only_updated_users(spark, settings, store, feed, caplog):
    caplog.set_level(logging.INFO, "actiontally")
    for user_ids in [(1, 1, 2), (2, 3), (None,), (1,)]:
        EventCounter(spark, settings, store).drain(append_user_events(feed, *user_ids))
    EventCounter(spark, settings, store).drain(feed.stream())
    assert store.writes == [{1: 2, 2: 1}, {2: 2, 3: 1}, {}, {1: 3}]
    update_logs = [
        message.split(": ")[1] for message in caplog.messages if "updated" in message
    ]
    assert update_logs == [f"{count} users updated" for count in (2, 2, 0, 1)]


def test_crashed_batch_replays_with_same_totals_and_rejects(spark, settings, store):
    topic = get_topic_feed(spark, make_unique_path(spark, "queue"), "p", "t")
    lines = [('{"userId":1}',), ("junk",), ("junk",), ('{"userId":1}',)]
    topic.append(spark.createDataFrame(lines, "message STRING"))
    drain_and_crash(MessageCounter(spark, settings, store), topic.stream())
    counter = MessageCounter(spark, settings, store).drain(topic.stream())
    assert store.writes == [{1: 2}, {1: 2}]
    rejects_df = counter.quarantine.read().select("reason", "message")
    assert collect_sorted_rows(rejects_df) == [("not_object", "junk")] * 2


def test_graceful_stop_commits_in_flight_batch(spark, settings, feed):
    write_started = threading.Event()

    class SlowStore(RecordingStore):
        def put(self, scope, properties):
            write_started.set()
            time.sleep(1)
            return super().put(scope, properties)

    store = SlowStore()
    query = EventCounter(spark, settings, store).run(append_user_events(feed, 1, 1))
    assert write_started.wait(120)
    stop_gracefully(query)
    assert not query.isActive and query.exception() is None
    EventCounter(spark, settings, store).drain(append_user_events(feed, 1))
    assert store.writes == [{1: 2}, {1: 3}]


def test_graceful_stop_with_backlog_commits_every_written_batch(spark, store, feed):
    for _ in range(4):
        append_user_events(feed, 1)
    counter = EventCounter(spark, make_settings(spark, num_partitions=1), store)
    query = counter.start(feed.stream(max_files=1))
    stop_gracefully(query)
    assert query.exception() is None
    assert (
        len(store.writes)
        == len(list(Path(counter.checkpoint).glob("commits/[0-9]")))
        < 4
    )
    counter.drain(feed.stream(max_files=1))
    assert store.writes == [{1: 1}, {1: 2}, {1: 3}, {1: 4}]


def test_reads_messages_once_and_writes_quarantine_only_for_rejects(
    spark, settings, store
):
    queue_dir = make_unique_path(spark, "queue")
    counter = MessageCounter(spark, settings, store)
    topic = get_topic_feed(spark, queue_dir, "p", "t")
    for num_rejects in (2, 0, 1):
        publish_lines(
            topic, *["junk"] * num_rejects, *['{"userId":1}'] * (100 - num_rejects)
        )
        query = counter.start(stream_topic(spark, queue_dir, settings))
        query.awaitTermination()
        assert [progress.numInputRows for progress in query.recentProgress] == [100]
    assert store.writes == [{1: 98}, {1: 198}, {1: 297}]
    assert counter.quarantine.read().count() == 3
    assert len(list(Path(counter.quarantine.path).iterdir())) == 2


def test_evicts_rejects_from_state_but_retains_totals(
    spark, settings, store, monkeypatch
):
    monkeypatch.setattr("actiontally.streaming.rejects._KEPT_FOR", "0 seconds")
    topic = get_topic_feed(spark, make_unique_path(spark, "queue"), "p", "t")
    publish_lines(topic, "junk", '{"userId":1}')
    publish_lines(topic, '{"userId":2}')
    publish_lines(topic, '{"userId":1}')
    query = MessageCounter(spark, settings, store).start(topic.stream(max_files=1))
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsRemoved for progress in query.recentProgress
    ] == [0, 1, 0]
    assert store.writes == [{1: 1}, {2: 1}, {1: 2}]


def test_recovered_messages_are_counted_exactly_once_across_restarts(
    spark, settings, store
):
    topic = get_topic_feed(spark, make_unique_path(spark, "queue"), "p", "t")
    quoted, valid = '{"userId":"1"}', '{"userId":1}'
    counter = MessageCounter(spark, settings, store)
    counter.drain(publish_lines(topic, quoted, quoted, valid, "junk"))
    assert [counter.salvage(), counter.salvage()] == [2, 0]
    resumed = MessageCounter(spark, settings, store).drain(
        publish_lines(topic, valid, quoted)
    )
    assert resumed.salvage() == 1
    resumed.drain(topic.stream())
    assert store.writes == [{1: 1}, {1: 4}, {1: 5}]
    assert collect_sorted_rows(
        resumed.beyond_salvage().select("reason", "message")
    ) == [("not_object", "junk")]


def test_counts_segment_with_old_modification_times(spark, settings, store, feed):
    counter = EventCounter(spark, settings, store).drain(append_user_events(feed, 1))
    stream = append_user_events(feed, 1)
    nine_days_ago = time.time() - 9 * 86400
    for path in Path(feed.path).glob("segment=1/*"):
        os.utime(path, (nine_days_ago, nine_days_ago))
    counter.drain(stream)
    assert store.writes == [{1: 1}, {1: 2}]


def test_counter_can_be_resized_midway_through_backlog_segment(spark, store):
    queue_dir = make_unique_path(spark, "queue")
    topic = get_topic_feed(spark, queue_dir, "p", "t")
    line = '{"userId":1}'
    publish_lines(topic, *[line] * 3, max_file_rows=1)
    publish_lines(topic, *[line] * 10)
    throttled_settings = make_settings(
        spark, num_partitions=1, max_batch_bytes=len(line) + 1
    )
    old_counter = MessageCounter(spark, throttled_settings, store)
    stream = stream_topic(spark, queue_dir, throttled_settings)
    stop_gracefully(old_counter.start(stream))
    assert store.writes == [{1: 1}]
    new_counter = MessageCounter(spark, make_settings(spark, num_partitions=2), store)
    new_counter.take_over(old_counter, stream).drain(stream)
    assert [write for write in store.writes if write] == [
        {1: 1},
        {1: 2},
        {1: 3},
        {1: 13},
    ]


def test_drain_backlog_resumes_after_failure(spark, settings):
    class FlakyStore(RecordingStore):
        def put(self, scope, properties):
            updated_users = super().put(scope, properties)
            if len(self.writes) == 2:
                raise OSError("store is down")
            return updated_users

    store = FlakyStore()
    backlog_df = spark.range(25, numPartitions=1).selectExpr("1 AS user_id")
    with pytest.raises(StreamingQueryException, match="store is down"):
        drain_backlog(EventCounter(spark, settings, store), backlog_df, 10)
    assert sum(drain_backlog(EventCounter(spark, settings, store), backlog_df, 10)) < 25
    assert len(store.writes) == 4 and store.writes[-1] == {1: 25}


def test_external_store_receives_only_users_updated_in_each_batch(spark, feed):
    store = ExternalStore.in_files(create_empty_store(spark), write_size=2)
    counter = EventCounter(spark, make_settings(spark, num_partitions=1), store)
    counter.drain(append_user_events(feed, 1, 2, 3, 4)).drain(
        append_user_events(feed, 4)
    )
    mirror_df = store.mirror.read().select(
        "user_id", "num_actions", "batch_no", "request_size"
    )
    assert collect_sorted_rows(mirror_df) == [
        (1, 1, 0, 2),
        (2, 1, 0, 2),
        (3, 1, 0, 2),
        (4, 2, 1, 1),
    ]


def test_erasure_persists_for_users_in_latest_batch(spark, settings):
    feed = Feed(spark, make_unique_path(spark, "feed"), SCHEMAS["action_log"])
    store = create_empty_store(spark)
    archive = ActionArchive(spark)
    old_counter = EventCounter(spark, settings, store)
    new_counter = EventCounter(spark, make_settings(spark, num_partitions=1), store)
    for user_id in (1, 2, 2):
        feed.append(spark.sql(f"SELECT {user_id}L AS user_id"))
    for job in (old_counter, archive):
        job.drain(feed.stream())
    erase_users(
        spark.sql("SELECT 2 AS user_id"),
        store,
        archive,
        old_counter,
        new_counter,
        feed.stream(),
    )
    for remaining_df in (store.read(), archive.actions.read(), new_counter.state()):
        assert collect_sorted_rows(remaining_df.select("user_id")) == [(1,)]
    feed.append(spark.sql("SELECT explode(array(1L, 2L)) AS user_id"))
    new_counter.drain(feed.stream())
    assert collect_sorted_rows(store.read().select("user_id", "num_actions")) == [
        (1, 2),
        (2, 1),
    ]


def test_counter_started_on_empty_topic_counts_new_messages(spark, store):
    queue_dir = make_unique_path(spark, "queue")
    settings = make_settings(spark, window_secs=1)
    counter = MessageCounter(spark, settings, store)
    query = counter.run(stream_topic(spark, queue_dir, settings))
    query.processAllAvailable()
    for num_messages in (3, 4):
        publish_random(spark, queue_dir, "p", "t", num_messages, num_users=1)
        # The first call may return after a trigger that polled before the messages were published.
        query.processAllAvailable()
        query.processAllAvailable()
    stop_gracefully(query)
    assert store.writes == [{1: 3}, {1: 7}]
    assert collect_sorted_rows(counter.state().select("user_id", "position")) == [
        (1, 1)
    ]


def test_seed_totals_are_applied_only_once(spark, settings, store, feed):
    def make_seed_df(total):
        rows = [(1, total), (2, None), (3, -5), (4, 9)]
        return spark.createDataFrame(rows, "user_id BIGINT, num_actions BIGINT")

    EventCounter(spark, settings, store).seed(make_seed_df(2**31 - 1)).drain(
        append_user_events(feed, 1, 2, 5)
    )
    EventCounter(spark, settings, store).seed(make_seed_df(0)).drain(
        append_user_events(feed, 1, 3)
    )
    assert store.writes == [{1: 2**31, 2: 1, 5: 1}, {1: 2**31 + 1, 3: -4}]


def test_rewrite_store_restores_totals_from_checkpoint(spark, settings, store, feed):
    for user_ids in [(1, 2), (2,)]:
        EventCounter(spark, settings, RecordingStore()).drain(
            append_user_events(feed, *user_ids)
        )
    assert EventCounter(spark, settings, store).rewrite_store() == 2
    assert store.writes == [{1: 1, 2: 2}]


def test_seed_raises_after_counting_has_started(spark, settings, store, feed):
    counter = EventCounter(spark, settings, store).drain(append_user_events(feed, 1))
    with pytest.raises(RuntimeError, match="already counts from zero"):
        counter.seed(counter.state())


def test_resized_counter_resumes_after_last_started_batch(spark, settings, store, feed):
    old_counter = EventCounter(spark, settings, store).drain(
        append_user_events(feed, 1, 1, 2)
    )
    drain_and_crash(old_counter, append_user_events(feed, 1, 3))
    new_counter = EventCounter(spark, make_settings(spark, num_partitions=5), store)
    new_counter.take_over(old_counter, feed.stream())
    query = new_counter.start(append_user_events(feed, 3))
    query.awaitTermination()
    assert store.writes == [{1: 2, 2: 1}, {1: 3, 3: 1}, {1: 3, 3: 1}, {3: 2}]
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 5
    assert query.lastProgress.sources[0].numInputRows == 1
    assert collect_sorted_rows(
        new_counter.state().select("user_id", "num_actions")
    ) == [(1, 3), (2, 1), (3, 2)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_state_migration_fails_without_feed_position(spark, settings, store, feed):
    old_counter = EventCounter(spark, settings, store).drain(
        append_user_events(feed, 1).select("user_id")
    )
    with pytest.raises(SparkRuntimeException, match="only a counter of a feed"):
        EventCounter(spark, make_settings(spark), store).take_over(
            old_counter, feed.stream()
        )


def test_state_migration_preserves_seed_of_unstarted_counter(
    spark, settings, store, feed
):
    unstarted_counter = EventCounter(spark, settings, store).seed(
        spark.sql("SELECT 1 user_id, 5 num_actions")
    )
    new_counter = EventCounter(spark, make_settings(spark, num_partitions=1), store)
    new_counter.take_over(unstarted_counter, feed.stream()).drain(
        append_user_events(feed, 1)
    )
    assert store.writes == [{1: 6}]


def test_each_file_is_assigned_to_exactly_one_receiver(spark, feed):
    feed.append(spark.range(32, numPartitions=32).selectExpr("int(id) AS user_id"))
    shards = [
        collect_sorted_rows(shard_df.select("user_id"))
        for shard_df in split_across_receivers(feed.read(), 4)
    ]
    assert sorted(row for shard in shards for row in shard) == [
        (user_id,) for user_id in range(32)
    ]
    assert max(map(len, shards)) < 32


def test_converts_kafka_records_to_deliveries(spark, settings):
    records_df = spark.createDataFrame(
        [("t", 2, 40, timestamp_at(0), b"{}")],
        "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY",
    )
    assert collect_sorted_rows(kafka_records_to_deliveries(records_df)) == [
        ("t:2:40", "t", timestamp_at(0), b"{}")
    ]
    options = build_kafka_options(settings, "broker:9092")
    assert options["groupIdPrefix"] == "t_useractioncounter"
    assert options["maxOffsetsPerTrigger"] == str(settings.max_batch_messages)


def test_checkpoint_path_is_deterministic_and_unique_per_deployment(spark):
    settings_args = [
        ("p", "t"),
        ("p", "t"),
        ("p", "T"),
        ("p/t", ""),
        ("p", "t", ""),
        ("p", "../t"),
    ]
    folders = [
        get_counter_folder(spark, CounterSettings(*args)) for args in settings_args
    ]
    assert folders[0] == folders[1] and len(set(folders)) == 5
    assert len({folder.rpartition("/")[0] for folder in folders}) == 1


def test_invalid_settings_report_all_validation_errors():
    with pytest.raises(
        InvalidSettingsError, match="topic is required; window_secs must be at least 1"
    ):
        CounterSettings("p", None, window_secs=0)


def test_load_valid_settings_applies_defaults_and_logs_invalid_jobs(
    spark, awkward_dir, caplog
):
    valid_settings = load_valid_settings(read_table(spark, awkward_dir, "job_settings"))
    assert sorted(valid_settings) == [1, 2, 3]
    assert valid_settings[1] == CounterSettings("main", "app")
    assert valid_settings[2].namespace == ""
    assert sorted(caplog.messages) == [
        "job 4 refused: project is required",
        "job 5 refused: topic is required",
        "job 6 refused: num_partitions must be at least 1",
    ]


def test_loads_all_jobs_and_keeps_first_per_scope(spark, caplog):
    rows = [
        (job_id, f"p{job_id % 1000}", "t", *[None] * 5)
        for job_id in reversed(range(1001))
    ]
    jobs = load_valid_settings(spark.createDataFrame(rows, SCHEMAS["job_settings"]))
    assert len(jobs) == 1001 and list(deduplicate_jobs_by_scope(jobs)) == list(
        range(1000)
    )
    assert caplog.messages == ["job 1000 refused: job 0 writes under the same keys"]


def test_configured_job_resumes_from_checkpoint_on_restart(spark, awkward_dir):
    job_settings_df = read_table(spark, awkward_dir, "job_settings").filter(
        "job_id = 2"
    )
    deliveries_df = stream_table(spark, awkward_dir, "queue_deliveries")
    folder = make_unique_path(spark, "deployments")
    for query in Deployments(spark, job_settings_df, folder).run(deliveries_df):
        stop_gracefully(query)
    restarted = Deployments(spark, job_settings_df, folder)
    assert restarted.counters[2].store.version == 0
    restarted.drain(deliveries_df)
    assert restarted.counters[2].store.version == 0
