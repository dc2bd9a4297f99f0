"""Plans that run the counter over recorded traffic."""

from __future__ import annotations

import datetime as dt
import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from actiontally.functions.clock import utc_day
from actiontally.functions.keys import KEY_COLUMNS
from actiontally.jobs.loading import DailyTotals, count_archive
from actiontally.operators import counting
from actiontally.plans.common import (
    ACTIONS_SQL,
    DELIVERIES_SQL,
    OWN_ENTITIES_SQL,
    SCOPE,
    SPOOL_SQL,
    WHOLE_STORE_SQL,
    read_archived_messages,
    create_empty_store,
    create_counter_settings,
    create_seeded_store,
    read_stored_totals,
    read_store_snapshot,
)
from actiontally.session import create_empty_df
from actiontally.settings import DEFAULT_PARTITIONS, MAX_PULL_SIZE
from actiontally.sinks.entities import EntityStore
from actiontally.sinks.external import ExternalStore
from actiontally.sinks.tables import VERSION
from actiontally.sources.receivers import union_streams
from actiontally.sources.tables import read_table, stream_table
from actiontally.streaming.backlog import drain_backlog
from actiontally.streaming.counter import EventCounter, MessageCounter
from actiontally.streaming.deduplication import DeduplicatingCounter
from actiontally.streaming.deployments import Deployments
from actiontally.streaming.job import stop_gracefully
from actiontally.workspace import make_unique_path

BACKLOG_BATCHES = 8
IDLE_BEATS = 2


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged actions per user in a single pass.

    This is the batch equivalent of the counter, and all streaming totals must match it.
    """
    return counting.user_totals(read_table(spark, data_dir, "action_log"))


USER_TOTALS_SQL = f"WITH {ACTIONS_SQL} SELECT * FROM totals"


def count_actions_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: count streamed queue messages and upsert totals into the entity store.

    Returns the full store; ``written`` marks the entities that the run counted actions for.
    """
    store = create_seeded_store(spark, data_dir)
    counter = MessageCounter(spark, create_counter_settings(spark), store)
    counter.drain(stream_table(spark, data_dir, "queue_deliveries"))
    return read_store_snapshot(store)


COUNT_ACTIONS_TO_STORE_SQL = f"WITH {DELIVERIES_SQL} {WHOLE_STORE_SQL}"


def count_event_stream_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a stream of typed events, upsert the totals and return the entity store's contents.

    Intended for applications that handle their own ingestion and only need counting and upserts.
    """
    store = create_seeded_store(spark, data_dir)
    counter = EventCounter(spark, create_counter_settings(spark), store)
    counter.drain(stream_table(spark, data_dir, "action_log"))
    return read_store_snapshot(store)


COUNT_EVENT_STREAM_TO_STORE_SQL = f"WITH {ACTIONS_SQL} {WHOLE_STORE_SQL}"


def count_foreign_events_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert another application's event counts into its customer table, preserving all columns.

    ``created`` marks users that weren't already in the customer table.
    """
    customers = read_table(spark, data_dir, "customer")
    store = EntityStore(
        spark, make_unique_path(spark, "store"), id_column="c_custkey", scoped=False
    )
    store.replace(customers)
    EventCounter(spark, create_counter_settings(spark), store).drain(
        stream_table(spark, data_dir, "events")
    )
    existing_customers = customers.select("c_custkey", lit(False).alias("created"))
    return (
        store.read()
        .join(existing_customers, "c_custkey", "left")
        .fillna({"created": True})
        .withColumnRenamed("c_custkey", "user_id")
        .select(
            "user_id", "num_actions", "c_name", "c_nationkey", "c_mktsegment", "created"
        )
    )


COUNT_FOREIGN_EVENTS_TO_STORE_SQL = """
SELECT coalesce(user_id, c_custkey) AS user_id, num_actions, c_name, c_nationkey, c_mktsegment,
       c_custkey IS NULL AS created
FROM customer FULL JOIN (
    SELECT user_id, count(*) AS num_actions FROM events WHERE user_id IS NOT NULL GROUP BY user_id
) ON user_id = c_custkey"""


def configured_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a counter for each valid row of ``job_settings`` and return all their totals.

    Each deployment has its own checkpoint and store, so two on one topic both see every message.
    Returns one row per job and user, with the job's resolved key scope and batch interval.
    """
    job_settings = read_table(spark, data_dir, "job_settings")
    deployments = Deployments(
        spark, job_settings, make_unique_path(spark, "deployments")
    )
    deployments.drain(stream_table(spark, data_dir, "queue_deliveries"))
    empty_df = create_empty_df(
        spark,
        "job_id BIGINT, user_id BIGINT, subscription STRING, key_project STRING, "
        "key_namespace STRING, key_kind STRING, window_secs INT, num_actions BIGINT",
    )
    job_totals = (
        counter.store.read()
        .drop("updated")
        .withColumn("job_id", lit(job_id))
        .withColumn("subscription", lit(counter.settings.subscription))
        .withColumn("window_secs", lit(counter.settings.window_secs))
        for job_id, counter in deployments.counters.items()
    )
    return union_streams([empty_df, *job_totals])


CONFIGURED_COUNTERS_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT job_id, user_id, input_topic || '_useractioncounter' AS subscription,
       project_id AS key_project, coalesce(store_namespace, 'example') AS key_namespace,
       coalesce(store_kind, 'ExampleUserStats') AS key_kind,
       coalesce(window_secs, 10) AS window_secs, count(*) AS num_actions
FROM job_settings s JOIN valid ON topic = input_topic
WHERE project_id IS NOT NULL AND least(num_receivers, num_partitions, s.window_secs, 1) = 1
GROUP BY ALL"""


def deployments_share_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured counters concurrently against a shared store and return its contents.

    Each writes only to its own scope (project, namespace and kind). If several jobs share a scope,
    only the one with the lowest id runs. ``written_by`` is the job that wrote the entity's total.
    """
    job_settings = read_table(spark, data_dir, "job_settings")
    store = create_seeded_store(spark, data_dir)
    deployments = Deployments(
        spark, job_settings, make_unique_path(spark, "deployments"), store
    )
    deployments.drain(stream_table(spark, data_dir, "queue_deliveries"))
    writer_ids = (
        when((col(VERSION) > 0) & counter.settings.scope.contains(), job_id)
        for job_id, counter in deployments.counters.items()
    )
    written_by = coalesce(*writer_ids, lit(None).cast("bigint")).alias("written_by")
    entities = store.read(with_version=True)
    return entities.select(
        *KEY_COLUMNS, "num_actions", "display_name", "tier", written_by
    )


DEPLOYMENTS_SHARE_STORE_SQL = f"""
WITH {DELIVERIES_SQL},
jobs AS (
    SELECT job_id, input_topic, project_id AS key_project,
           coalesce(store_namespace, 'example') AS key_namespace,
           coalesce(store_kind, 'ExampleUserStats') AS key_kind
    FROM job_settings
    WHERE project_id IS NOT NULL AND input_topic IS NOT NULL
      AND least(num_receivers, num_partitions, window_secs, 1) = 1
    QUALIFY job_id = min(job_id) OVER (PARTITION BY key_project, key_namespace, key_kind)),
counted AS (
    SELECT job_id, key_project, key_namespace, key_kind, user_id, count(*) AS total
    FROM jobs JOIN valid ON topic = input_topic GROUP BY ALL)
SELECT key_project, key_namespace, key_kind, user_id, coalesce(total, num_actions) AS num_actions,
       display_name, tier, job_id AS written_by
FROM user_entities FULL JOIN counted USING (key_project, key_namespace, key_kind, user_id)"""


def counter_to_external_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync totals to an external store that accepts at most 500 entities per write request.

    Each of 20 partitions sends its changed totals after every batch. Returns each user's total
    with the request that last wrote it.
    """
    store = ExternalStore.in_files(create_empty_store(spark))
    counter = EventCounter(
        spark, create_counter_settings(spark, num_partitions=DEFAULT_PARTITIONS), store
    )
    counter.drain(stream_table(spark, data_dir, "action_log"))
    return store.mirror.properties(
        SCOPE,
        "num_actions BIGINT, request_id STRING, batch_no BIGINT, request_size INT",
    )


def counter_drain_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the delivery backlog after an outage in up to eight batches rather than all at once.

    Returns each user's total, with the number of batches and the size of the largest batch.
    """
    backlog = read_table(spark, data_dir, "queue_deliveries").select(
        "ack_id", "topic", "payload"
    )
    limit = max(math.ceil(backlog.count() / BACKLOG_BATCHES), MAX_PULL_SIZE)
    store = create_empty_store(spark)
    batch_sizes = drain_backlog(
        MessageCounter(spark, create_counter_settings(spark), store), backlog, limit
    )
    metrics = {
        "num_batches": len(batch_sizes),
        "largest_batch": max(batch_sizes, default=0),
    }
    return read_stored_totals(store).withColumns(
        {name: lit(value).cast("bigint") for name, value in metrics.items()}
    )


def heartbeat_while_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect a long-running counter's heartbeats with their updated user counts (0 when idle).

    The counter runs with one-second windows until the queue has been idle for two of them.
    Returns one row per heartbeat; a failed counter would emit none.
    """
    counter = MessageCounter(
        spark, create_counter_settings(spark, window_secs=1), create_empty_store(spark)
    )
    query = counter.run(stream_table(spark, data_dir, "queue_deliveries"))
    try:
        while (
            query.isActive
            and sum(heartbeat.idle for heartbeat in list(counter.pulse.beats))
            < IDLE_BEATS
        ):
            time.sleep(0.1)
    finally:
        stop_gracefully(query)
    query.awaitTermination()
    return spark.createDataFrame(
        [
            (index, *heartbeat)
            for index, heartbeat in enumerate(list(counter.pulse.beats))
        ],
        "beat_no BIGINT, beat_at TIMESTAMP, idle BOOLEAN, updated_users BIGINT",
    )


def rewrite_store_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a store restored from a backup using only the checkpoint state.

    A running counter would only correct users with new actions. Returns the full store, with each
    entity's backup total and whether the checkpoint had a total for it.
    """
    settings = create_counter_settings(spark)
    actions = stream_table(spark, data_dir, "action_log")
    EventCounter(spark, settings, create_empty_store(spark)).drain(actions)
    restored = create_seeded_store(spark, data_dir)
    backup = restored.read().select(
        *KEY_COLUMNS, col("num_actions").alias("backup_actions")
    )
    EventCounter(spark, settings, restored).rewrite_store()
    joined = read_store_snapshot(restored).join(backup, list(KEY_COLUMNS), "left")
    return joined.withColumn("rewritten", col("written")).drop("about", "written")


REWRITE_STORE_FROM_CHECKPOINT_SQL = f"""
WITH {ACTIONS_SQL}
SELECT s.* EXCLUDE (about, written), b.num_actions AS backup_actions, written AS rewritten
FROM ({WHOLE_STORE_SQL}) s
LEFT JOIN user_entities b USING (key_project, key_namespace, key_kind, user_id)"""


def salvage_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count queued messages, then add quarantined messages with a recoverable user id.

    Once a publisher bug is understood, actions with a quoted id or a bad timestamp can be
    recovered. Returns each user's total, split into valid and salvaged actions.
    """
    deliveries = stream_table(spark, data_dir, "queue_deliveries")
    store = create_empty_store(spark)
    counter = MessageCounter(spark, create_counter_settings(spark), store).drain(
        deliveries
    )
    if counter.salvage():
        counter.drain(deliveries)
    salvaged = counting.user_totals(counter.salvaged.read()).toDF(
        "user_id", "salvaged_actions"
    )
    valid_actions = (col("num_actions") - col("salvaged_actions")).alias(
        "valid_actions"
    )
    return (
        read_stored_totals(store)
        .join(salvaged, "user_id", "left")
        .fillna({"salvaged_actions": 0})
        .select("user_id", valid_actions, "salvaged_actions", "num_actions")
    )


SALVAGE_QUARANTINED_MESSAGES_SQL = rf"""
WITH {DELIVERIES_SQL},
named AS (
    SELECT reason, try_cast(regexp_extract(value ->> '$', '^-?\d+$') AS INTEGER)::BIGINT AS user_id
    FROM parsed JOIN fields USING (message) WHERE name = 'userId' AND type <> 'DOUBLE')
SELECT user_id, count(*) - count(reason) AS valid_actions, count(reason) AS salvaged_actions,
       count(*) AS num_actions
FROM named WHERE user_id IS NOT NULL GROUP BY user_id"""


def counter_seeded_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a new counter from the stored totals so that a lost checkpoint doesn't reset them.

    ``added`` is the number of actions counted since seeding.
    """
    store = create_seeded_store(spark, data_dir)
    counter = EventCounter(spark, create_counter_settings(spark), store).seed(
        read_stored_totals(store)
    )
    counter.drain(stream_table(spark, data_dir, "action_log"))
    initial_totals = counter.starting_totals().withColumnRenamed("num_actions", "start")
    added = zeroifnull("num_actions") - zeroifnull("start")
    return (
        store.properties(SCOPE, "num_actions BIGINT, display_name STRING")
        .join(initial_totals, "user_id", "left")
        .select("user_id", "num_actions", added.alias("added"), "display_name")
    )


COUNTER_SEEDED_FROM_STORE_SQL = f"""
WITH {ACTIONS_SQL}, {OWN_ENTITIES_SQL}
SELECT user_id,
       coalesce(coalesce(own.num_actions, 0) + totals.num_actions, own.num_actions) AS num_actions,
       coalesce(totals.num_actions, 0) AS added, display_name
FROM own FULL JOIN totals USING (user_id)"""


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill totals from the archive in one batch, then seed the streaming counter with them.

    A new deployment starts with its full history without streaming the archive. Returns each
    user's total, split by source.
    """
    store = create_empty_store(spark)
    counter = MessageCounter(spark, create_counter_settings(spark), store)
    archived = count_archive(
        read_archived_messages(spark, data_dir), counter.quarantine, "archive"
    )
    store.put(SCOPE, archived.withColumn("archived_actions", col("num_actions")))
    counter.seed(read_stored_totals(store)).drain(
        stream_table(spark, data_dir, "queue_deliveries")
    )
    streamed = (col("num_actions") - col("archived_actions")).alias("streamed_actions")
    return (
        store.properties(SCOPE, "archived_actions BIGINT, num_actions BIGINT")
        .fillna({"archived_actions": 0})
        .select("user_id", "archived_actions", streamed, "num_actions")
    )


BACKFILL_THEN_STREAM_SQL = f"""
SELECT user_id, coalesce(a.num_actions, 0) AS archived_actions,
       coalesce(s.num_actions, 0) AS streamed_actions,
       archived_actions + streamed_actions AS num_actions
FROM (WITH {SPOOL_SQL} SELECT * FROM totals) a
FULL JOIN (WITH {DELIVERIES_SQL} SELECT * FROM totals) s USING (user_id)"""


def stream_deduplicated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's valid deliveries before and after deduplication by message id.

    The difference between ``delivered_actions`` and ``num_actions`` is the standard counter's
    overcount from redeliveries. A delivery without an id can't be deduplicated and always counts.
    """
    deliveries = stream_table(spark, data_dir, "queue_deliveries")
    return DeduplicatingCounter(spark, SCOPE).drain(deliveries).read()


STREAM_DEDUPLICATED_TOTALS_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT user_id, count(*) AS delivered_actions,
       count(DISTINCT message_id) + count(*) - count(message_id) AS num_actions
FROM valid GROUP BY user_id"""


def incremental_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load totals incrementally: all but the last day, then the last day, then a rerun of it.

    Intended for teams that prefer scheduled runs to a long-running job. Loads are idempotent, so
    the rerun is a no-op. Returns each user's total, number of active days and last active day.
    """
    actions = read_table(spark, data_dir, "action_log")
    totals = DailyTotals(spark, make_unique_path(spark, "daily-totals"))
    last_day = actions.agg(utc_day(F.max("arrived_at"))).first()[0]
    if last_day:
        for day in (last_day - dt.timedelta(days=1), last_day, last_day):
            totals.load_through(actions, day)
    return totals.read()


INCREMENTAL_DAILY_LOAD_SQL = f"""
WITH {ACTIONS_SQL}
SELECT user_id, count(*) AS num_actions, count(DISTINCT arrival_day) AS active_days,
       max(arrival_day) AS last_day
FROM actions GROUP BY user_id"""
