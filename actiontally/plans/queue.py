"""Queue health: redeliveries, message loss, backlog, outages and cost."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from actiontally.operators import queue
from actiontally.plans.common import DELIVERIES_SQL
from actiontally.sources.tables import read_table, stream_table
from actiontally.streaming.alerts import DeliveryDeadlineAlerts
from actiontally.streaming.traffic import TopicTotals
from actiontally.workspace import materialize, make_unique_path

log = logging.getLogger(__name__)

_RECEIPTS_SQL = """
receipts AS (
    SELECT DISTINCT message_id, topic, make_timestamp(epoch_us(published_at)) AS published
    FROM publish_receipts)"""


def _get_message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    receipts = read_table(spark, data_dir, "publish_receipts")
    return queue.message_delivery_status(
        receipts, read_table(spark, data_dir, "queue_deliveries")
    )


def bounded_pull_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each topic's backlog into ordered pulls of at most 500 deliveries for replay.

    Returns one row per pull, with its first and last ack IDs and size in bytes, so the replay can
    be rate-limited.
    """
    return queue.plan_pulls(read_table(spark, data_dir, "queue_deliveries"))


BOUNDED_PULL_PLAN_SQL = """
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY received_at, ack_id) - 1 AS place
    FROM queue_deliveries)
SELECT topic, place // 500 AS pull_no, count(*) AS num_deliveries,
       arg_min(ack_id, place) AS first_ack_id, arg_max(ack_id, place) AS last_ack_id,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM placed GROUP BY ALL"""


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered messages and report whether a failed acknowledgement explains each one.

    ``cause`` is the status of the pull that first delivered the message: ``not_acknowledged``,
    ``acknowledged`` (but redelivered anyway) or ``unlogged``.
    """
    redeliveries = queue.find_redeliveries(
        read_table(spark, data_dir, "queue_deliveries")
    )
    redeliveries = materialize(redeliveries, make_unique_path(spark, "redelivered"))
    return queue.explain_redeliveries(
        redeliveries, read_table(spark, data_dir, "receiver_pulls")
    )


REDELIVERED_MESSAGES_SQL = f"""
WITH {DELIVERIES_SQL},
repeated AS (
    SELECT message_id, count(*) AS num_deliveries, count(DISTINCT receiver) AS num_receivers,
           min(received) AS first_received, max(received) AS last_received,
           first(pull_id ORDER BY received, ack_id) AS first_pull
    FROM messages WHERE message_id IS NOT NULL GROUP BY message_id HAVING count(*) > 1)
SELECT repeated.* EXCLUDE (first_pull),
       CASE WHEN pull_id IS NULL THEN 'unlogged' WHEN acked_at IS NULL THEN 'not_acknowledged'
            ELSE 'acknowledged' END AS cause
FROM repeated LEFT JOIN (SELECT DISTINCT * FROM receiver_pulls) ON pull_id = first_pull"""


def republished_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-user overcounting from events published under multiple message IDs.

    Deduplicating by message ID can't remove these duplicates; the publisher must prevent them.
    ``unjudged_deliveries`` counts valid deliveries with no usable timestamp or message ID to check.
    """
    return queue.republished_events(read_table(spark, data_dir, "queue_deliveries"))


REPUBLISHED_EVENTS_SQL = f"""
WITH {DELIVERIES_SQL},
sent AS (
    SELECT DISTINCT topic, user_id, event_type, event_ms, message_id FROM valid
    WHERE event_ms > 0 AND message_id IS NOT NULL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY topic, user_id, event_type, event_ms) AS attempt
    FROM sent),
surplus AS (
    SELECT topic, user_id, count(*) FILTER (attempt = 2) AS events, count(*) AS actions
    FROM numbered WHERE attempt > 1 GROUP BY ALL),
unjudged AS (
    SELECT topic, user_id, count(*) AS deliveries FROM valid
    WHERE coalesce(event_ms, 0) <= 0 OR message_id IS NULL GROUP BY ALL)
SELECT topic, user_id, coalesce(events, 0) AS num_events, coalesce(actions, 0) AS surplus_actions,
       coalesce(deliveries, 0) AS unjudged_deliveries
FROM surplus FULL JOIN unjudged USING (topic, user_id)"""


def audit_counter_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counter and reconcile per-topic message counts from receipts to stored totals.

    Counted and quarantined deliveries are read from the run's output. Logs an error for each topic
    whose counts don't reconcile.
    """
    job = TopicTotals(spark).drain(stream_table(spark, data_dir, "queue_deliveries"))
    logs = (
        read_table(spark, data_dir, name)
        for name in ("publish_receipts", "queue_deliveries")
    )
    reconciliation = queue.reconcile_message_counts(
        *logs, job.totals.read(), job.quarantine.read()
    )
    reconciliation = materialize(reconciliation, make_unique_path(spark, "audit"))
    for row in reconciliation.filter("imbalance != 0").toLocalIterator():
        log.error(
            "topic %s: %d deliveries are not accounted for", row.topic, row.imbalance
        )
    return reconciliation.drop("imbalance")


AUDIT_COUNTER_RUN_SQL = f"""
WITH {DELIVERIES_SQL},
published AS (SELECT DISTINCT topic, message_id FROM publish_receipts),
delivered AS (SELECT topic, message_id FROM parsed WHERE message_id IS NOT NULL),
entries AS (
    SELECT topic, 'published' AS kind FROM published
    UNION ALL SELECT topic, 'undelivered' FROM (FROM published EXCEPT FROM delivered)
    UNION ALL SELECT topic, 'unreceipted' FROM (FROM delivered EXCEPT FROM published)
    UNION ALL SELECT topic, 'repeat' FROM (
        FROM delivered QUALIFY row_number() OVER (PARTITION BY topic, message_id) > 1)
    UNION ALL SELECT topic, 'without_id' FROM parsed WHERE message_id IS NULL
    UNION ALL SELECT topic, if(payload IS NULL, 'dropped', if(reason IS NULL, 'counted', 'invalid'))
              FROM parsed)
SELECT topic, count(*) FILTER (kind = 'published') AS num_published,
       count(*) FILTER (kind = 'undelivered') AS num_undelivered,
       count(*) FILTER (kind = 'unreceipted') AS num_unreceipted,
       count(*) FILTER (kind = 'repeat') AS num_repeats,
       count(*) FILTER (kind = 'without_id') AS num_without_id,
       count(*) FILTER (kind = 'dropped') AS num_dropped,
       count(*) FILTER (kind = 'counted') AS num_counted,
       count(*) FILTER (kind = 'invalid') AS num_quarantined
FROM entries GROUP BY topic"""


def lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages that were published but never delivered, per topic and minute.

    Returns only minutes with losses, along with the range of message IDs to republish.
    """
    return queue.losses_by_minute(_get_message_outcomes(spark, data_dir))


LOST_MESSAGES_SQL = f"""
WITH {_RECEIPTS_SQL},
judged AS (
    SELECT *,
           NOT EXISTS (SELECT 1 FROM queue_deliveries d WHERE d.message_id = r.message_id) AS lost
    FROM receipts r)
SELECT topic, date_trunc('minute', published) AS minute_start, count(*) AS num_published,
       count(*) FILTER (lost) AS num_lost, min(message_id) FILTER (lost) AS first_lost_id,
       max(message_id) FILTER (lost) AS last_lost_id
FROM judged GROUP BY ALL HAVING num_lost > 0"""


def stream_delivery_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor receipt and delivery streams, and alert on messages not delivered within a minute.

    To allow for clock skew, a delivery up to a minute before its receipt also counts as on time.
    """
    streams = DeliveryDeadlineAlerts.watch(
        stream_table(spark, data_dir, "publish_receipts"),
        stream_table(spark, data_dir, "queue_deliveries"),
    )
    return DeliveryDeadlineAlerts(spark).drain(streams).close().alerts.read()


STREAM_DELIVERY_DEADLINE_SQL = f"""
WITH {_RECEIPTS_SQL}
SELECT message_id, topic, published AS published_at FROM receipts r
WHERE NOT EXISTS (
    SELECT 1 FROM queue_deliveries d
    WHERE d.message_id = r.message_id
      AND abs(epoch_us(received_at) - epoch_us(published)) <= 60000000)"""


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enqueued, dequeued and pending messages per topic and window.

    Sustained backlog growth calls for more receivers. A message is dequeued on its first delivery.
    """
    return queue.backlog(_get_message_outcomes(spark, data_dir))


QUEUE_BACKLOG_SQL = f"""
WITH {_RECEIPTS_SQL},
moves AS (
    SELECT topic, published AS moved, 1 AS change FROM receipts
    UNION ALL
    SELECT r.topic, greatest(published, make_timestamp(epoch_us(min(received_at)))), -1
    FROM receipts r JOIN queue_deliveries USING (message_id)
    GROUP BY message_id, r.topic, published)
SELECT topic, time_bucket(INTERVAL 10 SECOND, moved) AS window_start,
       count(*) FILTER (change > 0) AS num_entered, count(*) FILTER (change < 0) AS num_left,
       (sum(sum(change)) OVER (PARTITION BY topic ORDER BY window_start))::BIGINT AS backlog
FROM moves GROUP BY topic, window_start"""


def receiver_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a receiver was throttled or failing, along with their recovery times.

    Returns one row per run of consecutive failed pulls. A null ``recovered_at`` means the outage
    is ongoing.
    """
    return queue.detect_outages(read_table(spark, data_dir, "receiver_pulls"))


RECEIVER_OUTAGES_SQL = """
WITH pulls AS (
    SELECT DISTINCT pull_id, topic, receiver, status_code,
           make_timestamp(epoch_us(pulled_at)) AS pulled
    FROM receiver_pulls),
numbered AS (
    SELECT *, count(*) FILTER (status_code = 200) OVER in_order AS spell,
           lead(pulled) OVER in_order AS next_pulled
    FROM pulls WINDOW in_order AS (PARTITION BY topic, receiver ORDER BY pulled, pull_id))
SELECT first(pull_id ORDER BY pulled, pull_id) AS first_pull_id, topic, receiver,
       min(pulled) AS started_at, max(pulled) AS last_failed_at, count(*) AS num_failed,
       count(*) FILTER (status_code = 429) AS num_throttled,
       last(next_pulled ORDER BY pulled, pull_id) AS recovered_at
FROM numbered WHERE status_code IS DISTINCT FROM 200 GROUP BY topic, receiver, spell"""


def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report billable usage per topic and month: queue message volume and store entity writes.

    The counter writes once per user and 10-second window with a valid message.
    """
    return queue.usage_by_month(read_table(spark, data_dir, "queue_deliveries"))


MONTHLY_USAGE_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT topic, date_trunc('month', received)::DATE AS month_start, count(*) AS num_deliveries,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(DISTINCT (window_start, user_id)) FILTER (reason IS NULL) AS entity_writes,
       count(DISTINCT user_id) FILTER (reason IS NULL) AS entities_touched
FROM parsed GROUP BY ALL"""


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail publish-to-delivery latency per topic and hour.

    Percentiles use a bounded-size sketch to avoid sorting high-volume hours. Latencies are in
    microseconds.
    """
    return queue.delivery_lag(read_table(spark, data_dir, "queue_deliveries"))
