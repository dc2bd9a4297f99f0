"""Message ingestion: receiving, decoding, parsing, quarantining and archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actiontally.jobs.loading import load_valid_files
from actiontally.operators.parsing import (
    select_valid,
    parse_messages,
    with_default_time,
)
from actiontally.operators.quality import (
    profile_fields,
    count_late_actions,
    event_type_distribution,
    window_event_times,
)
from actiontally.plans.common import (
    ACTIONS_SQL,
    DELIVERIES_SQL,
    SPOOL_SQL,
    read_archived_messages,
)
from actiontally.sources.tables import read_table, stream_table
from actiontally.streaming.intake import Archiver, DeliveryValidator, Spooler
from actiontally.streaming.traffic import ReceiverLoad
from actiontally.workspace import materialize, make_unique_path

ALLOWED_DELAYS_SECS = (10, 60, 600, 3600, 86400)


def union_receiver_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union four receiver streams and report load per subscription, receiver and hour.

    Shows whether load is balanced across receivers. ``num_dropped`` counts deliveries with no
    payload.
    """
    return (
        ReceiverLoad(spark)
        .drain(stream_table(spark, data_dir, "queue_deliveries"))
        .load.read()
    )


UNION_RECEIVER_STREAMS_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT topic || '_useractioncounter' AS subscription, receiver,
       date_trunc('hour', received) AS hour_start, count(*) AS num_deliveries,
       count(*) - count(payload) AS num_dropped,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM messages GROUP BY ALL"""


def store_then_acknowledge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spool and then acknowledge each delivery; return acknowledgements with the spooled text.

    This order gives at-least-once semantics: a crash can duplicate a message but never lose one.
    ``repaired`` flags payloads that contained invalid UTF-8.
    """
    return (
        Spooler(spark).drain(stream_table(spark, data_dir, "queue_deliveries")).read()
    )


STORE_THEN_ACKNOWLEDGE_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT ack_id, payload IS NOT NULL AS stored, message,
       coalesce(encode(message) <> payload, false) AS repaired
FROM messages"""


def parse_archived_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived lines into typed events, dropping invalid lines.

    Events without a timestamp use their file's landing time and are flagged as ``defaulted``.
    """
    events = select_valid(parse_messages(read_archived_messages(spark, data_dir)))
    return with_default_time(events, "landed_at").drop("landed_at")


PARSE_EVENT_LINES_SQL = f"""
WITH {SPOOL_SQL}
SELECT file_id, line_no, user_id, event_type,
       coalesce(event_ms, epoch_ms(date_trunc('millisecond', landed_at))) AS event_ms,
       valid.event_ms IS NULL AS defaulted
FROM valid"""


def quarantine_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid deliveries with their message text and rejection reason.

    This keeps a faulty publisher from blocking the counter and shows its owner what to fix.
    """
    validator = DeliveryValidator(spark).drain(
        stream_table(spark, data_dir, "queue_deliveries")
    )
    return validator.quarantine.read().select("ack_id", "topic", "reason", "message")


QUARANTINE_INVALID_MESSAGES_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT ack_id, topic, reason, message FROM parsed
WHERE payload IS NOT NULL AND reason IS NOT NULL"""


def load_fully_valid_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the archived files in which every line is valid, and report on each file.

    For producers that need all-or-nothing file loads. The report includes the first invalid line.
    """
    return load_valid_files(
        read_archived_messages(spark, data_dir), make_unique_path(spark, "strict-load")
    )


STRICT_SPOOL_LOAD_SQL = f"""
WITH {SPOOL_SQL}
SELECT file_id, count(*) AS num_lines, count(reason) AS num_invalid,
       min(line_no) FILTER (reason IS NOT NULL) AS first_invalid_line,
       count(reason) = 0 AS accepted,
       if(count(reason) = 0, count(DISTINCT user_id), 0) AS loaded_users
FROM parsed GROUP BY file_id"""


def archive_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the valid deliveries as typed events by arrival day, and return the archive.

    The queue doesn't retain acknowledged messages; the archive allows reprocessing any date range.
    """
    return (
        Archiver(spark)
        .drain(stream_table(spark, data_dir, "queue_deliveries"))
        .events.read()
    )


ARCHIVE_EVENTS_BY_DAY_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT ack_id, received::DATE AS arrival_day, user_id, event_type,
       coalesce(event_ms, epoch_ms(date_trunc('millisecond', received))) AS event_ms
FROM valid"""


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by profiling each topic's fields, JSON types and first/last seen times.

    The parser ignores unknown fields, so new or renamed fields are only visible here. Includes
    every payload that is a JSON object, even if it fails validation.
    """
    return profile_fields(read_table(spark, data_dir, "queue_deliveries"))


MESSAGE_FIELD_CENSUS_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT topic, name AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS num_deliveries, min(received) AS first_seen, max(received) AS last_seen,
       name IN ('userId', 'eventId', 'timestamp') AS known
FROM messages JOIN fields USING (message) GROUP BY ALL"""


def event_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each event type's share of all actions and whether the publisher defines it.

    The counter accepts any type, so misspelled types are silently counted. Matching is exact.
    """
    return event_type_distribution(read_table(spark, data_dir, "action_log"))


EVENT_TYPE_AUDIT_SQL = f"""
WITH {ACTIONS_SQL}
SELECT event_type, coalesce(event_type IN ('view', 'like', 'comment'), false) AS known,
       count(*) AS num_actions, count(DISTINCT user_id) AS num_users,
       count(*) / (SELECT count(*) FROM actions) AS share
FROM actions GROUP BY event_type"""


def late_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late actions that each candidate watermark delay would have dropped per day.

    Shows the cost of switching to event-time processing. Each 10-second window's watermark is based
    on the maximum event time in earlier windows. Event times are capped at the arrival time.
    """
    actions = read_table(spark, data_dir, "action_log")
    event_times = materialize(
        window_event_times(actions), make_unique_path(spark, "window-clocks")
    )
    return count_late_actions(actions, event_times, ALLOWED_DELAYS_SECS)


LATE_EVENT_PROFILE_SQL = f"""
WITH {ACTIONS_SQL},
marked AS (
    SELECT *, max(trusted_ms) OVER (
        ORDER BY window_start GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_ms
    FROM timed)
SELECT arrival_day, delay_secs, count(*) AS num_actions,
       count(*) FILTER (mark_ms::HUGEINT - trusted_ms > delay_secs * 1000) AS num_late
FROM (SELECT *, unnest([10, 60, 600, 3600, 86400]) AS delay_secs FROM marked) GROUP BY ALL"""
