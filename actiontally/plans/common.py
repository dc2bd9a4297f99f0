"""Shared plan helpers: the main deployment's settings and store, and SQL for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from actiontally.functions.keys import KEY_COLUMNS, EntityScope
from actiontally.session import get_state_partitions
from actiontally.settings import CounterSettings
from actiontally.sinks.entities import EntityStore
from actiontally.sinks.tables import VERSION
from actiontally.sources.tables import read_table
from actiontally.workspace import make_unique_path

PROJECT = "main"
TOPIC = "actions"
SCOPE = EntityScope(PROJECT)


def create_counter_settings(spark: SparkSession, **overrides: int) -> CounterSettings:
    """Create the main deployment's settings, sized for this cluster, with a fresh checkpoint."""
    options = {"num_partitions": get_state_partitions(spark)} | overrides
    return CounterSettings(
        PROJECT, TOPIC, checkpoint_path=make_unique_path(spark, "counter"), **options
    )


def create_empty_store(spark: SparkSession) -> EntityStore:
    """Create an empty store in the shared workspace."""
    return EntityStore(spark, make_unique_path(spark, "store"))


def create_seeded_store(spark: SparkSession, data_dir: str) -> EntityStore:
    """Create a store with ``user_entities`` as version 0. The source table is never modified."""
    store = create_empty_store(spark)
    store.replace(read_table(spark, data_dir, "user_entities"))
    return store


def read_scoped_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main deployment's entities from ``user_entities``."""
    return read_table(spark, data_dir, "user_entities").filter(SCOPE.contains())


def read_archived_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``spool_lines``, renaming ``body`` to ``message``."""
    return read_table(spark, data_dir, "spool_lines").withColumnRenamed(
        "body", "message"
    )


def read_stored_totals(store: EntityStore) -> DataFrame:
    """Read ``num_actions`` per ``user_id`` for the main deployment."""
    return store.properties(SCOPE, "num_actions BIGINT")


def read_store_snapshot(store: EntityStore) -> DataFrame:
    """Read all entities, flagging those upserted since ``create_seeded_store`` as ``written``."""
    return store.read(with_version=True).select(
        *KEY_COLUMNS,
        *("num_actions", "display_name", "locale", "tier", "about"),
        (col(VERSION) > 0).alias("written"),
    )


# Common table expressions. Times become naive UTC timestamps regardless of DuckDB's time zone.

# ``timed``: action_log with derived time columns. ``actions``: rows with a non-null ``user_id``.
ACTIONS_SQL = """
timed AS (
    SELECT user_id, event_type, event_ms,
           make_timestamp(epoch_us(arrived_at)) AS arrived,
           arrived::DATE AS arrival_day,
           time_bucket(INTERVAL 10 SECOND, arrived) AS window_start,
           epoch_ms(date_trunc('millisecond', arrived)) AS arrival_ms,
           CASE WHEN event_ms <= arrival_ms THEN event_ms ELSE arrival_ms END AS trusted_ms
    FROM action_log),
actions AS (SELECT * FROM timed WHERE user_id IS NOT NULL),
totals AS (SELECT user_id, count(*) AS num_actions FROM actions GROUP BY user_id)"""

IN_SCOPE_SQL = (
    "(key_project, key_namespace, key_kind) = ('main', 'example', 'ExampleUserStats')"
)
OWN_ENTITIES_SQL = f"own AS (SELECT * FROM user_entities WHERE {IN_SCOPE_SQL})"

# Parse ``messages`` into ``parsed`` by extracting each distinct message's top-level ``fields``.
# DuckDB accepts trailing commas, NaN and Infinity in JSON, so those are rejected explicitly.
_PARSED_SQL = r"""
objects AS (
    SELECT DISTINCT message FROM messages
    WHERE json_valid(message) AND regexp_matches(message, '^[ \t\r\n]*\{')
      AND NOT regexp_matches(regexp_replace(message, '"([^"\\]|\\.)*"', '""', 'g'),
                             '(?i),\s*[\]}]|nan|inf')),
fields AS (
    SELECT message, key AS name, arg_max(type, id) AS type, arg_max(value, id) AS value
    FROM objects, json_each(message) GROUP BY message, key),
events_read AS (
    SELECT message,
           max(value::VARCHAR) FILTER (name = 'userId' AND type <> 'NULL') AS user_json,
           max(value::VARCHAR) FILTER (name = 'timestamp' AND type <> 'NULL') AS time_json,
           max(value ->> '$') FILTER (name = 'eventId') AS event_type
    FROM objects LEFT JOIN fields USING (message) GROUP BY message),
parsed AS (
    SELECT m.*, event_type,
           try_cast(regexp_extract(user_json, '^-?\d+$') AS INTEGER)::BIGINT AS user_id,
           try_cast(regexp_extract(time_json, '^-?\d+$') AS BIGINT) AS event_ms,
           CASE WHEN e.message IS NULL THEN 'not_object'
                WHEN user_json IS NULL THEN 'no_user'
                WHEN user_id IS NULL THEN 'bad_user'
                WHEN time_json IS NOT NULL AND event_ms IS NULL THEN 'bad_timestamp' END AS reason
    FROM messages m LEFT JOIN events_read e ON m.message = e.message),
valid AS (SELECT * FROM parsed WHERE reason IS NULL),
totals AS (SELECT user_id, count(*) AS num_actions FROM valid GROUP BY user_id)"""

# Matches a hex-encoded UTF-8 sequence or its longest valid prefix, falling back to a single byte.
_UTF8_UNIT = (
    "(C[2-9A-F]|D.)([89AB].)?|(E0[AB].|ED[89].|E[1-9A-CEF][89AB].)([89AB].)?"
    "|(F0[9AB].|F[1-3][89AB].|F48.)([89AB].){0,2}|.."
)

DELIVERIES_SQL = f"""
messages AS (
    SELECT *, make_timestamp(epoch_us(received_at)) AS received,
           time_bucket(INTERVAL 10 SECOND, received) AS window_start,
           coalesce(try(decode(payload)), array_to_string(
               [coalesce(try(decode(unhex(unit))), chr(65533))
                FOR unit IN regexp_extract_all(hex(payload), '{_UTF8_UNIT}')], '')) AS message
    FROM queue_deliveries), {_PARSED_SQL}"""

SPOOL_SQL = f"messages AS (SELECT *, body AS message FROM spool_lines), {_PARSED_SQL}"

# Full store snapshot after upserting ``totals``.
WHOLE_STORE_SQL = """
SELECT key_project, key_namespace, key_kind, user_id,
       coalesce(t.num_actions, e.num_actions) AS num_actions,
       display_name, locale, tier, about, t.num_actions IS NOT NULL AS written
FROM user_entities e FULL JOIN (
    SELECT 'main' AS key_project, 'example' AS key_namespace, 'ExampleUserStats' AS key_kind, *
    FROM totals) t USING (key_project, key_namespace, key_kind, user_id)"""
