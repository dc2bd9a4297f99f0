"""Publishing actions to a topic, then consuming and counting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from actiontally.jobs.publisher import publish, publish_random
from actiontally.operators.counting import drop_null_users
from actiontally.operators.parsing import (
    parse_messages,
    require_valid,
    with_default_time,
)
from actiontally.plans.common import (
    ACTIONS_SQL,
    PROJECT,
    TOPIC,
    create_empty_store,
    create_counter_settings,
    read_stored_totals,
)
from actiontally.sources.tables import read_table
from actiontally.sources.topics import stream_topic
from actiontally.streaming.counter import MessageCounter
from actiontally.workspace import make_unique_path


def publish_synthetic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish as many random actions as the log contains, and count them by user and type.

    Serves as a load test at realistic volume. Fails if any message read back is malformed.
    """
    num_messages = read_table(spark, data_dir, "action_log").count()
    topic = publish_random(
        spark, make_unique_path(spark, "queue"), PROJECT, TOPIC, num_messages
    )
    events = require_valid(parse_messages(topic.read()))
    return events.groupBy("user_id", "event_type").agg(count("*").alias("num_messages"))


def publish_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish logged actions with a non-null user ID as JSON, and return the topic's messages.

    Used to replay recorded traffic to a counter. Missing event times default to the arrival time.
    """
    actions = with_default_time(
        drop_null_users(read_table(spark, data_dir, "action_log")), "arrived_at"
    )
    return (
        publish(actions, make_unique_path(spark, "queue"), PROJECT, TOPIC)
        .read()
        .select("message")
    )


PUBLISH_ACTION_LOG_SQL = f"""
WITH {ACTIONS_SQL}
SELECT json_object('userId', user_id, 'eventId', event_type,
                   'timestamp', coalesce(event_ms, arrival_ms))::VARCHAR AS message
FROM actions"""


def publish_then_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: publish the log, consume it with four receivers and store the totals.

    Actions whose user ID is null or outside the 32-bit range are still published, and the consumer
    quarantines them.
    """
    queue_dir = make_unique_path(spark, "queue")
    publish(read_table(spark, data_dir, "action_log"), queue_dir, PROJECT, TOPIC)
    settings = create_counter_settings(spark)
    store = create_empty_store(spark)
    MessageCounter(spark, settings, store).drain(
        stream_topic(spark, queue_dir, settings)
    )
    return read_stored_totals(store)


PUBLISH_THEN_COUNT_SQL = f"""
WITH {ACTIONS_SQL} SELECT * FROM totals WHERE try_cast(user_id AS INTEGER) IS NOT NULL"""
