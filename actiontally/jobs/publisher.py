"""Publish events to a topic as JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actiontally.operators.parsing import serialize_events
from actiontally.sources.feeds import Feed
from actiontally.sources.synthetic import (
    DEFAULT_MESSAGES,
    DEFAULT_USERS,
    generate_synthetic_events,
)
from actiontally.sources.topics import get_topic_feed


def publish(events: DataFrame, queue_dir: str, project: str, topic: str) -> Feed:
    """Publish the events atomically, one message each, and return the topic's feed."""
    feed = get_topic_feed(events.sparkSession, queue_dir, project, topic)
    feed.append(serialize_events(events))
    return feed


def publish_to_kafka(events: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish one message per event with at-least-once delivery. Requires ``spark-sql-kafka``."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    serialize_events(events).toDF("value").write.format("kafka").options(
        **options
    ).save()


def publish_random(
    spark: SparkSession,
    queue_dir: str,
    project: str,
    topic: str,
    num_messages: int = DEFAULT_MESSAGES,
    num_users: int = DEFAULT_USERS,
    seed: int | None = None,
) -> Feed:
    """Publish synthetic events to load-test a counter, and return the topic's feed."""
    events = generate_synthetic_events(spark, num_messages, num_users, seed)
    return publish(events, queue_dir, project, topic)
