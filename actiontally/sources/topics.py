"""Readers for JSON message topics and archives in newline-delimited UTF-8 files or Kafka."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from actiontally.settings import MAX_PULL_SIZE, CounterSettings
from actiontally.sources.feeds import Feed
from actiontally.sources.receivers import receive
from actiontally.sources.tables import get_max_batch_bytes


def encode_folder_name(*parts: str) -> str:
    """Encode arbitrary strings as a single path-safe, collision-free directory name."""
    return "at-" + "+".join(quote(part, safe="").replace("%", "@") for part in parts)


def get_topic_feed(
    spark: SparkSession, queue_dir: str, project: str, topic: str
) -> Feed:
    """Return the feed for a project's topic under ``queue_dir``, creating it if needed."""
    return Feed(
        spark,
        f"{queue_dir}/{encode_folder_name(project, topic)}",
        "message STRING",
        "text",
    )


def stream_topic(
    spark: SparkSession, queue_dir: str, settings: CounterSettings
) -> DataFrame:
    """Stream a topic under ``queue_dir`` via parallel receivers in size-limited micro-batches."""
    feed = get_topic_feed(spark, queue_dir, settings.project, settings.topic)
    max_bytes = min(settings.max_batch_bytes, get_max_batch_bytes(spark))
    return receive(feed.stream(max_bytes=max_bytes), settings.num_receivers)


def read_message_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read text files recursively, returning each line as ``message`` with its source ``file``."""
    lines_df = spark.read.text(input_dir, lineSep="\n", recursiveFileLookup=True)
    return lines_df.select(
        col("_metadata.file_path").alias("file"), col("value").alias("message")
    )


def build_kafka_options(
    settings: CounterSettings, bootstrap_servers: str
) -> dict[str, str]:
    """Build the Kafka reader options for subscribing to a deployment's topic."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": settings.topic,
        "groupIdPrefix": settings.subscription,
        "startingOffsets": "earliest",
        "minPartitions": str(settings.num_receivers),
        "maxOffsetsPerTrigger": str(settings.max_batch_messages),
        "kafka.max.poll.records": str(MAX_PULL_SIZE),
    }


def kafka_records_to_deliveries(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the column names used by queue deliveries."""
    return records_df.select(
        concat_ws(":", "topic", "partition", "offset").alias("ack_id"),
        "topic",
        col("timestamp").alias("received_at"),
        col("value").alias("payload"),
    )


def stream_kafka(
    spark: SparkSession, settings: CounterSettings, bootstrap_servers: str
) -> DataFrame:
    """Stream deliveries from Kafka. Requires the ``spark-sql-kafka`` package on the classpath."""
    options = build_kafka_options(settings, bootstrap_servers)
    return kafka_records_to_deliveries(
        spark.readStream.format("kafka").options(**options).load()
    )
