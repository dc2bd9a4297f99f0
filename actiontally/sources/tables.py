"""Readers for source tables at ``<data_dir>/<name>.parquet`` (a single file or a directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actiontally.files import HadoopFileSystem, escape_glob

# Tables with a fixed schema. Others, such as entity tables, use schema inference.
SCHEMAS = {
    # One row per action, with its type, device event time and server arrival time.
    "action_log": "user_id BIGINT, event_type STRING, event_ms BIGINT, arrived_at TIMESTAMP",
    # One row per delivery to a receiver. A redelivery has a new ack_id and the same message_id.
    "queue_deliveries": (
        "ack_id STRING, pull_id BIGINT, topic STRING, receiver INT, received_at TIMESTAMP, "
        "message_id BIGINT, published_at TIMESTAMP, payload BINARY"
    ),
    # One row per receiver pull, with its HTTP status code.
    "receiver_pulls": (
        "pull_id BIGINT, topic STRING, receiver INT, pulled_at TIMESTAMP, status_code INT, "
        "acked_at TIMESTAMP"
    ),
    # One row per message accepted by the queue.
    "publish_receipts": "message_id BIGINT, topic STRING, published_at TIMESTAMP",
    # One row per line of an archived message file.
    "spool_lines": "file_id BIGINT, line_no INT, landed_at TIMESTAMP, body STRING",
    # One row per running total saved by a counter run.
    "state_log": "user_id BIGINT, run_id BIGINT, saved_at TIMESTAMP, num_actions INT",
    # One row per counter deployment.
    "job_settings": (
        "job_id BIGINT, project_id STRING, input_topic STRING, store_namespace STRING, "
        "store_kind STRING, num_receivers INT, num_partitions INT, window_secs INT"
    ),
}

# Session config key for the maximum bytes per micro-batch from a table or topic, in whole files.
BATCH_BYTES_SETTING = "spark.actiontally.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 256 * 2**30

# By default, a file stream skips files over a week older than the newest file it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch byte limit configured by ``BATCH_BYTES_SETTING``."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in place in size-limited micro-batches, with no ordering guarantee."""
    pattern = f"{name}.parquet"
    if HadoopFileSystem(spark, data_dir).is_file(f"{data_dir}/{pattern}"):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        pattern = f"{{{pattern}}}"
    return (
        spark.readStream.schema(
            SCHEMAS.get(name) or read_table(spark, data_dir, name).schema
        )
        .options(maxBytesPerTrigger=get_max_batch_bytes(spark), **MAX_FILE_AGE_OPTIONS)
        .parquet(f"{escape_glob(data_dir)}/{pattern}")
    )
