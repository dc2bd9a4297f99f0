"""Shared streaming job lifecycle: starting from a checkpoint, draining and graceful shutdown."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from functools import partial
from typing import Self
from weakref import WeakValueDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from actiontally.files import HadoopFileSystem
from actiontally.session import session_conf, get_state_partitions
from actiontally.sources.feeds import Feed, assign_time_slice
from actiontally.workspace import make_unique_path, scratch_folder

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Applied unless the session overrides them. RocksDB keeps state off-heap and uploads only each
# batch's changelog; microsecond timestamps enable data skipping by time range. No-data
# micro-batches are disabled because no job produces output for them.
_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# On a mounted filesystem a plain rename is atomic, and Hadoop's default one spawns shell processes.
_MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Approximate maximum number of rows per replay batch.
REPLAY_BATCH_ROWS = 20_000_000_000

_POLL_SECS = 0.02


class _BatchWriteGuard:
    """Blocks further batch writes once a query has been asked to stop."""

    def __init__(self):
        self.stopping: StreamingQuery | None = None
        self.is_holding = self._has_let_through = False

    def enter(self, spark: SparkSession) -> None:
        if self.stopping and self._has_let_through:
            self.is_holding = True
            while self.stopping.isActive:
                time.sleep(_POLL_SECS)
            # Spark treats an interrupt on a stopped query's thread as a clean exit, not a failure.
            spark._jvm.java.lang.Thread.currentThread().interrupt()
            spark._jvm.java.lang.Thread.sleep(1)
            raise InterruptedError("the query was stopped")
        self._has_let_through = True


# Keyed by query run ID.
_WRITE_GUARDS: WeakValueDictionary[str, _BatchWriteGuard] = WeakValueDictionary()


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables under ``folder``.

    Reusing an earlier job's folder resumes that job; if omitted, a new folder is used. Spark
    retries the last batch after a crash, so :meth:`write_batch` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or make_unique_path(spark, type(self).__name__)
        self.checkpoint = f"{self.folder}/checkpoint"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Keep only the columns that a batch needs."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, token: str) -> None:
        """Write one micro-batch. ``token`` is an idempotency key that is stable across retries."""

    def conf(self) -> dict[str, str]:
        """Return the Spark session settings that apply only to this query."""
        is_mounted = HadoopFileSystem(self.spark, self.checkpoint).scheme == "file"
        defaults = _DEFAULTS | (_MOUNTED_FOLDER_DEFAULTS if is_mounted else {})
        return {key: self.spark.conf.get(key, value) for key, value in defaults.items()}

    def has_started(self) -> bool:
        """Return whether a checkpoint exists."""
        return HadoopFileSystem(self.spark, self.checkpoint).exists(self.checkpoint)

    def has_finished_a_batch(self) -> bool:
        """Return whether the checkpoint contains a committed batch."""
        return self._last_batch("commits") >= 0

    def has_an_unfinished_batch(self) -> bool:
        """Return whether a planned but uncommitted batch will be retried on the next start."""
        return self._last_batch("offsets") > self._last_batch("commits")

    def start(
        self, stream: DataFrame, trigger_secs: int | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``trigger_secs`` or with ``availableNow`` if unset."""
        trigger = (
            {"processingTime": f"{trigger_secs} seconds"} if trigger_secs else None
        )
        guard = _BatchWriteGuard()
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(partial(self._on_batch, guard))
        )
        with session_conf(stream.sparkSession, self.conf()):
            query = writer.start()
        _WRITE_GUARDS[query.runId] = guard
        return query

    def drain(self, stream: DataFrame) -> Self:
        """Process all currently available data and block until the query terminates."""
        query = self.start(stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def replay(
        self, history: DataFrame, time_column: str, min_batches: int = 2
    ) -> Self:
        """Replay historical rows in ``time_column`` order, for jobs that need ordered input.

        The rows are staged in temporary time slices, and the job is resumed once per slice. The
        job must not have run before, or it would process rows twice.
        """
        if self.has_started():
            raise RuntimeError(f"the job at {self.folder} has run before")
        time_slice = assign_time_slice(
            history, time_column, min_batches, REPLAY_BATCH_ROWS
        )
        with scratch_folder(self.spark, "replay") as staging_path:
            feed = Feed(self.spark, staging_path, history.schema)
            for _ in feed.release(history, time_slice):
                self.drain(feed.stream())
        return self

    def _last_batch(self, log_dir: str) -> int:
        names = HadoopFileSystem(self.spark, self.checkpoint).names(
            f"{self.checkpoint}/{log_dir}"
        )
        return max((int(name) for name in names if name.isdigit()), default=-1)

    def _on_batch(
        self, guard: _BatchWriteGuard, batch: DataFrame, batch_id: int
    ) -> None:
        guard.enter(self.spark)
        # Batch IDs start at 0 in every checkpoint, so include the query ID to keep tokens unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.write_batch(batch, f"{query_id}.{batch_id}")


class StatefulJob(StreamJob):
    """Base class for streaming aggregations in update mode, where batches hold the changed rows."""

    output_mode = "update"

    @property
    def num_partitions(self) -> int:
        """Number of state store partitions, fixed when the checkpoint is created."""
        return get_state_partitions(self.spark)

    def conf(self) -> dict[str, str]:
        return super().conf() | {
            "spark.sql.shuffle.partitions": str(self.num_partitions)
        }


def stop_gracefully(query: StreamingQuery) -> None:
    """Stop the query once its in-flight batch, or a new query's first batch, has committed.

    With a backlog, Spark may already have planned the next batch, but that batch writes nothing.
    The query must have been started by a :class:`StreamJob`.
    """
    if guard := _WRITE_GUARDS.get(query.runId):
        guard.stopping, idle_polls = query, 0
        # Require two consecutive idle polls, since one could fall between batches of a backlog.
        while query.isActive and not guard.is_holding and idle_polls < 2:
            time.sleep(_POLL_SECS)
            is_idle = (
                not query.status["isTriggerActive"] and query.lastProgress is not None
            )
            idle_polls = idle_polls + 1 if is_idle else 0
    query.stop()
