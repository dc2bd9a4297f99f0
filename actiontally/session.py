"""SparkSession setup and utilities."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline

from actiontally.settings import DEFAULT_PARTITIONS

_CONF_LOCK = threading.RLock()


def build_session(
    app_name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``.

    The library does not depend on these settings, so you can also supply your own session.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(conf or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which controls how skewed keys are split."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions for a new checkpoint.

    Uses one per core, since each partition adds a commit per micro-batch. In case the cluster is
    still scaling up, the minimum is ``DEFAULT_PARTITIONS``, capped at the shuffle partition count.
    """
    min_partitions = min(DEFAULT_PARTITIONS, get_shuffle_partitions(spark))
    return max(spark.sparkContext.defaultParallelism, min_partitions)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0).select(inline(array().cast(f"ARRAY<STRUCT<{schema}>>"))).limit(0)
    )


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit.

    A streaming query copies the session configuration at startup, so a query started inside the
    block keeps the overrides.
    """
    with _CONF_LOCK:
        previous_conf = {key: spark.conf.get(key, None) for key in conf}
        try:
            for key, value in conf.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_in_parallel[T, R](
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    """Apply ``func`` to each item concurrently in the caller's job group and return the results."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
