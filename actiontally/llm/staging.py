"""Materialize intermediate tables in shared storage and join against them.

A materialized table truncates the lineage and survives executor loss, so only the running step
has to be recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from actiontally.operators.joins import lookup_join
from actiontally.session import session_conf
from actiontally.workspace import materialize, make_unique_path, scratch_folder

# Session config for the maximum row count at which a narrow table is broadcast in a join.
BROADCAST_ROWS_SETTING = "spark.actiontally.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

# A step's shuffle files are never read again once its output is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def materialize_result(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to a table that is retained for downstream reads."""
    return _write(df, make_unique_path(df.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary tables, deleted on exit."""
    with scratch_folder(spark, label) as folder:
        table_ids = count()
        yield lambda df: _write(df, f"{folder}/{next(table_ids)}")


def _write(df: DataFrame, path: str) -> DataFrame:
    with session_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, path)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a narrow materialized table is within the ``BROADCAST_ROWS_SETTING`` limit."""
    max_rows = df.sparkSession.conf.get(
        BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
    )
    return df.count() <= int(max_rows)


def join_materialized(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a narrow materialized lookup table with at most one row per join key.

    A small table is broadcast. A larger one uses a shuffle join, with the hot keys of ``df``
    handled separately.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return lookup_join(df, lookup_df, [key], how)
