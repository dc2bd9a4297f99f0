"""Working directories on shared storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from actiontally.files import HadoopFileSystem
from actiontally.session import session_conf

# Session config key for the directory used in place of shared storage in local mode.
LOCAL_FOLDER_SETTING = "spark.actiontally.localFolder"

# Let AQE coalesce cached plans; otherwise even a small DataFrame keeps every shuffle partition.
_CACHED_PLAN_AQE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It then gets the folder in
    ``LOCAL_FOLDER_SETTING``, or else a temporary one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if not spark.conf.get(LOCAL_FOLDER_SETTING, None):
        spark.conf.set(LOCAL_FOLDER_SETTING, tempfile.mkdtemp(prefix="actiontally-"))
    return spark.conf.get(LOCAL_FOLDER_SETTING)


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it on exit."""
    fs = HadoopFileSystem(spark, get_shared_root(spark))
    folder = fs.claim(make_unique_path(spark, label))
    try:
        yield folder
    finally:
        fs.remove(folder)


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back to durably truncate the lineage."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    with session_conf(rows.sparkSession, _CACHED_PLAN_AQE_CONF):
        rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()
