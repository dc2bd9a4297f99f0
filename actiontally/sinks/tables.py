"""Fault-tolerant Parquet tables for micro-batch writes from streaming jobs.

Files are never overwritten. Each write goes to a new directory that is visible only once committed,
so a failed write leaves the table unchanged. A write may carry an *idempotency token*, such as its
micro-batch ID; a second write with the same token is a no-op. Each table supports a single writer
at a time, but threads in the same process may share a :class:`KeyedTable`.
"""

from __future__ import annotations

import re
import threading
import time
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    col,
    collect_set,
    flatten,
    lit,
    max_by,
    struct,
    when,
)

from actiontally.files import HadoopFileSystem
from actiontally.session import create_empty_df

BATCH = "batch"
VERSION = "_version"

# Compact a table's newer parts when the number of live parts exceeds this threshold.
MAX_PARTS = 16
# Retention period for superseded parts, so that in-flight reads can finish.
RETAIN_SECS = 3600

_PART_NAME = re.compile(r"v(\d+)-(\d+)(?:-(.+))?")
_SETS = "_sets"
_DELETED = "_deleted"
_ALL_COLUMNS = "*"


def _write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.partitionBy(*partition_by).parquet(path)


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


class AppendTable:
    """Append-only table that stores one batch of rows per idempotency token."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = partition_by
        self._files = HadoopFileSystem(spark, path)

    def append(self, df: DataFrame, token: str) -> DataFrame:
        """Append ``df`` unless ``token`` is already committed, and return that token's rows."""
        batch_dir = f"{self.path}/{BATCH}={token}"
        if not self._files.exists(batch_dir):
            staging_dir = f"{self.path}/_unfinished-{uuid.uuid4().hex}"
            _write_parquet(df, staging_dir, self._partition_by)
            self._files.rename(staging_dir, batch_dir)
        return self._load(batch_dir).drop(BATCH)

    def read(self, with_batch: bool = False) -> DataFrame:
        """Read all rows, optionally including the ``batch`` column with each row's token."""
        df = self._load(self.path)
        return df if with_batch else df.drop(BATCH)

    def _load(self, folder: str) -> DataFrame:
        empty_df = create_empty_df(self.spark, f"{self.schema}, {BATCH} STRING")
        if not self._files.exists(folder):
            return empty_df
        reader = self.spark.read.schema(empty_df.schema).option("basePath", self.path)
        return reader.parquet(folder).select(*empty_df.columns)


class _Part(NamedTuple):
    """A data directory covering all writes from version ``first`` through ``last``."""

    last: int
    first: int
    token: str | None
    path: str


class RollupTable:
    """Merge-on-read table of partial aggregates, such as counts to be summed.

    The cost of an append depends only on the size of the new data. ``merge`` runs on read and
    during periodic compaction of newer parts; it must be associative and preserve the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._merge = merge
        self._files = HadoopFileSystem(spark, path)
        self._written_here: set[_Part] = set()
        self._retired_at: dict[_Part, float] = {}

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there are no commits."""
        return max((part.last for part in self._live()), default=-1)

    def add(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Append pre-aggregated rows and return the rows committed under ``token``."""
        committed_df = self._commit(df, token)
        self._compact()
        return committed_df

    def replace(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Replace the table with ``df``, which may derive from it; return the committed rows."""
        return self._commit(df, token, first=0)

    def read(self) -> DataFrame:
        return self._merged(self._live())

    def _merged(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self.schema)
        return self._load(parts) if len(parts) == 1 else self._merge(self._load(parts))

    def _load(self, parts: Sequence[_Part]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(part.path for part in parts)
        )

    def _parts(self) -> list[_Part]:
        matches = filter(None, map(_PART_NAME.fullmatch, self._files.names(self.path)))
        return sorted(
            _Part(int(m[2]), int(m[1]), m[3], f"{self.path}/{m[0]}") for m in matches
        )

    def _is_complete(self, part: _Part) -> bool:
        return self._files.exists(f"{part.path}/_SUCCESS")

    def _live(self) -> list[_Part]:
        """Return the committed parts that have not been superseded, oldest first."""
        live_parts: list[_Part] = []
        for part in reversed(self._parts()):
            if (
                not live_parts or part.last < live_parts[0].first
            ) and self._is_complete(part):
                live_parts.insert(0, part)
        return live_parts

    def _commit(
        self, df: DataFrame, token: str | None, first: int | None = None
    ) -> DataFrame:
        parts = self._parts()
        part = next(
            (p for p in parts if token and p.token == token and self._is_complete(p)),
            None,
        )
        if part is None:
            last = parts[-1].last + 1 if parts else 0
            first = last if first is None else first
            name = f"v{first}-{last}-{token}" if token else f"v{first}-{last}"
            part = _Part(last, first, token, f"{self.path}/{name}")
            _write_parquet(df, self._files.claim(part.path))
            self._retire(first)
            self._written_here.add(part)
        return self.spark.read.schema(df.schema).parquet(part.path)

    def _compact(self) -> None:
        """Compact the newer parts, skipping older ones larger than all later parts combined."""
        parts = self._live()
        if len(parts) <= MAX_PARTS:
            return
        sizes = [self._files.size(part.path) for part in parts]
        start = 0
        while start < MAX_PARTS // 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        merged_df = self._merge(self._load(parts[start:]))
        self._commit(
            merged_df if start else self._as_whole(merged_df), None, parts[start].first
        )

    def _as_whole(self, merged_df: DataFrame) -> DataFrame:
        """Return the rows to retain after a full compaction, when no older parts remain."""
        return merged_df

    def _retire(self, first: int) -> None:
        """Mark this writer's parts from ``first`` onward as superseded and delete expired ones."""
        now = time.monotonic()
        superseded_parts = {part for part in self._written_here if part.last >= first}
        for part, retired_at in list(self._retired_at.items()):
            if now - retired_at >= RETAIN_SECS:
                self._files.remove(part.path)
                del self._retired_at[part]
        self._written_here -= superseded_parts
        self._retired_at.update(dict.fromkeys(superseded_parts, now))


class _ChangeLog(RollupTable):
    """Change log for a keyed table. Each part keeps the schema it was written with."""

    def _load(self, parts: Sequence[_Part]) -> DataFrame:
        reader = self.spark.read.option("mergeSchema", len(parts) > 1)
        changes_df = reader.parquet(*(part.path for part in parts))
        return changes_df.unionByName(
            create_empty_df(self.spark, self.schema), allowMissingColumns=True
        )

    def _as_whole(self, merged_df: DataFrame) -> DataFrame:
        return merged_df.filter(~col(_DELETED))

    def base_and_changes(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the base (oldest) part and the merged later parts (``None`` if there are none)."""
        parts = self._live()
        return self._merged(parts[:1]), self._merged(parts[1:]) if parts[1:] else None


class KeyedTable:
    """Merge-on-read table with one row per key, supporting upserts, deletes and new columns.

    Changes are written without reading the table, so a batch's cost scales with the number of
    changed keys. Each change stores only the columns it updates. Reads merge the changes by key and
    join them to the base rows. ``schema`` defines the columns present even before the first write.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.key = list(key)
        metadata_schema = f"{VERSION} BIGINT, {_SETS} ARRAY<STRING>, {_DELETED} BOOLEAN"
        self._changes = _ChangeLog(
            spark, path, f"{schema}, {metadata_schema}", self._latest
        )
        self._writing = threading.Lock()

    @property
    def version(self) -> int:
        """The current table version. Subsequent changes will have a higher ``_version``."""
        return self._changes.version

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        with self._writing:
            self._changes.replace(self._change(df, [_ALL_COLUMNS]))

    def upsert(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Upsert rows with unique keys, preserving omitted columns; return the upserted rows."""
        update_columns = [name for name in df.columns if name not in self.key]
        with self._writing:
            return self._changes.add(self._change(df, update_columns), token).drop(
                VERSION, _SETS, _DELETED
            )

    def delete(self, keys_df: DataFrame) -> DataFrame:
        """Delete the rows matching the given unique keys, and return those keys."""
        with self._writing:
            tombstones_df = self._change(
                keys_df.select(*self.key), [_ALL_COLUMNS], deleted=True
            )
            return self._changes.add(tombstones_df).select(*self.key)

    def read(self, with_version: bool = False) -> DataFrame:
        """Read the current snapshot, optionally with the ``_version`` of each row's last change."""
        base_df, changes_df = self._changes.base_and_changes()
        df = base_df if changes_df is None else self._apply(changes_df, base_df)
        df = df.filter(~col(_DELETED)).drop(_SETS, _DELETED)
        return df if with_version else df.drop(VERSION)

    def _apply(self, changes_df: DataFrame, base_df: DataFrame) -> DataFrame:
        """Apply changes to the base. Wide rows aren't shuffled if Spark broadcasts the changes."""
        change = col("_change")
        nested_df = changes_df.select(struct("*").alias("_change"))
        join_condition = [
            _quoted_col(name).eqNullSafe(change[name]) for name in self.key
        ]
        aligned_df = base_df.unionByName(changes_df.limit(0), allowMissingColumns=True)

        def merge_column(name: str) -> Column:
            if name in self.key:
                return _quoted_col(name)
            is_updated = arrays_overlap(change[_SETS], lit([name, _ALL_COLUMNS]))
            is_updated = (
                change[VERSION].isNotNull()
                if name in (VERSION, _DELETED)
                else is_updated
            )
            new_value = change[name] if name in changes_df.columns else lit(None)
            return when(is_updated, new_value).otherwise(_quoted_col(name)).alias(name)

        updated_df = aligned_df.join(nested_df, join_condition, "left").select(
            *map(merge_column, aligned_df.columns)
        )
        inserted_df = nested_df.join(base_df, join_condition, "left_anti").select(
            "_change.*"
        )
        return updated_df.unionByName(inserted_df, allowMissingColumns=True)

    def _change(
        self, df: DataFrame, update_columns: list[str], deleted: bool = False
    ) -> DataFrame:
        return df.withColumns(
            {
                VERSION: lit(self.version + 1).cast("bigint"),
                _SETS: lit(update_columns).cast("ARRAY<STRING>"),
                _DELETED: lit(deleted),
            }
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        latest_values = [
            max_by(
                _quoted_col(name),
                when(arrays_overlap(_SETS, lit([name, _ALL_COLUMNS])), col(VERSION)),
            ).alias(name)
            for name in changes_df.drop(*self.key, VERSION, _SETS, _DELETED).columns
        ]
        return changes_df.groupBy(*self.key).agg(
            *latest_values,
            F.max(VERSION).alias(VERSION),
            array_distinct(flatten(collect_set(_SETS))).alias(_SETS),
            max_by(_DELETED, VERSION).alias(_DELETED),
        )
