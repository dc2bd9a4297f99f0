"""An exponentially decayed activity score per user."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from actiontally.files import HadoopFileSystem
from actiontally.functions import clock
from actiontally.functions.keys import EntityScope
from actiontally.operators.counting import drop_null_users
from actiontally.streaming.profiles import ProfileJob
from actiontally.workers import distribute_library

DEFAULT_SHARDS = 8192

# Timestamps are in microseconds. A shard's state is an array with one record per user.
_SCORES_SCHEMA = "user_id BIGINT, as_of BIGINT, score DOUBLE"
_RECORD_DTYPE = np.dtype([("user_id", "<i8"), ("as_of", "<i8"), ("score", "<f8")])
_STATE_SCHEMA = "records BINARY"

# Approximate number of actions a task pre-aggregates at a time before the shuffle.
_MERGE_ROWS = 500_000


class DecayedActivity(ProfileJob):
    """Maintains an exponentially decayed ``score`` per user, ``as_of`` their latest action.

    An action's weight halves every half-life, measured by ``arrived_at``; input may be out of
    order. A built-in sum would need a fixed reference time and would overflow on a long history,
    so the state holds ``score`` and ``as_of`` and advances both with each later action. Tasks
    pre-aggregate their own rows to limit skew from hot keys.

    Each state key costs a Python call that takes milliseconds, so users are hashed into
    ``num_shards`` keys that are updated as arrays. A batch rewrites every shard it updates, so aim
    for a few thousand users per shard. The shard count is fixed when the checkpoint is created.
    """

    properties = "as_of TIMESTAMP, score DOUBLE"

    def __init__(
        self,
        spark: SparkSession,
        scope: EntityScope,
        folder: str | None = None,
        half_life_secs: float = clock.DAY,
        num_shards: int = DEFAULT_SHARDS,
    ):
        if num_shards < 1:
            raise ValueError("num_shards must be at least 1")
        super().__init__(spark, scope, folder)
        self._half_life = half_life_secs * clock.MICROS
        self._num_shards = num_shards

    def prepare(self, stream: DataFrame) -> DataFrame:
        distribute_library(self.spark)
        actions = drop_null_users(stream).select(
            col("user_id").cast("bigint"),
            unix_micros("arrived_at").alias("as_of"),
        )
        update_fn = partial(_update_shard_state, self._half_life)
        return (
            actions.where(col("as_of").isNotNull())
            .mapInPandas(partial(_merge_actions, self._half_life), _SCORES_SCHEMA)
            .withColumn("shard", pmod(xxhash64("user_id"), lit(self._pin_shards())))
            .groupBy("shard")
            .applyInPandasWithState(
                update_fn,
                _SCORES_SCHEMA,
                _STATE_SCHEMA,
                "update",
                GroupStateTimeout.NoTimeout,
            )
            .withColumn("as_of", timestamp_micros("as_of"))
        )

    def _pin_shards(self) -> int:
        """Return the checkpoint's shard count, recording it on first use.

        A different count would hash users to shards that don't hold their state.
        """
        fs = HadoopFileSystem(self.spark, self.checkpoint)
        folder = f"{self.checkpoint}/shards"
        if not fs.names(folder):
            fs.create(f"{folder}/{self._num_shards:d}", b"")
        [marker_name] = fs.names(folder)
        return int(marker_name)


def _merge_actions(
    half_life: float, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    buffer, num_rows = [], 0
    for actions in batches:
        buffer.append(_build_records(actions["user_id"], actions["as_of"], 1.0))
        num_rows += len(actions)
        if num_rows >= _MERGE_ROWS:
            yield pd.DataFrame(_merge(half_life, *buffer))
            buffer, num_rows = [], 0
    if num_rows:
        yield pd.DataFrame(_merge(half_life, *buffer))


def _update_shard_state(
    half_life: float,
    key: tuple[int],
    batches: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Merge a micro-batch into one shard's state and emit only the updated users."""
    updates = np.empty(0, _RECORD_DTYPE)
    for partials in batches:
        updates = _merge(
            half_life,
            updates,
            _build_records(*(partials[name] for name in _RECORD_DTYPE.names)),
        )
    existing = np.frombuffer(state.get[0] if state.exists else b"", _RECORD_DTYPE)
    merged = _merge(half_life, updates, existing)
    state.update((merged.tobytes(),))
    yield pd.DataFrame(merged[: len(updates)])


def _merge(half_life: float, *record_arrays: np.ndarray) -> np.ndarray:
    """Sum each user's scores, decayed to their latest timestamp. Users stay in first-seen order."""
    records = np.concatenate(record_arrays)
    user_idx, user_ids = pd.factorize(records["user_id"])
    latest_as_of = np.full(len(user_ids), np.iinfo(np.int64).min)
    np.maximum.at(latest_as_of, user_idx, records["as_of"])
    weights = records["score"] * np.exp2(
        (records["as_of"] - latest_as_of[user_idx]) / half_life
    )
    return _build_records(user_ids, latest_as_of, np.bincount(user_idx, weights))


def _build_records(
    user_ids: ArrayLike, timestamps: ArrayLike, scores: ArrayLike
) -> np.ndarray:
    records = np.empty(len(user_ids), _RECORD_DTYPE)
    records["user_id"], records["as_of"], records["score"] = (
        user_ids,
        timestamps,
        scores,
    )
    return records
