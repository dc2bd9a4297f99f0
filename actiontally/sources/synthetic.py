"""Synthetic event generation for load tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    current_timestamp,
    get,
    lit,
    pmod,
    unix_millis,
    xxhash64,
)

from actiontally.functions.messages import EVENT_TYPES

# Publisher defaults.
DEFAULT_MESSAGES = 1000
DEFAULT_USERS = 10

_EVENTS_PER_TASK = 2_000_000


def generate_synthetic_events(
    spark: SparkSession,
    num_events: int = DEFAULT_MESSAGES,
    num_users: int = DEFAULT_USERS,
    seed: int | None = None,
) -> DataFrame:
    """Generate random events with the current timestamp.

    User IDs (1 to ``num_users``) and event types are sampled uniformly by hashing the seed and row
    number, so a given seed produces the same events across task retries and cluster sizes.
    """
    if num_events < 0 or num_users < 1:
        raise ValueError("need at least 0 events and at least 1 user")
    seed = random.getrandbits(63) if seed is None else seed
    num_tasks = max(
        spark.sparkContext.defaultParallelism, num_events // _EVENTS_PER_TASK
    )
    user_index, event_type_index = (
        pmod(xxhash64(lit(seed), lit(salt), "id"), lit(cardinality))
        for salt, cardinality in enumerate((num_users, len(EVENT_TYPES)))
    )
    return spark.range(num_events, numPartitions=num_tasks).select(
        (user_index + 1).alias("user_id"),
        get(lit(list(EVENT_TYPES)), event_type_index.cast("int")).alias("event_type"),
        unix_millis(current_timestamp()).alias("event_ms"),
    )
