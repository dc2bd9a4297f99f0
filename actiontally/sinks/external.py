"""Size-limited batch writes to external stores."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, pmod, struct

from actiontally.functions.clock import floor_div
from actiontally.functions.keys import EntityScope
from actiontally.operators.ordered import BalancedWindow
from actiontally.settings import DEFAULT_PARTITIONS, MAX_WRITE_SIZE
from actiontally.sinks.entities import EntityStore, to_entities
from actiontally.workers import distribute_library

UpsertFn = Callable[[list[dict]], None]
ConnectionFactory = Callable[[], AbstractContextManager[UpsertFn]]


class ExternalStore:
    """Sink that writes partitions in parallel to an external store via a user-supplied client.

    ``connect()`` is called once per task and yields a function that upserts a list of entities,
    preserving any omitted properties. Task retries are idempotent because they resend absolute
    totals rather than increments.

    If ``mirror`` is set, each successfully written entity is also upserted there with its
    ``request_id``, ``request_size`` and streaming ``batch_no``. The mirror records the expected
    state of the external store.
    """

    def __init__(
        self,
        connect: ConnectionFactory,
        write_size: int = MAX_WRITE_SIZE,
        mirror: EntityStore | None = None,
    ):
        self._send = partial(_send, connect, write_size)
        self.mirror = mirror

    @classmethod
    def in_files(cls, mirror: EntityStore, write_size: int = MAX_WRITE_SIZE) -> Self:
        """Create a store with a no-op client, so writes go only to the mirror."""
        return cls(lambda: nullcontext(lambda entities: None), write_size, mirror)

    def put(self, scope: EntityScope, properties_df: DataFrame) -> int:
        """Write each partition in full batches plus a remainder, and return the entity count."""
        spark = properties_df.sparkSession
        entities_df = to_entities(scope, properties_df)
        distribute_library(spark)
        schema = f"{entities_df.schema.toDDL()}, request_id STRING, request_size INT"
        written_df = entities_df.mapInArrow(self._send, schema)
        if self.mirror is None:
            return written_df.count()
        batch_no = lit(spark.sparkContext.getLocalProperty("streaming.sql.batchId"))
        return self.mirror.put(
            scope, written_df.withColumn("batch_no", batch_no.cast("bigint"))
        )


def _send(
    connect: ConnectionFactory, write_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with connect() as upsert:
        for batch in _rebatch(batches, write_size):
            upsert(batch.to_pylist())
            size = len(batch)
            batch_with_id = batch.append_column(
                "request_id", pa.repeat(uuid.uuid4().hex, size)
            )
            yield batch_with_id.append_column(
                "request_size", pa.repeat(pa.scalar(size, pa.int32()), size)
            )


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of exactly ``batch_size`` rows, then a final batch with any remainder."""
    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer:
        yield buffer


def build_write_requests(
    totals_df: DataFrame,
    num_partitions: int = DEFAULT_PARTITIONS,
    write_size: int = MAX_WRITE_SIZE,
) -> DataFrame:
    """Group totals into one row per write request, for stores that are bulk-loaded from files.

    Users are assigned to store partitions by ``user_id mod num_partitions``. Only the last request
    in a partition can be smaller than ``write_size``. Store partitions are split across tasks.
    """
    partition_no = pmod("user_id", lit(num_partitions)).cast("int")
    entities_df = totals_df.withColumn("partition_no", partition_no)
    numbered_df = BalancedWindow(
        entities_df, ["partition_no"], ["user_id"]
    ).with_position("position")
    batch_no = floor_div(col("position"), write_size).alias("batch_no")
    return numbered_df.groupBy("partition_no", batch_no).agg(
        collect_list(struct(*totals_df.columns)).alias("entities")
    )
