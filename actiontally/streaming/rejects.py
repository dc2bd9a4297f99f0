"""Route invalid messages through a streaming aggregation so the source is read only once.

Splitting the stream into two branches would scan the source twice. Instead, each invalid message
becomes a grouping key, together with its batch timestamp. It is emitted with that batch's updated
rows and later evicted from state by the watermark. Valid rows have a null timestamp and are never
evicted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from actiontally.sinks.quarantine import Quarantine

_REJECT_COLUMN = "reject"
_REJECTED_AT_COLUMN = "rejected_at"
# Watermark delay. Also how far the clock can move back between batches before rejects count as late.
_KEPT_FOR = "1 hour"


def build_reject_column(parsed_df: DataFrame) -> Column:
    """Build a struct column with the quarantine record of an invalid message, or null if valid."""
    # Salt with the partition ID so a burst of identical messages doesn't create a hot key.
    record = struct(*Quarantine.columns(parsed_df), spark_partition_id().alias("task"))
    return when(col("reason").isNotNull(), record).alias(_REJECT_COLUMN)


def group_with_rejects(df: DataFrame, *keys: str) -> GroupedData:
    """Group a stream by ``keys``, placing rejected records in separate groups.

    ``df`` must include the column from :func:`build_reject_column`.
    """
    batch_time = when(col(_REJECT_COLUMN).isNotNull(), current_timestamp())
    watermarked_df = df.withColumn(_REJECTED_AT_COLUMN, batch_time).withWatermark(
        _REJECTED_AT_COLUMN, _KEPT_FOR
    )
    return watermarked_df.groupBy(*keys, _REJECT_COLUMN, _REJECTED_AT_COLUMN)


def quarantine_rejects(
    batch_df: DataFrame, count_col: str, quarantine: Quarantine, batch_token: str
) -> DataFrame:
    """Quarantine the rejected records of a cached batch and return the valid rows.

    Each rejected record is written once per occurrence, as given by ``count_col``.
    """
    is_reject = col(_REJECT_COLUMN).isNotNull()
    copy_index = explode(sequence(lit(1), col(count_col).cast("int")))
    quarantine.put(
        batch_df.filter(is_reject).select(f"{_REJECT_COLUMN}.*", copy_index),
        batch_token,
    )
    return batch_df.filter(~is_reject).drop(_REJECT_COLUMN, _REJECTED_AT_COLUMN)
