"""Joins that handle data skew caused by hot keys.

In both joins, ``lookup_df`` can be any size but must have at most one row per join key. ``how``
must be a join type that drops unmatched lookup rows: inner, left, left_semi or left_anti.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from actiontally.functions.literals import array_literal
from actiontally.operators.sampling import sample_rows
from actiontally.session import get_shuffle_partitions

# A key with at most this many rows always fits in a single task.
MIN_HOT_ROWS = 10_000

_HOT_KEYS_PER_PARTITION = 4
# A key at the hot threshold is sampled about this many times and gets this many salt buckets.
_MIN_SALT_BUCKETS = 16
_SALT = "_salt"


def sample_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets it needs.

    A key is hot if it would fill a quarter of a partition, so at any scale there are at most four
    per partition. Sampling runs eagerly.
    """
    max_hot_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    hashes = df.select(xxhash64(*keys).alias("key"))
    sampled = sample_rows(
        hashes, _MIN_SALT_BUCKETS * max_hot_keys, _MIN_SALT_BUCKETS / MIN_HOT_ROWS
    )
    return dict(
        sampled.groupBy("key")
        .count()
        .filter(col("count") >= _MIN_SALT_BUCKETS)
        .collect()
    )


def hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], count_column: str
) -> dict[int, int]:
    """Like :func:`sample_hot_keys`, but use a materialized table of row counts per key."""
    max_hot_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(counts.sparkSession)
    threshold = counts.agg(
        greatest(F.sum(count_column) / max_hot_keys, lit(MIN_HOT_ROWS))
    ).scalar()
    num_buckets = floor(col(count_column) * _MIN_SALT_BUCKETS / threshold).alias(
        "parts"
    )
    candidates = counts.filter(col(count_column) >= MIN_HOT_ROWS).select(
        xxhash64(*keys), num_buckets
    )
    return dict(candidates.filter(col("parts") >= _MIN_SALT_BUCKETS).collect())


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join for hot keys and a shuffle join for the rest.

    Intended for a ``df`` that is cheaper to rescan than to shuffle. Only the few lookup rows for
    hot keys are broadcast, so the matching rows of ``df`` avoid the shuffle.
    """
    keys, hot_keys = list(keys), sample_hot_keys(df, keys)
    if not hot_keys:
        return df.join(lookup_df, keys, how)
    is_hot = _key_hash(df, keys).isin(list(hot_keys))
    hot_joined = df.filter(is_hot).join(broadcast(lookup_df.filter(is_hot)), keys, how)
    return hot_joined.unionByName(df.filter(~is_hot).join(lookup_df, keys, how))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: Mapping[int, int],
    how: str = "inner",
) -> DataFrame:
    """Join in one scan of ``df``, replicating each hot key's lookup row across its salt buckets.

    The salt is derived from a row's values and its input partition ID, so duplicate rows are also
    spread out and a retried task assigns every row to the same bucket.
    """
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)
    buckets_by_key = map_from_arrays(
        array_literal(hot_keys, "BIGINT"), array_literal(hot_keys.values(), "BIGINT")
    )
    key_hash = _key_hash(df, keys)
    is_hot = key_hash.isin(list(hot_keys))
    num_buckets = when(is_hot, buckets_by_key[key_hash]).otherwise(1)
    salt = when(
        is_hot, pmod(xxhash64(spark_partition_id(), "*"), num_buckets)
    ).otherwise(0)
    salted_lookup = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        df.withColumn(_SALT, salt).join(salted_lookup, [*keys, _SALT], how).drop(_SALT)
    )


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys. Hashes depend on data type, so both sides use the types in ``df``."""
    return xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
