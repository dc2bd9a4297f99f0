"""Probabilistic sketches for distinct user counts, heavy hitters and set membership."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from actiontally.functions import clock
from actiontally.operators.counting import drop_null_users

# 2^15 HyperLogLog registers: at most 32 KiB per day and a standard error of 0.6%.
_HLL_BITS = 15

FREQUENCY_SKETCH_SCHEMA = (
    "total_actions BIGINT, sketch STRUCT<sketch BINARY, maxItemsTracked INT, "
    "itemDataType BIGINT, itemDataTypeDDL STRING>"
)

# Four users per 64-bit word, each setting six bits: 2 bytes per user and 0.4% false positives.
_USERS_PER_WORD = 4
_BITS_PER_USER = 6
_WORDS_PER_ROW = 4096


def daily_user_sketches(actions: DataFrame) -> DataFrame:
    """Compute exact ``num_actions`` and a mergeable user ``sketch`` per UTC ``arrival_day``."""
    return (
        drop_null_users(actions)
        .groupBy(clock.utc_day("arrived_at").alias("arrival_day"))
        .agg(
            count("*").alias("num_actions"),
            hll_sketch_agg("user_id", _HLL_BITS).alias("sketch"),
        )
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, per week and overall using only the daily sketches."""
    day = col("arrival_day")
    periods = create_map(
        lit("day"), day, lit("week"), clock.week_start(day), lit("all"), lit(None)
    )
    return (
        sketches.select("*", explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min(day)).alias("period_start"),
            F.sum("num_actions").alias("num_actions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_users"),
        )
        .drop("period")
    )


def frequency_sketch(actions: DataFrame, capacity: int) -> DataFrame:
    """Return one row with exact ``total_actions`` and a ``sketch`` of about ``capacity`` top users.

    Each task builds its own sketch, avoiding a shuffle by user. Regardless of how sketches are
    merged, the error in a user's estimate is less than ``3 * total_actions / capacity``.
    """
    sketch = call_function("approx_top_k_accumulate", "user_id", lit(capacity))
    return drop_null_users(actions).agg(
        count("*").alias("total_actions"), sketch.alias("sketch")
    )


def combine_frequency_sketches(
    new: DataFrame, old: DataFrame, capacity: int
) -> DataFrame:
    """Merge two ``frequency_sketch`` results into one row. ``old`` may be empty."""
    # Coalesce to one partition because Spark 4.1 can't combine sketches over an empty partition.
    sketches = new.unionByName(old).coalesce(1)
    sketch = call_function("approx_top_k_combine", "sketch", lit(capacity))
    return sketches.agg(
        F.sum("total_actions").alias("total_actions"), sketch.alias("sketch")
    )


def frequent_users(sketch: DataFrame, threshold_divisor: int) -> DataFrame:
    """Return users whose ``approx_actions`` is at least ``total_actions / threshold_divisor``.

    The sketch never underestimates, so there are no false negatives.
    """
    top_k = call_function("approx_top_k_estimate", "sketch", lit(2 * threshold_divisor))
    users = sketch.select(
        inline(top_k).alias("user_id", "approx_actions"), "total_actions"
    )
    return users.filter(
        col("approx_actions") * threshold_divisor >= col("total_actions")
    )


def build_bloom_filter(users: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter on ``user_id``, stored as rows of consecutive ``words``.

    All of a user's bits fall in one word, so building is an aggregation and probing is a join.
    The filter grows with the number of users but never has to fit on one machine.
    """
    num_words = users.count() // _USERS_PER_WORD + 1
    masks = users.select(
        _user_word_index(lit(num_words)).alias("id"), _user_bit_mask().alias("bits")
    )
    zero_words = users.sparkSession.range(num_words).withColumn("bits", lit(0))
    return (
        masks.unionByName(zero_words)
        .groupBy("id")
        .agg(bit_or("bits").alias("bits"))
        .groupBy((col("id") - col("id") % _WORDS_PER_ROW).alias("first_word"))
        .agg(sort_array(collect_list(struct("id", "bits")))["bits"].alias("words"))
        .withColumn("num_words", lit(num_words).cast("bigint"))
    )


def with_membership(
    users: DataFrame, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add a Bloom filter membership flag to distinct users. False means definitely absent."""
    num_words = bloom_filter.select("num_words").first()[0]
    words = bloom_filter.select(
        "first_word", posexplode("words").alias("offset", "_bits")
    ).select((col("first_word") + col("offset")).alias("_word"), "_bits")
    return (
        users.join(words, _user_word_index(lit(num_words)) == col("_word"))
        .withColumn(
            flag_col, col("_bits").bitwiseAND(_user_bit_mask()) == _user_bit_mask()
        )
        .drop("_word", "_bits")
    )


def _user_word_index(num_words: Column) -> Column:
    return pmod(xxhash64(col("user_id").cast("bigint")), num_words)


def _user_bit_mask() -> Column:
    user_id = col("user_id").cast("bigint")
    one = lit(1).cast("bigint")
    positions = (
        pmod(xxhash64(user_id, lit(i)), lit(64)) for i in range(_BITS_PER_USER)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
