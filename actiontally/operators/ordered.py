"""Skew-resistant running sums, running min/max and lag over groups of any size.

A window function sends all rows of a key to one task, and one key may hold a third of a table.
This module splits each group into consecutive *blocks*. One window runs within each block, a
second runs over per-block aggregates, and a join adds the carry-over from preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    lag,
    least,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from actiontally.operators.sampling import sample_rows
from actiontally.session import get_shuffle_partitions

_BLOCK = "_block"
_CARRY_OVER = "_carried"
_CUT_BLOCK = "_cut_block"
_FIRST_ROW = "_first_row"

_BLOCKS_PER_PARTITION = 8
_SAMPLES_PER_BLOCK = 8
_MIN_BLOCK_ROWS = 128
# Caps the sample size and the list of block boundaries, the only data sent to every task.
_MAX_BLOCKS = 2**15
# Boundaries of any type are serialized as JSON and must round-trip without loss.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


class BlockedWindow:
    """A window over ``df``, partitioned by non-null ``keys`` and sorted ascending by ``order_by``.

    ``block`` must be non-null and non-decreasing within a group, and must bound the block size: for
    example, a week for rows that are 10-second windows. If no column qualifies, use
    :class:`BalancedWindow`. If given, ``should_split`` must select a bounded number of groups, and
    only those are split.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        block: Column,
        should_split: Column | None = None,
    ):
        block = (
            block if should_split is None else when(should_split, block).otherwise(0)
        )
        self._rows = df.withColumn(_BLOCK, block)
        self._keys = list(keys)
        self._order = list(order_by)
        self._is_cut = should_split

    def with_position(self, name: str) -> DataFrame:
        """Add each row's zero-based position within its group."""
        return self.with_running_sum(name, lit(1)).withColumn(name, col(name) - 1)

    def with_running_sum(self, name: str, value: Column) -> DataFrame:
        """Add the running sum of the non-null ``value``, including the current row."""

        def add(local_sum: Column, carry_over: Column) -> Column:
            return value + coalesce(local_sum, lit(0)) + coalesce(carry_over, lit(0))

        return self._scan(name, value, F.sum, add)

    def with_max_before(self, name: str, value: Column) -> DataFrame:
        """Add the maximum ``value`` over the preceding rows; null if there is none."""
        return self._scan(name, value, F.max, greatest)

    def with_min_after(self, name: str, value: Column) -> DataFrame:
        """Add the minimum ``value`` over the following rows; null if there is none."""
        return self._scan(name, value, F.min, least, direction=desc)

    def _scan(
        self,
        name: str,
        value: Column,
        agg_func: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column] = asc,
    ) -> DataFrame:
        def aggregate_preceding(
            value: Column, keys: list[str], order_by: list[str]
        ) -> Column:
            window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
            return agg_func(value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        df, block_keys = self._rows, [*self._keys, _BLOCK]
        if self._is_cut is None:
            blocks = df.groupBy(*block_keys).agg(agg_func(value).alias(_CARRY_OVER))
            carry_over = aggregate_preceding(col(_CARRY_OVER), self._keys, [_BLOCK])
            carry_over_df = blocks.withColumn(_CARRY_OVER, carry_over)
            join_on = block_keys
        else:
            df = df.repartition(*block_keys)
            blocks = self._cut_blocks(df, agg_func(value))
            carry_over = aggregate_preceding(
                col(_CARRY_OVER), self._keys, [_FIRST_ROW]
            ).alias(_CARRY_OVER)
            carry_over_df = broadcast(
                blocks.select(struct(*block_keys).alias(_CUT_BLOCK), carry_over)
            )
            join_on = struct(*block_keys) == col(_CUT_BLOCK)
        partial_df = df.withColumn(
            name, aggregate_preceding(value, block_keys, self._order)
        )
        return (
            partial_df.join(carry_over_df, join_on, "left")
            .withColumn(name, combine(col(name), col(_CARRY_OVER)))
            .select(*partial_df.drop(_BLOCK).columns)
        )

    def _cut_blocks(self, shuffled: DataFrame, agg_expr: Column) -> DataFrame:
        """Return the aggregate and the first row of each block in the split groups.

        This reuses the shuffle of the within-block window instead of rescanning the input. To allow
        exchange reuse, it references every column to prevent column pruning, and its filter depends
        on the partition ID to prevent predicate pushdown below the shuffle.
        """
        row_struct = struct(*self._order, *shuffled.drop(*self._order).columns)
        return (
            shuffled.filter(when(spark_partition_id() >= 0, self._is_cut))
            .groupBy(*self._keys, _BLOCK)
            .agg(agg_expr.alias(_CARRY_OVER), F.min(row_struct).alias(_FIRST_ROW))
        )


class BalancedWindow(BlockedWindow):
    """A :class:`BlockedWindow` that splits only large groups, into blocks of similar size.

    Each block ends with a boundary row. Boundaries are sampled once, at construction, and affect
    only how work is partitioned, never the result.

    All rows are preserved. Rows that tie on ``keys`` and ``order_by`` must be exact duplicates and
    share a block, so the caller should merge heavily duplicated rows first. In that case, pass the
    original rows as ``unmerged`` so that boundaries can be sampled without a shuffle.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        unmerged: DataFrame | None = None,
    ):
        sort_keys_df = (df if unmerged is None else unmerged).select(*keys, *order_by)
        boundary_rows = _select_block_boundaries(_sample_positions(sort_keys_df, keys))
        boundaries = [row.place for row in boundary_rows]
        should_split = xxhash64(*keys).isin({row.group for row in boundary_rows})

        def parse_boundaries(json_rows: list[str]) -> Column:
            return from_json(
                lit(f"[{','.join(json_rows)}]"),
                ArrayType(sort_keys_df.schema),
                _LOSSLESS_JSON_OPTIONS,
            )

        # Binary search for the number of boundaries before the row, one bit per step. Projections
        # benefit from codegen; in a higher-order function the steps would cost more than the shuffle.
        block = col(_BLOCK)
        sort_key = struct(*sort_keys_df.columns)
        df = df.withColumn(_BLOCK, lit(0))
        for bit in reversed(range(len(boundaries).bit_length())):
            pivots = parse_boundaries(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
            is_after_pivot = should_split & (get(pivots, block) < sort_key)
            df = df.withColumn(_BLOCK, block * 2 + when(is_after_pivot, 1).otherwise(0))
        self._boundaries = parse_boundaries(boundaries)
        super().__init__(df, keys, order_by, block, should_split)

    def with_previous(self, name: str) -> DataFrame:
        """Add a struct of the previous row's ordering columns; null for a group's first row.

        A block's first row is preceded by the previous block's boundary, so no join is needed.
        """
        boundary = get(self._boundaries, col(_BLOCK) - 1)
        is_same_group = boundary.dropFields(*self._order) == struct(*self._keys)
        previous_block_end = when(is_same_group, boundary.dropFields(*self._keys))
        block_window = Window.partitionBy(*self._keys, _BLOCK).orderBy(*self._order)
        previous = lag(struct(*self._order)).over(block_window)
        return (
            self._rows.withColumn(name, previous)
            .withColumn(name, coalesce(name, previous_block_end))
            .drop(_BLOCK)
        )


def _sample_positions(sort_keys_df: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Sample a few rows per block, ascending, as ``group`` (key hash) and ``place`` (JSON sort key)."""
    num_blocks = min(
        _BLOCKS_PER_PARTITION * get_shuffle_partitions(sort_keys_df.sparkSession),
        _MAX_BLOCKS,
    )
    return (
        sample_rows(
            sort_keys_df,
            num_blocks * _SAMPLES_PER_BLOCK,
            _SAMPLES_PER_BLOCK / _MIN_BLOCK_ROWS,
        )
        .orderBy(*sort_keys_df.columns)
        .select(
            xxhash64(*keys).alias("group"),
            to_json(struct(*sort_keys_df.columns), _LOSSLESS_JSON_OPTIONS).alias(
                "place"
            ),
        )
        .collect()
    )


def _select_block_boundaries(samples: list[Row]) -> list[Row]:
    """Select one boundary per ``_SAMPLES_PER_BLOCK`` samples. Groups with fewer are not split."""
    groups = (
        list(group) for _, group in groupby(samples, key=lambda sample: sample.group)
    )
    return [
        row
        for group in groups
        for row in group[_SAMPLES_PER_BLOCK - 1 :: _SAMPLES_PER_BLOCK]
    ]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a one-based row number in ``place``.

    For limits up to 1000, Spark applies the per-group limit in each task before the shuffle, so a
    hot group is never sent to a single task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
