"""Content-defined chunking for sequences of lines or words."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    flatten,
    get,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from actiontally.llm.columns import let

# Maximum chunk width as a multiple of the minimum. Non-repetitive input rarely reaches it.
MAX_WIDTH_FACTOR = 4


def content_defined_chunks(
    units: Column, separator: str, window: int, least: int
) -> Column:
    """Split a string array into (0-based ``start``, ``width``, joined ``chunk``) structs.

    A cyclic-polynomial rolling hash covers the hashes of the last ``window`` units. A chunk ends
    where that hash is a strict local minimum over the ``least - 1`` units on either side.
    Boundaries therefore depend only on nearby units, and an insertion does not affect distant ones.
    Chunks have at least ``least`` units, unless the input is shorter, and ``2 * least - 1`` on
    average.

    Repeated units produce tied hashes with no strict minimum. Any segment longer than
    ``MAX_WIDTH_FACTOR * least`` units is therefore split every ``least`` units from its start,
    which divides a run of identical units into equal chunks.
    """

    def compute_rolling_hashes(hashes: Column) -> Column:
        def hash_window(unit_hash: Column, index: Column) -> Column:
            preceding = (
                coalesce(get(hashes, index - lag), lit(0)) for lag in range(1, window)
            )
            rotated = (
                _rotate_left(value, lag) for lag, value in enumerate(preceding, 1)
            )
            return reduce(lambda acc, value: acc.bitwiseXOR(value), rotated, unit_hash)

        return transform(hashes, hash_window)

    def find_boundaries(hashes: Column) -> Column:
        def follows_local_minimum(index: Column) -> Column:
            offsets = (offset for offset in range(1 - least, least) if offset)
            is_lower = (
                get(hashes, index - 1) < get(hashes, index - 1 + offset)
                for offset in offsets
            )
            return reduce(and_, is_lower, index.between(least, size(hashes) - least))

        indices = sequence(lit(0), size(hashes) - 1)
        return F.filter(
            indices, lambda index: (index == 0) | follows_local_minimum(index)
        )

    def split_into_chunks(units: Column) -> Column:
        def map_segments(
            starts: Column, func: Callable[[Column, Column], Column]
        ) -> Column:
            def apply_to_segment(start: Column, next_start: Column) -> Column:
                return func(start, coalesce(next_start, size(units)))

            return let(
                starts,
                lambda arr: zip_with(arr, F.slice(arr, 2, size(arr)), apply_to_segment),
            )

        def split_oversized(start: Column, end: Column) -> Column:
            fixed_starts = sequence(start, end - least, lit(least))
            return when(end - start > MAX_WIDTH_FACTOR * least, fixed_starts).otherwise(
                array(start)
            )

        def build_chunk(start: Column, end: Column) -> Column:
            width = end - start
            content = array_join(F.slice(units, start + 1, width), separator)
            return struct(
                start.alias("start"), width.alias("width"), content.alias("chunk")
            )

        hashes = transform(units, lambda unit: xxhash64(unit))
        boundaries = let(let(hashes, compute_rolling_hashes), find_boundaries)
        return map_segments(
            flatten(map_segments(boundaries, split_oversized)), build_chunk
        )

    return let(units, split_into_chunks)


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
