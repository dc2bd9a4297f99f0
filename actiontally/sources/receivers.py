"""Parallel receivers that act as competing consumers on a single subscription."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def split_across_receivers(
    file_stream: DataFrame, num_receivers: int
) -> list[DataFrame]:
    """Split a file stream into disjoint streams that together contain every row.

    Each file is assigned to one receiver by its path hash. Spark applies path filters during file
    listing, so other receivers never open the file, and all receivers share one source offset.
    """
    if num_receivers < 1:
        raise ValueError("num_receivers must be at least 1")
    assigned_receiver = pmod(xxhash64("_metadata.file_path"), lit(num_receivers))
    return [
        file_stream.filter(assigned_receiver == receiver)
        for receiver in range(num_receivers)
    ]


def union_streams(streams: Iterable[DataFrame]) -> DataFrame:
    """Union streams with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, streams)


def receive(file_stream: DataFrame, num_receivers: int) -> DataFrame:
    """Read a file stream through parallel receivers and union their output."""
    return union_streams(split_across_receivers(file_stream, num_receivers))
