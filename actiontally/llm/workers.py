"""Shared helpers for steps that run NumPy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from actiontally.workers import distribute_library

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * 2**20
_SLICE_BYTES = 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library to Python workers and cap Arrow batches at a few megabytes.

    Each step is skipped if already handled by ``--py-files`` or an explicit session config.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES))
    distribute_library(spark)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Group whole texts into slices of about 1 MB to bound the size of intermediate arrays."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // _SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(counts)), counts)
