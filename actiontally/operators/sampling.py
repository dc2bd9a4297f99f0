"""Small random samples used to distribute work. They never affect results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rand

# Stored rows rarely exceed this size. Narrower rows just yield more candidates before the limit.
_BYTES_PER_ROW = 100
_UNKNOWN_SIZE = 2**63 - 1


def sample_rows(df: DataFrame, max_rows: int, max_fraction: float) -> DataFrame:
    """Sample about ``max_fraction`` of the rows in one pass, capped at ``max_rows``.

    The row count is estimated from the size of the source files when available.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    num_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    num_rows = num_bytes / _BYTES_PER_ROW if num_bytes < _UNKNOWN_SIZE else df.count()
    fraction = min(max_fraction, max_rows / max(num_rows, 1))
    candidates = df.withColumn("_lot", rand(0)).filter(col("_lot") < fraction)
    return candidates.orderBy("_lot").limit(max_rows).drop("_lot")
