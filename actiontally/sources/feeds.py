"""Feeds: append-only directories of numbered segments that can be read as a stream."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, percentile_approx, unix_micros, when
from pyspark.sql.types import StructType

from actiontally.files import HadoopFileSystem
from actiontally.session import create_empty_df
from actiontally.sources.tables import MAX_FILE_AGE_OPTIONS

SEGMENT = "segment"

# Split text on line feeds only; a carriage return is whitespace within a message.
_FORMAT_OPTIONS = {"text": {"lineSep": "\n"}}
# Number of quantiles used to choose time slice boundaries.
_QUANTILES = 1000


class Feed:
    """A durable, replayable, single-writer log of segments.

    Each segment is written to a hidden staging directory and then renamed, so readers never see
    a partial segment. Like a checkpoint, a feed requires storage with atomic renames.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
        self._format = {"format": file_format, **_FORMAT_OPTIONS.get(file_format, {})}
        self._layout = {"schema": f"{schema_ddl}, {SEGMENT} BIGINT", **self._format}
        self._next_segment = 0
        self._files = HadoopFileSystem(spark, path)
        self._files.make_folder(path)

    def is_empty(self) -> bool:
        """Return whether the feed has no segments."""
        return not self._segments(self.path)

    def append(
        self, df: DataFrame, skip_empty: bool = False, max_file_rows: int | None = None
    ) -> DataFrame:
        """Append ``df`` as the next segment and return the committed rows."""
        staging_dir = self._hidden_folder()
        df.write.save(
            staging_dir,
            **self._format,
            **_drop_none_values(maxRecordsPerFile=max_file_rows),
        )
        if skip_empty and self.spark.read.load(staging_dir, **self._layout).isEmpty():
            self._files.remove(staging_dir)
            return create_empty_df(self.spark, self._layout["schema"])
        return self._load(self._publish(staging_dir))

    def release(self, df: DataFrame, segment_key: Column) -> Iterator[None]:
        """Publish ``df`` one segment per iteration, by ascending integer ``segment_key``."""
        staging_dir = self._hidden_folder()
        df.withColumn(SEGMENT, segment_key).write.partitionBy(SEGMENT).save(
            staging_dir, **self._format
        )
        for segment_id in self._segments(staging_dir):
            self._publish(f"{staging_dir}/{SEGMENT}={segment_id}")
            yield
        self._files.remove(staging_dir)

    def read(self) -> DataFrame:
        """Read the feed's current contents, including the ``segment`` column."""
        return self._load(self.path)

    def stream(
        self, max_bytes: int | None = None, max_files: int | None = None
    ) -> DataFrame:
        """Stream existing and future rows, including the ``segment`` column.

        Each micro-batch reads all new segments in full unless limited by ``max_bytes`` or
        ``max_files``.
        """
        rate_limits = _drop_none_values(
            maxBytesPerTrigger=max_bytes, maxFilesPerTrigger=max_files
        )
        return self.spark.readStream.load(
            self.path, **self._layout, **rate_limits, **MAX_FILE_AGE_OPTIONS
        )

    def _load(self, path: str) -> DataFrame:
        return self.spark.read.load(path, basePath=self.path, **self._layout)

    def _hidden_folder(self) -> str:
        return self._files.claim(f"{self.path}/_unpublished-{uuid.uuid4().hex}")

    def _segments(self, directory: str) -> list[int]:
        parsed_names = (name.partition("=") for name in self._files.names(directory))
        return sorted(
            int(value) for column, _, value in parsed_names if column == SEGMENT
        )

    def _publish(self, staging_dir: str) -> str:
        # Listing a large feed is slow, so do it only on first publish or after another writer's.
        prefix = f"{self.path}/{SEGMENT}="
        if not self._next_segment or self._files.exists(
            f"{prefix}{self._next_segment}"
        ):
            self._next_segment = max(self._segments(self.path), default=-1) + 1
        target_dir = f"{prefix}{self._next_segment}"
        self._files.rename(staging_dir, target_dir)
        self._next_segment += 1
        return target_dir


def _drop_none_values(**options: int | None) -> dict[str, int]:
    return {name: value for name, value in options.items() if value is not None}


def assign_time_slice(
    df: DataFrame, time_column: str, num_slices: int, max_rows: int | None = None
) -> Column:
    """Return an index that buckets rows into consecutive time slices of roughly equal row count.

    ``num_slices`` is increased if the average slice would exceed ``max_rows``. The row count and
    quantiles are computed in a single pass. Pass the result to :meth:`Feed.release` to replay
    historical data in its original arrival order.
    """
    micros = unix_micros(time_column)
    probabilities = expr(
        f"array({', '.join(f'{n / _QUANTILES}D' for n in range(_QUANTILES))})"
    )
    num_rows, quantiles = df.select(
        count("*"), percentile_approx(micros, probabilities, _QUANTILES)
    ).first()
    num_slices = max(num_slices, num_rows // max_rows + 1 if max_rows else 1)
    slice_id = when(micros.isNull(), 0)
    for index in range(num_slices - 1 if quantiles else 0):
        slice_id = slice_id.when(
            micros <= quantiles[(index + 1) * _QUANTILES // num_slices], index
        )
    return slice_id.otherwise(num_slices - 1)
