"""Backlog processing with a bounded number of deliveries per micro-batch."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from actiontally.sources.feeds import Feed
from actiontally.streaming.counter import EventCounter

log = logging.getLogger(__name__)

_MAX_FILE_ROWS = 1_000_000
# Spark retains progress for a query's last 100 batches, which take far longer than this interval.
_REPORT_INTERVAL_SECS = 2


def drain_backlog(
    counter: EventCounter, backlog: DataFrame, max_batch_rows: int
) -> list[int]:
    """Count ``backlog`` in batches of at most ``max_batch_rows``; return this call's batch sizes.

    A file source can only be rate-limited by whole files, so the rows are first spooled once into
    sufficiently small files. A later call with the same counter folder and ``max_batch_rows``
    resumes where this one stopped.
    """
    files_per_batch = (max_batch_rows - 1) // _MAX_FILE_ROWS + 1
    spool = Feed(counter.spark, f"{counter.folder}/backlog", backlog.schema)
    if spool.is_empty():
        spool.append(backlog, max_file_rows=max_batch_rows // files_per_batch)
    query = counter.start(
        spool.stream(max_files=files_per_batch).observe("taken", count("*"))
    )
    sizes, terminated = {}, False
    try:
        while not terminated:
            terminated = query.awaitTermination(_REPORT_INTERVAL_SECS)
            for progress in query.recentProgress:
                if progress.numInputRows and progress.batchId not in sizes:
                    sizes[progress.batchId] = progress.observedMetrics["taken"][0]
                    log.info(
                        "batch %d: %d deliveries",
                        progress.batchId,
                        sizes[progress.batchId],
                    )
    finally:
        query.stop()
    return list(sizes.values())
