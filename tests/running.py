"""Helpers for building input and for running jobs in tests."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from actiontally.streaming.job import StreamJob
from tests.awkward import SECOND, START

CRASH_MESSAGE = "planned crash"


def timestamp_at(offset_secs: float) -> dt.datetime:
    """Return ``START`` (a Monday, 00:00 UTC) plus an offset, in naive local time as Spark does."""
    return dt.datetime.fromtimestamp(START / SECOND + offset_secs)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def drain_and_crash(job: StreamJob, stream: DataFrame) -> None:
    """Fail the job after a micro-batch is written but before Spark commits it to the checkpoint."""
    write_batch = job.write_batch

    def write_then_fail(batch_df: DataFrame, token: str) -> None:
        write_batch(batch_df, token)
        raise RuntimeError(CRASH_MESSAGE)

    with patch.object(job, "write_batch", write_then_fail):
        with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
            job.drain(stream)


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[str, Future]]:
    """Run ``check`` concurrently for each selected test that uses the requesting fixture.

    Each call receives that test's parameters. Small jobs mostly wait for query planning, so running
    several at once improves CPU utilization. Yields futures keyed by test node ID.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            test.nodeid: pool.submit(check, **test.callspec.params) for test in tests
        }
    finally:
        pool.shutdown(cancel_futures=True)
