"""Run a counter as a long-lived service with graceful shutdown.

On a cluster, a signal reaches the Spark process first and terminates it mid-batch. A stop can
therefore also be requested with a marker in the counter's folder, from any machine with write access.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from actiontally.files import HadoopFileSystem
from actiontally.streaming.counter import EventCounter
from actiontally.streaming.job import stop_gracefully

log = logging.getLogger(__name__)

_STOP_REQUESTS_FOLDER = "stop-requests"
_IDLE_SECS = 0.5


def request_stop(spark: SparkSession, folder: str) -> None:
    """Create a stop marker for the counter currently running on ``folder``. Later runs ignore it."""
    HadoopFileSystem(spark, folder).make_folder(
        f"{folder}/{_STOP_REQUESTS_FOLDER}/{uuid.uuid4().hex}"
    )


def serve(
    counter: EventCounter,
    stream_df: DataFrame,
    stop_event: threading.Event | None = None,
    receive: Callable[[], int] = lambda: 0,
) -> None:
    """Run the counter until ``stop_event`` is set or a stop is requested.

    ``receive`` is polled to ingest messages into the stream, with a pause after each empty poll.
    The in-flight batch completes before shutdown. Query failures propagate to the caller.
    """
    stop_event = stop_event or threading.Event()
    fs = HadoopFileSystem(counter.spark, counter.folder)
    requests_path = f"{counter.folder}/{_STOP_REQUESTS_FOLDER}"
    existing_requests = fs.names(requests_path)
    log.info("starting with %s", counter.settings)
    query = counter.run(stream_df)
    try:
        while (
            query.isActive
            and not stop_event.is_set()
            and fs.names(requests_path) == existing_requests
        ):
            if not receive():
                stop_event.wait(_IDLE_SECS)
    finally:
        stop_gracefully(query)
    query.awaitTermination()
    log.info("%s stopped", counter.settings.subscription)
