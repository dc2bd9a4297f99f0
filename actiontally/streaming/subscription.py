"""Ingest messages from a pull-based queue that requires acknowledgements.

The queue is not replayable, so Spark can't checkpoint an offset in it. Receivers therefore write
its messages to a replayable feed, the spool, which the counter reads.
Delivery is at-least-once: messages that were pulled but not acknowledged are redelivered.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import batched, count
from typing import Protocol

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from actiontally.settings import MAX_PULL_SIZE, CounterSettings
from actiontally.sources.feeds import Feed

# Retry delays for consecutive throttled requests; the last value applies to all further retries.
BACKOFF_SECS = (1, 2, 4, 8, 16, 32, 64)

_ENVELOPE_SCHEMA = "ack_id STRING, payload BINARY"


class ThrottledError(Exception):
    """Raised when the queue rate-limits a request."""


class QueueClient(Protocol):
    """Interface for queue clients. Any request may raise :class:`ThrottledError`."""

    def subscribe(self, topic: str, subscription: str) -> None:
        """Create the subscription if it does not exist."""

    def pull(
        self, subscription: str, max_messages: int
    ) -> Sequence[tuple[str, bytes | None]]:
        """Return pending messages as ``(ack_id, payload)`` pairs, or an empty sequence if none."""

    def acknowledge(self, subscription: str, ack_ids: Sequence[str]) -> None:
        """Acknowledge messages pulled by any receiver so they are not redelivered."""


# Creates a client for the given zero-based receiver ID. Runs on the executors.
QueueClientFactory = Callable[[int], QueueClient]


class Subscription:
    """A deployment's durable subscription, created if missing and retained after the job stops.

    The queue's acknowledgement deadline should be well above ``settings.window_secs``.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: CounterSettings,
        connect: QueueClientFactory,
        spool_path: str,
    ):
        self.spark = spark
        self.settings = settings
        self.spool = Feed(spark, spool_path, _ENVELOPE_SCHEMA)
        self._connect = connect
        with_backoff(connect(0).subscribe, settings.topic, settings.subscription)

    def receive(self) -> int:
        """Pull messages for one window, spool them, then acknowledge. Return the delivery count.

        Each receiver runs as a Spark task and exits early if the queue is empty or throttling
        exhausts its retries.
        """
        num_receivers = self.settings.num_receivers
        receivers_df = self.spark.range(num_receivers, numPartitions=num_receivers)
        messages_df = receivers_df.mapInArrow(
            partial(_pull, self._connect, self.settings), _ENVELOPE_SCHEMA
        )
        spooled_df = self.spool.append(messages_df, skip_empty=True)
        ack_counts_df = spooled_df.select("ack_id").mapInArrow(
            partial(_acknowledge, self._connect, self.settings),
            "num_acknowledged BIGINT",
        )
        return ack_counts_df.agg(F.sum("num_acknowledged")).first()[0] or 0


def with_backoff[T](
    request_fn: Callable[..., T], *args: object, max_waits: int | None = None
) -> T:
    """Call ``request_fn``, retrying with exponential backoff while it is throttled."""
    for attempt in count():
        try:
            return request_fn(*args)
        except ThrottledError:
            if attempt == max_waits:
                raise
            time.sleep(BACKOFF_SECS[min(attempt, len(BACKOFF_SECS) - 1)])


def _pull(
    connect: QueueClientFactory,
    settings: CounterSettings,
    receivers: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for receiver_id in (
        value for batch in receivers for value in batch["id"].to_pylist()
    ):
        pull = partial(connect(receiver_id).pull, settings.subscription, MAX_PULL_SIZE)
        deadline = time.monotonic() + settings.window_secs
        # If retries run out, messages pulled so far are still spooled and the next window retries.
        with suppress(ThrottledError):
            while envelopes := with_backoff(pull, max_waits=len(BACKOFF_SECS)):
                ack_ids, payloads = zip(*envelopes)
                yield pa.record_batch(
                    {
                        "ack_id": pa.array(ack_ids),
                        "payload": pa.array(payloads, pa.binary()),
                    }
                )
                if time.monotonic() >= deadline:
                    break


def _acknowledge(
    connect: QueueClientFactory,
    settings: CounterSettings,
    stored: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    client = connect(0)
    ack_ids = (ack_id for batch in stored for ack_id in batch["ack_id"].to_pylist())
    num_acknowledged = 0
    for ack_batch in batched(ack_ids, MAX_PULL_SIZE):
        with_backoff(client.acknowledge, settings.subscription, ack_batch)
        num_acknowledged += len(ack_batch)
    yield pa.record_batch({"num_acknowledged": [num_acknowledged]})
