"""Heartbeat logging for a streaming counter."""

from __future__ import annotations

import datetime as dt
import logging
import threading
import time
from collections import deque
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)

_MAX_HEARTBEATS = 10_000


class HeartbeatRecord(NamedTuple):
    at: dt.datetime
    idle: bool
    updated_users: int


class HeartbeatLogger:
    """Logs the number of updated users and retains recent heartbeats in ``beats``."""

    def __init__(self, name: str):
        self.beats: deque[HeartbeatRecord] = deque(maxlen=_MAX_HEARTBEATS)
        self._name = name
        self._had_a_batch = False

    def beat(self, batch_token: str | None, updated_users: int) -> None:
        """Record a heartbeat for a batch, or for an idle interval if ``batch_token`` is None."""
        self._had_a_batch = batch_token is not None
        self.beats.append(
            HeartbeatRecord(dt.datetime.now(dt.UTC), batch_token is None, updated_users)
        )
        label = f"batch {batch_token}" if batch_token else "idle"
        log.info("%s %s: %d users updated", self._name, label, updated_users)

    def keep_beating(self, query: StreamingQuery, interval_secs: float) -> None:
        """Start a thread that emits a heartbeat for each idle interval while the query is active.

        No heartbeat is emitted if the query has failed or is stuck in a batch.
        """

        def monitor_query() -> None:
            while query.isActive:
                self._had_a_batch = False
                time.sleep(interval_secs)
                is_idle = query.lastProgress and not query.status["isDataAvailable"]
                if query.isActive and is_idle and not self._had_a_batch:
                    self.beat(None, 0)

        threading.Thread(
            target=monitor_query, name=f"pulse of {self._name}", daemon=True
        ).start()
