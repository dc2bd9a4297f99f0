"""Quarantine (dead-letter) table for rejected messages and their rejection reasons."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from actiontally.sinks.tables import AppendTable
from actiontally.workspace import cached

log = logging.getLogger(__name__)

# The first three columns are source metadata, populated when the source provides them.
_COLUMNS = ("ack_id", "topic", "file", "reason", "message")


class Quarantine(AppendTable):
    """Table that stores each rejected message once, even if its micro-batch is replayed."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ", ".join(f"{name} STRING" for name in _COLUMNS))

    @staticmethod
    def columns(rejected_df: DataFrame) -> list[Column]:
        """Return a projection onto the quarantine schema, filling missing columns with null."""
        input_columns = rejected_df.columns
        null_col = lit(None).cast("string")
        return [
            col(name) if name in input_columns else null_col.alias(name)
            for name in _COLUMNS
        ]

    def put(self, rejected_df: DataFrame, token: str) -> int:
        """Append a batch's rejected messages, if any, then log and return their count."""
        with cached(rejected_df.select(self.columns(rejected_df))) as quarantine_df:
            if num_rejected := quarantine_df.count():
                self.append(quarantine_df, token)
        log.info("batch %s: %d messages rejected", token, num_rejected)
        return num_rejected
