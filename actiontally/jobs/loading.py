"""Batch loading of archived messages and logged actions."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    lit,
    when,
)

from actiontally.functions.clock import utc_midnight
from actiontally.functions.keys import EntityScope
from actiontally.operators.behaviour import daily_user_counts
from actiontally.operators.counting import user_totals
from actiontally.operators.joins import lookup_join
from actiontally.operators.parsing import (
    select_valid,
    invalid_messages,
    parse_messages,
    with_default_time,
)
from actiontally.sinks.entities import EntitySink
from actiontally.sinks.quarantine import Quarantine
from actiontally.sinks.tables import KeyedTable
from actiontally.sources.topics import read_message_files
from actiontally.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)


def count_archive(
    messages: DataFrame, quarantine: Quarantine, run_id: str
) -> DataFrame:
    """Count valid messages per user. Invalid messages are quarantined once per ``run_id``."""
    quarantine.put(invalid_messages(messages), run_id)
    return user_totals(select_valid(parse_messages(messages)))


def backfill(
    spark: SparkSession,
    archive_dir: str,
    store: EntitySink,
    scope: EntityScope,
    quarantine: Quarantine,
    run_id: str,
) -> int:
    """Overwrite stored totals with counts from ``archive_dir``; return the number of users updated.

    Reuse the ``run_id`` to retry a failed run, and use a new one if the files have changed.
    """
    totals = count_archive(read_message_files(spark, archive_dir), quarantine, run_id)
    num_updated = store.put(scope, totals)
    log.info("backfill from %s: %d users updated", archive_dir, num_updated)
    return num_updated


def load_valid_files(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write events from fully valid files to ``output_dir``/events; return a per-file report.

    ``lines`` has ``file_id``, ``line_no``, ``landed_at`` and ``message``, which is parsed once.
    """
    is_invalid = col("reason").isNotNull()
    parsed = with_default_time(parse_messages(lines), "landed_at").drop(
        "message", "landed_at"
    )
    with scratch_folder(lines.sparkSession, "parsed") as scratch_dir:
        parsed = materialize(parsed, scratch_dir)
        validation_results = parsed.groupBy("file_id").agg(
            count("*").alias("num_lines"),
            count_if(is_invalid).alias("num_invalid"),
            F.min(when(is_invalid, col("line_no"))).alias("first_invalid_line"),
            (count_if(is_invalid) == 0).alias("accepted"),
        )
        validation_results = materialize(validation_results, f"{output_dir}/verdicts")
        valid_files = validation_results.filter("accepted").select("file_id")
        events = lookup_join(
            select_valid(parsed), valid_files, ["file_id"], "left_semi"
        )
        events = materialize(events, f"{output_dir}/events")
    user_counts = events.groupBy("file_id").agg(
        count_distinct("user_id").alias("loaded_users")
    )
    return validation_results.join(user_counts, "file_id", "left").fillna(
        {"loaded_users": 0}
    )


class DailyTotals(KeyedTable):
    """Per-user totals, loaded incrementally in whole UTC days by scheduled runs.

    The maximum ``last_day`` is the table's high-water mark and is updated in the same write as
    the totals. Reruns are therefore idempotent, and the next run catches up on any missed days.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "user_id BIGINT, num_actions BIGINT, active_days BIGINT, last_day DATE"
        super().__init__(spark, path, schema, key=["user_id"])

    def load_through(self, actions: DataFrame, end_date: dt.date) -> None:
        """Read and load only the days after the high-water mark, through ``end_date`` inclusive."""
        existing = self.read()
        last_loaded_day = existing.agg(F.max("last_day")).first()[0]
        if last_loaded_day and last_loaded_day >= end_date:
            log.info("%s is already loaded", end_date)
            return
        is_new = col("arrived_at") < utc_midnight(date_add(lit(end_date), 1))
        if last_loaded_day:
            is_new &= col("arrived_at") >= utc_midnight(
                date_add(lit(last_loaded_day), 1)
            )
        daily_counts = daily_user_counts(actions.filter(is_new)).withColumnRenamed(
            "arrival_day", "last_day"
        )
        merged = (
            daily_counts.withColumn("active_days", lit(1))
            .unionByName(existing)
            .groupBy("user_id")
            .agg(
                F.sum("num_actions").alias("num_actions"),
                F.sum("active_days").alias("active_days"),
                F.max("last_day").alias("last_day"),
            )
        )
        self.upsert(
            merged.filter(col("last_day") > last_loaded_day)
            if last_loaded_day
            else merged
        )
