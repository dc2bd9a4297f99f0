"""Multiple counter deployments, configured from a settings table and run concurrently."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from actiontally.session import run_in_parallel
from actiontally.settings import CounterSettings, InvalidSettingsError
from actiontally.sinks.entities import EntitySink, EntityStore
from actiontally.streaming.counter import MessageCounter

log = logging.getLogger(__name__)

# Maps optional columns of the settings table to setting names. Null means use the default.
_OPTIONAL_COLUMNS = {
    "store_namespace": "namespace",
    "store_kind": "kind",
    "num_receivers": "num_receivers",
    "num_partitions": "num_partitions",
    "window_secs": "window_secs",
}


def load_valid_settings(job_settings: DataFrame) -> dict[int, CounterSettings]:
    """Return settings by ``job_id`` with defaults applied. Invalid rows are logged and skipped."""
    valid_jobs = {}
    for row in sorted(job_settings.collect(), key=lambda row: row.job_id):
        overrides = {
            setting: row[column]
            for column, setting in _OPTIONAL_COLUMNS.items()
            if row[column] is not None
        }
        try:
            valid_jobs[row.job_id] = CounterSettings(
                row.project_id, row.input_topic, **overrides
            )
        except InvalidSettingsError as exc:
            log.warning("job %d refused: %s", row.job_id, exc)
    return valid_jobs


def deduplicate_jobs_by_scope(
    jobs: dict[int, CounterSettings],
) -> dict[int, CounterSettings]:
    """Keep the first job per scope; log and skip the rest, which would overwrite its entities."""
    job_id_by_scope = {}
    for job_id, settings in jobs.items():
        if (
            first_job_id := job_id_by_scope.setdefault(settings.scope, job_id)
        ) != job_id:
            log.warning(
                "job %d refused: job %d writes under the same keys",
                job_id,
                first_job_id,
            )
    return {job_id: jobs[job_id] for job_id in job_id_by_scope.values()}


class Deployments:
    """Manages one counter per valid row of ``job_settings``, each with its own checkpoint.

    Each counter also has its own store unless ``shared_store`` is given. When recreated with the
    same ``folder``, every counter resumes from its checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_settings: DataFrame,
        folder: str,
        shared_store: EntitySink | None = None,
    ):
        jobs = load_valid_settings(job_settings)
        self.counters = {
            job_id: MessageCounter(
                spark,
                replace(settings, checkpoint_path=f"{folder}/job-{job_id}/counter"),
                shared_store or EntityStore(spark, f"{folder}/job-{job_id}/store"),
            )
            for job_id, settings in (
                deduplicate_jobs_by_scope(jobs) if shared_store else jobs
            ).items()
        }

    def run(self, deliveries: DataFrame) -> list[StreamingQuery]:
        """Start each counter as a long-running query on the deliveries for its topic."""
        return [
            counter.run(_filter_by_topic(deliveries, counter))
            for counter in self.counters.values()
        ]

    def drain(self, deliveries: DataFrame) -> None:
        """Process the currently available deliveries for each counter's topic, in parallel."""

        def drain_counter(counter: MessageCounter) -> None:
            counter.drain(_filter_by_topic(deliveries, counter))

        run_in_parallel(deliveries.sparkSession, drain_counter, self.counters.values())


def _filter_by_topic(deliveries: DataFrame, counter: MessageCounter) -> DataFrame:
    return deliveries.filter(col("topic") == counter.settings.topic)
