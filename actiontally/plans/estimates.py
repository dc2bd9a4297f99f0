"""Sketch-based estimates and model predictions, tested against stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actiontally.operators import models, sketches
from actiontally.operators.behaviour import daily_user_counts
from actiontally.operators.counting import counts_by_type, user_totals
from actiontally.plans.common import read_scoped_entities
from actiontally.sources.tables import read_table, stream_table
from actiontally.streaming.traffic import HeavyUsers
from actiontally.workspace import materialize, make_unique_path


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall distinct users from materialized daily sketches.

    The sketches are mergeable, so longer periods don't rescan the log. ``num_actions`` is exact.
    """
    daily_sketches = sketches.daily_user_sketches(
        read_table(spark, data_dir, "action_log")
    )
    return sketches.estimate_active_users(
        materialize(daily_sketches, make_unique_path(spark, "user-sketches"))
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in the stream, using state that doesn't grow with user cardinality.

    Every user with at least 1/500 of all actions is reported. These hot keys skew other jobs.
    """
    return HeavyUsers(spark).drain(stream_table(spark, data_dir, "action_log")).read()


def approx_stored_user_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify active users with no entity, using a materialized Bloom filter of store keys.

    When ``maybe_stored`` is false, a billed store read can be skipped. The false positive rate is
    below 1%.
    """
    bloom_filter = sketches.build_bloom_filter(read_scoped_entities(spark, data_dir))
    bloom_filter = materialize(bloom_filter, make_unique_path(spark, "stored-users"))
    totals = user_totals(read_table(spark, data_dir, "action_log"))
    return sketches.with_membership(totals, bloom_filter, "maybe_stored")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by activity level and mix of views, likes and comments.

    Segment numbers are arbitrary k-means cluster labels.
    """
    counts = counts_by_type(read_table(spark, data_dir, "action_log"))
    counts = materialize(counts, make_unique_path(spark, "type-counts"))
    return models.segment_users(counts).select("user_id", "num_actions", "segment")


def predict_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which existing users return in the log's last week, based on earlier weeks.

    State is worth retaining for users with a high ``p_return``. ``returned`` is the actual outcome,
    included for model evaluation.
    """
    actions = read_table(spark, data_dir, "action_log")
    daily_counts = materialize(
        daily_user_counts(actions), make_unique_path(spark, "user-days")
    )
    return models.predict_returns(daily_counts, models.last_week_start(actions))


def forecast_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly action counts for the log's last week, based on earlier weeks.

    Useful for receiver and store capacity planning. ``num_actions`` is the actual count.
    """
    actions = read_table(spark, data_dir, "action_log")
    hourly_load = materialize(
        models.hourly_load(actions), make_unique_path(spark, "hourly-load")
    )
    return models.forecast_week(hourly_load, models.last_week_start(actions))
