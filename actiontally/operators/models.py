"""Activity models: user segmentation, retention prediction and weekly load forecasting."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
    log,
    log1p,
    median,
    pmod,
    sequence,
    stddev_pop,
    timestamp_seconds,
    try_divide,
    unix_date,
    when,
)

from actiontally.functions import clock
from actiontally.functions.messages import EVENT_TYPES
from actiontally.session import run_in_parallel
from actiontally.workspace import cached, materialize, scratch_folder

_DAYS_PER_WEEK = 7
_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = _DAYS_PER_WEEK * _HOURS_PER_DAY


def _to_vector(*values: Column) -> Column:
    return array_to_vector(array(*(value.cast("double") for value in values)))


def segment_users(
    counts: DataFrame, num_segments: int = 4, num_inits: int = 3
) -> DataFrame:
    """Add a ``segment`` to ``counts_by_type`` output using k-means on activity and action mix.

    Users with identical counts are merged into one weighted point, so iterations stay cheap
    regardless of the number of users. Uses the lowest-cost model of ``num_inits`` initializations.
    """
    total = col("num_actions")
    raw_features = [log(total), *(col(f"num_{name}s") / total for name in EVENT_TYPES)]
    num_users, *feature_stats = counts.agg(
        count("*"),
        *(array(avg(feature), stddev_pop(feature)) for feature in raw_features),
    ).first()
    if not num_users:
        return counts.withColumn("segment", lit(0))
    features = _to_vector(
        *(
            (x - mean) / (stddev or 1)
            for x, (mean, stddev) in zip(raw_features, feature_stats)
        )
    )
    weighted_counts = counts.groupBy(*counts.drop("user_id").columns).agg(
        count("*").alias("weight")
    )

    with scratch_folder(counts.sparkSession, "points") as scratch:
        points = materialize(weighted_counts, scratch).select(
            features.alias("features"), "weight"
        )

        def fit(seed: int) -> KMeansModel:
            k_means = KMeans(
                k=num_segments, weightCol="weight", maxIter=100, tol=1e-3, seed=seed
            )
            return k_means.setPredictionCol("segment").fit(points)

        models = run_in_parallel(counts.sparkSession, fit, range(num_inits))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(counts.withColumn("features", features)).drop(
        "features"
    )


def last_week_start(actions: DataFrame) -> dt.date | None:
    """Return the first of the seven UTC days ending with the latest arrival, or None if empty."""
    latest_day = clock.utc_day(F.max("arrived_at"))
    return actions.agg(date_sub(latest_day, _DAYS_PER_WEEK - 1)).first()[0]


def _build_retention_features(days: DataFrame, cutoff: Column) -> DataFrame:
    """Build pre-cutoff ``features`` and the ``returned`` label for users seen before ``cutoff``."""
    age_days = datediff(cutoff, "arrival_day")
    num_actions = col("num_actions")

    def before_cutoff(value: Column) -> Column:
        return when(age_days > 0, value)

    def sum_decayed_visits(half_life_days: int) -> Column:
        return F.sum(before_cutoff(F.pow(0.5, age_days / half_life_days)))

    features = _to_vector(
        log(F.sum(before_cutoff(num_actions))),
        log(count(before_cutoff(age_days))),
        log(F.min(before_cutoff(age_days))),
        log(F.max(before_cutoff(age_days))),
        log1p(sum_decayed_visits(3)),
        log1p(sum_decayed_visits(14)),
    )
    return (
        days.groupBy("user_id")
        .agg(
            F.sum(before_cutoff(num_actions)).alias("past_actions"),
            bool_or(age_days <= 0).alias("returned"),
            features.alias("features"),
        )
        .filter(col("past_actions").isNotNull())
    )


def predict_returns(days: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Predict ``p_return``, each known user's probability of being active on or after ``cutoff``.

    ``days`` is the output of ``daily_user_counts``. A logistic regression is trained with the
    cutoff moved back a week, so its labels use only data from before ``cutoff``. The ``returned``
    output column is the actual outcome and does not affect the prediction.
    """
    cutoff_date = lit(cutoff).cast("date")
    history = days.filter(col("arrival_day") < cutoff_date)
    train_users = _build_retention_features(
        history, date_sub(cutoff_date, _DAYS_PER_WEEK)
    )
    users = _build_retention_features(days, cutoff_date)
    with cached(
        train_users.select("features", col("returned").cast("int").alias("label"))
    ) as train:
        num_users, num_returned = train.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if 0 < num_returned < num_users:
            estimator = GeneralizedLinearRegression(
                family="binomial", regParam=1e-3, tol=1e-2
            )
            users, p_return = estimator.fit(train).transform(users), col("prediction")
        else:
            # Fitting requires both classes; fall back to the Laplace-smoothed return rate.
            p_return = lit((num_returned + 1) / (num_users + 2))
    return users.select(
        "user_id", "past_actions", "returned", p_return.alias("p_return")
    )


def hourly_load(actions: DataFrame) -> DataFrame:
    """Return ``num_actions`` per ``hour`` since the epoch, omitting hours with no actions."""
    hour = clock.window_index("arrived_at", clock.HOUR).alias("hour")
    return actions.groupBy(hour).agg(count("*").alias("num_actions"))


def forecast_week(load: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Return the ``forecast`` and actual count for each of the 168 hours starting at ``cutoff``.

    ``load`` is the output of ``hourly_load``. The forecast is an hour-of-day baseline scaled by a
    day-of-week factor. Both use medians over all weeks with activity before the cutoff, so they
    are robust to spikes and outages. The window functions below process only one row per hour.
    """
    cutoff_hour = unix_date(lit(cutoff).cast("date")).cast("bigint") * _HOURS_PER_DAY
    hour = col("hour")
    week_starts = load.select(
        (hour - pmod(hour - cutoff_hour, _HOURS_PER_WEEK)).alias("hour")
    )
    is_observed = (hour < cutoff_hour) & (hour >= load.agg(F.min("hour")).scalar())
    calendar = (
        week_starts.filter(hour < cutoff_hour)
        .distinct()
        .union(load.sparkSession.range(1).select(cutoff_hour))
        .select(explode(sequence(hour, hour + _HOURS_PER_WEEK - 1)).alias("hour"))
        .join(load, "hour", "left")
        .fillna({"num_actions": 0})
        .withColumn("past", when(is_observed, col("num_actions")))
        .withColumn("day", clock.floor_div(hour, _HOURS_PER_DAY))
        .withColumn("day_level", avg("past").over(Window.partitionBy("day")))
    )

    def median_over(column: str, *partition_by: Column) -> Column:
        return median(column).over(Window.partitionBy(*partition_by))

    hourly_baseline = coalesce(
        median_over("past", pmod(hour, _HOURS_PER_DAY)), median_over("past"), lit(0)
    )
    weekday_factor = try_divide(
        median_over("day_level", pmod("day", _DAYS_PER_WEEK)), median_over("day_level")
    )
    return (
        calendar.withColumn(
            "forecast", hourly_baseline * coalesce(weekday_factor, lit(1))
        )
        .filter(hour >= cutoff_hour)
        .select(
            timestamp_seconds(hour * clock.HOUR).alias("hour_start"),
            "num_actions",
            "forecast",
        )
    )
