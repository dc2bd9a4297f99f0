"""Tests for plans with no SQL equivalent, checked against exact results or a holdout week."""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, unix_date

from actiontally.catalog import PLANS, get_equivalent_sql
from actiontally.operators import models, sketches
from actiontally.operators.behaviour import daily_user_counts
from actiontally.plans.common import ACTIONS_SQL, DELIVERIES_SQL, OWN_ENTITIES_SQL
from actiontally.sources.tables import read_table
from actiontally.workspace import materialize, make_unique_path
from tests.comparing import connect_duckdb, collect_sorted_rows
from tests.running import side_by_side

CUTOFF_SQL = "(SELECT max(arrival_day) - 6 FROM timed)"
DELIVERED_TOTALS_SQL = f"FROM (WITH {DELIVERIES_SQL} SELECT * FROM totals)"


def check_active_users(rows, exact):
    expected = exact("""
        SELECT CASE grouping(arrival_day, week) WHEN 1 THEN 'day' WHEN 2 THEN 'week' ELSE 'all' END,
               coalesce(week, min(arrival_day)), count(*), count(DISTINCT user_id)
        FROM (SELECT *, date_trunc('week', arrival_day)::DATE AS week FROM actions)
        GROUP BY GROUPING SETS (arrival_day, week, ()) HAVING count(*) > 0""")
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    assert all(abs(a[3] - b[3]) <= max(3, 0.05 * b[3]) for a, b in zip(rows, expected))


def check_heavy_users(rows, exact):
    expected = dict(exact("SELECT * FROM totals"))
    total = sum(expected.values())
    reported = {user for user, _, _ in rows}
    assert {user for user in expected if expected[user] >= total / 500} <= reported
    for user, estimate, total_actions in rows:
        assert total_actions == total and expected[user] >= total / 1000
        assert abs(estimate - expected[user]) <= total / 1000


def check_stored_users(rows, exact):
    expected = exact("SELECT *, user_id IN (SELECT user_id FROM own) FROM totals")
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert all(row[2] for row, (_, _, is_stored) in zip(rows, expected) if is_stored)
    non_member_flags = [
        row[2] for row, (_, _, is_stored) in zip(rows, expected) if not is_stored
    ]
    assert sum(non_member_flags) <= 0.02 * len(non_member_flags) + 5


def check_delivery_lag(rows, exact):
    expected = exact("""
        SELECT topic, epoch_us(received_at) // 3600000000 * 3600,
               list_sort(list(epoch_us(received_at) - epoch_us(published_at)))
        FROM queue_deliveries WHERE published_at IS NOT NULL GROUP BY ALL""")
    for row, (topic, hour, lags) in zip(rows, expected, strict=True):
        assert (row[0], row[1].timestamp(), *row[2:4]) == (
            topic,
            hour,
            len(lags),
            lags[-1],
        )
        tolerance = len(lags) / 500 + 1
        for quantile, lag in zip((0.5, 0.95, 0.99), row[4:], strict=True):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * len(lags) <= max_rank + tolerance
            )


def check_synthetic_events(rows, exact):
    [(total,)] = exact("SELECT count(*) FROM action_log")
    counts = {
        (user, event_type): 0
        for user in range(1, 11)
        for event_type in ("view", "like", "comment")
    }
    counts |= {(user, event_type): count for user, event_type, count in rows}
    assert len(counts) == 30 and sum(counts.values()) == total
    assert all(
        abs(n - total / 30) <= 5 + 6 * math.sqrt(total / 30) for n in counts.values()
    )


def check_segments(rows, exact):
    expected = exact("""
        SELECT user_id, count(*) AS n, ln(n), count(*) FILTER (event_type = 'view') / n,
               count(*) FILTER (event_type = 'like') / n,
               count(*) FILTER (event_type = 'comment') / n
        FROM actions GROUP BY user_id""")
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    features = [row[2:] for row in expected]
    segments = np.array([row[2] for row in rows])
    assert set(segments) <= {0, 1, 2, 3}
    assert len(set(zip(features, segments))) == len(set(features))
    if len(rows) >= 1000:
        points = (features - np.mean(features, axis=0)) / np.std(features, axis=0)
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(4)]
        )
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(rows)), segments]
        assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.97
        assert assigned_sq_distances.sum() <= 0.55 * (points**2).sum()


def check_returns(rows, exact):
    assert [row[:3] for row in rows] == exact(f"""
        SELECT user_id, count(*) FILTER (arrival_day < {CUTOFF_SQL}) AS past, past < count(*)
        FROM actions GROUP BY user_id HAVING past > 0""")
    assert all(0 <= row[3] <= 1 for row in rows)
    if len(rows) >= 1000:
        labels, probabilities = np.array([row[2:] for row in rows]).T
        assert np.mean((labels - probabilities) ** 2) <= 0.85 * labels.var()


def check_forecast(rows, exact):
    [(cutoff, first_arrival)] = exact(
        f"SELECT epoch({CUTOFF_SQL}), epoch(min(arrived)) FROM timed"
    )
    load = dict(
        exact(
            "SELECT epoch(date_trunc('hour', arrived)), count(*) FROM timed GROUP BY 1"
        )
    )
    hours = [cutoff + 3600 * n for n in range(168)] if load else []
    assert [(row[0].timestamp(), row[1]) for row in rows] == [
        (h, load.get(h, 0)) for h in hours
    ]
    assert all(row[2] >= 0 for row in rows)
    num_train_actions = sum(count for hour, count in load.items() if hour < cutoff)
    if num_train_actions >= 20_000:
        actual, forecast = np.array([row[1:] for row in rows]).T
        baseline = num_train_actions / ((cutoff - first_arrival) / 3600)
        assert (
            np.abs(actual - forecast).mean() <= 0.8 * np.abs(actual - baseline).mean()
        )


def murmur3(value):
    """Return the 32-bit Murmur3 hash (seed 42) that Spark uses to partition a 64-bit key."""

    def rotate_left(word, bits):
        return (word % 2**32 << bits | word % 2**32 >> 32 - bits) % 2**32

    state = 42
    for word in (value, value >> 32):
        state = (
            rotate_left(state ^ rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        )
    state = state % 2**32 ^ 8
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - 2**32 * (state >= 2**31)


def check_partition_balance(rows, exact):
    user_writes = exact(
        "SELECT user_id, count(DISTINCT window_start) FROM actions GROUP BY user_id"
    )
    assert [row[0] for row in rows] == ([20, 40, 200, 1000] if user_writes else [])
    for num_partitions, peak_users, peak_writes, write_skew in rows:
        partitions = [[] for _ in range(num_partitions)]
        for user, writes in user_writes:
            partitions[murmur3(user) % num_partitions].append(writes)
        assert (peak_users, peak_writes) == (
            max(map(len, partitions)),
            max(map(sum, partitions)),
        )
        assert write_skew == pytest.approx(
            peak_writes / np.mean([*map(sum, partitions)])
        )


def check_external_store(rows, exact):
    assert [row[:2] for row in rows] == exact("SELECT * FROM totals")
    requests = Counter(row[2:] for row in rows)
    assert len({request_id for request_id, _, _ in requests}) == len(requests)
    assert all(
        batch_id == 0 and num_sent == size <= 500
        for (_, batch_id, size), num_sent in requests.items()
    )
    assert sum(size < 500 for _, _, size in requests) <= 20


def check_backlog(rows, exact):
    assert [row[:2] for row in rows] == exact(DELIVERED_TOTALS_SQL)
    [(backlog_size,)] = exact("SELECT count(*) FROM queue_deliveries")
    limit = max(math.ceil(backlog_size / 8), 500)
    assert all(row[2:] == (math.ceil(backlog_size / limit), limit) for row in rows)


def check_idle_heartbeat(rows, exact):
    num_users = len(exact(DELIVERED_TOTALS_SQL))
    assert [row[2:] for row in rows[:3]] == [(False, num_users), (True, 0), (True, 0)]


def check_decayed_activity(rows, exact):
    expected = exact("""
        SELECT user_id, as_of, sum(pow(0.5, (as_of - epoch_us(arrived)) / 86400e6))
        FROM (SELECT *, max(epoch_us(arrived)) OVER (PARTITION BY user_id) AS as_of FROM actions)
        GROUP BY user_id, as_of""")
    as_of_micros = [(user, round(as_of.timestamp() * 1e6)) for user, as_of, _ in rows]
    assert as_of_micros == [row[:2] for row in expected]
    assert [row[2] for row in rows] == pytest.approx(
        [row[2] for row in expected], rel=1e-12
    )


CHECKS = {
    "counter_to_external_store": check_external_store,
    "counter_drain_backlog": check_backlog,
    "heartbeat_while_idle": check_idle_heartbeat,
    "stream_decayed_activity": check_decayed_activity,
    "state_partition_balance": check_partition_balance,
    "approx_active_users": check_active_users,
    "approx_heavy_users": check_heavy_users,
    "approx_stored_user_filter": check_stored_users,
    "approx_delivery_lag": check_delivery_lag,
    "publish_synthetic_events": check_synthetic_events,
    "user_segments": check_segments,
    "predict_returning_users": check_returns,
    "forecast_hourly_load": check_forecast,
}


@pytest.fixture(scope="module")
def bounds(request, spark, recorded, awkward_dir, empty_dir):
    data_dirs = {
        "recorded": str(recorded / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def check_plan(name, tables):
        def run_reference_query(sql):
            query = f"WITH {ACTIONS_SQL}, {OWN_ENTITIES_SQL} {sql}"
            return sorted(connect_duckdb(data_dirs[tables]).sql(query).fetchall())

        CHECKS[name](
            collect_sorted_rows(PLANS[name](spark, data_dirs[tables])),
            run_reference_query,
        )

    with side_by_side(request, check_plan) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["recorded", "awkward", "empty"])
@pytest.mark.parametrize("name", CHECKS)
def test_estimate_is_within_error_bounds(request, bounds, name, tables):
    bounds[request.node.nodeid].result()


def test_every_plan_without_sql_has_a_check():
    assert set(CHECKS) == {
        name for name, plan in PLANS.items() if not get_equivalent_sql(plan)
    }


def test_holdout_week_does_not_leak_into_predictions(spark, small_dir):
    actions = read_table(spark, small_dir, "action_log")
    cutoff = models.last_week_start(actions)
    daily_counts = daily_user_counts(actions)
    load = models.hourly_load(actions)
    train_counts = daily_counts.filter(col("arrival_day") < cutoff)
    train_load = load.filter(col("hour") < unix_date(lit(cutoff)) * 24)
    for predict, full_df, train_df in [
        (models.predict_returns, daily_counts, train_counts),
        (models.forecast_week, load, train_load),
    ]:
        with_holdout, without_holdout = (
            [row[-1] for row in collect_sorted_rows(predict(df, cutoff))]
            for df in (full_df, train_df)
        )
        assert (
            with_holdout == pytest.approx(without_holdout, abs=1e-6)
            and len(set(with_holdout)) > 1
        )


def test_forecast_uses_full_history(spark):
    # The six high-load weeks outnumber the five later low-load weeks, so they set the forecast.
    load = spark.range(11 * 168).selectExpr(
        "id AS hour", "if(id < 6 * 168, 50, 1) AS num_actions"
    )
    forecast = models.forecast_week(load, dt.date(1970, 1, 1) + dt.timedelta(weeks=11))
    assert collect_sorted_rows(forecast.select("forecast")) == [(50.0,)] * 168


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    users = spark.range(200_000).select(col("id").alias("user_id"))
    filter_dir = make_unique_path(spark, "summary")
    bloom_filter = materialize(
        sketches.build_bloom_filter(users.filter("user_id % 2 = 0")), filter_dir
    )
    assert (
        sum(path.stat().st_size for path in Path(filter_dir).iterdir()) <= 3 * 100_000
    )
    matches = sketches.with_membership(users, bloom_filter, "maybe").filter("maybe")
    counts_by_parity = dict(matches.groupBy(col("user_id") % 2).count().collect())
    assert counts_by_parity[0] == 100_000 and counts_by_parity[1] <= 1000


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    actions = spark.range(500_000).selectExpr(
        "id AS user_id", "timestamp_seconds(0) AS arrived_at"
    )
    daily_sketches = sketches.daily_user_sketches(actions)
    assert len(daily_sketches.first().sketch) < 33 * 1024
    estimates = [
        row.approx_users
        for row in sketches.estimate_active_users(daily_sketches).collect()
    ]
    assert estimates == pytest.approx([500_000] * 3, rel=0.03)
