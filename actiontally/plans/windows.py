"""Windowed aggregations: counts, running totals, heartbeat metrics and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actiontally.operators.counting import (
    partition_balance,
    preview_windows,
    running_totals,
    window_counts,
    writes_by_window_length,
)
from actiontally.operators.joins import sample_hot_keys
from actiontally.operators.parsing import select_valid, parse_deliveries
from actiontally.plans.common import ACTIONS_SQL, DELIVERIES_SQL
from actiontally.sources.tables import read_table, stream_table
from actiontally.streaming.alerts import BurstAlerts
from actiontally.streaming.windows import (
    EventTimeWindows,
    Heartbeat,
    HourlyLeaders,
    WindowCounts,
)

WINDOW_LENGTHS_SECS = (10, 60, 300, 3600)
PARTITION_COUNTS = (20, 40, 200, 1000)


def window_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed actions per user and 10-second arrival-time window.

    These counts are the increments used to compute running totals.
    """
    return (
        WindowCounts(spark)
        .drain(stream_table(spark, data_dir, "action_log"))
        .counts.read()
    )


WINDOW_ACTION_COUNTS_SQL = f"""
WITH {ACTIONS_SQL}
SELECT window_start, user_id, count(*) AS num_actions FROM actions GROUP BY ALL"""


def running_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the counter's output in batch: running totals for each window's active users.

    Supports point-in-time lookups without replaying the stream.
    """
    actions = read_table(spark, data_dir, "action_log")
    return running_totals(window_counts(actions), sample_hot_keys(actions, ["user_id"]))


RUNNING_USER_STATE_SQL = f"""
WITH {ACTIONS_SQL}
SELECT window_start, user_id, count(*) AS window_actions,
       (sum(count(*)) OVER (PARTITION BY user_id ORDER BY window_start))::BIGINT AS num_actions
FROM actions GROUP BY window_start, user_id"""


def heartbeat_updated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report heartbeat metrics per window: the updated user count and the preceding idle gap.

    Deliveries without updates suggest a publisher problem. A large ``idle_before``, measured in
    windows, suggests a receiver problem.
    """
    return (
        Heartbeat(spark).drain(stream_table(spark, data_dir, "queue_deliveries")).read()
    )


HEARTBEAT_UPDATED_USERS_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT window_start, count(*) AS num_deliveries, count(*) - count(reason) AS num_actions,
       count(DISTINCT user_id) FILTER (reason IS NULL) AS updated_users,
       coalesce(date_diff('second', lag(window_start) OVER (ORDER BY window_start), window_start)
                // 10 - 1, 0) AS idle_before
FROM parsed GROUP BY window_start"""


def window_update_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten users' counts per window, with the number omitted, for monitoring.

    Users are sorted by ascending ID, so the preview is deterministic.
    """
    deliveries = read_table(spark, data_dir, "queue_deliveries")
    events = select_valid(parse_deliveries(deliveries, "received_at"))
    return preview_windows(window_counts(events, time_column="received_at"))


WINDOW_UPDATE_PREVIEW_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY user_id))::INTEGER AS place,
       user_id, count(*) AS num_actions,
       greatest(count(*) OVER (PARTITION BY window_start) - 10, 0) AS users_not_shown
FROM valid GROUP BY window_start, user_id QUALIFY place <= 10"""


def window_length_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare store writes for batch intervals of 10 seconds, 1 minute, 5 minutes and 1 hour.

    Each active user costs one write per batch regardless of action count, so longer intervals trade
    freshness for fewer writes. ``peak_writes`` is the write count of the largest batch.
    """
    return writes_by_window_length(
        read_table(spark, data_dir, "action_log"), WINDOW_LENGTHS_SECS
    )


WINDOW_LENGTH_TRADEOFF_SQL = f"""
WITH {ACTIONS_SQL},
windows AS (
    SELECT window_secs, count(DISTINCT user_id) AS writes, count(*) AS num_actions
    FROM (SELECT *, unnest([10, 60, 300, 3600]) AS window_secs FROM actions)
    GROUP BY window_secs, time_bucket(to_seconds(window_secs), arrived))
SELECT window_secs, count(*) AS num_windows, sum(writes)::BIGINT AS num_writes,
       max(writes) AS peak_writes, sum(num_actions) / sum(writes) AS actions_per_write
FROM windows GROUP BY window_secs"""


def state_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure skew with 20, 40, 200 and 1000 state partitions to guide resizing.

    The largest partition determines batch duration, and the partition count is fixed per checkpoint.
    """
    counts = window_counts(read_table(spark, data_dir, "action_log"))
    return partition_balance(counts, PARTITION_COUNTS)


def stream_event_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions per user and event-time window, excluding those over ten minutes early or late.

    Excluded actions go to a side table, so clock skew neither distorts windows nor loses data.
    """
    return (
        EventTimeWindows(spark)
        .drain(stream_table(spark, data_dir, "action_log"))
        .counts.read()
    )


STREAM_EVENT_TIME_WINDOWS_SQL = f"""
WITH {ACTIONS_SQL}
SELECT time_bucket(INTERVAL 10 SECOND, epoch_ms(coalesce(event_ms, arrival_ms))) AS window_start,
       user_id, count(*) AS num_actions
FROM actions WHERE event_ms IS NULL OR abs(event_ms::HUGEINT - arrival_ms) <= 600000
GROUP BY 1, 2"""


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on users with 30 or more actions in a one-minute window sliding every 10 seconds.

    This rate indicates automation. Alerts are per user and window, so a long burst yields several.
    """
    return (
        BurstAlerts(spark)
        .drain(stream_table(spark, data_dir, "action_log"))
        .alerts.read()
    )


STREAM_BURST_ALERTS_SQL = f"""
WITH {ACTIONS_SQL}
SELECT window_start - to_seconds(back) AS window_start, user_id, count(*) AS num_actions
FROM (SELECT *, unnest(range(0, 60, 10)) AS back FROM actions)
GROUP BY 1, 2 HAVING count(*) >= 30"""


def stream_hourly_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live leaderboard of the ten most active users per hour.

    Ties are broken by ascending user ID.
    """
    actions = stream_table(spark, data_dir, "action_log")
    return HourlyLeaders(spark).drain(actions).leaderboard.read()


STREAM_HOURLY_TOP_USERS_SQL = f"""
WITH {ACTIONS_SQL}
SELECT date_trunc('hour', arrived) AS hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, user_id))::INTEGER
           AS place,
       user_id, count(*) AS num_actions
FROM actions GROUP BY hour_start, user_id QUALIFY place <= 10"""
