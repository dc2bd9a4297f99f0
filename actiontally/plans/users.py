"""Per-user streaming state beyond the total action count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actiontally.plans.common import (
    ACTIONS_SQL,
    OWN_ENTITIES_SQL,
    SCOPE,
    read_scoped_entities,
)
from actiontally.sources.tables import read_table, stream_table
from actiontally.streaming.alerts import Milestones
from actiontally.streaming.decay import DecayedActivity
from actiontally.streaming.profiles import FirstSeen, LatestAction, TypeTotals
from actiontally.streaming.sessions import ExpiringTotals, UserSessions
from actiontally.streaming.traffic import ActionsByTier


def stream_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of each user's views, likes, comments and other actions.

    The totals are stored as properties of the user's entity and sum to ``num_actions``.
    """
    return (
        TypeTotals(spark, SCOPE)
        .drain(stream_table(spark, data_dir, "action_log"))
        .read()
    )


STREAM_COUNTS_BY_TYPE_SQL = f"""
WITH {ACTIONS_SQL}
SELECT user_id, count(*) FILTER (event_type = 'view') AS num_views,
       count(*) FILTER (event_type = 'like') AS num_likes,
       count(*) FILTER (event_type = 'comment') AS num_comments,
       count(*) FILTER (coalesce(event_type, '') NOT IN ('view', 'like', 'comment')) AS num_other,
       count(*) AS num_actions
FROM actions GROUP BY user_id"""


def stream_latest_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's latest action; late or duplicate events never overwrite a newer one.

    Orders by event time (arrival time if missing or in the future), then by arrival time and type.
    """
    return (
        LatestAction(spark, SCOPE)
        .drain(stream_table(spark, data_dir, "action_log"))
        .read()
    )


STREAM_LATEST_ACTION_SQL = f"""
WITH {ACTIONS_SQL}
SELECT DISTINCT ON (user_id)
       user_id, trusted_ms AS last_event_ms, event_type AS last_event_type, arrived AS last_arrived
FROM actions ORDER BY trusted_ms DESC, arrived DESC, event_type DESC NULLS LAST"""


def stream_decayed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's exponentially decayed activity score with a 24-hour half-life.

    Distinguishes currently active users from those with large historical totals. The score is
    evaluated at ``as_of``, the time of the user's latest action.
    """
    return (
        DecayedActivity(spark, SCOPE)
        .drain(stream_table(spark, data_dir, "action_log"))
        .read()
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's actions by event time, splitting on gaps of over 30 minutes.

    Includes open sessions. Actions that arrive more than a day late are dropped.
    """
    return (
        UserSessions(spark)
        .drain(stream_table(spark, data_dir, "action_log"))
        .sessions.read()
    )


STREAM_USER_SESSIONS_SQL = f"""
WITH {ACTIONS_SQL},
paused AS (
    SELECT user_id, trusted_ms,
           trusted_ms - lag(trusted_ms) OVER (PARTITION BY user_id ORDER BY trusted_ms) AS pause
    FROM actions WHERE trusted_ms >= arrival_ms - 86400000),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY trusted_ms) AS n
    FROM paused)
SELECT user_id, epoch_ms(min(trusted_ms)) AS first_action,
       epoch_ms(max(trusted_ms)) AS last_action, count(*) AS num_actions
FROM numbered GROUP BY user_id, n"""


def stream_state_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals that remain when user state expires after a week of inactivity.

    State size then scales with active users rather than all users ever seen. ``counted_since``
    is when a total last started from zero.
    """
    actions = read_table(spark, data_dir, "action_log").select("user_id", "arrived_at")
    return ExpiringTotals(spark).replay(actions, "arrived_at").read()


STREAM_STATE_EXPIRY_SQL = f"""
WITH {ACTIONS_SQL},
paused AS (
    SELECT *, lag(arrived) OVER (PARTITION BY user_id ORDER BY arrived) AS previous FROM actions),
restarts AS (
    SELECT user_id, max(arrived) AS counted_since FROM paused
    WHERE previous IS NULL OR arrived > previous + INTERVAL 168 HOUR GROUP BY user_id)
SELECT user_id, count(*) AS num_actions, counted_since, max(arrived) AS last_arrived
FROM actions JOIN restarts USING (user_id) WHERE arrived >= counted_since
GROUP BY user_id, counted_since
HAVING last_arrived + INTERVAL 168 HOUR >= (SELECT max(arrived) FROM actions)"""


def stream_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a timestamped notification each time a user's total reaches a power of ten.

    Notifications may trigger rewards, so they are never duplicated, even after a restart.
    """
    actions = read_table(spark, data_dir, "action_log").select("user_id", "arrived_at")
    return Milestones(spark).replay(actions, "arrived_at").notices.read()


STREAM_MILESTONES_SQL = f"""
WITH {ACTIONS_SQL}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY arrived) AS milestone,
       arrived AS reached_at
FROM actions QUALIFY regexp_full_match(milestone::VARCHAR, '10+')"""


def stream_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the growth of unbounded state as new and cumulative users per day.

    Useful for sizing executor disks and deciding when to start expiring user state.
    """
    return (
        FirstSeen(spark, SCOPE)
        .drain(stream_table(spark, data_dir, "action_log"))
        .growth()
    )


STREAM_STATE_GROWTH_SQL = f"""
WITH {ACTIONS_SQL}
SELECT arrival_day, count(*) AS new_users,
       (sum(count(*)) OVER (ORDER BY arrival_day))::BIGINT AS total_users
FROM (SELECT min(arrival_day) AS arrival_day FROM actions GROUP BY user_id) GROUP BY arrival_day"""


def stream_actions_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily actions by each user's stored tier and locale.

    ``known`` distinguishes users with no entity from those whose entity lacks these properties.
    """
    job = ActionsByTier(spark, read_scoped_entities(spark, data_dir))
    return job.drain(stream_table(spark, data_dir, "action_log")).counts.read()


STREAM_ACTIONS_BY_TIER_SQL = f"""
WITH {ACTIONS_SQL}, {OWN_ENTITIES_SQL}
SELECT arrival_day, own.user_id IS NOT NULL AS known, tier, locale, count(*) AS num_actions
FROM actions LEFT JOIN own ON own.user_id = actions.user_id GROUP BY ALL"""
