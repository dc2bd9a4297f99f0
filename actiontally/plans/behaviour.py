"""Exact reports on user behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actiontally.operators import behaviour
from actiontally.operators.counting import user_totals
from actiontally.operators.lockstep import find_connected_groups, find_lockstep_links
from actiontally.plans.common import ACTIONS_SQL
from actiontally.sources.tables import read_table
from actiontally.workspace import make_unique_path

TRAILING_DAYS = (1, 7, 28)


def action_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of action counts per user.

    Each row is a bucket of users whose totals fall between consecutive powers of two.
    """
    return behaviour.total_histogram(
        user_totals(read_table(spark, data_dir, "action_log"))
    )


ACTION_COUNT_HISTOGRAM_SQL = f"""
WITH {ACTIONS_SQL},
buckets AS (
    SELECT (2 ** floor(log2(num_actions)))::BIGINT AS bucket_floor, count(*) AS num_users,
           sum(num_actions)::BIGINT AS num_actions
    FROM totals GROUP BY 1)
SELECT *, sum(num_actions) OVER (ORDER BY bucket_floor DESC) / sum(num_actions) OVER ()
              AS share_at_or_above
FROM buckets"""


def active_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active user counts per day and over trailing 7-day and 28-day windows.

    Each user counts once per window, regardless of how many days they were active.
    """
    daily_counts = behaviour.daily_user_counts(
        read_table(spark, data_dir, "action_log")
    )
    return behaviour.trailing_active_users(daily_counts, TRAILING_DAYS)


ACTIVE_USERS_BY_DAY_SQL = f"""
WITH {ACTIONS_SQL},
visits AS (SELECT DISTINCT user_id, arrival_day AS day FROM actions),
days AS (SELECT arrival_day, count(*) AS num_actions FROM actions GROUP BY arrival_day)
SELECT arrival_day, num_actions, count(DISTINCT user_id) FILTER (day = arrival_day) AS users_1d,
       count(DISTINCT user_id) FILTER (day > arrival_day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM days JOIN visits ON day BETWEEN arrival_day - 27 AND arrival_day GROUP BY ALL"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new users.

    Weeks start on Monday. Returns one row per cohort and week with at least one active user.
    """
    return behaviour.cohort_retention(read_table(spark, data_dir, "action_log"))


WEEKLY_RETENTION_SQL = f"""
WITH {ACTIONS_SQL},
cohorts AS (
    SELECT user_id, date_trunc('week', min(arrived))::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM actions GROUP BY user_id)
SELECT cohort_week, ((arrival_day - cohort_week) // 7)::INTEGER AS weeks_later, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM actions JOIN cohorts USING (user_id) GROUP BY 1, 2, 3"""


def view_like_comment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each step of the daily view -> like -> comment funnel.

    Each step must occur strictly after the previous one, and all must arrive on the same day.
    """
    actions = read_table(spark, data_dir, "action_log")
    return behaviour.daily_funnel(actions, make_unique_path(spark, "visits"))


VIEW_LIKE_COMMENT_FUNNEL_SQL = f"""
WITH {ACTIONS_SQL},
views AS (
    SELECT user_id, arrival_day, min(trusted_ms) AS ms FROM actions
    WHERE event_type = 'view' GROUP BY ALL),
likes AS (
    SELECT user_id, arrival_day, min(trusted_ms) AS ms
    FROM actions JOIN views USING (user_id, arrival_day)
    WHERE event_type = 'like' AND trusted_ms > views.ms GROUP BY ALL),
comments AS (
    SELECT user_id, arrival_day, min(trusted_ms) AS ms
    FROM actions JOIN likes USING (user_id, arrival_day)
    WHERE event_type = 'comment' AND trusted_ms > likes.ms GROUP BY ALL)
SELECT arrival_day, count(*) AS viewed, count(likes.ms) AS liked, count(comments.ms) AS commented
FROM views LEFT JOIN likes USING (user_id, arrival_day)
LEFT JOIN comments USING (user_id, arrival_day) GROUP BY arrival_day"""


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition probabilities between action types within a session.

    A gap of over 30 minutes ends a session. Unknown types are grouped as ``other``.
    """
    return behaviour.transition_probabilities(read_table(spark, data_dir, "action_log"))


ACTION_TRANSITIONS_SQL = f"""
WITH {ACTIONS_SQL},
typed AS (
    SELECT *, if(event_type IN ('view', 'like', 'comment'), event_type, 'other') AS to_type
    FROM actions),
steps AS (
    SELECT lag(to_type) OVER visit AS from_type, to_type,
           trusted_ms::HUGEINT - lag(trusted_ms) OVER visit AS pause
    FROM typed WINDOW visit AS (PARTITION BY user_id ORDER BY trusted_ms, arrived, to_type))
SELECT from_type, to_type, count(*) AS num_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability
FROM steps WHERE pause <= 1800000 GROUP BY from_type, to_type"""


def lockstep_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of scripted accounts that inflate totals by acting in the same millisecond.

    Two users are linked if they have at least three such co-occurrences, and each group is a
    connected component. Returns one row per linked user.
    """
    links = find_lockstep_links(read_table(spark, data_dir, "action_log"))
    return find_connected_groups(links, make_unique_path(spark, "lockstep"))


LOCKSTEP_USER_GROUPS_SQL = """
WITH RECURSIVE present AS (
    SELECT * FROM (
        SELECT DISTINCT event_ms, event_type, user_id FROM action_log WHERE user_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY event_ms, event_type) <= 20),
links AS (
    SELECT a.user_id, b.user_id AS other FROM present a JOIN present b USING (event_ms, event_type)
    WHERE a.user_id <> b.user_id GROUP BY ALL HAVING count(*) >= 3),
reach AS (
    SELECT user_id, user_id AS other FROM links
    UNION
    SELECT links.user_id, reach.other FROM links JOIN reach ON links.other = reach.user_id),
members AS (SELECT user_id, min(other) AS group_id FROM reach GROUP BY user_id)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       count(*) AS num_links
FROM members JOIN links USING (user_id) GROUP BY user_id, group_id"""
