"""Entity store lookups, writes, maintenance and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit, size

from actiontally.functions.keys import KEY_COLUMNS, SCOPE_COLUMNS
from actiontally.jobs.maintenance import expire_idle, restore_totals
from actiontally.operators import entities
from actiontally.operators.counting import user_totals, window_counts
from actiontally.operators.history import find_total_decreases, lifetime_totals
from actiontally.operators.joins import sample_hot_keys
from actiontally.plans.common import (
    ACTIONS_SQL,
    IN_SCOPE_SQL,
    OWN_ENTITIES_SQL,
    SCOPE,
    read_scoped_entities,
    create_seeded_store,
)
from actiontally.plans.windows import RUNNING_USER_STATE_SQL
from actiontally.sinks.external import build_write_requests
from actiontally.sources.tables import read_table
from actiontally.workspace import materialize, make_unique_path, scratch_folder

LEADERBOARD_SIZE = 100


def entity_lookup_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user's key and stored entity, or a default with their action count.

    This is the read side of an upsert, using one join instead of a request per user. Nothing is
    written.
    """
    totals = user_totals(read_table(spark, data_dir, "action_log"))
    store = read_table(spark, data_dir, "user_entities")
    return entities.lookup_or_default(totals, store, SCOPE).select(
        *("user_id", "entity_key", "existed", "counted_actions", "num_actions"),
        col("updated").alias("stored_updated"),
        *("display_name", "tier"),
    )


ENTITY_LOOKUP_OR_DEFAULT_SQL = f"""
WITH {ACTIONS_SQL}, {OWN_ENTITIES_SQL}
SELECT t.user_id, 'main/example/ExampleUserStats/' || t.user_id AS entity_key,
       own.user_id IS NOT NULL AS existed, t.num_actions AS counted_actions,
       if(existed, own.num_actions, t.num_actions) AS num_actions,
       make_timestamp(epoch_us(updated)) AS stored_updated, display_name, tier
FROM totals t LEFT JOIN own ON own.user_id = t.user_id"""


def upsert_latest_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore totals from the state log with a last-write-wins upsert.

    Entities updated since their last saved total are left unchanged, so the job is idempotent.
    Returns the whole store.
    """
    store = create_seeded_store(spark, data_dir)
    restore_totals(store, SCOPE, read_table(spark, data_dir, "state_log"))
    properties = ("num_actions", "updated", "display_name", "locale", "tier")
    return store.read().select(*KEY_COLUMNS, *properties)


UPSERT_LATEST_STATES_SQL = """
WITH latest AS (
    SELECT DISTINCT ON (user_id) 'main' AS key_project, 'example' AS key_namespace,
           'ExampleUserStats' AS key_kind, user_id, saved_at, num_actions AS saved
    FROM state_log ORDER BY saved_at DESC, num_actions DESC)
SELECT key_project, key_namespace, key_kind, user_id,
       if(saved_at > coalesce(updated, '-infinity'), saved, num_actions) AS num_actions,
       make_timestamp(epoch_us(greatest(saved_at, updated))) AS updated, display_name, locale, tier
FROM user_entities FULL JOIN latest USING (key_project, key_namespace, key_kind, user_id)"""


def write_totals_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the totals as requests of at most 500 entities, and return a summary row per request.

    For stores that limit write batch size. Each request targets one of 20 partitions.
    """
    with scratch_folder(spark, "totals") as scratch_dir:
        totals = materialize(
            user_totals(read_table(spark, data_dir, "action_log")), scratch_dir
        )
        requests = materialize(
            build_write_requests(totals), make_unique_path(spark, "write-requests")
        )
    zero = lit(0).cast("bigint")
    return requests.select(
        "partition_no",
        "batch_no",
        size("entities").cast("bigint").alias("num_entities"),
        aggregate("entities.num_actions", zero, lambda acc, x: acc + x).alias(
            "sum_actions"
        ),
    )


STORE_WRITE_BATCHES_SQL = f"""
WITH {ACTIONS_SQL},
placed AS (
    SELECT *, ((user_id % 20 + 20) % 20)::INTEGER AS partition_no,
           (row_number() OVER (PARTITION BY partition_no ORDER BY user_id) - 1) // 500 AS batch_no
    FROM totals)
SELECT partition_no, batch_no, count(*) AS num_entities, sum(num_actions)::BIGINT AS sum_actions
FROM placed GROUP BY ALL"""


def store_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a change feed of the counter's store writes, with old and new totals.

    Replicas can consume the feed without reading the store. Each row is one user's write after a
    10-second window.
    """
    actions = read_table(spark, data_dir, "action_log")
    hot_users = sample_hot_keys(actions, ["user_id"])
    feed = entities.change_feed(
        window_counts(actions), hot_users, read_scoped_entities(spark, data_dir)
    )
    return materialize(feed, make_unique_path(spark, "change-feed"))


STORE_CHANGE_FEED_SQL = f"""
WITH {OWN_ENTITIES_SQL},
writes AS (
    SELECT *, lag(num_actions) OVER (PARTITION BY user_id ORDER BY window_start) AS previous
    FROM ({RUNNING_USER_STATE_SQL}))
SELECT window_start, writes.user_id,
       if(previous IS NULL AND own.user_id IS NULL, 'insert', 'update') AS change_type,
       coalesce(previous, own.num_actions) AS old_actions, writes.num_actions AS new_actions
FROM writes LEFT JOIN own ON own.user_id = writes.user_id"""


def expire_idle_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the entities of users idle for over 90 days, and return the remaining store.

    An entity is deleted only if it is in the counter's scope and its user has no logged actions.
    """
    store = create_seeded_store(spark, data_dir)
    expire_idle(store, SCOPE, read_table(spark, data_dir, "action_log"))
    return store.read().select(*KEY_COLUMNS, "num_actions", "updated", "display_name")


EXPIRE_IDLE_ENTITIES_SQL = f"""
WITH {ACTIONS_SQL},
stored AS (SELECT * REPLACE (make_timestamp(epoch_us(updated)) AS updated) FROM user_entities)
SELECT key_project, key_namespace, key_kind, user_id, num_actions, updated, display_name
FROM stored
WHERE ({IN_SCOPE_SQL} AND user_id NOT IN (SELECT user_id FROM actions)
       AND updated < (SELECT max(arrived) FROM timed) - INTERVAL 90 DAY) IS NOT TRUE"""


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored totals against recomputed totals to show what a fresh run would change.

    ``status`` is ``missing`` (no entity), ``idle`` (no actions) or ``unset`` (null stored total).
    Otherwise it describes the stored total: ``equal``, ``behind`` or ``ahead``.
    """
    totals = user_totals(read_table(spark, data_dir, "action_log"))
    return entities.reconcile_totals(totals, read_scoped_entities(spark, data_dir))


RECONCILE_STORE_SQL = f"""
WITH {ACTIONS_SQL}, {OWN_ENTITIES_SQL}
SELECT user_id, coalesce(totals.num_actions, 0) AS counted_actions,
       own.num_actions AS stored_actions, counted_actions - stored_actions AS difference,
       CASE WHEN key_kind IS NULL THEN 'missing' WHEN counted_actions = 0 THEN 'idle'
            WHEN difference IS NULL THEN 'unset' WHEN difference = 0 THEN 'equal'
            WHEN difference > 0 THEN 'behind' ELSE 'ahead' END AS status
FROM totals FULL JOIN own USING (user_id)"""


def stale_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities that are stale because actions arrived after their last write.

    ``first_pending`` is the time from which messages would need to be replayed.
    """
    actions = read_table(spark, data_dir, "action_log")
    return entities.pending_actions(actions, read_scoped_entities(spark, data_dir))


STALE_ENTITIES_SQL = f"""
WITH {ACTIONS_SQL}, {OWN_ENTITIES_SQL}
SELECT user_id, updated, count(*) AS pending_actions, min(arrived) AS first_pending,
       max(arrived) AS last_pending
FROM actions
JOIN (SELECT user_id, make_timestamp(epoch_us(updated)) AS updated FROM own) USING (user_id)
WHERE updated IS NULL OR arrived > updated GROUP BY ALL"""


def top_users_in_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most active users per project, namespace and kind.

    Entities with a null total are excluded. Ties are broken by ascending user ID.
    """
    top_users = entities.top_users(
        read_table(spark, data_dir, "user_entities"), LEADERBOARD_SIZE
    )
    return top_users.select(
        *SCOPE_COLUMNS, "place", "user_id", "num_actions", "display_name"
    )


TOP_USERS_IN_STORE_SQL = """
SELECT key_project, key_namespace, key_kind,
       (row_number() OVER (PARTITION BY key_project, key_namespace, key_kind
                           ORDER BY num_actions DESC, user_id))::INTEGER AS place,
       user_id, num_actions, display_name
FROM user_entities WHERE num_actions IS NOT NULL QUALIFY place <= 100"""


def user_rank_in_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored user's exact rank and percentile by total actions.

    Users are ranked within their project, namespace and kind. Ties share a rank, and
    ``percentile`` is the fraction of users with an equal or lower total.
    """
    store = read_table(spark, data_dir, "user_entities")
    return entities.rank_users(store, make_unique_path(spark, "tied-totals"))


USER_RANK_IN_STORE_SQL = """
SELECT key_project, key_namespace, key_kind, user_id, num_actions,
       rank() OVER (scope ORDER BY num_actions DESC) AS user_rank,
       cume_dist() OVER (scope ORDER BY num_actions) AS percentile
FROM user_entities WHERE num_actions IS NOT NULL
WINDOW scope AS (PARTITION BY key_project, key_namespace, key_kind)"""


def merge_run_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's totals across separate runs that each started from zero.

    Recovers lifetime totals after checkpoint loss. Each run contributes its last saved total.
    """
    return lifetime_totals(read_table(spark, data_dir, "state_log"))


MERGE_RUN_STATES_SQL = """
SELECT user_id, sum(num_actions)::BIGINT AS num_actions, count(*) AS num_runs,
       make_timestamp(epoch_us(max(saved_at))) AS last_saved_at
FROM (SELECT DISTINCT ON (user_id, run_id) * FROM state_log
      ORDER BY saved_at DESC, num_actions DESC)
GROUP BY user_id"""


def counter_reset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decreases in saved totals, such as after a restart from zero or an integer overflow.

    Totals should increase monotonically, so each row is an error visible to readers of the store.
    """
    return find_total_decreases(read_table(spark, data_dir, "state_log"))


COUNTER_RESET_AUDIT_SQL = """
SELECT user_id, run_id, make_timestamp(epoch_us(saved_at)) AS saved_at,
       num_actions::BIGINT AS num_actions,
       (lag(s.num_actions) OVER saves)::BIGINT AS previous_actions,
       previous_actions - s.num_actions AS lost,
       CASE WHEN run_id <> lag(run_id) OVER saves THEN 'restart'
            WHEN previous_actions >= 0 AND s.num_actions < 0 THEN 'overflow'
            ELSE 'other' END AS cause
FROM (SELECT DISTINCT * FROM state_log) s
WINDOW saves AS (PARTITION BY user_id ORDER BY s.saved_at, run_id, s.num_actions)
QUALIFY lost > 0"""
