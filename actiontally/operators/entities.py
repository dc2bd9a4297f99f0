"""Entity store queries. ``entities`` belong to a single scope unless stated otherwise."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc, lit, min_by, when

from actiontally.functions.keys import KEY_COLUMNS, SCOPE_COLUMNS, EntityScope
from actiontally.operators.counting import running_totals, drop_null_users
from actiontally.operators.joins import (
    hot_keys_from_counts,
    sample_hot_keys,
    salted_join,
)
from actiontally.operators.ordered import BalancedWindow, top_n_per_group
from actiontally.workspace import materialize


def _stored_totals(entities: DataFrame) -> DataFrame:
    return entities.select(
        "user_id",
        col("num_actions").alias("stored_actions"),
        lit(True).alias("existed"),
    )


def lookup_or_default(
    totals: DataFrame, store: DataFrame, scope: EntityScope
) -> DataFrame:
    """Look up each counted user in the full ``store``, defaulting to a new entity with their count.

    Adds ``entity_key``, ``existed`` and ``counted_actions`` to the stored properties.
    """
    stored = (
        store.filter(scope.contains())
        .drop(*SCOPE_COLUMNS)
        .withColumn("existed", lit(True))
    )
    counted = totals.withColumnRenamed("num_actions", "counted_actions")
    num_actions = when(col("existed"), col("num_actions")).otherwise(
        col("counted_actions")
    )
    return (
        counted.join(stored, "user_id", "left")
        .fillna({"existed": False})
        .withColumns(
            {"entity_key": scope.key_text("user_id"), "num_actions": num_actions}
        )
    )


def reconcile_totals(totals: DataFrame, entities: DataFrame) -> DataFrame:
    """Compare counted and stored totals with a full outer join and assign each user a ``status``."""
    counted = coalesce("num_actions", lit(0))
    stored = col("stored_actions")
    status = (
        when(col("existed").isNull(), "missing")
        .when(counted == 0, "idle")
        .when(stored.isNull(), "unset")
        .when(stored == counted, "equal")
        .when(stored < counted, "behind")
        .otherwise("ahead")
    )
    return totals.join(_stored_totals(entities), "user_id", "full").select(
        "user_id",
        counted.alias("counted_actions"),
        stored,
        (counted - stored).alias("difference"),
        status.alias("status"),
    )


def pending_actions(actions: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the count and time range of actions that arrived after each entity's last write."""
    arrivals = drop_null_users(actions).select("user_id", "arrived_at")
    last_writes = entities.select("user_id", "updated")
    return (
        salted_join(
            arrivals, last_writes, ["user_id"], sample_hot_keys(arrivals, ["user_id"])
        )
        .filter(col("updated").isNull() | (col("arrived_at") > col("updated")))
        .groupBy("user_id", "updated")
        .agg(
            count("*").alias("pending_actions"),
            F.min("arrived_at").alias("first_pending"),
            F.max("arrived_at").alias("last_pending"),
        )
    )


def change_feed(
    counts: DataFrame, hot_user_hashes: Collection[int], entities: DataFrame
) -> DataFrame:
    """Return the store inserts and updates caused by window ``counts``, with old and new totals.

    Only a user's first write depends on the store, so only one row per user is joined to it.
    """
    previous_total = col("num_actions") - col("window_actions")
    later_writes = (
        running_totals(counts, hot_user_hashes)
        .filter(previous_total > 0)
        .select(
            "window_start",
            "user_id",
            lit("update").alias("change_type"),
            previous_total.alias("old_actions"),
            col("num_actions").alias("new_actions"),
        )
    )
    first_writes = (
        counts.groupBy("user_id")
        .agg(
            F.min("window_start").alias("window_start"),
            min_by("num_actions", "window_start").alias("new_actions"),
        )
        .join(_stored_totals(entities), "user_id", "left")
        .withColumnRenamed("stored_actions", "old_actions")
        .withColumn("change_type", when(col("existed"), "update").otherwise("insert"))
    )
    return later_writes.unionByName(first_writes.drop("existed"))


def top_users(store: DataFrame, limit: int) -> DataFrame:
    """Return the top entities by total in each scope of the full ``store``, ranked in ``place``."""
    entities = store.filter(col("num_actions").isNotNull())
    return top_n_per_group(
        entities, SCOPE_COLUMNS, [desc("num_actions"), asc("user_id")], limit
    )


def rank_users(store: DataFrame, folder: str) -> DataFrame:
    """Compute exact ``user_rank`` and ``percentile`` by total in each scope of the full ``store``.

    Only the distinct totals are materialized in ``folder`` and sorted; their ranks are then joined
    back to the entities.
    """
    join_keys = [*SCOPE_COLUMNS, "num_actions"]
    entities = store.filter(col("num_actions").isNotNull()).select(
        *KEY_COLUMNS, "num_actions"
    )
    tie_counts = materialize(
        entities.groupBy(*join_keys).agg(count("*").alias("num_tied")), folder
    )
    scope_sizes = tie_counts.groupBy(*SCOPE_COLUMNS).agg(
        F.sum("num_tied").alias("scope_size")
    )
    scope_window = BalancedWindow(tie_counts, SCOPE_COLUMNS, ["num_actions"])
    cumulative_counts = scope_window.with_running_sum("at_most", col("num_tied"))
    ranks = cumulative_counts.join(scope_sizes, list(SCOPE_COLUMNS)).select(
        *join_keys,
        (col("scope_size") - col("at_most") + 1).alias("user_rank"),
        (col("at_most") / col("scope_size")).alias("percentile"),
    )
    ranked = salted_join(
        entities,
        ranks,
        join_keys,
        hot_keys_from_counts(tie_counts, join_keys, "num_tied"),
    )
    return ranked.select(*entities.columns, "user_rank", "percentile")
