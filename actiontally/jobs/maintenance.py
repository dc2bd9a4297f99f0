"""Entity store maintenance: restoring totals and deleting idle entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from actiontally.functions import clock
from actiontally.functions.keys import EntityScope
from actiontally.operators.history import latest_states
from actiontally.sinks.entities import EntityStore


def restore_totals(store: EntityStore, scope: EntityScope, state_log: DataFrame) -> int:
    """Upsert the latest saved totals for missing or stale entities; return the number written."""
    latest = latest_states(state_log, "user_id")
    updates = latest.join(
        store.properties(scope, "updated TIMESTAMP"), "user_id", "left"
    ).filter(col("updated").isNull() | (col("updated") < col("saved_at")))
    return store.put(
        scope, updates.drop("updated").withColumnRenamed("saved_at", "updated")
    )


def expire_idle(
    store: EntityStore, scope: EntityScope, actions: DataFrame, idle_days: int = 90
) -> int:
    """Delete entities with no ``actions`` and no update within ``idle_days``; return the count.

    The cutoff is relative to the latest action rather than wall-clock time, so a stalled log
    does not cause more entities to expire.
    """
    cutoff = actions.agg(
        clock.add_seconds(F.max("arrived_at"), -idle_days * clock.DAY)
    ).scalar()
    stale_entities = store.read().filter(scope.contains() & (col("updated") < cutoff))
    active_users = actions.select("user_id").distinct()
    return store.delete(
        stale_entities.join(active_users, "user_id", "left_anti")
    ).count()
