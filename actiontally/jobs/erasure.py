"""Erase users from every source their totals could be rebuilt from."""

from __future__ import annotations

from pyspark.sql import DataFrame

from actiontally.sinks.entities import EntityStore
from actiontally.streaming.counter import EventCounter
from actiontally.streaming.intake import ActionArchive
from actiontally.workspace import materialize, scratch_folder


def erase_users(
    users: DataFrame,
    store: EntityStore,
    archive: ActionArchive,
    old_counter: EventCounter,
    new_counter: EventCounter,
    stream: DataFrame,
) -> None:
    """Erase each ``user_id`` in ``users``. Jobs reading ``stream`` must be stopped first.

    Deletes the users' entities in every scope, along with their archived actions. Streaming state
    can't be edited in place, so the read position and remaining totals are migrated to
    ``new_counter``, which is the counter to resume. An erased user with new actions starts from
    zero. This job is safe to rerun.

    The tables are rewritten. Their previous files and the old checkpoint are no longer read,
    but deleting them is left to the storage retention policy.
    """
    with scratch_folder(users.sparkSession, "erased") as scratch_dir:
        user_ids = materialize(users.select("user_id").distinct(), scratch_dir)
        new_counter.take_over(old_counter, stream, without=user_ids)
        store.replace(store.read().join(user_ids, "user_id", "left_anti"))
        archive.erase(user_ids)
