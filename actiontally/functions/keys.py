"""Entity keys: project, namespace, kind and a numeric user id."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit

# Default namespace and kind for stored totals; deployments can override them.
DEFAULT_NAMESPACE = "example"
DEFAULT_KIND = "ExampleUserStats"

SCOPE_COLUMNS = ("key_project", "key_namespace", "key_kind")
KEY_COLUMNS = (*SCOPE_COLUMNS, "user_id")


@dataclass(frozen=True)
class EntityScope:
    """The key prefix shared by all entities in a deployment."""

    project: str
    namespace: str = DEFAULT_NAMESPACE
    kind: str = DEFAULT_KIND

    def columns(self) -> dict[str, Column]:
        """Return this scope's key columns as literals, keyed by column name."""
        parts = (self.project, self.namespace, self.kind)
        return {name: lit(part) for name, part in zip(SCOPE_COLUMNS, parts)}

    def contains(self) -> Column:
        """Return a predicate for entities whose key prefix exactly matches this scope."""
        project, namespace, kind = (col(name) for name in SCOPE_COLUMNS)
        return (
            (project == self.project)
            & (namespace == self.namespace)
            & (kind == self.kind)
        )

    def key_text(self, user_id: Column | str) -> Column:
        """Format a user's full entity key as ``project/namespace/kind/id``."""
        return concat_ws("/", *self.columns().values(), user_id)
