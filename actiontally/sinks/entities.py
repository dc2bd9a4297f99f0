"""Entity store with one entity per key and properties owned by multiple applications."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from actiontally.functions.keys import SCOPE_COLUMNS, EntityScope
from actiontally.session import create_empty_df
from actiontally.sinks.tables import KeyedTable


class EntitySink(Protocol):
    """Interface for sinks that persist the counter's totals."""

    def put(self, scope: EntityScope, properties_df: DataFrame) -> int:
        """Upsert ``properties_df`` by ``user_id`` and return the number of entities written."""


def to_entities(scope: EntityScope, properties_df: DataFrame) -> DataFrame:
    """Add the scope key columns and, if missing, an ``updated`` column with the current time."""
    audit_columns = (
        {} if "updated" in properties_df.columns else {"updated": current_timestamp()}
    )
    return properties_df.withColumns({**scope.columns(), **audit_columns})


class EntityStore(KeyedTable):
    """Entity store backed by a Parquet table.

    To use another application's table as the store, specify its ``id_column`` and pass
    ``scoped=False`` if it has no project, namespace and kind columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        id_column: str = "user_id",
        scoped: bool = True,
    ):
        scope_columns = SCOPE_COLUMNS if scoped else ()
        columns = [f"{name} STRING" for name in scope_columns]
        columns += [f"{id_column} BIGINT", "num_actions BIGINT", "updated TIMESTAMP"]
        super().__init__(
            spark, path, ", ".join(columns), key=(id_column, *scope_columns)
        )
        self._id_column = id_column
        self._unused_columns = () if scoped else SCOPE_COLUMNS

    def put(
        self, scope: EntityScope, properties_df: DataFrame, token: str | None = None
    ) -> int:
        """Upsert ``properties_df`` by ``user_id`` and return the number of entities written.

        Missing entities are inserted, and omitted properties keep their existing values.
        """
        entities_df = to_entities(scope, properties_df).drop(*self._unused_columns)
        return self.upsert(
            entities_df.withColumnRenamed("user_id", self._id_column), token
        ).count()

    def properties(self, scope: EntityScope, schema: str) -> DataFrame:
        """Read ``user_id`` and the ``schema`` properties for a scope. Unset properties are null."""
        entities_df = self.read().withColumnRenamed(self._id_column, "user_id")
        if not self._unused_columns:
            entities_df = entities_df.filter(scope.contains())
        empty_df = create_empty_df(
            entities_df.sparkSession, f"user_id BIGINT, {schema}"
        )
        return entities_df.unionByName(empty_df, allowMissingColumns=True).select(
            *empty_df.columns
        )
