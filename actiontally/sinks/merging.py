"""Entity store for table formats that support ``MERGE INTO``, such as Iceberg or Delta Lake."""

from __future__ import annotations

from pyspark.sql import DataFrame

from actiontally.functions.keys import KEY_COLUMNS, EntityScope
from actiontally.sinks.entities import to_entities
from actiontally.workspace import cached


class MergeTableStore:
    """Sink for a catalog table with at least the key columns, ``num_actions`` and ``updated``."""

    def __init__(self, table: str):
        self.table = table

    def put(self, scope: EntityScope, properties_df: DataFrame) -> int:
        """Upsert ``properties_df`` by ``user_id`` and return the number of entities written."""
        with cached(to_entities(scope, properties_df)) as entities_df:
            columns = [f"`{name}`" for name in entities_df.columns]
            update_columns = [
                f"`{name}`" for name in entities_df.columns if name not in KEY_COLUMNS
            ]
            merge_sql = f"""
                MERGE INTO {self.table} AS stored USING {{entities}} AS new
                ON {" AND ".join(f"stored.{name} = new.{name}" for name in KEY_COLUMNS)}
                WHEN MATCHED THEN UPDATE SET {", ".join(f"{name} = new.{name}" for name in update_columns)}
                WHEN NOT MATCHED THEN INSERT ({", ".join(columns)})
                VALUES ({", ".join(f"new.{name}" for name in columns)})"""
            entities_df.sparkSession.sql(merge_sql, entities=entities_df)
            return entities_df.count()
