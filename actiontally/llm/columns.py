"""Column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct, transform


def document_key() -> Column:
    """Build the key that identifies and sorts documents: ``doc_id`` (nulls last), then a text hash.

    Rows that match on both are one document. The key is never null, so it is safe as a join key.
    """
    return struct(
        col("doc_id").isNull().alias("no_id"),
        col("doc_id").cast("bigint").alias("id"),
        F.hash("text").alias("text_hash"),
    )


def nest_row(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return df.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unnest_row(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``columns``, replacing any with the same name."""
    names = df.schema["row"].dataType.names
    fields = {name.lower(): col("row")[name].alias(name) for name in names}
    return df.select(
        *(fields | {name: c.alias(name) for name, c in columns.items()}).values()
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]
