"""Literals for use in column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal from one JSON string to avoid several JVM calls per element."""
    return from_json(lit(json.dumps(list(values))), f"ARRAY<{element_type}>")
