"""Fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from actiontally.llm.staging import BROADCAST_ROWS_SETTING
from actiontally.session import session_conf


@pytest.fixture
def never_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so that queries are planned as they would be for large tables."""
    conf = {BROADCAST_ROWS_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_conf(spark, conf):
        yield
