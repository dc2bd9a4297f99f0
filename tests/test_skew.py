"""Tests that skew handling distributes hot keys across tasks without changing results."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from actiontally.catalog import PLANS
from actiontally.operators.joins import (
    hot_keys_from_counts,
    sample_hot_keys,
    lookup_join,
    salted_join,
)
from actiontally.operators.lockstep import find_connected_groups, find_lockstep_links
from actiontally.operators.ordered import BalancedWindow, BlockedWindow
from actiontally.session import session_conf
from actiontally.sources.tables import read_table
from actiontally.workspace import make_unique_path
from tests.comparing import collect_sorted_rows
from tests.running import get_physical_plan

ORDER_COLUMNS = ["moment", "name"]


@pytest.fixture
def as_at_scale(spark):
    """Disable AQE (including partition coalescing) and auto-broadcast to mimic large inputs."""
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_conf(spark, conf):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: key 0 has two thirds of the rows, half of which share a timestamp."""
    return spark.range(6000).selectExpr(
        "if(id % 3 < 2, 0, id % 50) AS key",
        "timestamp_micros(if(id % 3 = 0, 5, nullif(id * 7919 % 1000 - 500, 0))) AS moment",
        "concat(substr('aé😀\"', id % 4 + 1, 1), id) AS name",
        "id * 31 % 17 - 8 AS value",
    )


@pytest.fixture
def in_order(spark):
    return Window.partitionBy("key").orderBy(*ORDER_COLUMNS)


def get_max_partition_fraction(df):
    sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize(
    "ordered",
    [
        lambda df: BalancedWindow(df, ["key"], ORDER_COLUMNS),
        lambda df: BlockedWindow(
            df, ["key"], ORDER_COLUMNS, expr("nvl(unix_micros(moment) div 90, -9)")
        ),
    ],
    ids=["drawn blocks", "given blocks"],
)
def test_blocked_windows_match_native_windows(rows, in_order, ordered):
    blocked_window = ordered(rows)
    value = col("value")
    preceding = (Window.unboundedPreceding, -1)
    following = (1, Window.unboundedFollowing)
    sparse_col = when(value == 8, F.hash("name"))
    for actual, expected in [
        (blocked_window.with_position("x"), row_number().over(in_order) - 1),
        (blocked_window.with_running_sum("x", value), F.sum(value).over(in_order)),
        (
            blocked_window.with_max_before("x", sparse_col),
            F.max(sparse_col).over(in_order.rowsBetween(*preceding)),
        ),
        (
            blocked_window.with_min_after("x", sparse_col),
            F.min(sparse_col).over(in_order.rowsBetween(*following)),
        ),
    ]:
        assert collect_sorted_rows(actual) == collect_sorted_rows(
            rows.withColumn("x", expected)
        )


def test_with_previous_matches_lag_across_blocks(rows, in_order):
    expected = rows.withColumn("x", lag(struct(*ORDER_COLUMNS)).over(in_order))
    assert collect_sorted_rows(
        BalancedWindow(rows, ["key"], ORDER_COLUMNS).with_previous("x")
    ) == collect_sorted_rows(expected)


def test_balanced_window_splits_hot_keys_and_timestamps_across_partitions(
    rows, in_order, as_at_scale
):
    assert (
        get_max_partition_fraction(rows.withColumn("x", row_number().over(in_order)))
        > 0.6
    )
    assert (
        get_max_partition_fraction(
            BalancedWindow(rows, ["key"], ORDER_COLUMNS).with_position("x")
        )
        < 0.3
    )


@pytest.mark.parametrize("num_rows", [1020, 3000, 30_000])
def test_balanced_window_preserves_duplicate_rows(spark, num_rows):
    with_duplicates = spark.range(num_rows).selectExpr(
        "0 AS key", "if(id < 1000, id, 500) AS moment"
    )
    positions = (
        BalancedWindow(with_duplicates, ["key"], ["moment"])
        .with_position("x")
        .select("x")
    )
    assert collect_sorted_rows(positions) == [
        (position,) for position in range(num_rows)
    ]


@pytest.mark.parametrize(
    "name", ["bounded_pull_plan", "receiver_outages", "stale_entities"]
)
def test_plan_scans_largest_table_once_after_sampling(
    spark, recorded, name, as_at_scale
):
    plan = get_physical_plan(PLANS[name](spark, str(recorded / "sf0.1")))
    assert plan.count("FileScan") - plan.count("key_kind:string") == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_joins_equal_plain_join_for_matched_unmatched_and_null_hot_keys(
    spark, how
):
    key_expr = "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN NULL ELSE id % 101 END AS key"
    df = spark.range(80_000).selectExpr(key_expr)
    lookup = spark.range(0, 100, 2).selectExpr("int(id) AS key", "-id AS found")
    hot_keys = hot_keys_from_counts(df.groupBy("key").count(), ["key"], "count")
    assert len(hot_keys) == 3 and sample_hot_keys(df, ["key"]).keys() == hot_keys.keys()
    expected = Counter(df.join(lookup, "key", how).collect())
    assert Counter(lookup_join(df, lookup, ["key"], how).collect()) == expected
    assert (
        Counter(salted_join(df, lookup, ["key"], hot_keys, how).collect()) == expected
    )


def test_skew_joins_split_hot_key_duplicates_across_partitions(spark, as_at_scale):
    df = spark.range(200_000, numPartitions=32).selectExpr(
        "if(id % 4 = 0, id, 1) AS key"
    )
    lookup = spark.range(200_000).selectExpr("id AS key")
    assert get_max_partition_fraction(df.join(lookup, "key")) > 0.75
    assert get_max_partition_fraction(lookup_join(df, lookup, ["key"])) < 0.05
    assert (
        get_max_partition_fraction(
            salted_join(df, lookup, ["key"], sample_hot_keys(df, ["key"]))
        )
        < 0.3
    )


@pytest.mark.parametrize("name", ["top_users_in_store", "window_update_preview"])
def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir, name):
    assert (
        "Partial"
        in get_physical_plan(PLANS[name](spark, small_dir)).split("WindowGroupLimit")[
            -1
        ]
    )


def test_lockstep_links_limit_group_size_before_shuffle(spark, small_dir):
    links = find_lockstep_links(read_table(spark, small_dir, "action_log"))
    assert "21, Partial" in get_physical_plan(links)


def test_user_totals_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, small_dir
):
    plan = get_physical_plan(PLANS["user_totals"](spark, small_dir))
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan and "struct<user_id:bigint>" in plan


def test_finds_connected_components_in_chain_ring_and_star_graphs(spark):
    users = random.Random(5).sample(range(-20_000, 20_000), 11_000)
    chain = users[:200]
    ring = users[200:220]
    star = users[220:]
    edges = [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring[:1])]
    edges += [(star[0], user) for user in star[1:]]
    degrees = Counter(user for edge in edges for user in edge)
    links = spark.createDataFrame(map(sorted, edges), "low BIGINT, high BIGINT")
    assert collect_sorted_rows(
        find_connected_groups(links, make_unique_path(spark, "groups"))
    ) == sorted(
        (user, min(component), len(component), degrees[user])
        for component in (chain, star, ring)
        for user in component
    )
