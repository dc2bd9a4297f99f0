"""Detect groups of scripted accounts that repeatedly act in the same millisecond."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    stack,
    when,
)

from actiontally.operators.joins import MIN_HOT_ROWS, lookup_join
from actiontally.workspace import materialize, scratch_folder


def find_lockstep_links(
    actions: DataFrame, max_group_size: int = 20, min_cooccurrences: int = 3
) -> DataFrame:
    """Find user pairs ``low`` < ``high`` that co-occur at least ``min_cooccurrences`` times.

    Users co-occur when they share an event time and type. A group larger than ``max_group_size``
    indicates an unset clock and is ignored; one user over the limit is enough to detect it.
    Identical groups are aggregated first, so each group's pairs are generated only once.
    """
    event_keys = ["event_ms", "event_type"]
    user_events = actions.select(*event_keys, "user_id").dropna().distinct()
    event_window = Window.partitionBy(*event_keys).orderBy("user_id")
    running_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # The limit on ``place`` applies in each task before the shuffle, as in ``top_n_per_group``.
    other_members = user_events.withColumns(
        {
            "place": row_number().over(event_window),
            "leader": F.min("user_id").over(running_window),
        }
    ).filter((col("place") > 1) & (col("place") <= max_group_size + 1))
    member_ids = array_prepend(sort_array(collect_list("user_id")), F.min("leader"))
    group_counts = (
        other_members.groupBy(*event_keys)
        .agg(member_ids.alias("crew"))
        .filter(size("crew") <= max_group_size)
        .groupBy("crew")
        .agg(F.count("*").alias("num_moments"))
    )
    higher_ids = F.slice("crew", col("place") + 2, max_group_size)
    return (
        group_counts.select("*", posexplode("crew").alias("place", "low"))
        .select("low", explode(higher_ids).alias("high"), "num_moments")
        .groupBy("low", "high")
        .agg(F.sum("num_moments").alias("num_moments"))
        .filter(col("num_moments") >= min_cooccurrences)
        .select("low", "high")
    )


def find_connected_groups(edges: DataFrame, folder: str) -> DataFrame:
    """Find the connected components of the user graph.

    Returns ``group_id`` (the component's lowest user ID), ``group_size`` and ``num_links`` for each
    linked user. The tables backing the result are written under ``folder``, which must be new.
    """
    edges = materialize(edges, f"{folder}/links")
    with scratch_folder(edges.sparkSession, "stars") as scratch:
        stars = materialize(_contract_to_stars(edges, scratch), f"{folder}/stars")
    members = (
        _symmetrize_links(edges)
        .groupBy("user_id")
        .agg(F.count("*").alias("num_links"))
        .join(stars, col("user_id") == col("high"), "left")
        .select("user_id", coalesce("low", "user_id").alias("group_id"), "num_links")
    )
    group_sizes = stars.groupBy(col("low").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    return lookup_join(members, group_sizes, ["group_id"]).select(
        "user_id", "group_id", "group_size", "num_links"
    )


def _symmetrize_links(edges: DataFrame) -> DataFrame:
    endpoints = stack(lit(2), "low", "high", "high", "low")
    return edges.select(endpoints.alias("user_id", "other"))


def _contract_to_stars(edges: DataFrame, scratch: str) -> DataFrame:
    """Rewire edges until each connects a user to the lowest user ID in its component.

    Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and a path graph converges in O(log n) steps.
    """
    for step in count():
        has_inner_nodes, max_degree = _graph_stats(edges)
        if not has_inner_nodes:
            return edges
        has_hot_keys = max_degree > MIN_HOT_ROWS
        edges = materialize(_large_star(edges, has_hot_keys), f"{scratch}/large-{step}")
        edges = materialize(_small_star(edges, has_hot_keys), f"{scratch}/small-{step}")


def _graph_stats(edges: DataFrame) -> tuple[bool | None, int | None]:
    """Return whether any node is neither a star's root nor a leaf, and the maximum degree."""
    is_inner = (F.count("*") > 1) & (F.min("other") < col("user_id"))
    node_stats = (
        _symmetrize_links(edges)
        .groupBy("user_id")
        .agg(is_inner.alias("is_inner"), F.count("*").alias("num_links"))
    )
    return node_stats.agg(bool_or("is_inner"), F.max("num_links")).first()


def _with_min_neighbour(
    edges: DataFrame, endpoint: str, has_hot_keys: bool
) -> DataFrame:
    """Add ``lowest``, the minimum lower-ID neighbour of each edge's ``endpoint``; null if none."""
    min_neighbours = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("lowest")
    )
    if has_hot_keys:
        return lookup_join(edges, min_neighbours, [endpoint], "left")
    return edges.join(min_neighbours, endpoint, "left")


def _large_star(edges: DataFrame, has_hot_keys: bool) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum lower-ID neighbour, if any."""
    joined = _with_min_neighbour(edges, "low", has_hot_keys)
    return joined.select(coalesce("lowest", "low").alias("low"), "high").distinct()


def _small_star(edges: DataFrame, has_hot_keys: bool) -> DataFrame:
    """Connect each node and all its lower-ID neighbours to the minimum of those neighbours."""
    joined = _with_min_neighbour(edges, "high", has_hot_keys)
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(col("lowest").alias("low"), high.alias("high")).distinct()
