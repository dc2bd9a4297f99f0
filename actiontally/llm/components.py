"""Distributed connected components on Spark DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from actiontally.llm.staging import Materializer, join_materialized


def connected_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Map each non-root node (``child``) to the smallest node in its component (``parent``).

    ``edges`` has the same columns, with ``parent`` as the smaller endpoint. Each iteration hooks
    every node to its smallest neighbour, shortcuts that edge by one hop, and redirects all other
    edges to their endpoints' hooks (Liu and Tarjan, 2019). The edge count never grows, chains halve
    in length on each iteration, and adjacency lists are never collected.
    """
    child, parent = col("child"), col("parent")
    while True:
        edges = store(edges.filter(child != parent).distinct())
        hooks = store(_find_unconverged_nodes(edges))
        if hooks.isEmpty():
            return edges
        for endpoint in ("child", "parent"):
            edges = join_materialized(
                edges, hooks.toDF(endpoint, f"{endpoint}_hook"), endpoint, "left"
            )
        endpoints = coalesce("child_hook", parent), coalesce("parent_hook", parent)
        edges = edges.select(
            when(endpoints[0] == parent, child)
            .otherwise(greatest(*endpoints))
            .alias("child"),
            least(*endpoints).alias("parent"),
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return child nodes with degree greater than one, each with its smallest parent."""
    parent_nodes = edges.select("parent", lit(None))
    return (
        edges.select("child", "parent")
        .union(parent_nodes)
        .groupBy("child")
        .agg(F.min("parent").alias("hook"), count("*").alias("degree"))
        .filter(col("hook").isNotNull() & (col("degree") > 1))
        .drop("degree")
    )
