"""Connected components by alternating large-star and small-star steps.

The edge count never grows, and a path of length n converges in about log n iterations. Each step is
a per-node minimum and a join, so high-degree nodes do not overload a task (Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond", 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.arithmetic import coalesce_zero
from tillbook.operators.joins import lookup
from tillbook.session import materialize


def with_components(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add each node's ``component`` (the smallest node id in it) and ``component_size``.

    ``edges`` has two node columns and is undirected. An isolated node forms its own component.
    """
    members = find_component_roots(edges).toDF(node_col, "component")
    non_root_counts = members.groupBy("component").agg(
        F.count("*").alias("component_size")
    )
    labelled = lookup(nodes, members, [node_col]).withColumn(
        "component", F.coalesce("component", node_col)
    )
    with_sizes = lookup(labelled, non_root_counts, ["component"])
    return with_sizes.withColumn("component_size", coalesce_zero("component_size") + 1)


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Rewire the edges until each points from a node (``high``) to its component root (``low``)."""
    endpoints = edges.columns
    oriented = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = materialize(oriented.filter("high <> low").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    joined = lookup(edges, _find_min_neighbours(edges, "low"), ["low"])
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _find_min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
