"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from barloom.operators.keyed import join_group_lookup
from barloom.sources.scratch import settle, workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component as ``root``.

    ``edges`` holds undirected (``a``, ``b``) pairs. In each iteration, every node takes the minimum
    of itself and its neighbours as its parent. Edges to a parent are shortcut to the grandparent,
    and other edges are moved to the parents of their endpoints (Liu and Tarjan, 2019). The edge
    count never grows and path lengths halve until every component is a star. Self-loops and edges
    with a null endpoint are ignored.
    """
    with workspace(edges.sparkSession) as retain_result:
        current_edges = _canonical_edges(edges, col("a"), col("b"))
        while True:
            endpoints = current_edges.select(
                explode(array("high", "low")).alias("node"), "low"
            )
            nodes = settle(
                endpoints.groupBy("node").agg(
                    F.min("low").alias("parent"), count("*").alias("n_rows")
                )
            )
            if nodes.filter("parent < node AND n_rows > 1").isEmpty():
                return retain_result(nodes.select("node", col("parent").alias("root")))
            for endpoint in ("high", "low"):
                current_edges = join_group_lookup(
                    current_edges,
                    nodes.withColumnRenamed("node", endpoint),
                    [endpoint],
                    f"of_{endpoint}",
                )
            is_parent_edge = col("low") == col("of_high.parent")
            new_endpoint = when(is_parent_edge, col("high")).otherwise(
                col("of_high.parent")
            )
            current_edges = _canonical_edges(
                current_edges, new_endpoint, col("of_low.parent")
            )


def _canonical_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    oriented_edges = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return settle(oriented_edges.filter("low < high").distinct())
