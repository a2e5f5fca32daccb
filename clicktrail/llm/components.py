"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from clicktrail.llm.frames import join_salted, checkpoint_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edge list (`a`, `b`) with its `component`: the smallest node reachable from it.

    Each iteration sets every node's parent to its smallest neighbour and rewires all edges to those parents, until
    only stars remain (the connect, shortcut and alter steps of Liu and Tarjan). Path lengths halve each iteration,
    the edge count never grows, and the join is salted to handle skew at the centre of a large star.
    """
    while True:
        ordered_edges = edges.where("a != b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
        unique_edges = checkpoint_table(ordered_edges.distinct())
        endpoints = unique_edges.selectExpr("explode(array(high, low)) AS node", "low")
        parents = checkpoint_table(
            endpoints.groupBy("node").agg(
                F.min("low").alias("parent"), count("*").alias("n_rows")
            )
        )
        if parents.where("parent < node AND n_rows > 1").isEmpty():
            return parents.selectExpr("node", "parent AS component")
        for join_key, salt_column in (("high", "low"), ("low", "high")):
            parent_lookup = parents.selectExpr(
                f"node AS {join_key}", f"parent AS {join_key}_parent", "n_rows"
            )
            unique_edges = join_salted(
                unique_edges, parent_lookup, join_key, spread_by=salt_column
            )
        edges = unique_edges.selectExpr(
            "if(high_parent = low, high, high_parent) AS a", "low_parent AS b"
        )
