"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and itself.

    Either only the larger neighbours are moved or only the smaller ones;
    doing both in turn ends in one star per component. The smallest neighbour
    comes from a pre-aggregated minimum, so a node with very many neighbours
    is never gathered in one place."""
    both = edges.union(edges.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least")
    )
    moved = both.filter("other > node" if larger else "other < node").join(least, "node").select(
        F.col("other").alias("a"), F.col("least").alias("b")
    )
    if not larger:
        moved = moved.union(least.select("node", "least"))
    return moved.filter("a != b").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """For edges (a, b) of integers: rows (node, root) with the smallest node
    that each node reaches. Nodes without an edge to another one are left out."""
    edges = stored(edges.toDF("a", "b").filter("a != b").distinct(), "edges")
    state = None
    while True:
        edges = stored(_star(_star(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "root")
        state = now
