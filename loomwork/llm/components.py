"""Connected components of a large graph, by repeated joins on node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.session import cut_lineage


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _hook_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _smallest_neighbour(both).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _hook_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low = _smallest_neighbour(edges)
    moved = edges.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges (a, b)`` to the smallest node of its component.

    Returns ``(node, root)`` for the nodes that have an edge to another node and
    are not themselves the root. Node ids are non-null and comparable; repeated
    edges, both directions and self-loops are allowed, and no edges give no rows.
    The two hooking steps turn every component into a star in a logarithmic
    number of passes, whatever its shape. Each pass is checkpointed, so a lost
    executor repeats one pass at most. Only a count and a hash sum reach the
    driver.
    """
    state = cut_lineage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    mark = None
    while True:
        found = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == mark or not found[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = found
        state = cut_lineage(_hook_smaller(_hook_larger(state)))
