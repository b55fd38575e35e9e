"""Connected components of a large undirected graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpflow.llm.texts import saved


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Link every node's neighbours to the least node among them and itself.

    The large star moves only neighbours above the node, the small star only
    those below it, which keeps the graph connected while it shrinks to stars.
    A hot node's neighbours are never gathered: its minimum is aggregated and
    joined back.
    """
    if small:
        both = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    joined = both.join(least, "u")
    if small:
        moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    else:
        moved = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Each round is written to the shared folder. The number of rounds grows
    with the logarithm of the graph, not with the length of its paths.
    """
    edges = saved(edges.where("a <> b"), "components")
    before = None
    while True:
        edges = saved(_star(_star(edges, small=False), small=True), "components")
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())
