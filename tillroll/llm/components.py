"""Connected components of a graph whose links are spread over the cluster.

Every round links each node's larger neighbours to its smallest one, then its
smaller ones. Paths shrink to stars around the smallest node in a number of
rounds that grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node it is linked with, for links (a, b) of whole numbers.

    Links may repeat, run either way or lead from a node to itself. Nodes
    without a link to another one have no row; links with a null end count for
    nothing.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(),
        "links",
    )
    before = None
    while (state := _state(edges)) != before:
        before = state
        after = stored(_to_smallest(_to_smallest(edges, larger=True), larger=False), "links")
        discard(edges)
        edges = after
    return edges.select("node", F.col("near").alias("component")).unionAll(
        edges.select("near", "near").distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Links the neighbours of every node to the smallest of them and itself.

    With larger, those above the node; else those below it, and the node too.
    """
    around = edges.unionAll(edges.select("near", "node")) if larger else edges
    least = around.groupBy(F.col("node").alias("at")).agg(F.min("near").alias("least"))
    least = least.select("at", F.least("at", "least").alias("least"))
    seen = around.join(least, around["node"] == least["at"])
    if larger:
        moved = seen.where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
    else:
        moved = seen.where("near <> least").select(F.col("near").alias("node"), F.col("least").alias("near"))
        moved = moved.unionAll(least.select("at", "least"))
    return moved.distinct()
