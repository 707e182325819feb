"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import materialize


def _towards_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node, and the node itself, to the least of them.

    ``edges`` has pairs (a, b) with a > b.  With ``both_ways`` a node looks at
    all its neighbours and links those above it; otherwise at those below it.
    The least neighbour is an aggregate, so a node with many edges is merged
    before the shuffle and joined back by a plain equality join.
    """
    seen = edges
    if both_ways:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = seen.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    if both_ways:
        moved = (edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
    else:
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def least_reachable(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (a, b), the least node it can reach: node, component.

    Alternates two steps that keep components together: each node hands its
    larger neighbours, then its smaller ones, to the least node next to it.
    The rounds end when every node points straight at its component's least
    node; their number grows with the logarithm of the longest path.  Each
    round is stored in the checkpoint folder, so a lost executor costs no
    earlier round.  Loops and repeated edges do no harm.
    """
    links = materialize(edges.where("a <> b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        links = materialize(_towards_least(_towards_least(links, True), False))
        now = links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
