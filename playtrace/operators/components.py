"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Least node of each node's component, from links (a, b) in either direction.

    Returns (node, component) for every node of a link; NULL ends are ignored.  Two steps alternate: each node hands its
    larger neighbours to its least neighbour, then its smaller ones.  Paths shorten by about half each time, so the number
    of rounds grows with the logarithm of the longest path.  Each step is one grouped minimum and one join, and is
    checkpointed, so no node's neighbours are ever gathered in one place.
    """
    nodes = links.filter("a IS NOT NULL AND b IS NOT NULL").select("a", "b")
    edges = nodes.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct().checkpoint()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = moved.union(least).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    alone = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return alone.join(edges.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
