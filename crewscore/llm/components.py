"""Connected components of a graph given as pairs of IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crewscore.llm.shared import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every ID in the links (a, b): the smallest ID it is connected to.

    Alternates two steps until nothing changes: neighbours larger than a node move to the node's
    smallest neighbour, and then a node with all its smaller neighbours does.  Each keeps the
    components and shortens the paths, so a few rounds suffice even for long chains.
    """
    edges = checkpointed(_downward(links.select(F.col("a"), F.col("b"))))
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        edges = _downward(both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = checkpointed(_downward(
            edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(smallest.select("a", F.col("least").alias("b")))))
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller ID, without loops."""
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .filter("a > b").distinct())
