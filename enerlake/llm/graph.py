"""Groups of linked nodes in graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enerlake.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for all nodes of ``links`` (``a``, ``b``).

    Alternates two steps that both point nodes at a smaller neighbour: first
    the larger neighbours of every node, then the smaller ones. Groups shrink
    to stars in a number of rounds that grows with the logarithm of their
    diameter. Minima are combined before the shuffle, so a node with very many
    links is no burden, and every round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def pointed(pairs: DataFrame, neighbours: DataFrame) -> DataFrame:
        least = neighbours.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        return pairs.join(least, "a")

    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = pointed(both.where("b > a"), both).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        joined = pointed(edges, edges)
        edges = (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(joined.select("a", F.col("least").alias("b"))).where("a <> b").distinct().checkpoint())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
