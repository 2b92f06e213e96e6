"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node in ``links`` (``a``, ``b``).

    Each round points every node's larger neighbours at its smallest one, then every node's smaller
    neighbours likewise, until nothing changes; the rounds grow with the logarithm of a component's size.
    Each keeps at most as many links as there were, so a component of any size stays cheap, and minima are
    combined before the shuffle. Rounds are checkpointed: a lost executor repeats one round, not all.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _to_smallest(both, larger=True).checkpoint()
        edges = _to_smallest(edges, larger=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Links from the neighbours of each node ``a`` (only the ``larger`` ones, or all) to the smallest of them and ``a``.

    The minima are checkpointed before they are joined, so that Spark can split a node with very many neighbours.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least")).checkpoint()
    moved = edges.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        own = least.select("a", F.col("least").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own)
    return moved.where("a <> b").distinct()
