"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeseq.sources.paths import stored


def connected_components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) for every id in ``links`` (longs ``a`` and ``b``).

    Each round links the neighbours of every id to the smallest of them, first the larger neighbours and then the smaller ones,
    until nothing changes; the number of rounds grows with the logarithm of the longest path.  Links and components stay in
    stored tables.  Raises if the rounds do not suffice.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    edges = stored(edges, "links")
    before = None
    for _ in range(most_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Every larger neighbour of an id is linked to the id's smallest neighbour.
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Every id and its smaller neighbours are linked to the smallest of those.
        small = large.groupBy("a").agg(F.min("b").alias("least"))
        down = large.join(small, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")
        edges = stored(down.unionByName(small.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.col("b") % 1_000_003)).first()
        if now == before:
            least = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return least.unionByName(roots)
        before = now
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")
