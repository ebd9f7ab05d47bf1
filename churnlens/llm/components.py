"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.frames import saved

MAX_ROUNDS = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (``a``, ``b``, any order, repeats allowed).

    ``root`` is the smallest node that can be reached.  Each round links every node's larger
    neighbours, then its smaller ones, to the smallest neighbour, which turns each component
    into a star in a number of rounds that grows with the logarithm of its size.  A node's
    neighbours are never gathered: rounds are minimum aggregations and joins, and each is
    written to the shared checkpoint folder.
    """
    signature = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = signature(links)
    for _ in range(MAX_ROUNDS):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a != b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(smaller.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
        after = signature(links)
        if after == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        before = after
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
