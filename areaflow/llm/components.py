"""Connected components of a graph whose edges may exceed any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (columns a and b): the smallest node it can reach.

    Alternates large-star and small-star steps (each node links its larger, then its smaller
    neighbours to the smallest one) until nothing changes. Every step is written to the shared
    checkpoint folder. Nodes without an edge to another node are absent; edges with a null are
    ignored.
    """
    def written(pairs: DataFrame) -> DataFrame:
        return pairs.where("low < high").distinct().checkpoint()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first())

    pairs = written(edges.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
                    .where("a is not null and b is not null"))
    before, now = None, state(pairs)
    while now != before and now[0]:
        both = pairs.select(F.col("low").alias("node"), F.col("high").alias("near")).union(pairs.select("high", "low"))
        smallest = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("root"))
        large = both.join(smallest, "node").where("near > node").select(F.col("root").alias("low"), F.col("near").alias("high"))
        large = written(large)
        roots = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(roots, "high").select(F.col("root").alias("low"), F.col("low").alias("high"))
        pairs = written(small.union(roots.select("root", "high")))
        before, now = now, state(pairs)
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        pairs.select("low", "low").distinct())
