"""Connected components of links between documents or vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlog.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node in the links (columns a and b, of type long).

    Large-star and small-star steps in turn: neighbours are re-linked to the smallest node
    around, larger ones first, until every node has one link, to its component's smallest. Each
    step is an aggregation and a join, and the number of steps grows with the logarithm of the
    longest chain.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("to"), F.col("node")))
        low = both.groupBy("node").agg(F.min("to").alias("low"))
        large = both.join(low, "node").where("to > node").select(F.col("to").alias("node"), F.least("node", "low").alias("to"))
        large = large.where("node != to").distinct()
        low = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(low, "node").select(F.explode(F.array(F.struct("node", F.col("low").alias("to")),
                                                                 F.struct(F.col("to").alias("node"), F.col("low").alias("to")))).alias("e"))
        edges = stored(small.select("e.*").where("node != to").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to") % (1 << 40))).first()
        if now == before:
            break
        before = now
    return edges.select("node", F.col("to").alias("component")).union(edges.select(F.col("to"), F.col("to")).distinct())
