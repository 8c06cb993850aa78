"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.tables import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b", stored=stored) -> DataFrame:
    """Every node that has a link, with the smallest node it can reach (component).

    Each round merges every node into its neighbour of lowest rank and keeps only the links
    between what remains, so the graph shrinks by a constant factor per round, long chains
    included.  Ranks are hashes: an order of the ids themselves could unfold chains one by one.
    ``stored`` writes an intermediate table and reads it back.
    """
    def rank(node: str) -> Column:
        return F.struct(F.xxhash64(node), F.col(node))

    left = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "links")
    nodes = None
    while True:
        both = left.union(left.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(rank("b")).alias("low"))
        root = F.when(rank("a") < F.col("low"), F.col("a")).otherwise(F.col("low.b"))
        merged = stored(lowest.select(F.col("a").alias("node"), root.alias("root")), "roots")
        if nodes is None:
            nodes = merged
        else:
            step = merged.select(F.col("node").alias("root"), F.col("root").alias("next"))
            nodes = nodes.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        of_a = merged.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        of_b = merged.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        joined = left.join(of_a, "a").join(of_b, "b").where("root_a != root_b")
        left = stored(joined.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(), "links")
        if left.isEmpty():
            break
    nodes = stored(nodes, "roots")
    smallest = nodes.groupBy("root").agg(F.min("node").alias("component"))
    return nodes.join(smallest, "root").select("node", "component")
