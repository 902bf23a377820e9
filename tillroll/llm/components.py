"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has long columns ``a`` and ``b``; nulls, repeats and self-links
    are ignored. Returns ``node`` and ``component`` for every node with a link,
    the smallest node of each component included.

    Each step links all larger neighbours of a node to its smallest neighbour,
    then all smaller ones, until only stars are left. The number of steps grows
    with the logarithm of the longest path. Nodes with very many links are
    folded with map-side minimums and joins that Spark may split.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = (links.select(F.col("b").alias("a"), F.col("a").alias("far")).join(lowest, "a")
                 .select(F.col("far").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        links = stored(large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
            .select("x.a", "x.b").where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
