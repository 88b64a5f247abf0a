"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """From links (a, b) of long ids, each linked id with the smallest id it can reach: node, root.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, onto its smallest neighbour.  Rounds grow
    with the logarithm of the graph; each is a few joins and sums on the ids.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = edges.join(least, "u")
        edges = written(edges.select("u", F.col("m").alias("v")).union(edges.select(F.col("v").alias("u"), F.col("m").alias("v")))
                       .where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
