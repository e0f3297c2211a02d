"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import kept


def components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for links (a, b): the smallest id reachable from each linked id.

    Alternates two steps until nothing changes: each id hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows.
    Both keep the components, and the number of passes grows with the
    logarithm of the longest chain.  Every pass is written to shared storage.
    """
    edges = kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        roots = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(roots, "a").select(F.explode(F.array(F.struct("a", "root"), F.struct(F.col("b").alias("a"), "root"))).alias("e"))
        edges = kept(smaller.select(F.col("e.a").alias("a"), F.col("e.root").alias("b")).where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
        state = now
