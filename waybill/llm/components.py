"""Connected components of an undirected graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """The smallest member of each node's component, as (``node``, ``root``), for all nodes of ``edges`` (a, b).

    Each round links every node's neighbours to the smallest node among them,
    first for its larger neighbours and then for its smaller ones, until each
    component is a star. The number of rounds grows with the logarithm of the
    longest path. Minima are taken before joining, so a node with very many
    neighbours isn't gathered in one place.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = cut_lineage(pairs.where("a <> b"))
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("e"))
                 .select(F.col("e.a").alias("a"), F.col("e.least").alias("b")).where("a <> b").distinct())
        pairs = cut_lineage(small)
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        pairs.select("b", "b").distinct())
