"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.sources.workspace import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id reachable, for every id in the columns ``a`` and ``b``.

    Links may repeat and point either way; links of an id to itself are ignored. Each round hangs every
    neighbourhood below its smallest member, first the larger neighbours, then the smaller ones, and ends
    when nothing moves. The number of rounds grows with the logarithm of the number of ids.
    """
    order = lambda x, y: (F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    edges = saved(links.where("a <> b").select(*order(links.a, links.b)).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.union(lowest.where("low < a")).where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(*order(F.col("b"), F.col("low"))).union(lowest).where("a <> b").distinct()
        edges = saved(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(edges.select("b", "b")).distinct()
