"""Exact quantiles by group: every result is a value that occurs.

Equal values are counted first, with partial counts before the shuffle. Spark then sorts the
different values of all groups together into ranges, so a large group spreads over many tasks. The
totals of the ranges, one row for each range and group, tell in which range a quantile lies, and
only there are counts added up value by value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.sources.workspace import saved


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """The keys, ``docs``, and a column for each of ``percents`` (name: percentage), one row per group.

    ``docs`` counts the rows whose value is not null. A quantile is the smallest value that at least that percentage
    of them do not exceed. Null keys form a group; a group without values, or an empty table, gives no row.
    """
    counts = saved(rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n")), "value-counts")
    ranges = saved(counts.repartitionByRange(*keys, "_value").withColumn("_range", F.spark_partition_id()), "value-ranges")
    group = Window.partitionBy(*keys)
    totals = ranges.groupBy(*keys, "_range").agg(F.sum("_n").alias("_here")).select(
        *keys, "_range", "_here", F.sum("_here").over(group).alias("docs"), F.sum("_here").over(group.orderBy("_range")).alias("_until"),
    )
    before = F.col("_until") - F.col("_here")
    inside = [(100 * before < p * F.col("docs")) & (p * F.col("docs") <= 100 * F.col("_until")) for p in percents.values()]
    wanted = totals.where(reduce(lambda a, b: a | b, inside)).select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_r"), "docs", before.alias("_before"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], F.col("_range") == F.col("_r"))
    run = Window.partitionBy("_range", *keys).orderBy("_value")
    placed = ranges.join(wanted, same).withColumn("_rank", F.col("_before") + F.sum("_n").over(run))
    reached = [F.min(F.when(100 * F.col("_rank") >= p * F.col("docs"), F.col("_value"))).alias(name) for name, p in percents.items()]
    return placed.groupBy(*keys).agg(F.max("docs").alias("docs"), *reached)
