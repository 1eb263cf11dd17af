"""Exact joins of records by the sets of values they hold.

**Similar sets** (:func:`similar_sets`) are found by comparing blocks of sets: each pair of blocks meets in a task of
its own, which counts the values that its sets share. Only pairs that are similar enough leave the task, so disk and network
carry the sets, once for each block, and never the candidates, whose number grows with the square of the table.

**Containing sets** (:func:`containing_sets`) come from an index.
Two sets that overlap enough share one of their rarer values. Each set is therefore ordered by how
many sets hold a value, rarest first, and only a leading part of it is posted to an index by value:
as many values as a partner can't miss altogether. Sets that meet there are compared in full if their sizes,
and what is left of both behind the value where they met, still allow the overlap.

Equal sets are joined once and then stand for all their records. A value held by many sets
is split into blocks of sets, and each pair of blocks meets in a group of its own, so no task gets all sets of a frequent value.

Thresholds are whole percentages and all bounds are computed in integers, so pairs exactly at a threshold count.
Null and empty sets take no part; values must be different within a set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.frames import barrier
from refinery.sources.workspace import saved

BLOCK = 2_000  # sets that hold one value and meet in one group; fewer sets than this are never parted to compare them
BLOCKS = 8  # blocks of a table whose size asks for no more
BLOCK_VALUES = 10_000_000  # values of all sets of a block: what bounds the memory of a task
ROWS = 128  # sets of one block that are compared with all of the other at a time


def distinct_sets(sets: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """``(key, set, size)`` for each different set, and ``(key, id)`` for its records; ``key`` is the smallest id."""
    sorted_sets = sets.where(F.size("set") > 0).select(F.col(id_col).alias("id"), F.array_sort("set").alias("set"))
    digest = [F.xxhash64("set").alias("_h1"), F.xxhash64(F.lit(1), "set").alias("_h2")]
    marked = saved(sorted_sets.select("id", "set", *digest), "sets")
    different = marked.groupBy("_h1", "_h2").agg(F.min("id").alias("key"), F.first("set").alias("set"))
    members = marked.select("id", "_h1", "_h2").join(different.select("_h1", "_h2", "key"), ["_h1", "_h2"])
    return different.select("key", "set", F.size("set").alias("size")), members.select("key", "id").distinct()


def _postings(different: DataFrame) -> DataFrame:
    """Values held by at least two sets, with their place in the order of each set, from 1."""
    values = different.select("key", "size", F.explode("set").alias("value"))
    held = values.groupBy("value").agg(F.count(F.lit(1)).alias("held"))
    place = F.row_number().over(Window.partitionBy("key").orderBy("held", "value"))
    return values.join(held, "value").withColumn("place", place).where("held > 1")


def _meet(left: DataFrame, right: DataFrame, allowed: Column) -> DataFrame:
    """Different pairs of keys ``a`` and ``b`` that share a posted value and pass ``allowed``."""
    blocks = F.ceil(F.col("held") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("key"), blocks).cast("int")
    others = F.explode(F.sequence(F.lit(0), blocks - 1))
    named = lambda df, side: df.select("value", *[F.col(c).alias(f"{c}_{side}") for c in ("key", "size", "place")], own.alias(f"own_{side}"), others.alias(f"other_{side}"))
    a, b = named(left, "a"), named(right, "b").withColumnRenamed("value", "value_b")
    same_group = (F.col("value") == F.col("value_b")) & (F.col("own_a") == F.col("other_b")) & (F.col("other_a") == F.col("own_b"))
    return a.join(b, same_group & allowed).select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct()


def _shared(pairs: DataFrame, different: DataFrame) -> DataFrame:
    """The pairs with ``size_a``, ``size_b`` and ``shared``, the number of common values."""
    side = lambda s: different.select(F.col("key").alias(s), F.col("set").alias(f"_set_{s}"), F.col("size").alias(f"size_{s}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return barrier(both.select("a", "b", "size_a", "size_b", F.size(F.array_intersect("_set_a", "_set_b")).alias("shared")))


def _left_behind() -> Column:
    """The most values two sets can share if the posted value is their first common one."""
    return F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b")) + 1


def _shared_counts(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]):
    """For each set on the left, in order, how many values it shares with each set on the right.

    A side is all its values, set by set, and the size of each set. Values that many sets hold are counted by a matrix
    product, the others through lists of their holders.
    """
    (values, sizes), n = right, len(right[1])
    order = np.argsort(values, kind="stable")
    holders = np.repeat(np.arange(n), sizes)[order]
    known, starts = np.unique(values[order], return_index=True)
    ends = np.append(starts[1:], len(values))
    frequent = np.flatnonzero(8 * (ends - starts) > n)
    column = np.full(len(known), -1)
    column[frequent] = np.arange(len(frequent))
    held = np.zeros((len(frequent), n), np.float32)
    for c, v in enumerate(frequent):
        held[c, holders[starts[v]:ends[v]]] = 1
    values, sizes = left
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    place[known[place] != values] = -1
    bounds = np.append(0, np.cumsum(sizes))
    for first in range(0, len(sizes), ROWS):
        sets = [p[p >= 0] for p in (place[bounds[i]:bounds[i + 1]] for i in range(first, min(first + ROWS, len(sizes))))]
        has = np.zeros((len(sets), len(frequent)), np.float32)
        for row, own in zip(has, sets):
            row[column[own][column[own] >= 0]] = 1
        for counts, own in zip(has @ held, sets):
            rare = own[column[own] < 0]
            lists = [holders[s:e] for s, e in zip(starts[rare].tolist(), ends[rare].tolist())]
            yield counts + np.bincount(np.concatenate(lists), minlength=n) if lists else counts


def _compare_blocks(rows: pa.Table, percent: int) -> pa.Table:
    """The similar pairs between two blocks of sets, or within one."""
    one_block = rows["_i"][0] == rows["_j"][0]
    left = rows if one_block else rows.filter(pc.equal(rows["own"], rows["_i"]))
    right = rows if one_block else rows.filter(pc.equal(rows["own"], rows["_j"]))
    a, b, jaccard = [], [], []
    if len(left) and len(right):
        side = lambda t: (pc.list_flatten(t["set"]).to_numpy(), t["size"].to_numpy())
        sizes, others = left["size"].to_numpy().astype("int64"), right["size"].to_numpy().astype("int64")
        for i, shared in enumerate(_shared_counts(side(left), side(right))):
            found = np.flatnonzero((100 + percent) * shared.astype("int64") >= percent * (sizes[i] + others))
            found = found[found > i] if one_block else found
            if len(found):
                a.append(np.full(len(found), i))
                b.append(found)
                jaccard.append(shared[found] / (sizes[i] + others[found] - shared[found]).astype("float64"))
    join = lambda parts, kind: np.concatenate([np.empty(0, kind), *parts])
    return pa.table({"a": left["key"].take(join(a, "int64")), "b": right["key"].take(join(b, "int64")), "jaccard": join(jaccard, "float64")})


def similar_sets(different: DataFrame, percent: int) -> DataFrame:
    """``(a, b, jaccard)`` for all pairs ``a < b`` of different sets whose Jaccard similarity reaches ``percent``.

    ``different`` comes from :func:`distinct_sets`. ``percent`` lies between 1 and 100.
    """
    different = saved(different, "different-sets")
    n, values = different.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    blocks = max(1, min(BLOCKS, -(-n // BLOCK)), -(-values // BLOCK_VALUES))
    own, other = F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = different.select("key", "set", "size", own.alias("own"), other.alias("other"))
    dealt = dealt.select("key", "set", "size", "own", F.least("own", "other").alias("_i"), F.greatest("own", "other").alias("_j"))
    key = different.schema["key"].dataType.simpleString()
    pairs = dealt.groupBy("_i", "_j").applyInArrow(lambda rows: _compare_blocks(rows, percent), f"a {key}, b {key}, jaccard double")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "jaccard")


def containing_sets(different: DataFrame, percent: int) -> DataFrame:
    """``(a, b, share, size_b)`` for all pairs where the larger set ``b`` holds at least ``percent`` of the values of ``a``."""
    posted = saved(_postings(different), "postings")
    part = posted.where(F.expr(f"100 * (place - 1) <= {100 - percent} * size"))
    enough = 100 * _left_behind() >= percent * F.col("size_a")
    pairs = _shared(_meet(part, posted, (F.col("size_b") > F.col("size_a")) & enough), different)
    return pairs.where(100 * F.col("shared") >= percent * F.col("size_a")).select("a", "b", (F.col("shared") / F.col("size_a")).alias("share"), "size_b")
