"""Consistent placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table. The
shards take turns, each claiming the first slot of its order that is still free, until
the table is full. All shards so hold the same number of slots, give or take one, and
adding or removing a shard moves few rows between the others. The table has a fixed
size whatever the data, so it is broadcast, and a row finds its shard by one lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.inputs import documents, unused_name

TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """Index of the owning shard for each slot; ``size`` is a prime above the number of shards."""
    if not 0 < len(set(shards)) == len(shards) <= size or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("shards need distinct names, at least one and at most one per slot, and size a prime")
    seeds = [hashlib.blake2b(s.encode(), digest_size=16).digest() for s in shards]
    slot = [int.from_bytes(s[:8], "big") % size for s in seeds]
    skip = [int.from_bytes(s[8:], "big") % (size - 1) + 1 for s in seeds]
    owner, free = [-1] * size, size
    while True:
        for i in range(len(shards)):
            while owner[slot[i]] >= 0:
                slot[i] = (slot[i] + skip[i]) % size
            owner[slot[i]] = i
            free -= 1
            if not free:
                return owner


def slot_of(key: Column, otherwise: Column, size: int = TABLE_SIZE) -> Column:
    """Slot of a key; rows without a key are spread by ``otherwise``."""
    return F.pmod(F.xxhash64(key, F.when(key.isNull(), otherwise)), F.lit(size)).cast("int")


def assign_shards(df: DataFrame, shards: Sequence[str], key_col: str = "doc_id", text_col: str = "text", size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with a string column ``shard`` (replaced if there is one).

    Rows with equal keys share a shard, so repeated rows stay together. A null key is placed
    by its text, null texts in one slot. An empty table stays empty.
    """
    spark = df.sparkSession
    slot = unused_name(df, "_slot")
    names = F.array(*[F.lit(s) for s in shards])
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    table = spark.range(1).select(F.posexplode(owners).alias(slot, "_owner"))
    table = table.select(slot, F.get(names, F.col("_owner").cast("int")).alias("shard"))
    placed = df.drop("shard").withColumn(slot, slot_of(df[key_col], df[text_col], size))
    return placed.join(F.broadcast(table), slot).drop(slot)


def shard_documents(spark: SparkSession, tables_dir: str, n_shards: int = 256) -> DataFrame:
    """The shard and size in bytes of every document, over ``n_shards`` training shards."""
    shards = [f"shard-{i:05d}" for i in range(n_shards)]
    placed = assign_shards(documents(spark, tables_dir), shards)
    return placed.select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
