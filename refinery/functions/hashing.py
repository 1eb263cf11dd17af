"""Seeded, repeatable hashing built on Spark's ``xxhash64``.

Anything random in the refinery (sampling, digit scrambling, chunk choice,
MinHash) is a hash of a seed and the row, so reruns and task retries agree and
results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mersenne prime 2^31 - 1: products of two residues fit in a signed long.
PRIME31 = (1 << 31) - 1


def seeded_hash(seed: int, *cols: Column) -> Column:
    """64-bit hash of the columns, mixed with ``seed``."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def unit_interval(seed: int, *cols: Column) -> Column:
    """A uniform double in [0, 1) from a seeded hash."""
    h = F.pmod(seeded_hash(seed, *cols), F.lit(1 << 53))
    return h.cast("double") / F.lit(float(1 << 53))


def text_key(c: Column) -> list[Column]:
    """A 128-bit digest of a string as two longs.

    Grouping by the digest instead of the text keeps shuffles small: the text
    itself never moves through the exchange.
    """
    return [F.xxhash64(c).alias("_k1"), F.xxhash64(F.lit(0x5EED), c).alias("_k2")]
