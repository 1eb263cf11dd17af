"""Near-duplicate detection with MinHash.

* ``word_shingles`` / ``char_shingles``: n-gram windows of a text.
* ``signatures``: k seeded min-hashes of each document's shingle set.  Slot j
  is the least hash of a shingle, by a hash function of its own for each slot; two
  documents agree in a slot with probability (close to) the Jaccard similarity
  of their shingle sets.  Computed as an explode and ``min`` aggregates.
* ``subset_keys``: for "at least m of k slots agree" the pair must share one of
  the C(k, m) m-slot subsets.  Keying documents by those subsets turns "has a
  matching partner with a lower id" into a ``min`` aggregate per key: exact and
  linear in the number of different signatures.  No pair is ever enumerated.
* ``band_keys``: LSH bands (``k - m + 1`` of them, so a pair agreeing in m slots
  shares a band) for listing candidate pairs.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.text import col_of, let, words

MASK32 = 1 << 32
# Tasks over which the copies of one text are spread.
SALTS = 32
# Mersenne prime 2^31 - 1: slot hashes are residues modulo it.
PRIME31 = (1 << 31) - 1


def _mix(x: int) -> int:
    """splitmix64 finaliser, used to derive per-slot seeds from one seed."""
    x = (x + 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF
    x = ((x ^ (x >> 30)) * 0xBF58476D1CE4E5B9) & 0xFFFFFFFFFFFFFFFF
    x = ((x ^ (x >> 27)) * 0x94D049BB133111EB) & 0xFFFFFFFFFFFFFFFF
    x ^= x >> 31
    return x - (1 << 64) if x >= 1 << 63 else x


def slot_seeds(num_perm: int, seed: int = 1) -> list[int]:
    return [_mix(seed * 1_000_003 + j) for j in range(num_perm)]


def word_shingles(text, n: int = 13) -> Column:
    """The ``w - n + 1`` windows of ``n`` consecutive words joined by '_'.

    ``[]`` for texts of fewer than ``n`` words; null for null text.
    """
    t = col_of(text)

    def body(w: Column) -> Column:
        m = F.size(w)
        return F.when(m < n, F.array().cast("array<string>")).otherwise(
            F.transform(F.sequence(F.lit(1), m - n + 1), lambda i: F.array_join(F.slice(w, i, n), "_"))
        )

    return F.when(t.isNotNull(), let(words(t), body))


def char_shingles(text, n: int = 32) -> Column:
    """The windows of ``n`` consecutive code points; ``[]`` for shorter texts."""
    t = col_of(text)
    # One match per character, which looks ahead: linear in the length of the text.
    return F.regexp_extract_all(t, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)


def shingle_set(text, shingles: Column) -> Column:
    """Shingles for signing: a text too short for one window is one shingle."""
    t = col_of(text)
    return F.when(t.isNull(), F.lit(None).cast("array<string>")).when(
        F.size(shingles) == 0, F.array(t)
    ).otherwise(shingles)


def signature(shingles: Column, num_perm: int = 10, seed: int = 1) -> Column:
    """``num_perm`` min-hash values in [0, 2^32) of a (non-empty) shingle array,
    as a per-row Column (for streams or single rows; ``signatures`` is the
    faster batch form and uses a different hash family)."""
    seeds = F.array(*[F.lit(s) for s in slot_seeds(num_perm, seed)])

    def body(hs: Column) -> Column:
        return F.transform(
            seeds,
            lambda sd: F.array_min(F.transform(hs, lambda h: F.pmod(F.xxhash64(sd, h), F.lit(MASK32)))),
        )

    return F.when(
        shingles.isNotNull(),
        let(F.transform(shingles, lambda s: F.xxhash64(s)), body),
    )


def agreement(a: Column, b: Column) -> Column:
    """Share of equal slots between two signatures."""
    eq = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0))
    return F.aggregate(eq, F.lit(0), lambda acc, x: acc + x).cast("double") / F.size(a).cast("double")


def min_agree(num_perm: int, threshold: float) -> int:
    """Least number of equal slots meeting ``threshold`` (e.g. 8 of 10 for 0.8)."""
    m = 0
    while m < num_perm and m / num_perm < threshold - 1e-12:
        m += 1
    return max(m, 1)


def subset_keys(sig: Column, num_perm: int, m: int) -> Column:
    """One 64-bit key per m-slot subset of the signature (C(k, m) keys)."""
    keys = []
    for idx, sub in enumerate(combinations(range(num_perm), m)):
        keys.append(F.xxhash64(F.lit(idx), *[F.get(sig, j) for j in sub]))
    return F.array(*keys)


def band_keys(sig: Column, num_perm: int, m: int) -> Column:
    """``num_perm - m + 1`` band keys; a pair agreeing in m slots shares a band."""
    b = num_perm - m + 1
    bounds = [round(i * num_perm / b) for i in range(b + 1)]
    return F.array(
        *[F.xxhash64(F.lit(i), *[F.get(sig, j) for j in range(bounds[i], bounds[i + 1])]) for i in range(b)]
    )


def signatures(
    df: DataFrame,
    id_col: str,
    text_col: str,
    shingles_fn=None,
    num_perm: int = 10,
    seed: int = 1,
) -> DataFrame:
    """``(id, signature)`` for each distinct id with non-null text.

    Shingles are exploded and hashed in a whole-stage-codegen projection, and
    slot j is a ``min`` aggregate per id.  Partial aggregation keeps one row of
    ``num_perm`` longs per id per task before the shuffle, so neither text nor
    shingles cross the network, and repeated rows of an id fold into the same
    minimum.
    """
    shingles_fn = shingles_fn or (lambda t: word_shingles(t, 13))
    t = F.col(text_col)
    exploded = df.filter(t.isNotNull()).select(
        F.col(id_col), F.explode(shingle_set(t, shingles_fn(t))).alias("_s")
    )
    return min_hash_by_key(exploded.select(id_col, F.xxhash64("_s").alias("_h")), id_col, "_h", num_perm, seed)


def slot_coefficients(num_perm: int, seed: int = 1) -> list[tuple[int, int, int]]:
    """``(a, b, c)`` per slot, with ``1 <= a, b < P`` and ``0 <= c < P`` (P = 2^31 - 1)."""
    x = slot_seeds(3 * num_perm, seed)
    return [
        (a % (PRIME31 - 1) + 1, b % (PRIME31 - 1) + 1, c % PRIME31)
        for a, b, c in zip(x[::3], x[1::3], x[2::3], strict=True)
    ]


def slot_value(high: Column, low: Column, a: int, b: int, c: int) -> Column:
    """The hash of one slot from both 31-bit parts of a shingle's hash."""
    return F.pmod(F.lit(a) * high + F.lit(b) * low + F.lit(c), F.lit(PRIME31))


def hash_parts(h: Column) -> tuple[Column, Column]:
    """The upper and the lower 31 bits of a 64-bit hash."""
    return F.shiftrightunsigned(h, 33), h.bitwiseAND(F.lit(PRIME31))


def min_hash_by_key(rows: DataFrame, key_col: str, hash_col: str, num_perm: int, seed: int,
                    out_col: str = "signature") -> DataFrame:
    """``(key, signature)``: per key and slot j, the minimum over its rows of
    ``(a_j * high + b_j * low + c_j) mod (2^31 - 1)``, where ``high`` and ``low``
    are 31-bit parts of the 64-bit hash in ``hash_col``.

    Two different hashes so agree in one slot by chance only, and in several
    slots by as many chances.  The sums stay below 2^63, so the arithmetic never
    overflows.  It is one aggregate with map-side combine, compiled by
    whole-stage codegen.
    """
    high, low = hash_parts(F.col(hash_col))
    aggs = [
        F.min(slot_value(F.col("_high"), F.col("_low"), *abc)).alias(f"_m{j}")
        for j, abc in enumerate(slot_coefficients(num_perm, seed))
    ]
    return rows.select(key_col, high.alias("_high"), low.alias("_low")).groupBy(key_col).agg(*aggs).select(
        key_col, F.array(*[F.col(f"_m{j}") for j in range(num_perm)]).alias(out_col)
    )


def links(sigs: DataFrame, id_col: str, num_perm: int = 10, threshold: float = 0.8) -> DataFrame:
    """``(a, b)``: every document that has a partner with a smaller id, and such partners.

    Exact for the signatures: a pair agrees in at least m slots exactly when it
    shares an m-slot subset key, so a link to the smallest id per key joins all
    that a key joins.  Equal signatures are one from the start: a text copied
    any number of times has its subset keys once.
    """
    m = min_agree(num_perm, threshold)
    g = groups(sigs, id_col)
    copies = g.filter(F.col(id_col) > F.col("rep")).select(F.col(id_col).alias("a"), F.col("rep").alias("b"))
    reps = g.filter(F.col(id_col) == F.col("rep"))
    keyed = reps.select(F.col("rep").alias("a"), F.explode(subset_keys(F.col("signature"), num_perm, m)).alias("_key"))
    first = keyed.groupBy("_key").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return copies.unionByName(keyed.join(first, "_key").filter(F.col("b") < F.col("a")).select("a", "b").distinct())


def losers(sigs: DataFrame, id_col: str, num_perm: int = 10, threshold: float = 0.8) -> DataFrame:
    """Ids that have a partner with a smaller id agreeing in enough slots."""
    return links(sigs, id_col, num_perm, threshold).select(F.col("a").alias(id_col)).distinct()


def matched(sigs: DataFrame, id_col: str, num_perm: int = 10, threshold: float = 0.8) -> DataFrame:
    """Ids that have any partner (lower or higher id) agreeing in enough slots."""
    m = min_agree(num_perm, threshold)
    g = groups(sigs, id_col)
    # Copies match each other; all others have a signature of their own, so one row per signature has the keys.
    reps = g.filter(F.col(id_col) == F.col("rep"))
    keyed = reps.select(F.col(id_col), F.explode(subset_keys(F.col("signature"), num_perm, m)).alias("_key"))
    shared = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return g.filter("copied").select(id_col).union(keyed.join(shared, "_key").select(id_col)).distinct()


def groups(sigs: DataFrame, id_col: str) -> DataFrame:
    """``(id, rep, signature, copied)``: each document with the smallest id of its identical-signature group.

    ``copied`` tells whether the group has several members. Only such groups are joined back, each under
    ``SALTS`` keys, so the copies of one text go to as many tasks.
    """
    keyed = sigs.select(F.col(id_col), F.col("signature"), F.xxhash64("signature").alias("_g"))
    reps = keyed.groupBy("_g", "signature").agg(F.min(id_col).alias("rep"), F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    reps = reps.select("_g", F.col("signature").alias("_sig"), "rep", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    keyed = keyed.withColumn("_salt", F.pmod(F.xxhash64(id_col), F.lit(SALTS)).cast("int"))
    same = (keyed["_g"] == reps["_g"]) & (keyed["_salt"] == reps["_salt"]) & (F.col("signature") == F.col("_sig"))
    return keyed.join(reps, same, "left").select(
        id_col, F.coalesce("rep", id_col).alias("rep"), "signature", F.col("rep").isNotNull().alias("copied")
    )


def candidate_pairs(
    sigs: DataFrame, id_col: str, num_perm: int = 10, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """``(member_pairs, rep_candidates)`` with ``a < b``.

    ``member_pairs`` links every document to its identical-signature
    representative (linear in the group size); ``rep_candidates`` pairs
    representatives sharing an LSH band, each pair once.
    """
    g = groups(sigs, id_col)
    member_pairs = g.filter(F.col(id_col) != F.col("rep")).select(
        F.col("rep").alias("a"), F.col(id_col).alias("b")
    )
    reps = g.filter(F.col(id_col) == F.col("rep")).select(F.col("rep").alias("_id"), "signature")
    m = min_agree(num_perm, threshold)
    banded = reps.select("_id", "signature", F.explode(band_keys(F.col("signature"), num_perm, m)).alias("_band"))
    banded = banded.repartition("_band")  # both join sides reuse this one exchange
    left = banded.select(F.col("_id").alias("a"), F.col("signature").alias("sa"), "_band")
    right = banded.select(F.col("_id").alias("b"), F.col("signature").alias("sb"), "_band")
    cands = (
        left.join(right, "_band")
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.first("sa").alias("sa"), F.first("sb").alias("sb"))
    )
    return member_pairs, cands
