"""Token-set near-duplicate jobs on Japanese web records.

Records are tokenised by script runs, hashed into 16,384 buckets and weighted
by IDF; a record's set is its buckets of positive weight.  Records are near
duplicates when their sets reach a Jaccard similarity of ``percent``, and the lower id of
each pair is dropped so the last copy survives. No such pair is missed. The
default of 20 lies above what texts of one language share by chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators import split, tfidf
from refinery.operators.set_join import distinct_sets, similar_sets
from refinery.plans.dedup_jobs import write_and_read, drop_ids
from refinery.sources import tables
from refinery.sources.schemas import WEB_SCHEMA


PERCENT = 20


def _tokens(spark, tables_dir) -> DataFrame:
    df = tables.web_records(spark, tables_dir)
    return df.select("rec_id", split.tokenize_japanese("content").alias("tokens"))


def tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tfidf.tfidf(_tokens(spark, tables_dir), "rec_id", "tokens")


def _sets(spark, tables_dir) -> DataFrame:
    return tfidf.weighted_sets(_tokens(spark, tables_dir), "rec_id", "tokens")


def similar_records(sets: DataFrame, id_col: str, percent: int) -> DataFrame:
    """``(a, b, jaccard)`` with ``a < b`` for all pairs of records whose sets reach ``percent``, equal sets included."""
    different, members = distinct_sets(sets, id_col)
    linked = similar_sets(different, percent).unionByName(different.select(F.col("key").alias("a"), F.col("key").alias("b"), F.lit(1.0).alias("jaccard")))
    side = lambda c: members.select(F.col("key").alias(c), F.col("id").alias(f"_{c}"))
    pairs = linked.join(side("a"), "a").join(side("b"), "b").where((F.col("a") != F.col("b")) | (F.col("_a") < F.col("_b")))
    return pairs.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"), "jaccard")


def token_similarity_pairs(spark: SparkSession, tables_dir: str, percent: int = PERCENT) -> DataFrame:
    p = similar_records(_sets(spark, tables_dir), "rec_id", percent)
    return p.select(F.col("a").alias("rec_id_a"), F.col("b").alias("rec_id_b"), "jaccard")


def lower_members(sets: DataFrame, id_col: str, percent: int) -> DataFrame:
    """Ids that are the lower member of some similar pair.

    Only the highest id of each different set can survive, and it does unless a similar set has a
    higher one; so records are never paired with each other.
    """
    different, members = distinct_sets(sets, id_col)
    top = members.groupBy("key").agg(F.max("id").alias("top"))
    side = lambda c: top.select(F.col("key").alias(c), F.col("top").alias(f"_{c}"))
    linked = similar_sets(different, percent).join(side("a"), "a").join(side("b"), "b").select(F.greatest("_a", "_b").alias("above"), "a", "b")
    reached = linked.select(F.col("a").alias("key"), "above").union(linked.select("b", "above"))
    highest = reached.union(top).groupBy("key").agg(F.max("above").alias("above"))
    return members.join(highest, "key").where("id < above").select(F.col("id").alias(id_col))


def dedup_token_sets(spark: SparkSession, tables_dir: str, n_output: int | None = None, percent: int = PERCENT) -> DataFrame:
    rows = tables.web_records(spark, tables_dir).dropDuplicates(["rec_id"])
    losers = lower_members(_sets(spark, tables_dir), "rec_id", percent)
    out = drop_ids(rows, losers, "rec_id")
    return write_and_read(spark, out, "dedup_token_sets", WEB_SCHEMA, n_output)
