"""Hashed term features and the sets made of them.

Tokens are hashed into ``num_features`` buckets with Spark ML's ``HashingTF``
(MurmurHash3 x86 32-bit of the UTF-8 bytes, seed 42, non-negative modulo the
bucket count).  The sparse vector is opened in the JVM through its JSON form,
so ``(bucket, tf)`` pairs come out as plain arrays without a Python UDF.

Inverse document frequency is ``ln((N + 1) / (df + 1))``: it needs one global
count and one per-bucket count, both bounded (a single row, and at most
``num_features`` rows), so they are joined by broadcast.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from refinery.sources.workspace import saved

NUM_FEATURES = 1 << 14

_SPARSE = "struct<v:struct<type:tinyint,size:int,indices:array<int>,values:array<double>>>"


def term_counts(df: DataFrame, tokens_col: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Adds ``_idx`` (sorted bucket ids) and ``_tf`` (counts) from a token array."""
    htf = HashingTF(inputCol=tokens_col, outputCol="_vec", numFeatures=num_features)
    out = htf.transform(df.withColumn(tokens_col, F.coalesce(F.col(tokens_col), F.array().cast("array<string>"))))
    parsed = F.from_json(F.to_json(F.struct(F.col("_vec").alias("v"))), _SPARSE)
    return out.withColumn("_sp", parsed).select(
        *[c for c in df.columns],
        F.col("_sp.v.indices").alias("_idx"),
        F.transform(F.col("_sp.v.values"), lambda x: x.cast("long")).alias("_tf"),
    )


def tfidf(df: DataFrame, id_col: str, tokens_col: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """``(id, bucket, tf, weight)`` for each distinct id and bucket with tf > 0.

    Document frequencies are one ``groupBy(bucket)``; the record count N rides
    along as bucket -1 (every record contributes one row to it), so the IDF
    table of at most ``num_features + 1`` rows is built with a window over that
    bounded table and broadcast to the term rows.
    """
    counted = term_counts(df.select(id_col, tokens_col), tokens_col, num_features)
    per_record = counted.select(id_col, "_idx", "_tf").dropDuplicates([id_col])
    rows = per_record.select(
        id_col, F.explode(F.arrays_zip(F.col("_idx").alias("bucket"), F.col("_tf").alias("tf"))).alias("_z")
    ).select(id_col, F.col("_z.bucket").alias("bucket"), F.col("_z.tf").alias("tf"))
    marks = rows.select("bucket").unionByName(per_record.select(F.lit(-1).alias("bucket")))
    dfreq = marks.groupBy("bucket").agg(F.count(F.lit(1)).alias("_df"))
    n = F.max(F.when(F.col("bucket") == -1, F.col("_df"))).over(Window.partitionBy())
    idf = (
        dfreq.withColumn("_n", n)
        .filter(F.col("bucket") >= 0)
        .select("bucket", F.log((F.col("_n") + 1) / (F.col("_df") + 1)).alias("_idf"))
    )
    return rows.join(F.broadcast(idf), "bucket").select(
        id_col,
        F.col("bucket").cast("int"),
        F.col("tf").cast("long"),
        (F.col("tf") * F.col("_idf")).alias("weight"),
    )


def weighted_sets(df: DataFrame, id_col: str, tokens_col: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """``(id, set)``: per distinct id, the sorted buckets with positive weight
    (buckets present in every record drop out).  Records with an empty set
    are left out."""
    counted = term_counts(df.select(id_col, tokens_col), tokens_col, num_features)
    records = saved(counted.select(id_col, F.col("_idx").alias("set")).dropDuplicates([id_col]), "buckets")
    # A weight is zero exactly where every record holds the bucket.
    held = records.select(F.explode("set").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("_df"))
    total = records.agg(F.count(F.lit(1)).alias("_n"))
    everywhere = held.join(F.broadcast(total), F.col("_df") == F.col("_n")).agg(F.collect_list("bucket").alias("_everywhere"))
    weighted = records.crossJoin(F.broadcast(everywhere)).select(id_col, F.array_except("set", "_everywhere").alias("set"))
    return weighted.where(F.size("set") > 0)
