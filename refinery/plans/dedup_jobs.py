"""Deduplication jobs and duplicate reports over the crawl export and web records.

Exact duplicates are found by grouping on a 128-bit text digest; near
duplicates by MinHash signatures (see ``operators.minhash``).  Texts never
travel through a shuffle except in the final step that attaches a decision to
the full rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.text import NOT_WS
from refinery.operators import minhash
from refinery.operators.components import connected_components
from refinery.operators.dedup_exact import KEY_COLS, dedup_exact, with_text_key
from refinery.operators.set_join import containing_sets, distinct_sets
from refinery.sources import tables
from refinery.sources.io import write_jsonl
from refinery.sources.schemas import CRAWL_SCHEMA, TIMESTAMP_FORMAT, WEB_SCHEMA, crawl_schema
from refinery.sources.workspace import cut_lineage, new_work_dir


def drop_ids(df: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``df`` whose id is not in ``ids``.

    The id set is materialised once, so Spark knows its size and picks the join.
    """
    return df.join(cut_lineage(ids), id_col, "left_anti")


def write_and_read(spark: SparkSession, df: DataFrame, name: str, schema, n_output: int | None) -> DataFrame:
    out = new_work_dir(spark, name)
    write_jsonl(df, out, n_output)
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(out)


# ---------------------------------------------------------------- exact


def dedup_exact_corpus(spark: SparkSession, tables_dir: str, n_output: int | None = None) -> DataFrame:
    """One record per distinct text (exact), metadata of the lowest doc_id,
    with ``copies``; written as JSON-lines shards and read back."""
    out = dedup_exact(tables.crawl_docs(spark, tables_dir), "text", "doc_id", "copies")
    schema = crawl_schema().add("copies", "long")
    return write_and_read(spark, out, "dedup_exact_corpus", schema, n_output)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of rows sharing an identical non-null text held by two or more ids."""
    df = tables.crawl_docs(spark, tables_dir).select("doc_id", "source", "text", "crawl_ts")
    keyed = with_text_key(df.filter(F.col("text").isNotNull()))
    g = keyed.groupBy(*KEY_COLS).agg(
        F.min("doc_id").alias("min_doc_id"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("doc_id").alias("n_ids"),
        F.countDistinct("source").alias("n_sources"),
        F.min("crawl_ts").alias("first_ts"),
    )
    return g.filter(F.col("n_ids") >= 2).select("min_doc_id", "n_rows", "n_ids", "n_sources", "first_ts")


def duplicate_report_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: delivered rows, distinct ids, ids with null text, and records
    that survive exact deduplication over the whole table."""
    df = tables.crawl_docs(spark, tables_dir).select("doc_id", "source", "text")
    per_source = df.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("doc_id").alias("n_ids"),
        F.countDistinct(F.when(F.col("text").isNull(), F.col("doc_id"))).alias("n_null"),
    )
    keyed = with_text_key(df)
    kept = (
        keyed.groupBy(*KEY_COLS)
        .agg(F.min_by("source", "doc_id").alias("source"))
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("n_kept"))
    )
    return per_source.join(kept, "source", "left").select(
        "source", "n_rows", "n_ids", "n_null", F.coalesce("n_kept", F.lit(0)).cast("long").alias("n_kept")
    )


def source_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-blank texts delivered by both sources of each source pair.

    Per text, the set of its sources (bounded by the number of sources, not by
    the data) is paired inside the row; pair counts are then summed with
    map-side partial aggregation.
    """
    df = tables.crawl_docs(spark, tables_dir).select("source", "text")
    df = df.filter(F.col("text").rlike(NOT_WS) & F.col("source").isNotNull())
    per_text = with_text_key(df).groupBy(*KEY_COLS).agg(F.array_sort(F.collect_set("source")).alias("s"))
    per_text = per_text.filter(F.size("s") >= 2)
    pairs = per_text.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("s"),
                    lambda a, i: F.transform(
                        F.slice(F.col("s"), i + 2, F.size(F.col("s"))), lambda b: F.struct(a.alias("a"), b.alias("b"))
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.a").alias("source_a"), F.col("p.b").alias("source_b")).agg(
        F.count(F.lit(1)).alias("shared")
    )


def approx_distinct_texts_by_source(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct texts per source (relative standard
    deviation ``rsd``), next to the exact row count."""
    df = tables.crawl_docs(spark, tables_dir).select("source", "text")
    g = df.groupBy("source").agg(
        F.approx_count_distinct("text", rsd).alias("approx_texts"),
        F.count(F.lit(1)).alias("rows"),
        F.count("text").alias("_nonnull"),
    )
    return g.filter(F.col("_nonnull") > 0).select("source", F.col("approx_texts").cast("long"), "rows")


# ---------------------------------------------------------------- near


def shingle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.crawl_docs(spark, tables_dir)
    return df.select("doc_id", minhash.word_shingles("text", 13).alias("shingles"))


def _crawl_signatures(spark, tables_dir) -> DataFrame:
    return minhash.signatures(tables.crawl_docs(spark, tables_dir), "doc_id", "text")


def minhash_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _crawl_signatures(spark, tables_dir)


def minhash_candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    sigs = _crawl_signatures(spark, tables_dir)
    members, cands = minhash.candidate_pairs(sigs, "doc_id")
    out = members.unionByName(cands.select("a", "b"))
    return out.select(F.col("a").alias("doc_id_a"), F.col("b").alias("doc_id_b"))


def similar_pairs(sigs: DataFrame, id_col: str, num_perm: int = 10, threshold: float = 0.8) -> DataFrame:
    """``(a, b, similarity)``: identical-signature members with their
    representative (1.0), and representative pairs meeting the threshold.

    Representative pairs come from a self-join on m-slot subset keys, which
    yields exactly the pairs agreeing in at least m slots: no candidate is
    rejected afterwards, so the work follows the output size.
    """
    g = minhash.groups(sigs, id_col)
    members = g.filter(F.col(id_col) != F.col("rep")).select(
        F.col("rep").alias("a"), F.col(id_col).alias("b"), F.lit(1.0).alias("similarity")
    )
    reps = g.filter(F.col(id_col) == F.col("rep")).select(F.col("rep").alias("_id"), "signature")
    m = minhash.min_agree(num_perm, threshold)
    keyed = reps.select("_id", "signature", F.explode(minhash.subset_keys(F.col("signature"), num_perm, m)).alias("_k"))
    keyed = keyed.repartition("_k")  # both join sides reuse this one exchange
    left = keyed.select(F.col("_id").alias("a"), F.col("signature").alias("sa"), "_k")
    right = keyed.select(F.col("_id").alias("b"), F.col("signature").alias("sb"), "_k")
    pairs = (
        left.join(right, "_k")
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.first("sa").alias("sa"), F.first("sb").alias("sb"))
        .select("a", "b", minhash.agreement(F.col("sa"), F.col("sb")).alias("similarity"))
        .filter(F.col("similarity") >= threshold - 1e-12)
    )
    return members.unionByName(pairs)


def minhash_similar_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = similar_pairs(_crawl_signatures(spark, tables_dir), "doc_id")
    return p.select(F.col("a").alias("doc_id_a"), F.col("b").alias("doc_id_b"), "similarity")


def dedup_minhash(df: DataFrame, id_col: str, text_col: str, shingles_fn=None, num_perm: int = 10,
                  threshold: float = 0.8, seed: int = 1, match_text=None) -> DataFrame:
    """Drop each row that has a near-duplicate partner with a smaller id.

    Repeated rows of one id collapse to one; rows whose text is not matched
    (null, or failing ``match_text``) are kept.  No transitive closure.
    """
    rows = df.dropDuplicates([id_col])
    src = df if match_text is None else df.filter(match_text)
    sigs = minhash.signatures(src, id_col, text_col, shingles_fn, num_perm, seed)
    return drop_ids(rows, minhash.losers(sigs, id_col, num_perm, threshold), id_col)


def dedup_minhash_corpus(spark: SparkSession, tables_dir: str, n_output: int | None = None) -> DataFrame:
    """13-word shingles, 10 slots, drop on 8 equal slots with a lower doc_id;
    written as JSON-lines shards and read back."""
    out = dedup_minhash(tables.crawl_docs(spark, tables_dir), "doc_id", "text")
    return write_and_read(spark, out, "dedup_minhash_corpus", CRAWL_SCHEMA, n_output)


def dedup_minhash_char_ja(spark: SparkSession, tables_dir: str, n_output: int | None = None) -> DataFrame:
    """Japanese records: 32-character shingles; empty content never matches."""
    df = tables.web_records(spark, tables_dir)
    out = dedup_minhash(
        df, "rec_id", "content", lambda t: minhash.char_shingles(t, 32), match_text=F.length("content") > 0
    )
    return write_and_read(spark, out, "dedup_minhash_char_ja", WEB_SCHEMA, n_output)


def near_duplicate_rate_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each source's documents having a near duplicate anywhere."""
    df = tables.crawl_docs(spark, tables_dir).filter(F.col("text").isNotNull())
    docs = df.select("doc_id", "source").dropDuplicates(["doc_id"])
    sigs = minhash.signatures(df, "doc_id", "text")
    dup = minhash.matched(sigs, "doc_id").withColumn("_dup", F.lit(1))
    j = docs.join(dup, "doc_id", "left")
    return j.groupBy("source").agg(
        F.count(F.lit(1)).alias("docs"),
        (F.count("_dup") / F.count(F.lit(1))).alias("dup_rate"),
    )


def near_duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of documents joined by near-duplicate pairs, over any number of them, with size and sources."""
    docs = tables.crawl_docs(spark, tables_dir).filter(F.col("text").isNotNull())
    family = connected_components(minhash.links(minhash.signatures(docs, "doc_id", "text"), "doc_id"))
    members = docs.select(F.col("doc_id").alias("id"), "source").distinct().join(family, "id")
    return members.groupBy(F.col("root").alias("cluster_id")).agg(
        F.countDistinct("id").alias("docs"), F.sort_array(F.collect_set("source")).alias("sources")
    )


# ---------------------------------------------------------------- reference statements

DEDUP_EXACT_CORPUS_SQL = """
WITH g AS (SELECT text, min(doc_id) AS m, count(*) AS copies FROM crawl_docs GROUP BY text)
SELECT DISTINCT c.doc_id, c.shard, c.source, c.url, c.lang_hint, c.text, c.crawl_ts, c.meta, g.copies
FROM crawl_docs c JOIN g ON c.doc_id = g.m
"""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT min(doc_id) AS min_doc_id, count(*) AS n_rows, count(DISTINCT doc_id) AS n_ids,
       count(DISTINCT source) AS n_sources, min(crawl_ts) AS first_ts
FROM crawl_docs WHERE text IS NOT NULL GROUP BY text HAVING count(DISTINCT doc_id) >= 2
"""

DUPLICATE_REPORT_BY_SOURCE_SQL = """
WITH p AS (
  SELECT source, count(*) AS n_rows, count(DISTINCT doc_id) AS n_ids,
         count(DISTINCT CASE WHEN text IS NULL THEN doc_id END) AS n_null
  FROM crawl_docs GROUP BY source),
k AS (SELECT arg_min(source, doc_id) AS source FROM crawl_docs GROUP BY text),
kk AS (SELECT source, count(*) AS n_kept FROM k GROUP BY source)
SELECT p.source, n_rows, n_ids, n_null, coalesce(n_kept, 0) AS n_kept FROM p LEFT JOIN kk USING (source)
"""

SOURCE_OVERLAP_SQL = r"""
WITH d AS (SELECT DISTINCT source, text FROM crawl_docs
           WHERE regexp_matches(text, '[^\t-\r\x1c-\x20\x{85}\p{Z}]'))
SELECT a.source AS source_a, b.source AS source_b, count(*) AS shared
FROM d a JOIN d b ON a.text = b.text AND a.source < b.source GROUP BY ALL
"""

SHINGLE_DOCUMENTS_SQL = r"""
WITH w AS (SELECT doc_id, text, regexp_extract_all(text, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+') AS w FROM crawl_docs)
SELECT doc_id,
  CASE WHEN text IS NULL THEN NULL
       WHEN len(w) < 13 THEN []::VARCHAR[]
       ELSE list_transform(range(1, len(w) - 11), lambda i: array_to_string(w[i:i + 12], '_')) END AS shingles
FROM w
"""


# ---------------------------------------------------------------- excerpts


def contained_documents(spark: SparkSession, tables_dir: str, percent: int = 80) -> DataFrame:
    """Documents that lie almost wholly inside a longer one, such as excerpts and teasers.

    A document is contained when a larger set of 13-word shingles holds at least ``percent`` of its own. Every such
    pair counts. ``container_id`` has the highest share, then the larger set, then the lower id. Shingles are compared by a 64-bit
    hash. Null texts, and texts of fewer than 13 words, take no part.
    """
    docs = tables.crawl_docs(spark, tables_dir).select("doc_id", "text").dropDuplicates(["doc_id"])
    shingles = minhash.word_shingles("text", 13)
    sets = docs.select("doc_id", F.array_distinct(F.transform(shingles, lambda s: F.xxhash64(s))).alias("set"))
    different, members = distinct_sets(sets, "doc_id")
    copies = members.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    inside = containing_sets(different, percent).join(copies.withColumnRenamed("key", "b"), "b")
    best = F.max(F.struct("share", "size_b", (-F.col("b")).alias("first"))).alias("best")
    judged = inside.groupBy(F.col("a").alias("key")).agg(best, F.sum("copies").alias("containers"))
    return members.join(judged, "key").select(
        F.col("id").alias("doc_id"), (-F.col("best.first")).alias("container_id"), F.col("best.share").alias("share"), "containers"
    )


CONTAINED_DOCUMENTS_SQL = SHINGLE_DOCUMENTS_SQL.replace("WITH w", "WITH docs AS (WITH w", 1) + """),
s AS (SELECT DISTINCT doc_id, unnest(shingles) AS shingle FROM docs),
n AS (SELECT doc_id, count(*) AS size FROM s GROUP BY doc_id),
p AS (SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared FROM s a JOIN s b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL),
i AS (SELECT a, b, shared / na.size AS share, nb.size AS size_b
      FROM p JOIN n na ON na.doc_id = a JOIN n nb ON nb.doc_id = b WHERE nb.size > na.size AND 5 * shared >= 4 * na.size)
SELECT a, arg_max(b, (share, size_b, -b)), max(share), count(*) FROM i GROUP BY a
"""
