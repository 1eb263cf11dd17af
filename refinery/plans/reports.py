"""Corpus reports: why documents are dropped, which scripts sources carry,
and HTML pages turned into corpus documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.lexicon import present, terms
from refinery.operators import filters, html, pii
from refinery.operators.quantiles import exact_quantiles
from refinery.operators.clean import normalize_unicode_expr, normalize_whitespace_expr
from refinery.functions.frames import barrier
from refinery.plans.refine import block_terms
from refinery.sources import tables


def filter_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, rows stopped at each stage of the Korean job's filters.

    Every row gets the first failing check on its Unicode-normalised text
    (``null_text`` for null text, ``kept`` when all pass); counts are summed
    with map-side partial aggregation.
    """
    docs = tables.crawl_docs(spark, tables_dir).select("source", "text")
    block = block_terms(tables.lexicon_terms(spark, tables_dir), ["ko"])
    docs = barrier(docs.withColumn("text", normalize_unicode_expr("text")))
    t = F.col("text")
    checks = [
        ("blocklist", filters.judge_blocklist(t, block)["keep"]),
        ("length", filters.judge_length(t)["keep"]),
        ("mean_word_length", filters.judge_mean_word_length(t, 3, 10)["keep"]),
        ("symbol_ratio", filters.judge_symbol_ratio(t, 0.1)["keep"]),
        ("bullet_ellipsis", filters.judge_bullet_ellipsis(t, 0.9, 0.3)["keep"]),
        ("korean_ratio", filters.judge_korean_ratio(t, 0.25)["keep"]),
    ]
    stage = F.when(t.isNull(), "null_text")
    for name, keep in checks:
        stage = stage.when(~keep, name)
    stage = stage.otherwise("kept")
    return docs.groupBy("source", stage.alias("stage")).agg(F.count(F.lit(1)).alias("rows"))


def blocklist_term_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per blocklist term, the documents that hold it and those that hold no other term.

    Terms that alone drop many documents may be too broad; terms without any are of no use.
    """
    lexicon = tables.lexicon_terms(spark, tables_dir)
    listed = lexicon.filter("kind = 'block' AND term <> ''").select("term").distinct()
    docs = tables.crawl_docs(spark, tables_dir).filter(F.col("text").isNotNull())
    hits = docs.select("doc_id", present(F.col("text"), terms(lexicon, "block")).alias("hits")).dropDuplicates(["doc_id"])
    found = hits.select(F.explode("hits").alias("term"), (F.size("hits") == 1).alias("_alone")).groupBy("term").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if("_alone").alias("sole")
    )
    return listed.join(found, "term", "left").na.fill(0, ["docs", "sole"])


BLOCKLIST_TERM_REPORT_SQL = """
WITH t AS (SELECT DISTINCT term FROM lexicon_terms WHERE kind = 'block' AND term <> ''),
d AS (SELECT DISTINCT doc_id, text FROM crawl_docs WHERE text IS NOT NULL),
h AS (SELECT term, count(*) OVER (PARTITION BY doc_id) AS k FROM d JOIN t ON contains(d.text, t.term))
SELECT t.term, count(h.k) AS docs, count(*) FILTER (h.k = 1) AS sole FROM t LEFT JOIN h USING (term) GROUP BY t.term
"""


def script_profile_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean Hangul, Japanese, Han and Thai ratios of each source's documents."""
    docs = tables.crawl_docs(spark, tables_dir).filter(F.col("text").isNotNull())
    per_doc = docs.select(
        "doc_id",
        "source",
        filters.judge_korean_ratio("text")["korean_ratio"].alias("korean"),
        filters.judge_japanese_ratio("text")["japanese_ratio"].alias("japanese"),
        filters.judge_chinese_ratio("text")["chinese_ratio"].alias("chinese"),
        filters.judge_thai_ratio("text")["thai_ratio"].alias("thai"),
    ).dropDuplicates(["doc_id"])
    return per_doc.groupBy("source").agg(
        F.count(F.lit(1)).alias("docs"),
        F.avg("korean").alias("korean"),
        F.avg("japanese").alias("japanese"),
        F.avg("chinese").alias("chinese"),
        F.avg("thai").alias("thai"),
    )


PERCENTS = {"p01": 1, "p05": 5, "p50": 50, "p95": 95, "p99": 99}


def filter_measures_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the measure of each quality filter is spread over the documents of every declared language.

    A threshold set between two of these values drops or keeps a known share. Every value belongs to a document.
    """
    docs = tables.crawl_docs(spark, tables_dir).filter(F.col("text").isNotNull())
    layout = filters.judge_bullet_ellipsis("text")
    measures = {
        "n_chars": filters.judge_length("text")["n_chars"],
        "mean_word_len": filters.judge_mean_word_length("text")["mean_word_len"],
        "symbol_ratio": filters.judge_symbol_ratio("text")["symbol_ratio"],
        "bullet_ratio": layout["bullet_ratio"],
        "ellipsis_ratio": layout["ellipsis_ratio"],
    }
    lang = F.lower(F.regexp_extract("lang_hint", r"\A[^-_]*", 0))
    # Rows of one document are copies, so any of them will do; no text is shuffled.
    per_doc = docs.select("doc_id", F.struct(lang.alias("lang"), *[m.cast("double").alias(n) for n, m in measures.items()]).alias("m"))
    per_doc = per_doc.groupBy("doc_id").agg(F.min("m").alias("m"))
    values = F.explode(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(f"m.{n}").alias("value")) for n in measures]))
    rows = per_doc.select(F.col("m.lang").alias("lang"), values.alias("v")).select("lang", "v.*")
    return exact_quantiles(rows, ["lang", "measure"], "value", PERCENTS)


def filter_measures_by_language_sql() -> str:
    """The same from the statements of the single filters, values put in order group by group."""
    from refinery.plans import judgements

    reached = ", ".join(f"min(value) FILTER (WHERE 100 * place >= {p} * docs) AS {name}" for name, p in PERCENTS.items())
    return f"""
WITH docs AS (SELECT DISTINCT doc_id, lower(regexp_extract(lang_hint, '^[^-_]*')) AS lang FROM crawl_docs WHERE text IS NOT NULL),
a AS ({judgements.FILTER_LENGTH_SQL}), b AS ({judgements.MEAN_WORD_LENGTH_SQL}),
c AS ({judgements.SYMBOL_RATIO_SQL}), d AS ({judgements.BULLET_ELLIPSIS_SQL}),
v AS (
  SELECT doc_id, 'n_chars' AS measure, n_chars::DOUBLE AS value FROM a UNION SELECT doc_id, 'mean_word_len', mean_word_len FROM b
  UNION SELECT doc_id, 'symbol_ratio', symbol_ratio FROM c UNION SELECT doc_id, 'bullet_ratio', bullet_ratio FROM d
  UNION SELECT doc_id, 'ellipsis_ratio', ellipsis_ratio FROM d),
r AS (
  SELECT lang, measure, value, row_number() OVER (PARTITION BY lang, measure ORDER BY value) AS place, count(*) OVER (PARTITION BY lang, measure) AS docs
  FROM docs JOIN v USING (doc_id) WHERE value IS NOT NULL)
SELECT lang, measure, max(docs) AS docs, {reached} FROM r GROUP BY lang, measure
"""


def html_to_prose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched page's body as prose (null bodies stay null)."""
    pages = tables.html_pages(spark, tables_dir)
    lexicon = tables.lexicon_terms(spark, tables_dir)
    read_more = terms(lexicon, "read_more")
    return pages.select("page_id", "url", "lang_hint", html.html_to_prose_expr("html", read_more).alias("text"))


def html_pages_to_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages fetched with status 200 as corpus documents: prose, whitespace
    normalised, e-mails and URLs masked, length-checked."""
    pages = tables.html_pages(spark, tables_dir).filter((F.col("http_status") == 200) & F.col("html").isNotNull())
    lexicon = tables.lexicon_terms(spark, tables_dir)
    read_more = terms(lexicon, "read_more")
    docs = pages.select(
        F.col("page_id").alias("doc_id"),
        F.regexp_extract("url", r"^[a-z]+://([^/:]+)", 1).alias("source"),
        "url",
        "lang_hint",
        normalize_whitespace_expr(html.html_to_prose_expr("html", read_more)).alias("text"),
        F.col("fetched_ts").alias("crawl_ts"),
    )
    docs = pii.mask_columns(docs, pii.EMAIL_URL_RULES, "text")
    return barrier(docs).filter(filters.judge_length("text")["keep"])


def filter_drop_report_sql() -> str:
    """DuckDB statement of the drop report (same stages, same order)."""
    ws = r"\t-\r\x1c-\x20\x{85}\p{Z}"
    strip = rf"regexp_replace(t, '\A[{ws}]+|[{ws}]+\z', '', 'g')"
    words = rf"regexp_extract_all(t, '[^{ws}]+')"
    dense = r"length(regexp_replace(t, '[ \t\n\r\f\x0B]', '', 'g'))"
    return rf"""
WITH terms AS (SELECT list(DISTINCT term) AS b FROM lexicon_terms
               WHERE kind = 'block' AND (lang = 'ko' OR lang IS NULL) AND term <> ''),
n AS (SELECT source, regexp_replace(nfc_normalize(text), '[ᄀ-ᇿ]', '', 'g') AS t FROM crawl_docs),
m AS (
  SELECT source, t, {strip} AS s, {words} AS w, string_split({strip}, chr(10)) AS lines,
         len(list_filter(b, lambda x: contains(t, x))) AS hits
  FROM n, terms),
j AS (
  SELECT source,
    CASE WHEN t IS NULL THEN 'null_text'
         WHEN hits > 0 THEN 'blocklist'
         WHEN NOT coalesce(length(s) BETWEEN 50 AND 100000, false) THEN 'length'
         WHEN NOT coalesce(len(w) > 0 AND length(array_to_string(w, '')) / len(w) BETWEEN 3 AND 10, false)
           THEN 'mean_word_length'
         WHEN NOT (len(list_filter(w, lambda x: contains(x, '#') OR contains(x, '...') OR contains(x, '…')))
                   / (len(w) + 1e-12) <= 0.1::DOUBLE) THEN 'symbol_ratio'
         WHEN NOT (len(list_filter(lines, lambda x: regexp_matches(x, '\A[{ws}]*[*·•‧ㆍ]'))) / len(lines) <= 0.9::DOUBLE
                   AND len(list_filter(lines, lambda x: regexp_matches(x, '(\.\.\.|…)[{ws}]*\z'))) / len(lines)
                       <= 0.3::DOUBLE) THEN 'bullet_ellipsis'
         WHEN NOT ((length(t) - length(regexp_replace(t, '[ㄱ-힣]', '', 'g'))) / ({dense} + 1e-12) >= 0.25::DOUBLE)
           THEN 'korean_ratio'
         ELSE 'kept' END AS stage
  FROM m)
SELECT source, stage, count(*) AS rows FROM j GROUP BY ALL
"""
