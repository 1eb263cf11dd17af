"""The basic quality gate and the corpus inventory built on it.

The gate is the language-independent part of every cleaning job: length
(50-100,000 characters), mean word length (3-10), symbol-word share (<= 0.1)
and bullet/ellipsis line shares (<= 0.9 / 0.3), followed by whitespace
normalisation.  It is a single narrow projection and filter: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.frames import barrier
from refinery.functions.text import EPS, HSPACE, NOT_WS, count_chars, count_matches, n_words, strip
from refinery.operators import filters
from refinery.operators.dedup_exact import KEY_COLS, with_text_key
from refinery.sources import tables


def basic_gate(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows passing the basic gate, with ``text_col`` whitespace-normalised.

    The shared measures (stripped text, word count) are computed once in a
    projection and the rows pass a generator barrier before the filter, so
    Catalyst cannot inline them back into the condition and evaluate them
    twice.
    """
    cols = df.columns
    t = F.col(text_col)
    s = F.col("_s")
    measured = barrier(
        df.filter(t.isNotNull()).select(
            *cols, strip(t).alias("_s"), n_words(t).alias("_nw"), count_chars(t, NOT_WS).alias("_nn")
        )
    )
    nw = F.col("_nw").cast("double")
    lines = (count_chars(s, r"\n") + 1).cast("double")
    keep = (
        F.length(s).between(50, 100_000)
        & (F.col("_nw") > 0)
        & (F.col("_nn").cast("double") / nw).between(3, 10)
        & (count_matches(t, filters.SYMBOL_WORD).cast("double") / (nw + F.lit(EPS)) <= 0.1)
        & (count_matches(s, filters.BULLET_LINE).cast("double") / lines <= 0.9)
        & (count_matches(s, filters.ELLIPSIS_LINE).cast("double") / lines <= 0.3)
    )
    out = measured.filter(keep).withColumn(text_col, F.regexp_replace(s, f"{HSPACE}+", " "))
    return out.select(*cols)


def corpus_inventory_of(docs: DataFrame) -> DataFrame:
    """Usable distinct text per declared language and source.

    Rows passing the basic gate are cleaned; each distinct cleaned text counts
    once, attributed to its row with the lowest ``doc_id``.  Two shuffles: one of
    fixed-width text digests (pre-aggregated map-side), one of the small
    per-group totals.
    """
    kept = basic_gate(docs.select("doc_id", "lang_hint", "source", "text"))
    keyed = with_text_key(kept.withColumn("chars", F.length("text").cast("long")))
    winners = keyed.groupBy(*KEY_COLS).agg(
        F.min_by(F.struct("lang_hint", "source", "chars"), F.col("doc_id")).alias("w")
    )
    return (
        winners.groupBy(F.col("w.lang_hint").alias("lang_hint"), F.col("w.source").alias("source"))
        .agg(F.count(F.lit(1)).alias("docs"), F.sum("w.chars").alias("chars"))
    )


def corpus_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_inventory_of(tables.crawl_docs(spark, tables_dir))


# DuckDB statement of the basic gate over ``crawl_docs`` (used by several
# reference queries below).
BASIC_GATE_SQL = r"""
WITH base AS (
  SELECT *, regexp_replace(text, '\A[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+\z', '', 'g') AS s,
         regexp_extract_all(text, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+') AS w
  FROM crawl_docs WHERE text IS NOT NULL
), measured AS (
  SELECT *, string_split(s, chr(10)) AS lines FROM base
), judged AS (
  SELECT *,
    length(s) BETWEEN 50 AND 100000 AS k_len,
    (len(w) > 0 AND length(array_to_string(w, '')) / len(w) BETWEEN 3 AND 10) AS k_mwl,
    (len(list_filter(w, lambda x: contains(x, '#') OR contains(x, '...') OR contains(x, '…'))) / (len(w) + 1e-12)) <= 0.1::DOUBLE AS k_sym,
    (len(list_filter(lines, lambda x: regexp_matches(x, '\A[\t-\r\x1c-\x20\x{85}\p{Z}]*[*·•‧ㆍ]'))) / len(lines) <= 0.9::DOUBLE
     AND len(list_filter(lines, lambda x: regexp_matches(x, '(\.\.\.|…)[\t-\r\x1c-\x20\x{85}\p{Z}]*\z'))) / len(lines) <= 0.3::DOUBLE) AS k_be
  FROM measured
)
SELECT doc_id, shard, source, url, lang_hint,
       regexp_replace(s, '[\x1c-\x20\x{85}\p{Z}]+', ' ', 'g') AS text, crawl_ts, meta
FROM judged WHERE k_len AND k_mwl AND k_sym AND k_be
"""

CORPUS_INVENTORY_SQL = f"""
WITH gated AS ({BASIC_GATE_SQL}),
firsts AS (
  SELECT text, arg_min(struct_pack(l := lang_hint, s := source), doc_id) AS w
  FROM gated GROUP BY text
)
SELECT w.l AS lang_hint, w.s AS source, count(*) AS docs, sum(length(text)) AS chars
FROM firsts GROUP BY w.l, w.s
"""
