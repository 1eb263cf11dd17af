"""Splitting jobs: sentences, paragraphs, word-limited chunks, line chunks and
Japanese tokens.  Each is a per-row array expression and an explode: the
number of output rows grows with the text, and no shuffle is needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators import split
from refinery.sources import tables


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.crawl_docs(spark, tables_dir).select("doc_id", "text")
    return df.select("doc_id", F.posexplode(split.sentences("text")).alias("pos", "sentence")).select(
        "doc_id", F.col("pos").cast("int"), "sentence"
    )


def split_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.book_texts(spark, tables_dir).select("book_id", "title", "text")
    out = split.explode_parts(df, split.paragraphs("text", use_eos=True))
    return out.select("book_id", "title", "part", "text")


def chunk_books(df: DataFrame, min_words: int, max_words: int, use_eos: bool = True) -> DataFrame:
    """Books cut into chunks with ``id = book_id-part`` (null without a book id)."""
    out = split.explode_parts(df, split.chunks("text", min_words, max_words, use_eos))
    return split.with_part_id(out, "book_id").select("id", "part", "title", "lang", "text")


def chunk_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chunk_books(tables.book_texts(spark, tables_dir), 200, 1000)


def split_books_no_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chunk_books(tables.book_texts(spark, tables_dir), 0, 0)


def sample_line_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split.sample_line_chunks(tables.crawl_docs(spark, tables_dir).select("doc_id", "text"))


def tokenize_japanese(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = tables.web_records(spark, tables_dir)
    return df.select("rec_id", split.tokenize_japanese("content").alias("tokens"))


_WS = r"\t-\r\x1c-\x20\x{85}\p{Z}"

# Reference statement for sentence splitting: line pieces, then pieces after
# '.', '!' or '?' followed by one whitespace character (RE2 has no
# look-behind, so the mark is kept with a split on the whitespace alone).
SPLIT_SENTENCES_SQL = rf"""
WITH lines AS (
  SELECT doc_id, regexp_split_to_array(text, '\r\n|\n|\t|\x0B|\f') AS ls FROM crawl_docs WHERE text IS NOT NULL
), pieces AS (
  SELECT doc_id,
    flatten(list_transform(ls, lambda l:
      list_transform(regexp_split_to_array(regexp_replace(l, '([.!?])[{_WS}]', '\1' || chr(1), 'g'), chr(1)), lambda x: x))) AS ps
  FROM lines
)
SELECT doc_id, CAST(pos - 1 AS INTEGER) AS pos, ps[pos] AS sentence
FROM pieces, range(1, len(ps) + 1) t(pos)
"""

# RE2 has no class subtraction, so "other letters and digits" is written as
# negated classes.
_KANA = "ぁ-ゟ゠-ヿㇰ-ㇿｦ-ﾟ"
TOKEN_RE2 = (
    rf"[\p{{Han}}々]+|[ぁ-ゟ]+|[゠-ヿㇰ-ㇿｦ-ﾟ]+"
    rf"|(?:[^\P{{L}}\p{{Han}}々{_KANA}]|[^\P{{N}}\p{{Han}}々{_KANA}])+"
    rf"|[^{_WS}\p{{L}}\p{{N}}\p{{Han}}々{_KANA}]+"
)

TOKENIZE_JAPANESE_SQL = f"""
SELECT rec_id, regexp_extract_all(content, '{TOKEN_RE2}') AS tokens FROM web_records
"""
