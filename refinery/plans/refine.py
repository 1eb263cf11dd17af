"""Language cleaning jobs.

Each job is one ``df.transform`` chain: filters on the incoming text, then
rewrites in a fixed order, then (for most languages) a second length check on
the rewritten text.  The whole job is a single narrow stage per input split:
no shuffle, every other column passes through unchanged, and repeated input
rows stay repeated.

Spark would push the final length check below the rewrites, inlining the
whole cleaning chain into the filter and running it twice; a generator
``barrier`` between the two stops that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.lexicon import terms
from refinery.functions.text import normalize_hint
from refinery.operators import filters, html, korean, pii
from refinery.operators.clean import (
    decode_entities_expr,
    normalize_unicode_expr,
    normalize_whitespace_expr,
    reduce_emoticons_expr,
    reduce_japanese_repeats_expr,
    remove_markers_expr,
    remove_repeated_phrases_expr,
    strip_boilerplate_expr,
)
from refinery.plans.dedup_jobs import write_and_read
from refinery.functions.frames import barrier
from refinery.sources import tables
from refinery.sources.schemas import CRAWL_SCHEMA, WEB_SCHEMA


def keep_all(df: DataFrame, conds: list[Column]) -> DataFrame:
    """Rows passing every condition.

    The conditions are evaluated together in one projection, where Spark's
    code generation shares their common parts (the stripped text, the word
    count), and the filter sits behind a barrier so it cannot be folded back.
    """
    cols = df.columns
    flags = [F.coalesce(c, F.lit(False)).alias(f"_k{i}") for i, c in enumerate(conds)]
    judged = barrier(df.select(*cols, *flags))
    cond = F.lit(True)
    for i in range(len(conds)):
        cond = cond & F.col(f"_k{i}")
    return judged.filter(cond).select(*cols)


def rewrite(df: DataFrame, text_col: str, fn: Callable[[Column], Column]) -> DataFrame:
    return df.withColumn(text_col, fn(F.col(text_col)))


def to_prose(df: DataFrame, text_col: str, read_more: list[str]) -> DataFrame:
    """Tagged texts as prose, computed once: later rules read the result inside lambdas, where its Python step can't run."""
    return barrier(rewrite(barrier(df), text_col, lambda c: html.html_to_prose_expr(c, read_more)))


def block_terms(lexicon: DataFrame, langs: list[str]) -> list[str]:
    """Blocklisted terms of the languages plus the terms listed for every language."""
    return terms(lexicon, "block", list(langs) + [None])


# ---------------------------------------------------------------- jobs


def refine_korean_df(df: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    t = F.col(text_col)
    df = rewrite(df.filter(t.isNotNull()), text_col, normalize_unicode_expr)
    df = barrier(df)
    df = keep_all(df, [
        filters.judge_blocklist(t, block_terms(lexicon, ["ko"]))["keep"],
        filters.judge_length(t)["keep"],
        filters.judge_mean_word_length(t, 3, 10)["keep"],
        filters.judge_symbol_ratio(t, 0.1)["keep"],
        filters.judge_bullet_ellipsis(t, 0.9, 0.3)["keep"],
        filters.judge_korean_ratio(t, 0.25)["keep"],
    ])
    df = rewrite(df, text_col, decode_entities_expr)
    df = rewrite(df, text_col, korean.reduce_korean_repeats_expr)
    df = rewrite(df, text_col, normalize_whitespace_expr)
    df = pii.mask_columns(df, pii.EMAIL_URL_RULES + pii.KOREAN_RULES, text_col)
    footers = terms(lexicon, "footer")
    df = rewrite(df, text_col, lambda c: strip_boilerplate_expr(c, footers))
    read_more = terms(lexicon, "read_more", ["ko"])
    df = to_prose(df, text_col, read_more)
    df = rewrite(df, text_col, remove_repeated_phrases_expr)
    return barrier(df).filter(filters.judge_length(text_col)["keep"])


def refine_japanese_df(df: DataFrame, lexicon: DataFrame, text_col: str = "content") -> DataFrame:
    t = F.col(text_col)
    df = keep_all(df.filter(t.isNotNull()), [
        filters.judge_blocklist(t, block_terms(lexicon, ["ja"]))["keep"],
        filters.judge_length(t)["keep"],
        filters.judge_token_mean_length(t, 1, 10)["keep"],
        filters.judge_token_symbol_ratio(t, 0.1)["keep"],
        filters.judge_bullet_ellipsis(t, 0.9, 0.3)["keep"],
        filters.judge_japanese_ratio(t, 0.8)["keep"],
        filters.judge_function_words(t, terms(lexicon, "function", ["ja"]), 1)["keep"],
        filters.judge_separators(t, 0.1)["keep"],
    ])
    df = rewrite(df, text_col, decode_entities_expr)
    df = rewrite(df, text_col, normalize_whitespace_expr)
    df = pii.mask_columns(df, pii.EMAIL_URL_RULES, text_col)
    df = rewrite(df, text_col, reduce_japanese_repeats_expr)
    return rewrite(df, text_col, remove_markers_expr)


def refine_chinese_df(df: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    t = F.col(text_col)
    df = keep_all(df.filter(t.isNotNull()), [
        filters.judge_blocklist(t, block_terms(lexicon, ["zh"]))["keep"],
        filters.judge_length(t)["keep"],
        filters.judge_bullet_ellipsis(t, 0.9, 0.3)["keep"],
        filters.judge_chinese_ratio(t, 0.8)["keep"],
    ])
    df = rewrite(df, text_col, decode_entities_expr)
    df = rewrite(df, text_col, normalize_whitespace_expr)
    df = pii.mask_columns(df, pii.EMAIL_URL_RULES, text_col)
    return barrier(df).filter(filters.judge_length(text_col)["keep"])


def refine_thai_df(df: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    t = F.col(text_col)
    df = keep_all(df.filter(t.isNotNull()), [
        filters.judge_blocklist(t, block_terms(lexicon, ["th"]))["keep"],
        filters.judge_length(t)["keep"],
        filters.judge_mean_word_length(t, 1, 10)["keep"],
        filters.judge_symbol_ratio(t, 0.1)["keep"],
        filters.judge_bullet_ellipsis(t, 0.9, 0.3)["keep"],
        filters.judge_thai_ratio(t, 0.8)["keep"],
    ])
    df = rewrite(df, text_col, decode_entities_expr)
    df = rewrite(df, text_col, normalize_whitespace_expr)
    df = pii.mask_columns(df, pii.EMAIL_URL_RULES, text_col)
    df = rewrite(df, text_col, remove_repeated_phrases_expr)
    stop = terms(lexicon, "stop", ["th"])
    return barrier(df).filter(
        filters.judge_length(text_col)["keep"] & filters.judge_stopword_coverage(text_col, stop, 0.9)["keep"]
    )


def _romance_like(df: DataFrame, lexicon: DataFrame, text_col: str, langs: list[str], pii_rules,
                  ratio: bool) -> DataFrame:
    t = F.col(text_col)
    conds = [
        filters.judge_blocklist(t, block_terms(lexicon, langs))["keep"],
        filters.judge_length(t)["keep"],
        filters.judge_mean_word_length(t, 3, 10)["keep"],
        filters.judge_symbol_ratio(t, 0.1)["keep"],
        filters.judge_bullet_ellipsis(t, 0.9, 0.3)["keep"],
    ]
    if ratio:
        conds.append(filters.judge_romance_ratio(t, 0.2)["keep"])
    df = keep_all(df.filter(t.isNotNull()), conds)
    df = rewrite(df, text_col, decode_entities_expr)
    df = rewrite(df, text_col, reduce_emoticons_expr)
    df = rewrite(df, text_col, normalize_whitespace_expr)
    df = pii.mask_columns(df, pii.EMAIL_URL_RULES + pii_rules, text_col)
    read_more = terms(lexicon, "read_more", langs)
    df = to_prose(df, text_col, read_more)
    df = rewrite(df, text_col, remove_repeated_phrases_expr)
    return barrier(df).filter(filters.judge_length(text_col)["keep"])


ROMANCE_LANGS = ["es", "fr", "pt", "it", "ro"]


def refine_romance_df(df: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """Every one of the five letter-run ratios must reach 0.2."""
    return _romance_like(df, lexicon, text_col, ROMANCE_LANGS, pii.ROMANCE_RULES, ratio=True)


def refine_indonesian_df(df: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    return _romance_like(df, lexicon, text_col, ["id"], pii.INDONESIAN_RULES, ratio=False)


# ---------------------------------------------------------------- queries


def _crawl_job(spark, tables_dir, fn, name, n_output: int | None = None) -> DataFrame:
    docs = tables.crawl_docs(spark, tables_dir)
    out = fn(docs, tables.lexicon_terms(spark, tables_dir))
    return write_and_read(spark, out, name, CRAWL_SCHEMA, n_output)


def refine_korean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _crawl_job(spark, tables_dir, refine_korean_df, "refine_korean")


def refine_chinese(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _crawl_job(spark, tables_dir, refine_chinese_df, "refine_chinese")


def refine_thai(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _crawl_job(spark, tables_dir, refine_thai_df, "refine_thai")


def refine_romance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _crawl_job(spark, tables_dir, refine_romance_df, "refine_romance")


def refine_indonesian(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _crawl_job(spark, tables_dir, refine_indonesian_df, "refine_indonesian")


def refine_japanese(spark: SparkSession, tables_dir: str, n_output: int | None = None) -> DataFrame:
    docs = tables.web_records(spark, tables_dir)
    out = refine_japanese_df(docs, tables.lexicon_terms(spark, tables_dir), "content")
    return write_and_read(spark, out, "refine_japanese", WEB_SCHEMA, n_output)


JOBS_BY_LANG: dict[str, Callable[[DataFrame, DataFrame, str], DataFrame]] = {
    "ko": refine_korean_df,
    "zh": refine_chinese_df,
    "th": refine_thai_df,
    "id": refine_indonesian_df,
    **{lang: refine_romance_df for lang in ROMANCE_LANGS},
}


def refine_by_lang_hint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route each crawl record by its declared language to that language's job
    and write one cleaned corpus per language (``lang=<code>`` folders).
    The corpus is read once, to split it by language.

    Japanese records run the Japanese job on ``text``; languages without a job
    run the basic quality gate.  Returns the union with a ``lang`` column.
    """
    from refinery.plans.quality import basic_gate
    from refinery.sources.io import PYTHON_ROWS
    from refinery.sources.workspace import new_work_dir, settings

    lexicon = tables.lexicon_terms(spark, tables_dir)
    out, routed = new_work_dir(spark, "refine_by_lang_hint"), new_work_dir(spark, "routed-by-language")
    lang = normalize_hint("lang_hint")
    route = F.when(lang.isin([*JOBS_BY_LANG, "ja"]), lang).otherwise("other")
    docs = tables.crawl_docs(spark, tables_dir).withColumns({"lang": lang, "_route": route})
    docs.write.partitionBy("_route").parquet(routed)

    def part(name: str) -> DataFrame:
        """The records of one route: Spark reads their folder only."""
        return spark.read.schema(docs.schema).parquet(routed).filter(F.col("_route") == name).drop("_route")

    parts = [job(part(name), lexicon, "text") for name, job in sorted(JOBS_BY_LANG.items())]
    parts.append(refine_japanese_df(part("ja"), lexicon, "text"))
    parts.append(basic_gate(part("other")).withColumn("lang", F.coalesce("lang", F.lit("und"))))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    with settings(spark, PYTHON_ROWS):
        union.write.partitionBy("lang").mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
