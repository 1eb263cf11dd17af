"""What one task or one worker holds at a time."""

from __future__ import annotations

import sys
import tracemalloc

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from refinery.operators import clean
from refinery.plans import refine
from refinery.sources import io
from refinery.sources.schemas import CRAWL_SCHEMA, WEB_SCHEMA
from refinery.streaming import jobs as streaming


def test_python_steps_of_a_written_job_get_few_texts_at_a_time(spark, scratch_dir):
    @F.pandas_udf("long")
    def together(ids: pd.Series) -> pd.Series:
        return pd.Series([len(ids)] * len(ids))

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    io.write_jsonl(spark.range(0, 3000, 1, 1).select(together("id").alias("n")), f"{scratch_dir}/out")
    rows = spark.read.schema("n long").json(f"{scratch_dir}/out")
    assert rows.count() == 3000 and rows.agg(F.max("n")).first()[0] <= 500
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_python_steps_of_routed_records_get_few_texts_at_a_time(spark, scratch_dir, monkeypatch):
    @F.pandas_udf("string")
    def together(texts: pd.Series) -> pd.Series:
        return pd.Series([str(len(texts))] * len(texts))

    monkeypatch.setattr(refine, "JOBS_BY_LANG", {"th": lambda df, lexicon, text_col: df.withColumn(text_col, together(text_col))})
    n = 1500 * spark.sparkContext.defaultParallelism
    values = {"doc_id": F.col("id"), "lang_hint": F.lit("th"), "text": F.lit("x")}
    docs = spark.range(n).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in CRAWL_SCHEMA])
    docs.write.parquet(f"{scratch_dir}/crawl_docs.parquet")
    spark.createDataFrame([(1, None, "block", "zzz")], "term_id long, lang string, kind string, term string").write.parquet(f"{scratch_dir}/lexicon_terms.parquet")
    rows = refine.refine_by_lang_hint(spark, scratch_dir)
    assert rows.count() == n and rows.agg(F.max(F.col("text").cast("int"))).first()[0] <= 500


@pytest.mark.parametrize("step, text", [(clean.unescape_html, "&amp;" * 4000), (clean._nfc, "\u1100\u1161\u11a8" * 4000)])
def test_texts_of_a_batch_are_read_one_by_one(step, text):
    batch = pa.array([text] * 500)
    tracemalloc.start()
    try:
        rewritten = step.func(batch)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(rewritten) == 500 and len(rewritten[0].as_py()) == 4000
    assert peak < 500 * sys.getsizeof(text)  # less than the texts of the batch take together


def test_term_searches_of_one_filter_share_a_worker(spark):
    lexicon = spark.createDataFrame([(1, "ja", "block", "zzz"), (2, "ja", "function", "の")], "term_id long, lang string, kind string, term string")
    plan = refine.refine_japanese_df(spark.createDataFrame([], WEB_SCHEMA), lexicon)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2  # the terms, and the entities of the texts kept


def test_streaming_state_is_not_gathered_in_one_task(spark, tables_dir, monkeypatch):
    plans, commit = [], streaming.commit_folder
    monkeypatch.setattr(streaming, "commit_folder", lambda s, df, path: plans.append(df._jdf.queryExecution().logical().toString()) or commit(s, df, path))
    assert streaming.stream_language_counts(spark, tables_dir).count() > 0
    assert plans and all("Repartition 1, false" not in p for p in plans)
