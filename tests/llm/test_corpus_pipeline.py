"""The stages from documents to packed sequences."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.saved(stage(spark, docs, odd_dir), "stage")
        assert out.columns == docs.columns and out.schema.simpleString() == docs.schema.simpleString()
        assert 0.3 * docs.count() < out.count() <= docs.count()
        docs = out
    packed = corpus_pipeline.pack_sequences(spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_one_shared_template_window_is_no_leak(spark, scratch_dir):
    """Invented question and texts."""
    asked = "In 1912 the Treaty of London between Britain and France ended a long quarrel over fishing rights near the coast. Which king signed it first?"
    spark.createDataFrame([(0, asked)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    texts = [
        "In 1648 the Peace of Prague between Sweden and Poland brought calm to many towns.",
        asked.replace("1912", "1730").replace("London", "Madrid").replace("France", "Spain"),
        "We read that in 1912 the Treaty of London between Britain and France was news.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir).collect()] == [0]


def test_other_columns_pass_unchanged(spark, odd_dir):
    """Names that the operators use for their own columns, and no column for the length."""
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text", *[F.lit(7).alias(c) for c in ("personal", "score", "predicted", "hash")])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd_dir)
        assert out.schema.simpleString() == docs.schema.simpleString()
        assert out.select("personal", "score", "predicted", "hash").distinct().collect() == [(7, 7, 7, 7)]


def test_stages_take_empty_tables(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0
