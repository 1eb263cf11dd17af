"""Laws and bounds of the jobs that have no exact reference statement."""

from __future__ import annotations

import math
import re
from itertools import combinations

from pyspark.sql import functions as F

from refinery.operators import minhash
from refinery.plans import (
    dedup_jobs,
    language_jobs,
    refine,
    reports,
    sampling,
    splitting,
)
from refinery.sources import tables


def test_approx_distinct_within_bound(spark, tables_dir):
    got = {r.source: (r.approx_texts, r.rows) for r in dedup_jobs.approx_distinct_texts_by_source(spark, tables_dir).collect()}
    df = tables.crawl_docs(spark, tables_dir)
    exact = {r.source: (r.n, r.rows) for r in df.groupBy("source").agg(
        F.countDistinct("text").alias("n"), F.count(F.lit(1)).alias("rows")).filter("n > 0").collect()}
    assert set(got) == set(exact)
    within = sum(abs(got[s][0] - n) <= 0.05 * n for s, (n, _) in exact.items())
    assert within >= 0.95 * len(exact)
    assert all(got[s][1] == rows for s, (_, rows) in exact.items())


def test_candidate_pairs_bound(spark, tables_dir):
    sigs = minhash.signatures(tables.crawl_docs(spark, tables_dir), "doc_id", "text").collect()
    cands = {(r.doc_id_a, r.doc_id_b) for r in dedup_jobs.minhash_candidate_pairs(spark, tables_dir).collect()}
    rep = {}
    for r in sorted(sigs, key=lambda r: r.doc_id):
        rep.setdefault(tuple(r.signature), r.doc_id)
    reps = [(d, s) for s, d in rep.items()]
    agree3 = 0
    for (a, sa), (b, sb) in combinations(reps, 2):
        n = sum(x == y for x, y in zip(sa, sb))
        agree3 += n >= 3
        if n >= 8:
            assert (min(a, b), max(a, b)) in cands
    members = sum(1 for r in sigs if rep[tuple(r.signature)] != r.doc_id)
    assert len(cands) - members <= 5 * agree3 + len(sigs)
    assert all(a < b for a, b in cands)


def test_sample_corpus_share(spark, tables_dir):
    df = tables.crawl_docs(spark, tables_dir)
    n = df.select("doc_id").distinct().count()
    kept = sampling.sample_corpus(spark, tables_dir).count()
    share = kept / df.count()
    assert abs(share - 0.1) <= 3 * math.sqrt(0.09 / n)


def test_detected_languages_laws(spark, tables_dir):
    det = language_jobs.detect_languages(spark, tables_dir).collect()
    labels = {r.lang for r in tables.lang_samples(spark, tables_dir).select("lang").distinct().collect()}
    assert len(det) == tables.crawl_docs(spark, tables_dir).count()
    for r in det:
        codes = r.detectedLang.split()
        assert len(codes) <= 3 and set(codes) <= labels


def test_chunks_concatenate_to_books(spark, tables_dir):
    books = {}
    for r in tables.book_texts(spark, tables_dir).collect():
        books.setdefault(r.book_id, []).append(r.text)
    for job in (splitting.chunk_documents, splitting.split_books_no_limits):
        rows = job(spark, tables_dir).filter(F.col("id").isNotNull()).collect()
        per_book = {}
        for r in sorted(rows, key=lambda r: (r.id.rsplit("-", 1)[0], r.part)):
            per_book.setdefault(r.id.rsplit("-", 1)[0], []).append(r.text)
        for bid, parts in per_book.items():
            assert "".join(parts) in books[bid]
            assert all(p for p in parts)


def test_cleaning_job_outputs(spark, tables_dir):
    out = refine.refine_chinese(spark, tables_dir).collect()
    email = re.compile(r"[A-Za-z0-9.+_\-]+@[A-Za-z0-9.+_\-]+\.[A-Za-z]+")
    for r in out:
        stripped = r.text.strip()
        assert 50 <= len(stripped) <= 100_000
        unmasked = re.sub(r"<\|(\w+)_start\|>.*?<\|\1_end\|>", "", r.text)
        assert not email.search(unmasked)


def test_filter_drop_report_sums_to_input(spark, tables_dir):
    rep = reports.filter_drop_report(spark, tables_dir).groupBy("source").agg(F.sum("rows").alias("n"))
    src = tables.crawl_docs(spark, tables_dir).groupBy("source").count()
    assert {r.source: r.n for r in rep.collect()} == {r.source: r["count"] for r in src.collect()}
