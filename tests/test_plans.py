"""Plan checks: no cartesian products, no row-at-a-time Python, pruned scans,
and no repeated cleaning chain."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from refinery.operators import minhash
from refinery.plans import dedup_jobs, quality, refine, token_sets
from refinery.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: quality.corpus_inventory(s, d),
        lambda s, d: dedup_jobs.minhash_similar_pairs(s, d),
        lambda s, d: minhash.losers(minhash.signatures(tables.crawl_docs(s, d), "doc_id", "text"), "doc_id"),
        lambda s, d: token_sets.token_similarity_pairs(s, d),
        lambda s, d: dedup_jobs.source_overlap(s, d),
        lambda s, d: refine.refine_korean_df(tables.crawl_docs(s, d), tables.lexicon_terms(s, d)),
    ],
)
def test_no_cartesian_or_row_udf(spark, tables_dir, build):
    p = plan(build(spark, tables_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in p


def test_filters_reach_the_scan(spark, tables_dir):
    df = tables.crawl_docs(spark, tables_dir).filter(F.col("shard") == 0).select("doc_id")
    assert "PushedFilters: [IsNotNull(shard), EqualTo(shard,0)]" in plan(df)


def test_final_length_check_does_not_rerun_cleaning(spark, tables_dir):
    df = refine.refine_chinese_df(tables.crawl_docs(spark, tables_dir), tables.lexicon_terms(spark, tables_dir))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # The entity decoder runs once (one Python evaluation node).
    assert optimized.count("unescape_html") == 1
