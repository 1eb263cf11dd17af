"""Very long texts, stopped runs, many files and look-alike numbers."""

from __future__ import annotations

import os
import re
import time

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from refinery.functions.text import strip
from refinery.operators import minhash, pii
from refinery.plans import dedup_jobs
from refinery.sources.io import read_jsonl_targets
from refinery.streaming import jobs as streaming
from tests.helpers import multiset


def test_long_runs_take_linear_time(spark):
    n = 100_000
    texts = ["a.com" + "/b" * n, "a" * n, "a" + " " * n + "b ", "x" * n + "@y"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    begin = time.monotonic()
    rows = df.select("text", strip("text").alias("s"), pii.mask("text", pii.EMAIL_URL_RULES)["n_url"].alias("n")).collect()
    assert time.monotonic() - begin < 30
    assert [r.n for r in rows] == [1, 0, 0, 0]
    assert [r.s for r in rows] == [t.strip() for t in texts]


def test_character_windows_are_whole_characters(spark):
    text = "a\U0001f600b\nc\U0001f600" * 50
    df = spark.createDataFrame([(text,), ("abc",), (None,)], "t string")
    rows = [r[0] for r in df.select(minhash.char_shingles("t", 32)).collect()]
    assert rows == [[text[i : i + 32] for i in range(len(text) - 31)], [], None]


def test_different_short_texts_have_different_signatures(spark):
    df = spark.range(300_000).select("id", F.concat(F.lit("text "), "id").alias("text"))
    sigs = minhash.signatures(df, "id", "text")
    assert minhash.losers(sigs, "id").count() == 0


def test_streams_read_a_folder_of_files_like_one_file(spark, tables_dir, scratch_dir):
    docs = spark.read.parquet(os.path.join(tables_dir, "crawl_docs.parquet"))
    docs.repartition(5).write.parquet(f"{scratch_dir}/crawl_docs.parquet")
    for job in (streaming.stream_quality_gate, streaming.stream_language_counts):
        assert multiset(job(spark, scratch_dir).collect()) == multiset(job(spark, tables_dir).collect())


def test_lines_must_be_objects(spark, scratch_dir):
    for name, line in (("good", '{"id": 1}\n\n {"id": null}'), ("list", '[{"id": 1}, {"id": 2}]'), ("word", "id"), ("torn", '{"id": 1')):
        with open(f"{scratch_dir}/{name}.jsonl", "w") as f:
            f.write(line)
    assert [r.id for r in read_jsonl_targets(spark, scratch_dir, ["good.jsonl"], "id int").collect()] == [1, None]
    for name in ("list", "word", "torn"):
        with pytest.raises((PySparkException, Py4JJavaError)):
            read_jsonl_targets(spark, scratch_dir, [f"{name}.jsonl"], "id int").collect()


# All numbers are made up for the test.
ROMANCE = {
    "4000 1234 5678 9010": "crd", "4000123456789010": "crd", "5100-1234-5678-9010": "crd", "340012345678901": "crd",
    "12345678Z": "rrn", "X1234567L": "rrn", "RSSMRA85T10A562S": "rrn", "185127512345644": "rrn", "1850101123456": "rrn",
    "2850101123456": "rrn", "+34612345678": "tel", "612345678": "tel", "+33 6 12 34 56 78": None, "0612345678": "tel", "912345678": "tel",
}
INDONESIAN = {"3171011203900001": "rrn", "5171015203900001": "rrn", "900101-14-5678": "rrn", "4000123456789010": "crd", "+62 812 3456 7890": "tel", "1234567890": "acc"}


@pytest.mark.parametrize(("rules", "cases"), [(pii.ROMANCE_RULES, ROMANCE), (pii.INDONESIAN_RULES, INDONESIAN)])
def test_each_number_has_its_kind(spark, rules, cases):
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    marked = [r[0] for r in df.select(pii.mask("t", rules, mode="redact")["text"]).collect()]
    kinds = {t: m[1] if (m := re.fullmatch(r"<\|(\w+)_start\|><\|\w+_end\|>", x)) else None for t, x in zip(cases, marked, strict=True)}
    assert {t: k for t, k in kinds.items() if cases[t]} == {t: k for t, k in cases.items() if k}


def test_clusters_join_all_pairs(spark, tables_dir):
    pairs = dedup_jobs.minhash_similar_pairs(spark, tables_dir).collect()
    root: dict[int, int] = {}

    def find(i):
        while root.setdefault(i, i) != i:
            i = root[i]
        return i

    for p in pairs:
        low, high = sorted((find(p.doc_id_a), find(p.doc_id_b)))
        root[high] = low
    sizes: dict[int, int] = {}
    for i in root:
        sizes[find(i)] = sizes.get(find(i), 0) + 1
    assert {r.cluster_id: r.docs for r in dedup_jobs.near_duplicate_clusters(spark, tables_dir).collect()} == sizes
