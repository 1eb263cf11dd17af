"""Restarts, idempotence, streaming and file round trips."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from refinery.operators.language import train
from refinery.plans import language_jobs
from refinery.sources import io, tables
from refinery.sources.schemas import CRAWL_SCHEMA
from refinery.streaming import jobs as streaming
from tests.helpers import multiset


@pytest.fixture(scope="module")
def sharded(spark, tables_dir):
    """The crawl export spread over three shards (rows reassigned by the test)."""
    return tables.crawl_docs(spark, tables_dir).withColumn("shard", (F.col("doc_id") % 3).cast("int")).cache()


def _stage_files(spark, df, folder, n):
    for i in range(n):
        df.filter(F.col("doc_id") % n == i).write.parquet(f"{folder}/f{i}")
    return [f"{folder}/f{i}" for i in range(n)]


def test_write_jsonl_shards(spark, tables_dir, scratch_dir):
    docs = tables.crawl_docs(spark, tables_dir)
    io.write_jsonl(docs, f"{scratch_dir}/out", 3)
    files = [f for f in glob.glob(f"{scratch_dir}/out/part-*") if os.path.getsize(f) > 0]
    assert len(files) == 3
    line = open(files[0], encoding="utf-8").readline()
    obj = json.loads(line)
    assert set(obj) == set(CRAWL_SCHEMA.fieldNames())
    raw = "".join(open(f, encoding="utf-8").read() for f in files)
    assert "\\u" not in raw.replace("\\\\u", "")
    assert '"text":null' in raw or docs.filter(F.col("text").isNull()).count() == 0
    back = io.read_jsonl_targets(spark, scratch_dir, ["out"], CRAWL_SCHEMA)
    assert multiset(back.collect()) == multiset(docs.collect())


def test_reader_fails_on_malformed_line(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/1")
    with open(f"{scratch_dir}/1/a.jsonl", "w") as f:
        f.write('{"doc_id": 1, "text": "ok"}\nnot json\n')
    with pytest.raises(Exception):
        io.read_jsonl_targets(spark, scratch_dir, [1], CRAWL_SCHEMA).collect()


def test_write_dest_modes(spark, tables_dir, scratch_dir):
    web = tables.web_records(spark, tables_dir)
    dest = {"format": "parquet", "name": f"{scratch_dir}/d", "partitions": 2}
    io.write_dest(web, dest)
    assert len(glob.glob(f"{scratch_dir}/d/part-*.parquet")) == 2
    with pytest.raises(Exception):
        io.write_dest(web, dest)
    io.write_dest(web, {**dest, "mode": "ignore"})
    io.write_dest(web, {**dest, "mode": "append"})
    assert spark.read.parquet(dest["name"]).count() == 2 * web.count()


def test_language_model_held_out_accuracy(spark):
    samples = tables.lang_samples(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    model = train(language_jobs.training_rows(samples))
    from refinery.operators.language import predict_texts

    held = language_jobs.heldout_rows(samples).collect()
    langs, scores = predict_texts(model, [r.text for r in held])
    acc = sum(a == r.lang for a, r in zip(langs, held)) / len(held)
    assert acc >= 0.9
    assert all(0.0 <= s <= 1.0 for s in scores)
