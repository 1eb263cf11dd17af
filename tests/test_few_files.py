"""Few files written by many tasks."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from refinery.sources import few_files, io


def _rows(spark, n=1000):
    return spark.range(0, n, 1, 4).select("id", F.format_string("ж%s", F.repeat(F.lit("x"), (F.col("id") % 50).cast("int"))).alias("text"))


def test_no_task_reads_all_rows_of_a_single_file(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(few_files, "WINDOW", 1000)  # windows begin and end inside lines
    context = spark.sparkContext
    context.setJobGroup(scratch_dir, "one file")
    try:
        io.write_jsonl(_rows(spark), f"{scratch_dir}/out", 1)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [s for job in status.getJobIdsForGroup(scratch_dir) for s in status.getJobInfo(job).stageIds]
    assert stages and all(status.getStageInfo(s).numTasks >= 4 for s in stages)
    (file,) = glob.glob(f"{scratch_dir}/out/part-*")
    assert sorted(f for f in os.listdir(f"{scratch_dir}/out") if not f.startswith(".")) == ["_SUCCESS", os.path.basename(file)]
    with open(file, encoding="utf-8") as lines:
        assert lines.read() == "".join(f'{{"id":{i},"text":"ж{"x" * (i % 50)}"}}\n' for i in range(1000))


@pytest.mark.parametrize("compression", [None, "gzip", "bzip2", "deflate"])
@pytest.mark.parametrize("n", [1, 3])
def test_joined_files_hold_every_row_once(spark, scratch_dir, compression, n):
    io.write_jsonl(_rows(spark), f"{scratch_dir}/out", n, compression)
    assert len(glob.glob(f"{scratch_dir}/out/part-*")) == n
    back = spark.read.schema("id long, text string").json(f"{scratch_dir}/out")
    assert sorted(back.collect()) == _rows(spark).collect()


def test_an_input_without_rows_gives_one_empty_file(spark, scratch_dir):
    io.write_jsonl(_rows(spark, 0), f"{scratch_dir}/out", 1)
    assert [os.path.getsize(f) for f in glob.glob(f"{scratch_dir}/out/part-*")] == [0]


def test_existing_folders_are_refused_and_failed_writes_leave_no_parts(spark, scratch_dir):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        io.write_jsonl(_rows(spark), scratch_dir, 1)
    with pytest.raises(Exception, match="no such text"):
        io.write_jsonl(_rows(spark).withColumn("text", F.when(F.col("id") == 999, F.raise_error(F.lit("no such text"))).otherwise(F.col("text"))), f"{scratch_dir}/out", 1)
    assert glob.glob(f"{scratch_dir}/out/*") == []
