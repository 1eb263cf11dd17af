"""Run a named job from a config file.

    python -m refinery.plans.jobs refine_korean config.json

A config is JSON (or YAML when PyYAML is installed)::

    {
      "input":   {"format": "parquet", "base": "/data/", "paths": ["crawl_docs.parquet"]},
      "targets": [0, 1, 2],                      # optional: keep these shard numbers
      "lexicon": {"format": "parquet", "base": "/data/", "paths": ["lexicon_terms.parquet"]},
      "text_col": "text",                         # the column holding the text
      "output":  {"dir": "/out/refine_korean", "n_output": 10, "compression": null},
      "params":  {...}                            # job parameters
    }

The input may be any Spark source (``jsonl`` means JSON lines; give a
``schema`` DDL string to skip inference).  Output is ``n_output``
JSON-lines shards, or one per partition without that setting.  The config may live on any file system Spark can read.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators import sample
from refinery.operators.dedup_exact import dedup_exact
from refinery.plans import refine
from refinery.plans.dedup_jobs import dedup_minhash
from refinery.sources.io import read_source, write_jsonl
from refinery.sources.tables import spread

Job = Callable[[SparkSession, DataFrame, Mapping], DataFrame]


def _lexicon(spark: SparkSession, config: Mapping) -> DataFrame:
    return read_source(spark, config["lexicon"])


def _refine(fn) -> Job:
    def job(spark, df, config):
        return fn(df, _lexicon(spark, config), config.get("text_col", "text"))

    return job


def _dedup_minhash(spark, df, config) -> DataFrame:
    p = config.get("params", {})
    return dedup_minhash(
        df, p.get("id_col", "doc_id"), config.get("text_col", "text"), num_perm=p.get("num_perm", 10),
        threshold=p.get("threshold", 0.8), seed=p.get("seed", 1),
    )


def _dedup_exact(spark, df, config) -> DataFrame:
    p = config.get("params", {})
    return dedup_exact(df, config.get("text_col", "text"), p.get("id_col", "doc_id"), p.get("copies_col", "copies"))


def _sample(spark, df, config) -> DataFrame:
    p = config.get("params", {})
    return sample.sample_by_id(df, p.get("ratio", 0.1), p.get("seed", 1234), p.get("id_col", "doc_id"))


JOBS: dict[str, Job] = {
    "refine_korean": _refine(refine.refine_korean_df),
    "refine_japanese": _refine(refine.refine_japanese_df),
    "refine_chinese": _refine(refine.refine_chinese_df),
    "refine_thai": _refine(refine.refine_thai_df),
    "refine_romance": _refine(refine.refine_romance_df),
    "refine_indonesian": _refine(refine.refine_indonesian_df),
    "dedup_exact": _dedup_exact,
    "dedup_minhash": _dedup_minhash,
    "sample": _sample,
}


def load_config(spark: SparkSession, path: str) -> dict:
    text = "\n".join(r[0] for r in spark.read.text(path, wholetext=True).collect())
    if path.endswith((".yaml", ".yml")):
        import yaml

        return yaml.safe_load(text)
    return json.loads(text)


def save_config(spark: SparkSession, config: Mapping, path: str) -> None:
    """Write a config as a one-file text folder (readable by ``load_config``)."""
    spark.createDataFrame([(json.dumps(config),)], "c string").coalesce(1).write.text(path)


def run_job(spark: SparkSession, name: str, config: Mapping | str) -> str:
    """Run job ``name``; returns the output folder."""
    if isinstance(config, str):
        config = load_config(spark, config)
    df = spread(read_source(spark, config["input"], config["input"].get("schema")))
    if config.get("targets") is not None:
        df = df.filter(F.col("shard").isin(list(config["targets"])))
    out = JOBS[name](spark, df, config)
    dest = config["output"]
    write_jsonl(out, dest["dir"], dest.get("n_output"), dest.get("compression"))
    return dest["dir"]


def main(argv: list[str]) -> None:
    name, path = argv[1], argv[2]
    spark = SparkSession.builder.appName(f"refinery-{name}").getOrCreate()
    print(run_job(spark, name, path))


# ---------------------------------------------------------------- configured queries


def _configured(spark: SparkSession, tables_dir: str, name: str, table: str, text_col: str, schema,
                n_output: int | None = None, params: Mapping | None = None) -> DataFrame:
    """Write a config for job ``name`` over a table, run it by name, read the shards back."""
    from refinery.sources.schemas import TIMESTAMP_FORMAT
    from refinery.sources.workspace import new_work_dir

    base = tables_dir.rstrip("/") + "/"
    work = new_work_dir(spark, name)
    config = {
        "input": {"format": "parquet", "base": base, "paths": [f"{table}.parquet"]},
        "lexicon": {"format": "parquet", "base": base, "paths": ["lexicon_terms.parquet"]},
        "text_col": text_col,
        "output": {"dir": f"{work}/output", "n_output": n_output},
        "params": dict(params or {}),
    }
    save_config(spark, config, f"{work}/config.json")
    out = run_job(spark, name, f"{work}/config.json")
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(out)


def refine_chinese_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from refinery.sources.schemas import CRAWL_SCHEMA

    return _configured(spark, tables_dir, "refine_chinese", "crawl_docs", "text", CRAWL_SCHEMA)


def refine_japanese_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Japanese job reads its text from the ``content`` column."""
    from refinery.sources.schemas import WEB_SCHEMA

    return _configured(spark, tables_dir, "refine_japanese", "web_records", "content", WEB_SCHEMA)


def dedup_minhash_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from refinery.sources.schemas import CRAWL_SCHEMA

    return _configured(spark, tables_dir, "dedup_minhash", "crawl_docs", "text", CRAWL_SCHEMA,
                       params={"num_perm": 10, "threshold": 0.8, "seed": 1})


def sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from refinery.sources.schemas import CRAWL_SCHEMA

    return _configured(spark, tables_dir, "sample", "crawl_docs", "text", CRAWL_SCHEMA,
                       params={"ratio": 0.1, "seed": 1234})


if __name__ == "__main__":
    main(sys.argv)
