"""Sampling, limiting, id assignment and rebalancing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators import sample
from refinery.plans.dedup_jobs import write_and_read
from refinery.sources import tables
from refinery.sources.schemas import CRAWL_SCHEMA


def sample_corpus(spark: SparkSession, tables_dir: str, shards: list[int] | None = None,
                  ratio: float = 0.1, seed: int = 1234, n_output: int | None = None) -> DataFrame:
    """Seeded 10% Bernoulli sample by doc_id of the chosen shards (default: all),
    written as JSON-lines shards and read back."""
    df = tables.crawl_docs(spark, tables_dir)
    if shards is not None:
        df = df.filter(F.col("shard").isin(list(shards)))
    out = sample.sample_by_id(df, ratio, seed, "doc_id")
    return write_and_read(spark, out, "sample_corpus", CRAWL_SCHEMA, n_output)


def sample_documents(spark: SparkSession, tables_dir: str, ratio: float = 0.1, seed: int = 1234) -> DataFrame:
    """Seeded 10% Bernoulli sample of books by full row content."""
    return sample.sample_by_content(tables.book_texts(spark, tables_dir), ratio, seed)


def limit_documents(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    return sample.limit_lowest(tables.crawl_docs(spark, tables_dir), n, "doc_id")


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample.assign_ids(tables.book_texts(spark, tables_dir), "row_id")


def rebalance_partitions(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return sample.rebalance(tables.crawl_docs(spark, tables_dir), n)


# DuckDB statements of the exact jobs, used to test them.
LIMIT_DOCUMENTS_SQL = "SELECT * FROM crawl_docs ORDER BY doc_id LIMIT 1000"
REBALANCE_PARTITIONS_SQL = "SELECT * FROM crawl_docs"
