"""Access to the refinery's input tables stored as Parquet files in one folder.

``tables_dir`` holds one ``<name>.parquet`` per table (``crawl_docs``,
``web_records``, ``book_texts``, ``html_pages``, ``lang_samples``,
``lexicon_terms``).  Reading goes through Spark's Parquet source, so column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when it arrives in fewer partitions
    than there are cores (a large file with one row group arrives in one).

    Input that already has enough partitions is left as it is, so on a large
    corpus this adds no shuffle.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; narrow input is spread so per-row work uses every core."""
    return spread(spark.read.parquet(table_path(tables_dir, name)))


def crawl_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_docs")


def web_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_records")


def book_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_texts")


def html_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "html_pages")


def lang_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lang_samples")


def lexicon_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon_terms")


CRAWL_COLUMNS = ["doc_id", "shard", "source", "url", "lang_hint", "text", "crawl_ts", "meta"]
WEB_COLUMNS = ["rec_id", "warc_date", "target_uri", "content", "lang_hint", "warnings"]
BOOK_COLUMNS = ["book_id", "title", "lang", "text"]
