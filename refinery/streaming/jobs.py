"""Structured Streaming jobs over arriving crawl records.

The source is Spark's file source over the folder holding the crawl export:
new Parquet files are picked up as they land (``maxFilesPerTrigger`` bounds a
micro-batch).  Each job keeps its progress and state in a checkpoint folder,
so a stop and restart neither loses nor repeats output:

* ``quality_gate``: stateless filter and rewrite into a file sink, whose
  commit log makes the output exactly-once;
* ``exact_dedup``: ``dropDuplicates`` on a 128-bit text digest; the state holds
  digests only, for the whole run, and survives restarts;
* ``language_counts``: counts per (day, language) with no watermark, so rows
  arriving days late still land on their own day; the state has one row per
  (day, language), and each micro-batch rewrites the complete, small result;
* ``upsert_by_url``: ``foreachBatch`` merges every micro-batch into a url-keyed
  table, writing one committed version per batch id, so a replayed batch
  rewrites the same version.

``run_*`` functions start the query with ``trigger(availableNow=True)``, wait
for it, and return the result read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.text import normalize_hint
from refinery.operators.dedup_exact import with_text_key
from refinery.plans.incremental import list_dirs, commit_folder, exists, latest_by_url
from refinery.plans.quality import basic_gate
from refinery.sources import tables
from refinery.sources.workspace import new_work_dir


def crawl_stream(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    """New Parquet files of a folder; ``max_files`` bounds a micro-batch."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- quality gate


def quality_gate(stream: DataFrame) -> DataFrame:
    out = basic_gate(stream)
    return out.select("doc_id", "source", "lang_hint", "text", "crawl_ts")


def run_quality_gate(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    q = (
        quality_gate(stream)
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/output")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.parquet(f"{out_dir}/output")


# ---------------------------------------------------------------- exact dedup


def exact_dedup(stream: DataFrame) -> DataFrame:
    keyed = with_text_key(stream.filter(F.col("text").isNotNull()))
    return keyed.dropDuplicates(["_k1", "_k2"]).select("text", "doc_id", "source")


def run_exact_dedup(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    q = (
        exact_dedup(stream)
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/output")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.parquet(f"{out_dir}/output")


# ---------------------------------------------------------------- language counts


def language_counts(stream: DataFrame) -> DataFrame:
    """Rows and characters per UTC day of ``crawl_ts`` and declared language."""
    lang = F.coalesce(normalize_hint("lang_hint"), F.lit("und"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("crawl_ts") / F.lit(86_400_000_000)).cast("int"))
    return stream.groupBy(day.alias("day"), lang.alias("lang")).agg(
        F.count(F.lit(1)).alias("docs"), F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("long")).alias("chars")
    )


def run_language_counts(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/result/b={batch_id:012d}"
        if not exists(spark, path):
            # Only the small result goes to one task; ``coalesce`` would take all of the state there with it.
            commit_folder(spark, batch.repartition(1), path)

    q = (
        language_counts(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    latest = list_dirs(spark, f"{out_dir}/result", "b=")[-1]
    return spark.read.parquet(f"{out_dir}/result/{latest}")


# ---------------------------------------------------------------- upsert


def run_upsert_by_url(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    table = f"{out_dir}/table"

    def merge(batch: DataFrame, batch_id: int) -> None:
        path = f"{table}/v={batch_id:012d}"
        if exists(spark, path):
            return
        rows = batch.select("url", "doc_id", "source", "lang_hint", "text", "crawl_ts")
        earlier = [v for v in list_dirs(spark, table, "v=") if v < f"v={batch_id:012d}"]
        if earlier:
            rows = spark.read.parquet(f"{table}/{earlier[-1]}").unionByName(rows)
        commit_folder(spark, latest_by_url(rows), path)

    q = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    latest = list_dirs(spark, table, "v=")[-1]
    return spark.read.parquet(f"{table}/{latest}").select("url", "doc_id", "source", "text", "crawl_ts")


# ---------------------------------------------------------------- on the export table


def _export_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = tables.table_path(tables_dir, "crawl_docs")
    # As a pattern, the path may name a single file as well as a folder of files.
    return crawl_stream(spark, path.replace("crawl_docs", "{crawl_docs}"), spark.read.parquet(path).schema)


def stream_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_quality_gate(spark, _export_stream(spark, tables_dir), new_work_dir(spark, "stream_quality_gate"))


def stream_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_exact_dedup(spark, _export_stream(spark, tables_dir), new_work_dir(spark, "stream_exact_dedup"))


def stream_language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_language_counts(spark, _export_stream(spark, tables_dir), new_work_dir(spark, "stream_language_counts"))


def stream_upsert_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_upsert_by_url(spark, _export_stream(spark, tables_dir), new_work_dir(spark, "stream_upsert_by_url"))


# ---------------------------------------------------------------- reference statements


def stream_quality_gate_sql() -> str:
    from refinery.plans.quality import BASIC_GATE_SQL

    return f"SELECT doc_id, source, lang_hint, text, crawl_ts FROM ({BASIC_GATE_SQL})"


STREAM_LANGUAGE_COUNTS_SQL = """
SELECT CAST(crawl_ts AT TIME ZONE 'UTC' AS DATE) AS day,
       coalesce(nullif(lower(trim(regexp_extract(lang_hint, '^([^-_]*)', 1))), ''), 'und') AS lang,
       count(*) AS docs, sum(coalesce(length(text), 0)) AS chars
FROM crawl_docs GROUP BY ALL
"""

STREAM_UPSERT_BY_URL_SQL = """
SELECT url, doc_id, source, text, crawl_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY crawl_ts DESC, doc_id DESC) AS rn FROM crawl_docs)
WHERE rn = 1
"""
