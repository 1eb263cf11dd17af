"""From cleaned documents to packed training sequences.

Each stage takes the session, the documents so far and the folder of the other tables, and
returns the documents for the next stage; the last one returns the sequences. ``run`` writes
the result of every stage to the shared checkpoint folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import decontamination, near_duplicates, packing, personal_data, quality_trees
from refinery.llm.inputs import documents, tokenizer_file
from refinery.sources.tables import table_path
from refinery.sources.workspace import saved


def beside_text(docs: DataFrame) -> DataFrame:
    """The text, and the whole row as one column, so that no name can clash with what an operator adds."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels of the whole corpus."""
    trees = quality_trees.train(documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "labels")))
    return quality_trees.with_quality(beside_text(docs), trees).where("predicted = 1").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates: 80% of their five-word shingles in common."""
    groups = near_duplicates.find_groups(docs, words=5, percent=80)
    return docs.join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without questions of the benchmark.

    One window found word for word is enough. With other values most of the question must be there, as
    unrelated sentences about other names and years can share a single window.
    """
    leaks = decontamination.find_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    leaks = leaks.where("NOT reworded OR 2 * n_windows > n_templates")
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind in square brackets."""
    found = personal_data.with_personal_data(beside_text(docs))
    masked = F.col("personal.masked")
    new = {"text": masked, "n_chars": F.length(masked)}
    columns = [new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns]
    return found.select(columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of 2,048 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
