"""Language identification jobs: train, score line chunks, vote per document,
filter by wanted languages, and report declared-versus-detected mismatches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.text import normalize_hint
from refinery.operators import language, split
from refinery.functions.frames import barrier
from refinery.sources import tables
from refinery.sources.workspace import new_work_dir


def training_rows(samples: DataFrame) -> DataFrame:
    """Every fifth sample id is held out for testing; the rest train."""
    return samples.filter(F.col("sample_id") % 5 != 0)


def heldout_rows(samples: DataFrame) -> DataFrame:
    return samples.filter(F.col("sample_id") % 5 == 0)


def trained_model(spark: SparkSession, tables_dir: str) -> language.LanguageModel:
    return language.train(training_rows(tables.lang_samples(spark, tables_dir)))


def train_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on 4/5 of the samples, save the model, report held-out accuracy per label."""
    samples = tables.lang_samples(spark, tables_dir)
    model = language.train(training_rows(samples))
    path = new_work_dir(spark, "language_model")
    model.save(spark, path)
    model = language.LanguageModel.load(spark, path)
    held = heldout_rows(samples).select(F.col("lang").alias("truth"), "text")
    pred = held.select("truth", language.score_column(model, F.col("text"), spark).alias("p"))
    acc = pred.select("truth", F.col("p.lang").alias("lang")).groupBy("truth").agg(
        F.avg((F.col("lang") == F.col("truth")).cast("double")).alias("heldout_accuracy")
    )
    n_train = training_rows(samples).groupBy("lang").agg(F.count(F.lit(1)).alias("n_train"))
    return n_train.join(acc.withColumnRenamed("truth", "lang"), "lang", "left").select(
        "lang", "n_train", "heldout_accuracy"
    )


def with_chunk_scores(model: language.LanguageModel, docs: DataFrame, key: Column,
                      text_col: str = "text") -> DataFrame:
    """Adds ``_pick`` (chosen line chunks) and ``_sc`` (their labels and
    scores) to every row; one UDF call scores all chunks of a row."""
    df = split.with_chosen_chunks(docs, key, text_col)
    chunk_texts = F.transform(F.col("_pick"), lambda p: p["c"])
    return df.withColumn("_sc", language.score_chunks_column(model, chunk_texts, docs.sparkSession))


def chunk_scores(model: language.LanguageModel, docs: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, chunk_no, lang, score)`` per chosen line chunk of every input row."""
    df = with_chunk_scores(model, docs.select(id_col, text_col).filter(F.col(text_col).isNotNull()),
                           F.col(id_col), text_col)
    z = F.arrays_zip(F.col("_pick").alias("p"), F.col("_sc.langs").alias("l"), F.col("_sc.scores").alias("s"))
    return df.select(id_col, F.explode(z).alias("_z")).select(
        id_col, F.col("_z.p.j").alias("chunk_no"), F.col("_z.l").alias("lang"), F.col("_z.s").alias("score")
    )


def detect(model: language.LanguageModel, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           key: Column | None = None) -> DataFrame:
    """``docs`` with ``detectedLang`` ('' when undetected), row by row: the
    chunks of a row are chosen, scored and voted inside that row, so no shuffle
    or join is needed."""
    key = key if key is not None else F.col(id_col)
    df = barrier(with_chunk_scores(model, docs, key, text_col))
    voted = language.vote_expr(F.col("_sc.langs"), F.col("_sc.scores"))
    return df.withColumn("detectedLang", voted).drop("_pick", "_n_chunks", "_sc")


def score_language_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = trained_model(spark, tables_dir)
    return chunk_scores(model, tables.crawl_docs(spark, tables_dir))


def detect_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = trained_model(spark, tables_dir)
    docs = tables.crawl_docs(spark, tables_dir).select("doc_id", "text")
    return detect(model, docs).select("doc_id", "detectedLang")


def filter_languages(spark: SparkSession, tables_dir: str, wanted=("ko", "ja")) -> DataFrame:
    model = trained_model(spark, tables_dir)
    docs = tables.crawl_docs(spark, tables_dir).select("doc_id", "source", "lang_hint", "text")
    out = detect(model, docs)
    return out.filter(language.has_wanted(F.col("detectedLang"), list(wanted))).select(
        "doc_id", "source", "lang_hint", "text", "detectedLang"
    )


def language_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: documents with a usable declared language, how many got no
    detection, and how many were detected as another language."""
    model = trained_model(spark, tables_dir)
    labels = model.labels
    docs = (
        tables.crawl_docs(spark, tables_dir)
        .select("doc_id", "source", "text", normalize_hint("lang_hint").alias("hint"))
        .filter(F.col("hint").isin(labels))
    )
    per_doc = detect(model, docs).select("doc_id", "source", "hint", "detectedLang").dropDuplicates(["doc_id"])
    first = F.split(F.col("detectedLang"), " ")[0]
    return per_doc.groupBy("source").agg(
        F.count(F.lit(1)).alias("docs"),
        F.sum((first == "").cast("long")).alias("undetected"),
        F.sum(((first != "") & (first != F.col("hint"))).cast("long")).alias("mismatch"),
    )
