"""Lines that a site repeats on many of its pages, such as menus and footers, learned from the corpus.

Each different text of a source counts a line once, with partial counts before the shuffle. As a repeated line
stands in a tenth of the source's texts or more, a source has at most ten times as many of them as its texts have lines
on average. They so fit in one row per source, which is joined to the source's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.frames import barrier
from refinery.functions.hashing import text_key
from refinery.functions.text import strip
from refinery.sources.workspace import saved

MIN_TEXTS, MIN_PERCENT = 3, 10


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def repeated_lines(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                   min_texts: int = MIN_TEXTS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``(source, lines)``: the stripped lines in at least ``min_texts`` and ``min_percent`` percent of the source's different texts.

    Blank lines never count. Documents without a source form one of their own; sources without repeated lines have no row.
    """
    rows = docs.select(F.col(source_col).alias("source"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    texts = rows.select("*", *text_key(F.col("text"))).dropDuplicates(["source", "_k1", "_k2"])
    # The empty line stands once in every text here, so it counts the source's texts.
    lines = F.array_union(F.array(F.lit("")), F.transform(_lines(F.col("text")), strip))
    counts = saved(texts.select("source", F.explode(lines).alias("line")).groupBy("source", "line").agg(F.count(F.lit(1)).alias("n")).where((F.col("n") >= min_texts) | (F.col("line") == "")), "line-counts")
    totals = counts.where("line = ''").select(F.col("source").alias("_source"), F.col("n").alias("texts"))
    often = counts.where("line <> ''").join(totals, F.col("source").eqNullSafe(F.col("_source")))
    return often.where(100 * F.col("n") >= min_percent * F.col("texts")).groupBy("source").agg(F.collect_list("line").alias("lines"))


def remove_repeated_lines(docs: DataFrame, source_col: str = "source", text_col: str = "text", removed_col: str = "n_removed",
                          min_texts: int = MIN_TEXTS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """All rows of ``docs``, their text without the repeated lines of its source, and the number of lines removed.

    The other lines stay as they are and in order. Null text stays null, with 0 removed.
    """
    found = saved(repeated_lines(docs, source_col, text_col, min_texts, min_percent), "repeated-lines").select(F.col("source").alias("_of"), F.col("lines").alias("_repeated"))
    joined = docs.join(found, docs[source_col].eqNullSafe(found["_of"]), "left")
    text = F.col(text_col)
    kept = F.when(F.col("_repeated").isNotNull(), F.filter(_lines(text), lambda line: ~F.array_contains("_repeated", strip(line))))
    cut = barrier(joined.withColumn("_kept", kept).drop("_of", "_repeated"))
    removed = F.coalesce(F.size(_lines(text)) - F.size("_kept"), F.lit(0)).cast("int")
    others = [F.coalesce(F.array_join("_kept", "\n"), text).alias(text_col) if c == text_col else F.col(c) for c in docs.columns if c != removed_col]
    return cut.select(*others, F.when(F.col("_kept").isNull(), 0).otherwise(removed).alias(removed_col))
