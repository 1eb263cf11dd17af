"""Document quality from gradient-boosted trees over text statistics.

The trees are grown on histograms of binned statistics of a bounded sample of labelled
texts. All are complete and of one depth, so the model is three arrays: the statistic
and threshold of every inner node and the value of every leaf. It is broadcast, and
NumPy walks a whole batch of documents down one tree at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.inputs import documents
from refinery.sources.tables import table_path

# Kinds of UTF-8 bytes: other, lower case, capitals, digits, blanks, line breaks, prose punctuation, symbols, beyond ASCII.
KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:'\"()?-", b"!#$%&*+/<=>@[\\]^_`{|}~"), 1):
    KINDS[list(_bytes)] = _kind
KINDS[128:] = 8
N_KINDS = 9
MAX_LABELLED = 20_000


def statistics(texts: pd.Series) -> np.ndarray:
    """One row of statistics per text; null counts as empty, and an empty text has zeros."""
    out = np.zeros((len(texts), N_KINDS + 7))
    for row, text in zip(out, texts, strict=True):
        if not text:
            continue
        raw, words, lines = text.encode("utf-8", "replace"), text.split(), text.split("\n")
        counts = np.bincount(KINDS[np.frombuffer(raw, np.uint8)], minlength=N_KINDS)
        n = max(len(words), 1)
        row[:N_KINDS] = counts / len(raw)
        row[N_KINDS:] = (
            np.log1p(len(words)), len(text) / n, len(set(words)) / n, len(set(zip(words, words[1:], strict=False))) / n,
            len(set(lines)) / len(lines), len(words) / len(lines), max(map(len, words), default=0),
        )
    return out


@dataclass
class Trees:
    """Complete trees of one depth; inner nodes and leaves are stored level by level."""

    statistic: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for statistic, threshold, leaf in zip(self.statistic, self.threshold, self.leaf, strict=True):
            at = np.zeros(len(x), np.int64)
            while len(at) and at[0] < len(statistic):
                at = 2 * at + 1 + (x[rows, statistic[at]] > threshold[at])
            total += leaf[at - len(statistic)]
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray, n_trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2, ridge: float = 1.0) -> Trees:
    """Boosted trees for labels 0 and 1. Without rows of both labels every score is their mean (0.5 without rows)."""
    share = min(max(float(np.mean(y)) if len(y) else 0.5, 1e-3), 1 - 1e-3)
    start, inner = float(np.log(share / (1 - share))), 2**depth - 1
    out = Trees(np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf), np.zeros((n_trees, inner + 1)), start)
    if len(np.unique(y)) < 2:
        return out
    n, width = x.shape
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)], axis=1)
    total = np.full(n, start)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend, at = y - p, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            cell = (((at - first)[:, None] * width + np.arange(width)) * bins + binned).ravel()
            shape = (nodes, width, bins)
            g, h = (np.bincount(cell, np.repeat(w, width), nodes * width * bins).reshape(shape).cumsum(axis=2) for w in (slope, bend))
            gain = g**2 / (h + ridge) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + ridge) - g[..., -1:] ** 2 / (h[..., -1:] + ridge)
            best = gain[..., :-1].reshape(nodes, -1).argmax(axis=1)
            statistic, cut = best // (bins - 1), best % (bins - 1)
            out.statistic[t, first : first + nodes], out.threshold[t, first : first + nodes] = statistic, edges[statistic, cut]
            at = 2 * at + 1 + (binned[np.arange(n), statistic[at - first]] > cut[at - first])
        at -= inner
        g, h = (np.bincount(at, w, inner + 1) for w in (slope, bend))
        out.leaf[t] = rate * g / (h + ridge)
        total += out.leaf[t][at]
    return out


def is_held_out(id_col: Column) -> Column:
    """A third of the ids, never learnt from."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit(""))) % 3 == 1


def train(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> Trees:
    """Trees fitted to at most ``max_labelled`` labelled texts outside the held-out third, chosen by a hash of the id.

    Null labels are ignored; of several labels of an id the lowest counts.
    """
    chosen = labels.where(labels[label_col].isin(0, 1) & labels[id_col].isNotNull() & ~is_held_out(labels[id_col]))
    chosen = chosen.groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).alias("label")).orderBy(F.xxhash64("_id"), "_id").limit(max_labelled)
    texts = df.select(df[id_col].alias("_id"), df[text_col].cast("string").alias("text"))

    @F.pandas_udf("array<double>")
    def measure(text: pd.Series) -> pd.Series:
        return pd.Series(list(statistics(text)))

    # The ids are bounded by max_labelled, so the texts stay where they are; repeated rows count once.
    known = texts.join(F.broadcast(chosen), "_id").groupBy("_id", "label").agg(F.min("text").alias("text"))
    rows = known.select("_id", "label", measure("text").alias("x")).collect()
    rows.sort(key=lambda r: (r["_id"], r["x"]))
    x = np.array([r["x"] for r in rows], float).reshape(len(rows), N_KINDS + 7)
    return grow(x, np.array([r["label"] for r in rows], float))


def with_quality(df: DataFrame, trees: Trees, text_col: str = "text") -> DataFrame:
    """``df`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on), replaced if there are any.

    Only the text is looked at; null texts are scored as empty ones.
    """
    model = df.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.value.score(statistics(text)))

    scored = df.withColumn("score", score(df[text_col].cast("string")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with the held-out third marked for evaluation."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    trees = train(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    scored = with_quality(docs, trees)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
