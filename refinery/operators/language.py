"""Language identification trained and applied on Spark.

Model: multinomial naive Bayes over hashed character trigrams of lower-cased
letter runs (padded with spaces), with ``B`` buckets.

* Training is a Spark job: each labelled sample is turned into its trigram
  buckets, exploded, and counted with ``groupBy(bucket, lang)``.  The counts
  form a ``B x labels`` matrix, bounded by construction whatever the training
  size, which is checked before it is brought to the driver.
* Scoring runs per chunk in an Arrow-batched pandas UDF: trigram buckets are
  computed with NumPy over the code points, and the log-likelihoods are one
  gather and sum over the broadcast matrix.  This keeps the per-gram work out
  of the row pipeline (exploding every gram into a row costs a thousand rows
  per document).

The score of label ``l`` for a text with ``n`` trigrams is::

    ln prior(l) + sum over trigrams of ln((count(g, l) + alpha) / (total(l) + alpha * B))

Probabilities are a softmax of the scores divided by
``max(1, n / GRAMS_PER_UNIT)``, which tempers naive Bayes' overconfidence on
long chunks.  Ties go to the smaller code (labels are kept sorted).
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from refinery.functions.text import let

# Entries of the largest model matrix: half a gigabyte on every executor.
MAX_CELLS = 1 << 27
NUM_BUCKETS = 1 << 18
ALPHA = 0.5
GRAMS_PER_UNIT = 150
# Upper bound on the matrix brought to the driver and broadcast (bytes).

_NON_LETTER = regex.compile(r"[^\p{L}\p{M}]+")
_MUL1 = np.uint64(0x100000001B3)
_MUL2 = np.uint64(0x9E3779B97F4A7C15)


def trigram_buckets(text: str, num_buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Bucket ids of the character trigrams of ``text`` (NumPy, vectorised)."""
    norm = " " + _NON_LETTER.sub(" ", text.lower()).strip() + " "
    cp = np.frombuffer(norm.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    if cp.size < 3:
        return np.zeros(0, dtype=np.int64)
    with np.errstate(over="ignore"):
        h = ((cp[:-2] * _MUL1 + cp[1:-1]) * _MUL1 + cp[2:]) * _MUL2
    shift = np.uint64(64 - int(np.log2(num_buckets)))
    return (h >> shift).astype(np.int64)


def gram_buckets_udf(num_buckets: int = NUM_BUCKETS):
    @F.pandas_udf(ArrayType(IntegerType()))
    def grams(s: pd.Series) -> pd.Series:
        return s.map(lambda x: trigram_buckets(x, num_buckets).astype(np.int32) if isinstance(x, str) else None)

    return grams


@dataclass
class LanguageModel:
    labels: list[str]
    log_prior: np.ndarray  # (L,)
    log_lik: np.ndarray  # (B, L) float32
    num_buckets: int = NUM_BUCKETS
    alpha: float = ALPHA
    doc_counts: dict | None = None
    counts: DataFrame | None = None  # (bucket, lang, count): the training statistics

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the training statistics (a Spark table) and the metadata."""
        if self.counts is None:
            raise ValueError("only a trained model can be saved")
        self.counts.write.parquet(f"{path}/counts")
        meta = {"doc_counts": self.doc_counts, "num_buckets": self.num_buckets, "alpha": self.alpha}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> LanguageModel:
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        counts = spark.read.parquet(f"{path}/counts")
        return _build(counts, meta["doc_counts"], meta["num_buckets"], meta["alpha"])


def _build(counts: DataFrame, doc_counts: dict, num_buckets: int, alpha: float) -> LanguageModel:
    """The model matrix from the (bounded) per-bucket counts."""
    labels = sorted(doc_counts)
    if num_buckets * len(labels) > MAX_CELLS:
        raise ValueError(f"{len(labels)} or more labels with {num_buckets} buckets are over {MAX_CELLS} entries: use fewer buckets")
    index = {lab: i for i, lab in enumerate(labels)}
    mat = np.zeros((num_buckets, len(labels)), dtype=np.float64)
    for r in counts.toLocalIterator():
        mat[r[0], index[r[1]]] = r[2]
    totals = mat.sum(axis=0)
    log_lik = np.log((mat + alpha) / (totals + alpha * num_buckets)).astype(np.float32)
    n = np.asarray([doc_counts[lab] for lab in labels], dtype=np.float64)
    return LanguageModel(labels, np.log(n / n.sum()), log_lik, num_buckets, alpha, dict(doc_counts), counts)


def train(samples: DataFrame, text_col: str = "text", label_col: str = "lang",
          num_buckets: int = NUM_BUCKETS, alpha: float = ALPHA) -> LanguageModel:
    """Fit the model on labelled rows; the counting runs on Spark.

    The model takes four bytes per label and bucket, and every executor holds it: lower ``num_buckets``
    for thousands of labels.
    """
    samples = samples.filter(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    grams = samples.select(
        F.col(label_col).alias("lang"), F.explode(gram_buckets_udf(num_buckets)(F.col(text_col))).alias("bucket")
    )
    counts = grams.groupBy("bucket", "lang").count()
    docs = {r[0]: r[1] for r in samples.groupBy(label_col).count().limit(MAX_CELLS // num_buckets + 1).collect()}
    return _build(counts, docs, num_buckets, alpha)


def predict_texts(model: LanguageModel, texts: list[str]) -> tuple[list[str], list[float]]:
    """Top label and its probability for each text (driver-free helper, also used in tests)."""
    return _predict(model.labels, model.log_prior, model.log_lik, model.num_buckets, texts)


def _predict(labels, log_prior, log_lik, num_buckets, texts):
    langs, scores = [], []
    for t in texts:
        b = trigram_buckets(t, num_buckets)
        n = b.size
        logits = log_prior + log_lik[b].sum(axis=0, dtype=np.float64)
        logits = logits / max(1.0, n / GRAMS_PER_UNIT)
        p = np.exp(logits - logits.max())
        p /= p.sum()
        i = int(np.argmax(p))
        langs.append(labels[i])
        scores.append(float(min(1.0, p[i])))
    return langs, scores


_RESULT = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


def score_column(model: LanguageModel, text: Column, spark: SparkSession) -> Column:
    """``struct<lang, score>`` for each text (null for null text)."""
    # Plain arrays only: broadcast values are pickled by reference to their classes.
    bc = spark.sparkContext.broadcast((list(model.labels), model.log_prior, model.log_lik, model.num_buckets))

    @F.pandas_udf(_RESULT)
    def predict(s: pd.Series) -> pd.DataFrame:
        labels, log_prior, log_lik, num_buckets = bc.value
        mask = s.notna()
        langs = pd.Series([None] * len(s), dtype=object)
        scores = pd.Series([np.nan] * len(s), dtype="float64")
        if mask.any():
            lg, sc = _predict(labels, log_prior, log_lik, num_buckets, s[mask].tolist())
            langs[mask.values] = lg
            scores[mask.values] = sc
        return pd.DataFrame({"lang": langs, "score": scores})

    return predict(text)


_ROW_RESULT = StructType(
    [StructField("langs", ArrayType(StringType())), StructField("scores", ArrayType(DoubleType()))]
)


def score_chunks_column(model: LanguageModel, chunks: Column, spark: SparkSession) -> Column:
    """``struct<langs, scores>``: top label and probability of every chunk in an
    array of chunks (one UDF call per row, so a document's chunks are scored
    together and no shuffle is needed to vote)."""
    bc = spark.sparkContext.broadcast((list(model.labels), model.log_prior, model.log_lik, model.num_buckets))

    @F.pandas_udf(_ROW_RESULT)
    def predict(s: pd.Series) -> pd.DataFrame:
        labels, log_prior, log_lik, num_buckets = bc.value
        langs, scores = [], []
        for arr in s:
            if arr is None:
                langs.append(None)
                scores.append(None)
                continue
            lg, sc = _predict(labels, log_prior, log_lik, num_buckets, [str(x) for x in arr])
            langs.append(lg)
            scores.append(sc)
        return pd.DataFrame({"langs": langs, "scores": scores})

    return predict(chunks)


def vote_expr(langs: Column, scores: Column, min_score: float = 0.8, min_voting: float = 0.6,
              min_share: float = 0.3) -> Column:
    """detectedLang of one document from its chunks' top labels and scores.

    A chunk votes when its score exceeds ``min_score``.  With no chunks, or
    fewer than ``min_voting`` of them voting, nothing is detected (''); otherwise
    the languages holding at least ``min_share`` of the chunks are listed, most
    votes first, ties by code.
    """
    c = F.size(langs).cast("double")
    voters = F.filter(F.arrays_zip(langs.alias("l"), scores.alias("s")), lambda z: z["s"] > min_score)
    v = F.transform(voters, lambda z: z["l"])

    def listed(v: Column) -> Column:
        counted = F.transform(
            F.array_distinct(v),
            lambda lang: F.struct((-F.size(F.filter(v, lambda x: x == lang))).alias("neg"), lang.alias("lang")),
        )
        keep = F.filter(F.array_sort(counted), lambda s: (-s["neg"]).cast("double") >= F.lit(min_share) * c)
        return F.array_join(F.transform(keep, lambda s: s["lang"]), " ")

    detected = let(v, lambda vv: F.when(
        (c == 0) | (F.size(vv).cast("double") < F.lit(min_voting) * c), F.lit("")
    ).otherwise(listed(vv)))
    return F.coalesce(detected, F.lit(""))


def has_wanted(detected: Column, wanted: list[str]) -> Column:
    """True when the space-separated codes include a wanted code exactly."""
    if not wanted:
        return F.lit(True)
    return F.arrays_overlap(F.split(detected, " "), F.array(*[F.lit(w) for w in wanted]))
