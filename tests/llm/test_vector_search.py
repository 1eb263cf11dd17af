"""Nearest vectors against a comparison with all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.llm import vector_search


def exact(ids: np.ndarray, vectors: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    distances = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
    order = np.lexsort((ids, distances))
    return [(int(ids[i]), float(distances[i])) for i in order if i != query][:k]


def recall(got: list, ids: np.ndarray, vectors: np.ndarray, every: int) -> float:
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = []
    for query in np.flatnonzero(ids % every == 0):
        near = dict(exact(ids, vectors, query, 10))
        own = sorted(found[int(ids[query])])
        assert [rank for rank, _, _ in own] == list(range(1, len(near) + 1))
        assert [x[1:][::-1] for x in own] == sorted(x[1:][::-1] for x in own)
        assert all(abs(score - np.linalg.norm(vectors[query] - vectors[ids == i][0])) < 1e-12 for _, i, score in own)
        hits.append(np.mean([i in near for _, i, _ in own]))
    return float(np.mean(hits))


@pytest.mark.parametrize("kind", ["random", "clustered", "one dimension"])
def test_recall(spark, monkeypatch, kind):
    """Random directions are the hardest case: all vectors are about equally far."""
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 1500)
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((4000, 1 if kind == "one dimension" else 48))
    if kind == "clustered":
        vectors = vectors[rng.integers(0, 40, 4000)] + 0.05 * vectors
    ids = rng.permutation(4000)
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors, strict=True)], "vec_id long, embedding array<double>").repartition(4)
    assert recall(vector_search.nearest_vectors(df, F.col("vec_id") % 50 == 0).collect(), ids, vectors, 50) >= 0.93


def test_equal_and_unusable_vectors(spark):
    """Ties go to the smaller id, also among very many copies; unusable vectors take no part."""
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0, 1.0]) for i in range(1, 400)] + [(1000 + i, [0.0, 1.0, float(i)]) for i in range(5)]
    rows += [(0, [1.0, 0.0, 1.0]), (5, [1.0, 0.0, 1.0]), (None, [1.0, 0.0, 1.0]), (2000, None), (2001, []), (2002, [0.0, 0.0, 0.0]), (2003, [1.0, None, 1.0]), (2004, [1.0, nan, 1.0]), (2005, [1.0, inf, 1.0]), (2006, [1.0, 0.0]), (2007, [1.0, 2.0])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, rank int")
    got = vector_search.nearest_vectors(df, df.vec_id.isin(0, 1004, 2002, 2006)).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got if r.query_id == 0] == [(0, i, i, 0.0) for i in range(1, 11)]
    assert [r.vec_id for r in got if r.query_id == 1004] == [1003, 1002, 1001, 0, 1, 2, 3, 4, 5, 6]
    assert [tuple(r) for r in got if r.query_id > 2000] == [(2006, 1, 2007, 2.0)]
    assert vector_search.nearest_vectors(df.limit(0), F.lit(True)).collect() == []
