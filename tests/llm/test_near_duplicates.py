"""Groups of near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from refinery.llm import near_duplicates
from refinery.operators.components import connected_components


def expected(rows, size: int, percent: int) -> dict:
    """Shingle count and lowest linked id of every document, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, min(len(words), 1)))}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def corpus(n: int, seed: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    rows, texts = [], [[rng.choice(words) for _ in range(rng.choice([1, 2, 4, 30, 90, 200]))] for _ in range(n // 4)]
    for i in range(n):
        text = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((1000 - i, " ".join(text)))
    return [*rows, (2001, None), (2002, ""), (2003, " \n\t"), (2004, "One"), (2005, "one"), (2006, "one two"), (2007, "ONE\ntwo ")]


@pytest.mark.parametrize("limits", [{}, {"MAX_COMPARED": 8, "MAX_MEMBERS": 12, "MAX_SHINGLES": 2000}])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, limits):
    """Small limits send the groups down further branches; the result stays the same."""
    for name, value in limits.items():
        monkeypatch.setattr(near_duplicates, name, value)
    rows = corpus(300, 3)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.find_groups(df, words=3, percent=85).collect()}
    assert got == expected(rows, 3, 85)


def test_groups_too_large_for_one_task_are_compared_in_full(spark, monkeypatch):
    """All texts are alike, but only the two of each pair with the highest ids enough to be linked."""
    monkeypatch.setattr(near_duplicates, "MAX_MEMBERS", 4)
    monkeypatch.setattr(near_duplicates, "MAX_CROSSED", 64, raising=False)
    own = lambda name, n: [f"{name}x{i}" for i in range(n)]
    common = own("w", 400)
    rows = [(i, " ".join(common + own(f"s{i}", 38))) for i in range(50)]
    rows += [(50 + i, " ".join(common + own(f"p{i // 2}", 10) + own(f"q{i}", 30))) for i in range(12)]
    got = {r.doc_id: r.component_id for r in near_duplicates.find_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85).collect()}
    assert got == {i: root for i, (_, root) in expected(rows, 3, 85).items()} == {i: i - (i >= 50 and i % 2) for i in range(62)}


@pytest.mark.parametrize("levels", [3, 12])
def test_similar_sets_stay_together_in_deep_trees(levels):
    """Pairs that agree in 85% of their tokens share a node at the last level of some tree."""
    rng = np.random.default_rng(4)
    n = 1000
    left = rng.integers(0, 1 << 32, (n, near_duplicates.TOKENS), np.uint32)
    right = np.where(rng.random(left.shape) < 0.85, left, left + np.uint32(1))
    together = np.zeros(n, bool)
    for tree in range(near_duplicates.independent_trees(levels)):
        pair, node = np.arange(n), np.full(n, near_duplicates.mix(np.array([tree], np.uint64))[0])
        for _ in range(levels):
            (i, a), (j, b) = (near_duplicates.branches(near_duplicates.mix(node), x[pair], 0.85) for x in (left, right))
            both = set(zip(pair[i].tolist(), a.tolist())) & set(zip(pair[j].tolist(), b.tolist()))
            pair, node = np.array([p for p, _ in both], np.int64), np.array([c for _, c in both], np.uint64)
        together[pair] = True
    assert (~together).sum() <= 5


def test_odd_tables(spark):
    df = spark.createDataFrame([(1, "a b c", 0), (1, "a b c", 1), (None, "a b c", 2), (2, None, 3)], "doc_id long, text string, size int")
    rows = sorted(map(tuple, near_duplicates.find_groups(df).collect()), key=str)
    assert rows == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True), (None, 1, None, True)]
    assert near_duplicates.find_groups(df.limit(0)).collect() == []


def test_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id + 1 AS a", "id AS b").union(spark.createDataFrame([(900, 901), (901, 900), (5, 5)], "a long, b long"))
    roots = dict(map(tuple, connected_components(links).collect()))
    assert roots == dict.fromkeys(range(301), 0) | {900: 900, 901: 900}
