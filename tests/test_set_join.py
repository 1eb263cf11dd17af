"""Set joins against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from refinery.operators import set_join
from refinery.plans import token_sets


def invented_sets(seed, n=260):
    """Sets with rare and very frequent values, copies, near copies and parts of others, plus null and empty ones."""
    rng = random.Random(seed)
    sets = [set(rng.choices(range(60), [1 / (i + 1) for i in range(60)], k=rng.randrange(1, 25))) for _ in range(n // 2)]
    for _ in range(n // 2):
        base = sorted(rng.choice(sets))
        sets.append(set(rng.sample(base, rng.randrange(1, len(base) + 1))) | set(rng.sample(range(60), rng.randrange(3))))
    return [(i, sorted(s, key=lambda x: x % 7)) for i, s in enumerate(sets)] + [(n + 1, []), (n + 2, None)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "id long, set array<int>").repartition(5)


@pytest.mark.parametrize("percent,block", [(20, 7), (50, 2000), (80, 30), (100, 7)])
def test_similar_records_equal_all_pairs(spark, monkeypatch, percent, block):
    monkeypatch.setattr(set_join, "BLOCK", block)
    rows = invented_sets(percent)
    held = {i: set(s) for i, s in rows if s}
    plain = {(i, j): len(held[i] & held[j]) / len(held[i] | held[j]) for i, j in permutations(held, 2) if i < j and 100 * len(held[i] & held[j]) >= percent * len(held[i] | held[j])}
    got = token_sets.similar_records(frame(spark, rows), "id", percent).collect()
    assert len(got) == len(plain) and {(r.a, r.b): r.jaccard for r in got} == plain
    lower = token_sets.lower_members(frame(spark, rows), "id", percent).collect()
    assert sorted(r.id for r in lower) == sorted({i for i, _ in plain})


@pytest.mark.parametrize("percent,block", [(80, 9), (50, 2000)])
def test_containing_sets_equal_all_pairs(spark, monkeypatch, percent, block):
    monkeypatch.setattr(set_join, "BLOCK", block)
    rows = invented_sets(percent + 1)
    different, members = set_join.distinct_sets(frame(spark, rows), "id")
    held = {r.key: set(r.set) for r in different.collect()}
    assert sorted(map(frozenset, held.values()), key=sorted) == sorted({frozenset(s) for _, s in rows if s}, key=sorted)
    assert {r.id for r in members.collect()} == {i for i, s in rows if s}
    plain = {(i, j): len(held[i] & held[j]) / len(held[i]) for i, j in permutations(held, 2) if len(held[j]) > len(held[i]) and 100 * len(held[i] & held[j]) >= percent * len(held[i])}
    got = set_join.containing_sets(different, percent).collect()
    assert len(got) == len(plain) and {(r.a, r.b): r.share for r in got} == plain


def test_empty_tables(spark):
    rows = frame(spark, [(1, None)])
    assert token_sets.similar_records(rows, "id", 50).collect() == [] == token_sets.lower_members(rows, "id", 50).collect()


def test_candidates_are_compared_where_they_meet(spark):
    """No join lists the sets that share a value: their pairs grow with the square of the table."""
    different, _ = set_join.distinct_sets(frame(spark, invented_sets(3)), "id")
    plan = set_join.similar_sets(different, 20)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
