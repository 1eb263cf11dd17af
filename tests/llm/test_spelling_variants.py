"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from refinery.llm import spelling_variants


def one_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def expected(words: list[str | None], min_chars: int, min_count: int) -> dict:
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= min_chars and n >= min_count}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in near.items()}
    forms = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(w):
        while forms[w]:
            w = forms[w]
        return w

    return {w: (forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


def vocabulary(n: int) -> list[str | None]:
    """Invented words of few letters, so that runs of one letter and near words are common."""
    rng = random.Random(3)
    words = []
    for _ in range(n):
        word = "".join(rng.choices("aabéß😀", k=rng.randrange(1, 10)))
        words += [word] * rng.choice([1, 2, 3, 5, 9, 30])
    return [*words, *["common" * 40 + end for end in ("", "a", "ab", "b") for _ in range(4)], None, None, None, "", "", ""]


@pytest.mark.parametrize("max_group,min_chars", [(None, 5), (None, 1), (60, 5), (20, 1)])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, max_group, min_chars):
    """Small groups divide the words into more spans; the result stays the same."""
    if max_group:
        monkeypatch.setattr(spelling_variants, "MAX_GROUP", max_group)
        monkeypatch.setattr(spelling_variants, "ROWS_PER_TASK", 500)
        monkeypatch.setattr(spelling_variants, "QUERIES_AT_ONCE", 100)
    words = vocabulary(700)
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n int").repartition(3)
    got = {r.word: tuple(r)[1:] for r in spelling_variants.group_variants(df, min_chars=min_chars).collect()}
    assert got == expected(words, min_chars, 3)


def test_chain_of_forms_and_empty_table(spark):
    """Every spelling is half as frequent as the next one; all belong to the last."""
    chain = ["tabula" + "rasa"[:i] for i in range(5)]
    df = spark.createDataFrame([(w,) for i, w in enumerate(chain) for _ in range(3 * 2**i)], "word string")
    assert {r.word: r.root for r in spelling_variants.group_variants(df).collect()} == dict.fromkeys(chain, chain[-1])
    assert spelling_variants.group_variants(df.limit(0)).collect() == []
