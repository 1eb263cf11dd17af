"""Removal of repeated byte strings against a count of all substrings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from refinery.llm import repeated_passages


def expected(rows, length: int) -> dict:
    raw = {i: (t or "").encode() for i, t in rows}
    counts = Counter(t[i : i + length] for t in raw.values() for i in range(len(t) - length + 1))
    out = {}
    for doc, t in raw.items():
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(t), sum(gone), spans, kept, hashlib.sha256(kept).hexdigest())
    return out


def test_removal_equals_a_count_of_all_substrings(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("abcdefgh é\n") for _ in range(600)) for _ in range(5)]
    rows = [(100, "a" * 500), (101, ""), (102, None), (103, "ab" * 200), (104, base[0]), (105, base[0]), (106, "q" * 200), (107, "q" * 199)]
    for i in range(50):
        pieces = [base[rng.randrange(5)][(a := rng.randrange(600)) : a + rng.randrange(400)] + "xyz"[: rng.randrange(4)] for _ in range(rng.randrange(5))]
        rows.append((i, "".join(pieces)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for length in (30, 200):
        got = {r[0]: tuple(r)[1:] for r in repeated_passages.remove_repeats(df, length=length).collect()}
        assert {i: (*r[:3], bytes(r[3]), r[4]) for i, r in got.items()} == expected(rows, length)


def test_odd_tables(spark):
    text = "".join(map(str, range(200)))
    df = spark.createDataFrame([(1, text, 0), (1, text, 1), (None, text[:-1], 2), (1, "short", 3), (2, None, 4)], "doc_id long, text string, rows int")
    got = repeated_passages.remove_repeats(df).select("doc_id", "n_bytes", "n_removed", "n_spans").collect()
    n = len(text)
    assert sorted(map(tuple, got), key=str) == sorted([(1, n, n, 1), (1, n, n, 1), (None, n - 1, n - 1, 1), (1, 5, 0, 0), (2, 0, 0, 0)], key=str)
    assert repeated_passages.remove_repeats(df.limit(0)).collect() == []
