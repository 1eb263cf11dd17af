"""Personal data: fixed patterns against plain expressions, and what the trained field adds."""

from __future__ import annotations

import random
import re
from itertools import pairwise, product

from refinery.llm.personal_data import KINDS, find_spans, luhn, patterns, train, with_personal_data


def plain(text: str) -> list[tuple[int, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (rule, fits) in enumerate(rules) for m in re.finditer(rule, text) if fits(m))


def test_patterns_equal_plain_expressions():
    rng = random.Random(6)
    parts = ["@", ".", "a", "B-", "1", "12", "255", "+", " ", "-", "4000 1234 1234 1238", "x@y.z", "(", ")", "999", "\n", "é", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        assert patterns(text) == plain(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1 " * 100_000, "@" * 300_000):
        patterns(text)


def test_field_adds_other_forms_and_leaves_prose_alone():
    """All numbers, addresses and keys are made up for the test."""
    field = train()
    cases = {
        "you can call (555) 010-1234 in the evening": ["phone"],
        "the secret = \"0a1b2c3d4e5f60718293a4b5c6d7e8f901234567\" was found": ["key"],
        "in 1999 about 250 people lived there and 12% moved": [],
        "see section 4.2 on page 17": [],
        "write to a.b@mail.example.org today": ["email"],
        "please write to nora.berg(at)post.example.org for a copy": ["email"],
        "ask jan.holm[at]mail.example.com about it": ["email"],
        "the token = \"wHtKzRqXbVnMcLpJsDfGyUeAoTiZxQkB\" was found": ["key"],
        "the old mill (at the river) was sold to her brother": [],
        "please write to nora at mail dot example dot org for a copy": ["email"],
        "you can ask jan.holm at example dot net about it": ["email"],
        "the token = \"zPqXwLkVtRbD\" was found": ["key"],
        "he looked at the dot at the end of the page": [],
    }
    for text, kinds in cases.items():
        assert [KINDS[k] for _, k, _ in find_spans([text], field)[0][1]] == kinds, text


def test_decoding_finds_the_best_of_all_labellings():
    """Against the score of every labelling of short texts."""
    field, rng = train(), random.Random(8)
    words = ["call", "(555)", "010-1234", "key", "=", "a0b1c2d3e4f5a6b7c8d9e0f1a2", "a at b dot c", "Tom", "the", "went"]
    texts = [[rng.choice(words) for _ in range(rng.randrange(1, 6))] for _ in range(30)]
    for text, labels in zip(texts, field.decode(texts), strict=True):
        part = field.emissions(text)
        own = [part[i, 1] + (part[i - 1, 2] if i else 0) + (part[i + 1, 0] if i + 1 < len(text) else 0) for i in range(len(text))]
        score = lambda ls: sum(own[i][x] for i, x in enumerate(ls)) + sum(field.moves[a, b] for a, b in pairwise(ls))
        assert score(labels) > max(map(score, product(range(len(KINDS) + 1), repeat=len(text)))) - 1e-4


def test_texts_are_masked_and_odd_rows_pass(spark):
    df = spark.createDataFrame([(1, "é mail x@y.org now", "a"), (2, None, "b"), (3, "", "c"), (1, "10.0.0.1", "d")], "doc_id long, text string, spans string")
    rows = {r.spans: r.personal for r in with_personal_data(df).collect()}
    assert rows["a"].masked == "é mail [email] now" and rows["a"].spans == rows["a"].patterns == "email:7:14"
    assert rows["b"].masked is None and rows["b"].spans == "" and rows["c"].masked == ""
    assert (rows["d"].n_ip, rows["d"].masked) == (1, "[ip]")
    assert with_personal_data(df.limit(0)).collect() == []
