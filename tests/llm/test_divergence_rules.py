"""Prose rules: counts against plain Python, and verdicts on clear cases."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from refinery.llm.divergence_rules import judge_documents, judge_prose

BLANKS = r"[\x20\x09-\x0D]"


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.sub(BLANKS, "", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "a\n\na\na ", "x " * 40, "é\u00a0\U0001f600 |<b>| #1\r\n"]
    for _ in range(80):
        parts = ["a b c d e f g h i", "one\ntwo", "#*$", "\t", "three four five six", "\u2003é", "seven\x0b"]
        texts.append(" ".join(rng.choice(parts) for _ in range(rng.randrange(60))))
    df = spark.createDataFrame([(i, t, "en", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, w int").repartition(3)
    rows = {r[0]: r for r in judge_prose(df).collect()}
    assert {i: tuple(r)[1:6] for i, r in rows.items()} == {i: counts(t) for i, t in enumerate(texts)}
    for r in rows.values():
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert judge_prose(df.limit(0)).collect() == []
    assert judge_prose(df.drop("lang")).count() == len(texts)


def test_symbol_noise_is_no_prose(spark, tables_dir):
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).select("doc_id", "text", "lang")
    rng = random.Random(3)
    noise = [(-i, " ".join("".join(rng.choice("#*$%&|<>=_0123456789") for _ in range(6)) for _ in range(80)), "en") for i in range(1, 6)]
    judged = judge_prose(docs.union(spark.createDataFrame(noise, docs.schema)))
    assert judged.where("doc_id < 0 AND kept").count() == 0
    assert judged.where("doc_id >= 0 AND kept").count() > 0.7 * docs.count()


def test_rare_languages_are_not_judged_by_others(spark):
    """Made-up texts: much English, little Chinese, and a single Thai text."""
    rng = random.Random(5)
    text = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(n)) for _ in range(80))
    english = [(i, "The " + text("abcdefghijklmnoprstuvwy", 4) + ".", "en") for i in range(4000)]
    chinese = [(5000 + i, text("的一是不了人我在有他这中大来上国", 30), "zh") for i in range(35)]
    rows = [*english, *chinese, (6000, text("กขคงจฉชซ", 30), "th")]
    judged = judge_prose(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert judged.where("NOT kept").count() == 0


def test_no_python_on_executors(spark, tables_dir):
    plan = judge_documents(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
