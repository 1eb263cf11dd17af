"""Near duplicates across deliveries, exact quantiles, pairs of sources and destinations, and IPv6 addresses."""

from __future__ import annotations

import ipaddress
import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from refinery.operators import language, minhash, pii, split
from refinery.operators.quantiles import exact_quantiles
from refinery.plans import dedup_jobs


def test_quantiles_equal_sorted_lists(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", None, "b"]), rng.choice([None, rng.randrange(9), rng.randrange(10**6)])) for _ in range(3000)] + [("one", 5), ("none", None)]
    df = spark.createDataFrame([(k, None if v is None else v / 7) for k, v in rows], "k string, v double").repartition(6)
    got = {r.k: tuple(r)[1:] for r in exact_quantiles(df, ["k"], "v", {"low": 1, "mid": 50, "top": 100}).collect()}
    expected = {}
    for key in ("a", None, "b", "one"):
        values = sorted(v / 7 for k, v in rows if k == key and v is not None)
        at = lambda p: values[-(-p * len(values) // 100) - 1]
        expected[key] = (len(values), at(1), at(50), at(100))
    assert got == expected
    assert exact_quantiles(df.limit(0), ["k"], "v", {"mid": 50}).collect() == []


def deliveries(spark):
    """Invented texts: copies, near copies and new ones over three deliveries; one row is delivered twice."""
    words = lambda seed, n=120: random.Random(seed).choices([f"w{i}" for i in range(500)], k=n)
    near = [*words(1)[:-1], "other"]
    texts = [(1, 0, words(1)), (2, 0, words(2)), (3, 0, words(2)), (4, 1, near), (5, 1, words(3)), (6, 1, None), (7, 2, words(3)), (8, 2, words(4)), (9, 2, None), (8, 2, words(4)), (10, 2, near)]
    return spark.createDataFrame([(i, s, "x", t and " ".join(t)) for i, s, t in texts], "doc_id long, shard int, source string, text string")


def test_language_models_have_a_largest_size(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_CELLS", 200)
    samples = spark.createDataFrame([(f"l{i}", "some words") for i in range(9)], "lang string, text string")
    with pytest.raises(ValueError, match="fewer buckets"):
        language.train(samples, num_buckets=64)
    assert len(language.train(samples, num_buckets=16).labels) == 9


def test_copies_of_one_text_go_to_many_tasks(spark):
    sigs = spark.range(3000).select("id", F.array(*[F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + j) for j in range(10)]).alias("signature"))
    g = minhash.groups(sigs, "id")
    assert g.where("copied").agg(F.min("rep"), F.max("rep"), F.count("*")).first()[:] == (0, 0, 1000)
    assert g.where("NOT copied AND rep <> id").isEmpty()
    assert minhash.matched(sigs, "id").count() == sum(1 for i in range(3000) if i % 3 == 0)


def valid(run: str) -> bool:
    try:
        return run != "::" and bool(ipaddress.IPv6Address(run))
    except ValueError:
        return False


def test_ipv6_addresses_are_those_of_the_standard_library(spark):
    """Random runs of the characters of addresses, alone and as the host of a URL."""
    rng = random.Random(12)
    runs = ["".join(rng.choices(["::", ":", "a", "0", "1f", "db8", "12345", "g", "1.2.3.4", ".5"], k=rng.randrange(1, 10))) for _ in range(6000)]
    runs += [":".join(rng.choices(["0", "ab", "1.2.3.4", ""], weights=[6, 6, 1, 2], k=rng.randrange(3, 10))) for _ in range(6000)] + ["12:30:45", "::", "::1", "1::", "2001:DB8::7"]
    df = spark.createDataFrame([(r,) for r in runs], "r string").repartition(8)
    text = F.concat(F.lit("at "), "r", F.lit(". See http://["), "r", F.lit("]:80/a ("), "r", F.lit(")"))
    for r, m in df.select("r", pii.mask(text, pii.IPV6_RULES, mode="tag")).collect():
        found = [x for x in re.findall(r"(?:[\w:]|\.(?=[0-9]))+", r) if valid(x)]
        whole = found == [r]
        assert (m.n_url, m.n_ip) == ((1, 2) if whole else (0, 3 * len(found))), r
        if whole:
            assert m.text == f"at <|ip_start|>{r}<|ip_end|>. See <|url_start|>http://[{r}]:80/a<|url_end|> (<|ip_start|>{r}<|ip_end|>)"


def test_long_texts_without_a_match_take_linear_time(spark):
    size = 200_000
    for unit, column in [("a-", pii.mask("t", pii.EMAIL_URL_RULES)["n_url"]), (".", F.size(split.paragraphs("t"))), ("a:", pii.mask("t", pii.IPV6_RULES)["n_ip"])]:
        df = spark.createDataFrame([(unit,)], "u string").select(F.repeat("u", F.lit(size // len(unit))).alias("t"))
        df.select(column).collect()
        start = time.monotonic()
        df.select(column).collect()
        assert time.monotonic() - start < 1.5, unit


def test_hosts_are_the_same_as_by_trying_every_start(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices(["a", "bc", "A", ".", "-", "com", "1.2.3.4", "/", "http://", " ", ":80", "é", "_"], k=rng.randrange(1, 14))) for _ in range(4000)]
    slow = pii.URL.pattern.replace(pii._HOST_START, "")
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = df.select("t", F.regexp_extract_all("t", F.lit(pii.URL.pattern), 0).alias("a"), F.regexp_extract_all("t", F.lit(slow), 0).alias("b"))
    assert found.where("a <> b").limit(3).collect() == []
