"""Properties and brute-force cross-checks."""

from __future__ import annotations

import re
from itertools import combinations

import regex

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refinery.operators import minhash, pii, split
from refinery.plans import dedup_jobs
from refinery.sources import tables

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0  -     　"
SEP = re.compile(rf"[.?!।|。！？⋯…؟]+[{WS}]*\n(?:[{WS}]*\n)*|\n(?:[{WS}]*\n)+")


def py_chunks(text: str, lo: int, hi: int) -> list[str]:
    """Straightforward Python statement of the greedy chunk packing."""
    pieces, pos = [], 0
    for m in SEP.finditer(text):
        pieces.append(text[pos:m.end()])
        pos = m.end()
    pieces.append(text[pos:])
    pieces = [p for p in pieces if p]
    out, buf, b = [], "", 0
    for p in pieces:
        n = len(re.findall(r"\W+", p))
        if lo and b + n <= lo:
            buf, b = buf + p, b + n
            continue
        if not hi or b + n < hi:
            out.append(buf + p)
        else:
            if buf:
                out.append(buf)
            if n < hi:
                out.append(p)
            else:
                items = re.findall(r"\w*\W+|\w+", p)
                out += ["".join(items[i:i + hi]) for i in range(0, len(items), hi)]
        buf, b = "", 0
    if buf:
        out.append(buf)
    return [c for c in out if c]


def test_chunks_match_python_statement_on_books(spark, tables_dir):
    books = tables.book_texts(spark, tables_dir).select("text")
    for lo, hi in [(200, 1000), (0, 0), (2500, 5000), (5, 40)]:
        rows = books.select("text", split.chunks("text", lo, hi).alias("c")).collect()
        for r in rows:
            assert r.c == py_chunks(r.text, lo, hi)
            assert "".join(r.c) == r.text


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(["a", "bb", " ", ".", "\n", "\n\n", "! ", "é", "　", "x.\n"]), max_size=60))
def test_chunks_concatenate(spark, parts):
    text = "".join(parts)
    got = spark.createDataFrame([(text,)], "t string").select(split.chunks("t", 3, 6).alias("c")).first().c
    assert "".join(got) == text
    assert got == py_chunks(text, 3, 6)


@pytest.fixture(scope="module")
def crawl_sigs(spark, tables_dir):
    return minhash.signatures(tables.crawl_docs(spark, tables_dir), "doc_id", "text").cache()


def _brute_pairs(sigs):
    rows = [(r.doc_id, r.signature) for r in sigs.collect()]
    out = {}
    for (a, sa), (b, sb) in combinations(sorted(rows), 2):
        agree = sum(x == y for x, y in zip(sa, sb))
        out[(a, b)] = agree
    return rows, out


def test_signature_laws(crawl_sigs):
    rows = crawl_sigs.collect()
    assert all(len(r.signature) == 10 and all(0 <= v < 2**32 for v in r.signature) for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)


def test_similar_pairs_equal_brute_force(spark, crawl_sigs):
    rows, agree = _brute_pairs(crawl_sigs)
    got = {(r.a, r.b): r.similarity for r in dedup_jobs.similar_pairs(crawl_sigs, "doc_id").collect()}
    # Brute force: every pair agreeing in >= 8 slots, except pairs of
    # identical signatures, which are listed against their representative only.
    sig = dict(rows)
    rep = {}
    for d, s in sorted(rows):
        rep.setdefault(tuple(s), d)
    expected = {}
    for (a, b), n in agree.items():
        if tuple(sig[a]) == tuple(sig[b]):
            if rep[tuple(sig[b])] == a:
                expected[(a, b)] = 1.0
        elif n >= 8 and rep[tuple(sig[a])] == a and rep[tuple(sig[b])] == b:
            expected[(a, b)] = n / 10
    assert got == pytest.approx(expected)


def test_losers_equal_brute_force(crawl_sigs):
    rows, agree = _brute_pairs(crawl_sigs)
    expected = {b for (a, b), n in agree.items() if n >= 8}
    got = {r.doc_id for r in minhash.losers(crawl_sigs, "doc_id").collect()}
    assert got == expected


def test_candidates_cover_similar_pairs(spark, crawl_sigs):
    members, cands = minhash.candidate_pairs(crawl_sigs, "doc_id")
    got = {(r.a, r.b) for r in members.unionByName(cands.select("a", "b")).collect()}
    sim = {(r.a, r.b) for r in dedup_jobs.similar_pairs(crawl_sigs, "doc_id").collect()}
    assert sim <= got


def test_identical_texts_dedup_to_lowest_id(spark):
    # Invented rows: two copies of a long text, two unrelated short texts, a null.
    long = " ".join(f"w{i}" for i in range(40))
    df = spark.createDataFrame(
        [(1, long), (2, long), (3, "a b c"), (4, "d e f"), (5, None), (5, None)], "doc_id long, text string"
    )
    out = sorted(r.doc_id for r in dedup_jobs.dedup_minhash(df, "doc_id", "text").collect())
    assert out == [1, 3, 4, 5]


def _py_mask_kinds(text: str, rules) -> list[tuple[str | None, str]]:
    segs = [(None, text)]
    for rule in rules:
        rx = regex.compile(rule.pattern)
        nxt = []
        for k, v in segs:
            if k is not None:
                nxt.append((k, v))
                continue
            pos = 0
            for m in rx.finditer(v):
                if m.start() > pos:
                    nxt.append((None, v[pos:m.start()]))
                nxt.append((rule.kind, m.group(0)))
                pos = m.end()
            if pos < len(v) or not v:
                nxt.append((None, v[pos:]))
        segs = nxt
    return segs


def test_korean_masking_equals_python_statement(spark, tables_dir):
    rules = pii.KOREAN_RULES
    df = tables.crawl_docs(spark, tables_dir).select("text").filter(F.col("text").isNotNull())
    rows = df.select("text", pii.mask("text", rules).alias("m")).collect()
    zero = re.compile(r"[0-9]")
    for r in rows:
        segs = _py_mask_kinds(r.text, rules)
        expected = "".join(v if k is None else f"<|{k}_start|>{zero.sub('0', v)}<|{k}_end|>" for k, v in segs)
        got = re.sub(r"(<\|(\w+)_start\|>)(.*?)(<\|\2_end\|>)", lambda m: m.group(1) + zero.sub("0", m.group(3)) + m.group(4), r.m.text)
        assert got == expected
        for kind in ("crd", "rrn", "tel", "acc"):
            assert r.m[f"n_{kind}"] == sum(1 for k, _ in segs if k == kind)


def test_masking_is_repeatable_and_per_match(spark):
    # Invented addresses for the test.
    df = spark.createDataFrame([("a@x.org b@y.org",)], "t string")
    first = df.select(pii.mask("t", pii.EMAIL_URL_RULES).alias("m")).first().m.text
    again = df.select(pii.mask("t", pii.EMAIL_URL_RULES).alias("m")).first().m.text
    assert first == again == "<|email_start|>a@x.org<|email_end|> <|email_start|>b@y.org<|email_end|>"


def py_remove_repeated(text: str) -> str:
    """Straightforward Python statement of repeated-phrase trimming."""
    w = re.findall(rf"[^{WS}]+", text)
    for _ in range(3):
        m = len(w)
        marked = set()
        for i in range(m):
            for n in range(3, 14):
                if n <= i and i + n < m and w[i - n:i] == w[i + 1:i + n + 1]:
                    marked.update(range(i - n + 3, i))
                    marked.update(range(i + 1, i + n - 2))
        w = [x for j, x in enumerate(w) if j not in marked]
    return " ".join(x for j, x in enumerate(w) if j + 1 >= len(w) or x != w[j + 1])


def test_repeated_phrases_match_python_statement(spark, tables_dir):
    from refinery.operators.clean import remove_repeated_phrases_expr

    docs = tables.crawl_docs(spark, tables_dir).filter(F.col("text").isNotNull()).select("text")
    rows = docs.select("text", remove_repeated_phrases_expr("text").alias("out")).collect()
    for r in rows:
        assert r.out == py_remove_repeated(r.text)
    # Invented cases with phrases repeated around pivots.
    for t in ["a b c d e X a b c d e Y a b c d e", "p q r s t u v w x y z 0 1 M p q r s t u v w x y z 0 1"]:
        got = spark.createDataFrame([(t,)], "t string").select(remove_repeated_phrases_expr("t")).first()[0]
        assert got == py_remove_repeated(t)


def _true_shingles(text: str, n: int = 13) -> frozenset:
    w = re.findall(rf"[^{WS}]+", text)
    if len(w) < n:
        return frozenset([text])
    return frozenset("_".join(w[i:i + n]) for i in range(len(w) - n + 1))


def test_minhash_removal_respects_true_similarity(spark, tables_dir):
    """Documents with no partner at true shingle Jaccard >= 0.3 are almost never
    removed, and exact copies always are (all but the lowest id)."""
    docs = tables.crawl_docs(spark, tables_dir).filter(F.col("text").isNotNull()).dropDuplicates(["doc_id"])
    rows = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    kept = {r.doc_id for r in dedup_jobs.dedup_minhash(docs, "doc_id", "text").collect()}
    sets = {d: _true_shingles(t) for d, t in rows.items()}
    ids = sorted(sets)
    has_close = set()
    for a, b in combinations(ids, 2):
        sa, sb = sets[a], sets[b]
        if len(sa & sb) >= 0.3 * len(sa | sb):
            has_close.update((a, b))
    lonely = [d for d in ids if d not in has_close]
    removed_lonely = [d for d in lonely if d not in kept]
    assert len(removed_lonely) <= 0.01 * len(lonely)
    first = {}
    for d in ids:
        first.setdefault(rows[d], d)
    assert all(d not in kept for d in ids if first[rows[d]] != d)


@pytest.mark.parametrize("jac", [0.2, 0.5, 0.8])
def test_slot_agreement_estimates_jaccard(spark, jac):
    """Over many independently seeded slots, the share of equal slots matches
    the Jaccard similarity of the two shingle sets."""
    total, shared = 400, int(round(400 * 2 * jac / (1 + jac)))
    a = [f"s{i}" for i in range(shared)] + [f"a{i}" for i in range(total - shared)]
    b = [f"s{i}" for i in range(shared)] + [f"b{i}" for i in range(total - shared)]
    true_j = shared / (2 * total - shared)
    rows = [(1, x) for x in a] + [(2, x) for x in b]
    df = spark.createDataFrame(rows, "id long, s string").select("id", F.xxhash64("s").alias("h"))
    sig = {r.id: r.signature for r in minhash.min_hash_by_key(df, "id", "h", 1500, 11).collect()}
    agree = sum(sig[1][j] == sig[2][j] for j in range(1500)) / 1500
    assert abs(agree - true_j) < 0.04
