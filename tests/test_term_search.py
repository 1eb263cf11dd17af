"""The one-pass term search against a plain search for each term."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from refinery.functions.lexicon import count_present, present
from refinery.plans import refine


def test_terms_equal_a_search_for_each(spark):
    rng = random.Random(3)
    letters = ["a", "b", "가", "é", "é", "𐍈", " ", "\n"]
    word = lambda most: "".join(rng.choices(letters, k=rng.randrange(most)))
    terms = [word(5) for _ in range(60)] + ["a", "aba", "ba", "a"]
    texts = [word(30) for _ in range(400)] + ["", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", present(F.col("t"), terms).alias("found"), count_present(F.col("t"), terms).alias("n")).collect()
    for r in rows:
        plain = None if texts[r.i] is None else [t for t in dict.fromkeys(terms) if t and t in texts[r.i]]
        assert r.found == plain and r.n == (None if plain is None else len(plain))
    assert [r.n for r in df.select(count_present(F.col("t"), []).alias("n")).tail(2)] == [0, None]


def test_time_does_not_grow_with_the_number_of_terms(spark):
    df = spark.createDataFrame([(" ".join(f"w{i * 7919 % 100003}" for i in range(20_000)),)] * 40, "t string").repartition(4).cache()
    df.count()

    def seconds(n):
        count = count_present(F.col("t"), [f"x{i}y" for i in range(n)])
        best = []
        for _ in range(3):
            start = time.time()
            assert df.select(count.alias("n")).agg(F.sum("n")).first()[0] == 0
            best.append(time.time() - start)
        return min(best)

    assert seconds(20_000) < 3 * seconds(20) + 1


def test_tagged_texts_pass_the_cleaning_jobs(spark):
    """Invented words, in sentences without repeats."""
    def prose(letters, seed):
        word = lambda rng: "".join(rng.sample(letters, rng.randrange(3, 7)))
        return " ".join(" ".join(word(random.Random(100 * seed + 10 * s + w)) for w in range(9)) + "." for s in range(4))

    lexicon = spark.createDataFrame([(1, None, "block", "zzz")], "term_id long, lang string, kind string, term string")
    for job, letters in ((refine.refine_korean_df, "강물은산에서내려와넓들판을지나"), (refine.refine_indonesian_df, "abdegiklmnoprstu")):
        one, two = prose(letters, 1), prose(letters, 2)
        rows = [(1, f"<p>{one}</p><p>Q&amp;A {two}</p>"), (2, one), (3, one + " zzz"), (4, None)]
        kept = {r.doc_id: r.text for r in job(spark.createDataFrame(rows, "doc_id long, text string"), lexicon).collect()}
        assert kept == {1: f"{one} Q&A {two}", 2: one}
