"""Benchmark questions in documents, word for word and with other values."""

from __future__ import annotations

import random
import re

from refinery.llm.decontamination import find_leaks

# Invented questions.
QUESTION = "If Tom walks 12 km to the old mill and then Tom rests for 3 hours, how far from home is he now?"
SHORT = "Where does the grey river meet?"


def leaks(spark, texts, questions=(QUESTION, SHORT)):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, hash string")
    asked = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.reworded for r in find_leaks(docs, asked).collect()}


def test_questions_are_found_with_other_values(spark):
    texts = [
        "Some talk before. " + QUESTION + " And some after.",
        "Some talk before. " + QUESTION.replace("Tom", "Ann").replace("12", "7.5").replace("3 hours", "40 minutes"),
        QUESTION.replace("Tom rests", "Ann rests"),
        "A mill stands by the river. Tom walks to it every day and rests there for some hours before he goes home.",
        "they asked: where does the GREY river meet",
        None,
        "",
    ]
    found = leaks(spark, texts)
    assert found[0, 0] is False and found[1, 0] is True and found[4, 1] is False
    assert {d for d, _ in found} == {0, 1, 2, 4}


def test_slots_must_be_consistent(spark):
    asked = "so then Tom gives the red ball to Tom again"
    assert leaks(spark, ["so then Ann gives the red ball to Ann again"], [asked]) == {(0, 0): True}
    assert leaks(spark, ["so then Ann gives the red ball to Bob again"], [asked]) == {}


def test_short_questions_are_found_word_for_word(spark):
    asked = ["What is 345 + 678?", "Who wrote Hamlet?", SHORT]
    texts = ["Quiz: what is 345 + 678? Nobody knew.", "He asked: Who wrote Hamlet? She did not say.", "Question: " + SHORT, "What is 345 + 679? Who wrote Othello?"]
    assert leaks(spark, texts, asked) == {(0, 0): False, (1, 1): False, (2, 2): False}


def test_words_that_stand_everywhere_are_not_looked_for(spark):
    assert leaks(spark, ["Yes. No, yes. Paris is a city.", "yes"], ["Yes.", "Paris", "No, yes.", "Is a city?"]) == {(0, 3): False}


def parts(text: str) -> tuple[list, list]:
    """Plain words and template words as (place, word or kind of slot, value of the slot)."""
    plain, template, before = [], [], "."
    for place, word in enumerate(re.findall(r"[A-Za-z]+|[0-9]+|[.%]", text)):
        number, unit = word.isdigit(), word in ("km", "%")
        if word not in (".", "%"):
            plain.append((place, word.lower(), None))
        if unit and before.isdigit():
            template.append((place, "<unit>", word))
        elif number or word.istitle() and before != ".":
            template.append((place, "<number>" if number else "<name>", word.lower()))
        elif word not in (".", "%"):
            template.append((place, word.lower(), None))
        before = word
    return plain, template


def compared(text: str, item: str) -> tuple[int, bool] | None:
    """Places of the item's windows that the text has, and whether all of them are reworded, by trying all pairs."""
    places, same = set(), False
    for have, want, template in zip(parts(text), parts(item), (False, True), strict=True):
        size = min(10, len(want))
        if size < 3 and not template:
            continue
        for i in range(len(want) - size + 1):
            w = want[i : i + size]
            if template and sum(v is None for *_, v in w) < 5:
                continue
            for j in range(len(have) - size + 1):
                h = have[j : j + size]
                slots = [(x[2], y[2]) for x, y in zip(w, h, strict=True) if x[2] is not None]
                if [x[1] for x in w] == [x[1] for x in h] and len(set(slots)) == len({a for a, _ in slots}) == len({b for _, b in slots}):
                    places.add(w[0][0])
                    same |= all(a == b for a, b in slots)
    return (len(places), not same) if places else None


def test_random_texts_equal_a_comparison_of_all_windows(spark):
    """Invented texts of few words, so that windows recur with equal and with other values."""
    rng = random.Random(11)
    phrases = ["then {n} goes {k} km", "the red mill of {n} stands", "{n} and {n} wait", "by the old river", "{k} % of it", "so it is ."]
    fill = lambda: " ".join(re.sub("{.}", lambda m: rng.choice(["Tom", "Ann", "Bob"] if m[0] == "{n}" else ["3", "12", "7"]), rng.choice(phrases)) for _ in range(rng.randrange(1, 9)))
    texts, items = [fill() for _ in range(150)], [fill() for _ in range(25)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id): (r.n_windows, r.reworded) for r in found}
    expected = {(i, j): hit for i, t in enumerate(texts) for j, q in enumerate(items) if (hit := compared(t, q))}
    assert got == expected and {reworded for _, reworded in got.values()} == {True, False}


def test_empty_tables(spark):
    assert leaks(spark, [QUESTION], [None, ""]) == {}
    assert leaks(spark, [None], [QUESTION]) == {}
