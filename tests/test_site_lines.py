"""Repeated lines of a site on invented pages."""

from __future__ import annotations

from refinery.operators.site_lines import remove_repeated_lines


def test_repeated_lines_go_and_others_stay(spark):
    menu = " Home | News \u3000"
    pages = [("a", f"{menu}\n\nstory {i}\ntwice\ntwice\nHome | News") for i in range(2)] + [("a", f"Home | News\nstory {i}") for i in range(2, 20)]
    # Copies of one text count once, so its lines are no boilerplate.
    pages += [("b", "copied\nline")] * 5 + [("b", "other"), ("b", None), ("b", ""), (None, "Home | News"), (None, None)]
    df = spark.createDataFrame([(i, s, t, "x") for i, (s, t) in enumerate(pages)], "id int, source string, text string, n_removed string").repartition(4)
    got = {r.id: (r.text, r.n_removed) for r in remove_repeated_lines(df).collect()}
    for i, (source, text) in enumerate(pages):
        if source == "a":
            assert got[i] == ((f"\nstory {i}\ntwice\ntwice", 2) if i < 2 else (f"story {i}", 1))
        else:
            assert got[i] == (text, 0)
    assert remove_repeated_lines(df.limit(0)).collect() == []
