"""Fill-in-the-middle texts against plain slicing, and back to the document."""

from __future__ import annotations

import os
import random
import re
from itertools import accumulate

import duckdb
import numpy as np
import pytest

from refinery.llm import fill_in_middle
from tests.helpers import assert_same_rows

PIECES = ["word", "A", "é", "日本", "😀", " ", "\n", "-", "<", "<P", "S>", "́"]


def texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(PIECES, k=rng.randrange(30))) for _ in range(n)]


def test_places_in_characters_and_bytes():
    for text in texts(300):
        wide = fill_in_middle.WideCharacters(np.frombuffer(text.encode(), np.uint8))
        for i in range(len(text) + 1):
            start = len(text[:i].encode())
            assert wide.byte_of(i) == start
            assert all(wide.char_of(b) == i for b in range(start, len(text[: i + 1].encode()) or 1))


@pytest.mark.parametrize("units,pattern", [("words", "[A-Za-z]+|[^A-Za-z]"), ("characters", "(?s)."), ("bytes", None)])
def test_rearranged_texts_equal_plain_slices_and_can_be_rebuilt(spark, units, pattern):
    rows = list(enumerate([*texts(300), "has <M> in it", "a" * 200_000 + "é" * 1000, ""]))
    df = spark.createDataFrame([*rows, (998, None), (None, "null id")], "doc_id long, text string").repartition(3)
    out = fill_in_middle.with_middle_last(df, units=units)
    got = {r.doc_id: r for r in out.withColumn("back", fill_in_middle.restored(out.output, out.form)).collect()}
    assert len(got) == len(rows) + 2 and {r.form for r in got.values()} == {"plain", "psm", "spm"}
    assert (got[998].n, got[998].form, got[998].output) == (0, "plain", "")
    for i, text in rows:
        r = got[i]
        assert r.back == text
        if r.form == "plain":
            assert (r.output, r.prefix_chars, r.middle_chars) == (text, None, None)
            continue
        prefix, middle, suffix = text[: r.prefix_chars], text[r.prefix_chars : r.prefix_chars + r.middle_chars], text[r.prefix_chars + r.middle_chars :]
        assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
        if pattern:
            found = re.findall(pattern, text)
            ends = {0, *accumulate(map(len, found))}
            assert r.n == len(found) and {len(prefix), len(prefix) + len(middle)} <= ends
        else:
            assert r.n == len(text.encode())


def test_documents_equal_the_sql_statement(spark, tables_dir):
    duck = duckdb.connect()
    duck.sql(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(tables_dir, 'documents.parquet')}'")
    assert_same_rows(fill_in_middle.rearrange_documents(spark, tables_dir).collect(), duck.sql(fill_in_middle.FILL_IN_MIDDLE_SQL).fetchall())


def test_empty_table_and_unknown_unit(spark):
    df = spark.createDataFrame([], "doc_id long, text string, output int")
    assert fill_in_middle.with_middle_last(df).collect() == []
    with pytest.raises(ValueError):
        fill_in_middle.with_middle_last(df, units="lines")
