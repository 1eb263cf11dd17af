"""Word lists (blocklists, stop words, footer markers...) and the search for their terms.

A lexicon is a small parameter table ``(term_id, lang, kind, term)``.  The
terms of one kind travel with the tasks, so filtering a corpus needs no join and
no shuffle.  Each task builds one automaton from them and reads every text
once, however many terms there are.
"""

from __future__ import annotations

from collections.abc import Iterable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def terms(
    lexicon: DataFrame,
    kind: str,
    langs: Iterable[str | None] | None = None,
) -> list[str]:
    """Distinct non-empty terms of one kind, sorted.

    ``langs`` selects languages; ``None`` inside it selects the terms listed
    for every language (null ``lang``).  ``langs=None`` takes all languages.
    """
    q = lexicon.filter(F.col("kind") == kind)
    if langs is not None:
        langs = list(langs)
        named = [x for x in langs if x is not None]
        cond = F.col("lang").isin(named) if named else F.lit(False)
        if any(x is None for x in langs):
            cond = cond | F.col("lang").isNull()
        q = q.filter(cond)
    q = q.filter(F.col("term").isNotNull() & (F.col("term") != "")).select("term").distinct()
    return sorted(r[0] for r in q.collect())


def present(text: Column, term_list: list[str]) -> Column:
    """The listed terms that occur in ``text`` as substrings, overlapping ones too, in the order of the list.

    Each term comes once. Null gives null; an empty text or list gives an empty array.
    """
    wanted = tuple(t for t in dict.fromkeys(term_list) if t)
    if not wanted:
        return F.when(text.isNotNull(), F.array().cast("array<string>"))

    built = []  # the automaton, once a task has made it

    @F.arrow_udf("array<string>")
    def search(texts: pa.Array) -> pa.Array:
        if not built:
            automaton = ahocorasick.Automaton()
            for i, term in enumerate(wanted):
                automaton.add_word(term, i)
            automaton.make_automaton()
            built.append(automaton)
        found = (None if t is None else [wanted[i] for i in sorted({i for _, i in built[0].iter(t)})] for t in (x.as_py() for x in texts))
        return pa.array(found, pa.list_(pa.string()))

    return search(text)


def count_present(text: Column, term_list: list[str]) -> Column:
    """Number of listed terms that occur in ``text`` as substrings (int)."""
    found = present(text, term_list)
    return F.when(found.isNotNull(), F.size(found))
