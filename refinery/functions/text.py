"""Shared Column expressions for text.

Every operator in the package is built from these. They keep the text work
inside the JVM (and, where Spark allows, inside whole-stage codegen) instead of
calling Python per row.

Regex dialect notes (Java regex, as used by Spark):

* ``WS`` is Python's whitespace set (``str.isspace``): U+0009-U+000D,
  U+001C-U+0020, U+0085 and every Unicode separator (``\\p{Z}``).  Java's own
  ``\\s`` is ASCII-only, so it is never used.
* ``\\A`` and ``\\z`` anchor the whole string; Java's ``$`` would also match
  before a final line break.
* ``WORD`` is a letter, digit or underscore in any script.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's whitespace set, as a Java character-class body.
WS_BODY = r"\t-\r\x1c-\x20\x85\p{Z}"
WS = f"[{WS_BODY}]"
NOT_WS = f"[^{WS_BODY}]"
# Whitespace other than TAB, LF, VT, FF and CR.
HSPACE = r"[\x1c-\x20\x85\p{Z}]"
# Characters that do not count as "dense": space, TAB, LF, CR, FF, VT.
SPARSE = r"[ \t\n\r\f\x0B]"
WORD_BODY = r"\p{L}\p{N}_"
WORD = f"[{WORD_BODY}]"
NON_WORD = f"[^{WORD_BODY}]"
# A word boundary in any script; what ``\\b`` means depends on the Java version.
BOUNDARY = f"(?:(?<!{WORD})(?={WORD})|(?<={WORD})(?!{WORD}))"

EPS = 1e-12


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_regex(s: str) -> str:
    """Quote a literal for use inside a Java regex."""
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Python whitespace."""
    return F.regexp_replace(col_of(c), rf"\A{WS}++|(?<!{WS}){WS}++\z", "")


def words(c: str | Column) -> Column:
    """Maximal runs of non-whitespace characters; ``[]`` for blank text."""
    return F.regexp_extract_all(col_of(c), F.lit(f"{NOT_WS}+"), 0)


def n_words(c: str | Column) -> Column:
    """Number of whitespace-separated words.

    Each word is replaced by its first character and whitespace is deleted, so
    the length of what remains is the count; this avoids materialising every
    word as ``regexp_count`` (an array of matches) would.
    """
    return F.length(F.regexp_replace(col_of(c), f"({NOT_WS}){NOT_WS}*+|{WS}++", "$1"))


def count_chars(c: str | Column, char_class: str) -> Column:
    """Number of characters in a single-character class (code points)."""
    t = col_of(c)
    return F.length(t) - F.length(F.regexp_replace(t, char_class, ""))


def code_points(c: str | Column) -> Column:
    """Number of Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(col_of(c)).cast("long")


def dense(c: str | Column) -> Column:
    """Characters other than space, TAB, LF, CR, FF and VT."""
    return count_chars(c, r"[^ \t\n\r\f\x0B]")


def count_matches(c: str | Column, pattern: str) -> Column:
    return F.regexp_count(col_of(c), F.lit(pattern))


def script_ratio(c: str | Column, char_class: str) -> Column:
    """Share of characters in ``char_class`` among dense characters.

    The ``EPS`` term is part of the definition: a share of exactly 1/4 is just
    below 0.25.
    """
    t = col_of(c)
    return count_chars(t, char_class).cast("double") / (dense(t).cast("double") + F.lit(EPS))


def normalize_hint(c: str | Column) -> Column:
    """A declared language tag reduced to its lower-case primary code.

    ``'ko-KR'`` and ``'KO'`` both give ``'ko'``; null and blank give null.
    """
    t = F.lower(F.trim(F.regexp_extract(col_of(c), r"^([^-_]*)", 1)))
    return F.when(t != "", t)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Spark does not share sub-expressions inside higher-order functions, so an
    array used inside ``filter``/``transform`` lambdas must be bound first or
    it is recomputed for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
