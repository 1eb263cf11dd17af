"""Text-cleaning rewrites.

Each ``*_expr`` takes a text Column and returns the rewritten Column; the
DataFrame-level functions rewrite ``text_col`` in place and keep every other
column.  Null text stays null.  Everything is JVM-side except Unicode
normalisation and HTML-entity decoding, which use Python's standard library in
Arrow UDFs, and only for the rows that need them.
"""

from __future__ import annotations

import html
import unicodedata
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from refinery.functions import scripts
from refinery.functions.text import HSPACE, WS, col_of, let, lit_regex, strip, words


def _rewrite(df: DataFrame, text_col: str, expr: Column) -> DataFrame:
    return df.withColumn(text_col, expr)


# ---------------------------------------------------------------- whitespace


def normalize_whitespace_expr(text, collapse: bool = True) -> Column:
    """Strip; then turn each run of whitespace other than TAB, LF, VT, FF and CR
    into one space.  With ``collapse=False`` only strip."""
    s = strip(col_of(text))
    return F.regexp_replace(s, f"{HSPACE}+", " ") if collapse else s


def normalize_whitespace(df: DataFrame, text_col: str = "text", collapse: bool = True) -> DataFrame:
    return _rewrite(df, text_col, normalize_whitespace_expr(text_col, collapse))


# ---------------------------------------------------------------- entities


@F.arrow_udf(StringType())
def unescape_html(texts: pa.Array) -> pa.Array:
    """Decode HTML5 character references once."""
    return pa.array((None if t is None else html.unescape(t) for t in (x.as_py() for x in texts)), pa.string())


# A line-break tag: '<', optional '/', 'br' or 'BR', optional '/', '>', with
# optional whitespace between the parts.
BR_TAG = rf"<{WS}*/?{WS}*(?:br|BR){WS}*/?{WS}*>"


def decode_entities_expr(text) -> Column:
    """Decode HTML5 character references once, then turn ``<br>`` tags into LF.

    Only texts holding ``&`` are sent to Python; the rest bypass the UDF.
    """
    t = col_of(text)
    decoded = F.coalesce(unescape_html(F.when(F.instr(t, "&") > 0, t)), t)
    return F.regexp_replace(decoded, BR_TAG, "\n")


def decode_entities(df: DataFrame, text_col: str = "text") -> DataFrame:
    return _rewrite(df, text_col, decode_entities_expr(text_col))


# ---------------------------------------------------------------- unicode


@F.arrow_udf(StringType())
def _nfc(texts: pa.Array) -> pa.Array:
    return pa.array((None if t is None else unicodedata.normalize("NFC", t) for t in (x.as_py() for x in texts)), pa.string())


@lru_cache(maxsize=None)
def _nfc_unstable_chars() -> str:
    """Characters that NFC changes on their own (singletons, compatibility
    ideographs...), generated from the Unicode database.  Combining marks and
    conjoining jamo, which change only next to others, are tested separately."""
    out = []
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        c = chr(cp)
        if unicodedata.normalize("NFC", c) != c:
            out.append(c)
    return "".join(out)


def needs_nfc(text) -> Column:
    """True when NFC could change the text: it holds a combining mark, a
    conjoining jamo, or a character NFC rewrites.  Checked in the JVM, so only
    those texts are sent to Python."""
    t = col_of(text)
    unstable = F.length(F.translate(t, _nfc_unstable_chars(), "")) != F.length(t)
    return t.rlike(r"[\p{M}\x{1100}-\x{11FF}\x{A960}-\x{A97F}\x{D7B0}-\x{D7FF}]") | unstable


def normalize_unicode_expr(text) -> Column:
    """NFC, then delete conjoining Hangul jamo left uncomposed.

    Texts that NFC cannot change skip the Python round trip.
    """
    t = col_of(text)
    needs = F.when(needs_nfc(t), t)
    nfc = F.coalesce(_nfc(needs), t)
    return F.regexp_replace(nfc, scripts.CONJOINING_JAMO, "")


def normalize_unicode(df: DataFrame, text_col: str = "text") -> DataFrame:
    return _rewrite(df, text_col, normalize_unicode_expr(text_col))


# ---------------------------------------------------------------- repeats


def reduce_japanese_repeats_expr(text) -> Column:
    """Three or more 'w' become 'www'; a run of '笑' becomes one."""
    t = F.regexp_replace(col_of(text), "w{3,}+", "www")
    return F.regexp_replace(t, "笑{2,}+", "笑")


def reduce_japanese_repeats(df: DataFrame, text_col: str = "text") -> DataFrame:
    return _rewrite(df, text_col, reduce_japanese_repeats_expr(text_col))


# The emoticons whose back-to-back repeats are capped, in the order applied.
EMOTICONS = [":)", ":D", ":P", ":(", ":O", ";)", "xD"]


def reduce_emoticons_expr(text, num_repeats: int = 2) -> Column:
    """Cap each maximal run of directly adjacent copies of an emoticon at
    ``num_repeats`` copies."""
    t = col_of(text)
    for emo in EMOTICONS:
        q = lit_regex(emo)
        t = F.regexp_replace(t, f"(?:{q}){{{num_repeats + 1},}}+", emo * num_repeats)
    return t


def reduce_emoticons(df: DataFrame, text_col: str = "text", num_repeats: int = 2) -> DataFrame:
    return _rewrite(df, text_col, reduce_emoticons_expr(text_col, num_repeats))


def remove_markers_expr(text) -> Column:
    """Delete the omission marker '[…]'."""
    return F.replace(col_of(text), F.lit("[…]"), F.lit(""))


def remove_markers(df: DataFrame, text_col: str = "text") -> DataFrame:
    return _rewrite(df, text_col, remove_markers_expr(text_col))


# A footnote mark: caret, then comma-separated digit groups or '[digits]', then
# an optional em dash.
FOOTNOTE_MARK = r"\^(?:[0-9]++(?:,[0-9]++)*+|\[[0-9]++\])—?"


def strip_footnote_marks_expr(text) -> Column:
    return F.regexp_replace(col_of(text), FOOTNOTE_MARK, "")


def strip_footnote_marks(df: DataFrame, text_col: str = "text") -> DataFrame:
    return _rewrite(df, text_col, strip_footnote_marks_expr(text_col))


def _drop_repeats(w: Column) -> Column:
    """Drop every word equal to the next one (``w`` must be bound)."""
    return F.filter(w, lambda x, i: ~x.eqNullSafe(F.get(w, i + 1)))


def collapse_repeated_words_expr(text) -> Column:
    """Drop every word equal to the next one; join the rest with single spaces."""
    return let(words(col_of(text)), lambda w: F.array_join(_drop_repeats(w), " "))


def collapse_repeated_words(df: DataFrame, text_col: str = "text") -> DataFrame:
    return _rewrite(df, text_col, collapse_repeated_words_expr(text_col))


def _hit_lengths(w: Column, n_min: int, n_max: int) -> Column:
    """For each pivot i, the largest n in [n_min, n_max] with
    ``w[i-n:i] == w[i+1:i+n+1]``, or 0 (``w`` must be bound)."""
    m = F.size(w)
    return F.transform(
        w,
        lambda _x, i: F.aggregate(
            F.sequence(F.lit(n_min), F.lit(n_max)),
            F.lit(0),
            # Cheap single-word checks first: '&' short-circuits before the
            # slices are built.
            lambda acc, n: F.when(
                (n <= i)
                & (i + n < m)
                & (F.get(w, i - n) == F.get(w, i + 1))
                & (F.get(w, i - 1) == F.get(w, i + n))
                & (F.slice(w, i - n + 1, n) == F.slice(w, i + 2, n)),
                n,
            ).otherwise(acc),
        ),
    )


def _phrase_pass(w: Column, n_min: int = 3, n_max: int = 13) -> Column:
    """One pass of repeated-phrase trimming over a bound word array.

    A hit at pivot i with length n marks the ``n - 3`` words nearest the pivot
    on each side (so a 3-word repeat marks nothing).  Hits are found on the
    unchanged array and the marked words are deleted together.  Word j is
    marked when a pivot i within ``n_max - 3`` positions has a hit long enough
    to reach it; marks grow with n, so only the largest hit per pivot matters.
    """
    span = n_max - 3

    def body(h: Column) -> Column:
        m = F.size(w)
        marked = F.transform(
            w,
            lambda _x, j: F.exists(
                F.sequence(F.greatest(F.lit(0), j - span), F.least(m - 1, j + span)),
                lambda i: ((i > j) & (j >= i - F.get(h, i) + 3)) | ((i < j) & (j <= i + F.get(h, i) - 3)),
            ),
        )
        dropped = let(marked, lambda mk: F.filter(w, lambda _x, j: ~F.get(mk, j)))
        # Most documents have no hit at all: skip the marking pass for them.
        return F.when(F.exists(h, lambda x: x > 3), dropped).otherwise(w)

    return let(_hit_lengths(w, n_min, n_max), body)


def remove_repeated_phrases_expr(text, passes: int = 3) -> Column:
    """Trim phrases repeated on both sides of a pivot word (``passes`` times),
    then collapse runs of equal words.  Whitespace is flattened."""
    t = col_of(text)

    def run(w: Column, left: int) -> Column:
        if left == 0:
            return F.array_join(_drop_repeats(w), " ")
        return let(_phrase_pass(w), lambda w2: run(w2, left - 1))

    return F.when(t.isNotNull(), let(words(t), lambda w: run(w, passes)))


def remove_repeated_phrases(df: DataFrame, text_col: str = "text", passes: int = 3) -> DataFrame:
    return _rewrite(df, text_col, remove_repeated_phrases_expr(text_col, passes))


# ---------------------------------------------------------------- boilerplate


def strip_boilerplate_expr(text, markers: list[str]) -> Column:
    """Cut at the earliest footer/copyright/contact marker and strip.

    When the character just before the marker is '[', '(', '-' or '|', the cut
    starts one character earlier.  Without markers the text is only stripped.
    """
    t = col_of(text)
    if not markers:
        return strip(t)
    alt = "|".join(lit_regex(m) for m in sorted(markers, key=len, reverse=True))
    head = F.regexp_replace(t, rf"(?s)[\[(\-|]?(?:{alt}).*\z", "")
    return strip(head)


def strip_boilerplate(df: DataFrame, markers: list[str], text_col: str = "text") -> DataFrame:
    return _rewrite(df, text_col, strip_boilerplate_expr(text_col, markers))
