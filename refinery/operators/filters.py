"""Quality filters.

Each filter has a *judge* that returns its measures and a ``keep`` flag as
Columns, so a user can see why a document was dropped, and a DataFrame-level
``filter_*`` that keeps the passing rows.  All of them are plain Spark
expressions (regex replacements and counts, ``translate``, lengths), evaluated
per row with no shuffle.

Null text never passes: its measures are null (or 0 for counts) and ``keep`` is
false.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions import scripts
from refinery.functions.lexicon import count_present
from refinery.functions.text import (
    EPS,
    NOT_WS,
    code_points,
    col_of,
    count_chars,
    count_matches,
    dense,
    n_words,
    script_ratio,
    strip,
)

Judgement = dict[str, Column]

# Whitespace inside one line (Python's set minus LF).
_LINE_WS = r"[\t\x0b-\r\x1c-\x20\x85\p{Z}]"
# Characters that make a line a bullet item.
BULLETS = "*·•‧ㆍ"


def _keep(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def judge_length(text, lo: int = 50, hi: int = 100_000) -> Judgement:
    """Stripped length in code points, kept when within ``[lo, hi]``."""
    n = code_points(strip(col_of(text)))
    return {"n_chars": n, "keep": _keep(n.between(lo, hi))}


def judge_mean_word_length(text, lo: float = 3, hi: float = 10) -> Judgement:
    """Mean code points per whitespace-separated word."""
    t = col_of(text)
    total = count_chars(t, NOT_WS)
    n = n_words(t)
    mean = F.when(n > 0, total.cast("double") / n.cast("double"))
    return {"mean_word_len": mean, "keep": _keep(mean.between(lo, hi))}


# A whole word holding '#', '...' or an ellipsis character (counted once).
SYMBOL_WORD = rf"(?<!{NOT_WS}){NOT_WS}*?(?:#|\.\.\.|…){NOT_WS}*"


def judge_symbol_ratio(text, max_ratio: float = 0.1) -> Judgement:
    t = col_of(text)
    ratio = count_matches(t, SYMBOL_WORD).cast("double") / (n_words(t).cast("double") + F.lit(EPS))
    return {"symbol_ratio": ratio, "keep": _keep(ratio <= max_ratio)}


BULLET_LINE = rf"(?:\A|(?<=\n)){_LINE_WS}*[{BULLETS}]"
ELLIPSIS_LINE = rf"(?:\.\.\.|…){_LINE_WS}*(?=\n|\z)"


def judge_bullet_ellipsis(text, max_bullet: float = 0.9, max_ellipsis: float = 0.3) -> Judgement:
    """Shares of lines (of the stripped text, split on LF) that start with a
    bullet or end with an ellipsis."""
    s = strip(col_of(text))
    lines = (count_chars(s, r"\n") + 1).cast("double")
    bullet = count_matches(s, BULLET_LINE).cast("double") / lines
    ellipsis = count_matches(s, ELLIPSIS_LINE).cast("double") / lines
    return {
        "bullet_ratio": bullet,
        "ellipsis_ratio": ellipsis,
        "keep": _keep((bullet <= max_bullet) & (ellipsis <= max_ellipsis)),
    }


def judge_script_ratio(text, char_class: str, min_ratio: float, name: str) -> Judgement:
    r = script_ratio(col_of(text), char_class)
    return {name: r, "keep": _keep(r >= min_ratio)}


def judge_korean_ratio(text, min_ratio: float = 0.25) -> Judgement:
    return judge_script_ratio(text, scripts.KOREAN, min_ratio, "korean_ratio")


def japanese_count(text) -> Column:
    """Kana and level-1 kanji.  The 2,965 kanji are removed with ``translate``
    (a hash lookup per character) rather than a regex class of thousands of
    ranges, which Java would test range by range."""
    t = col_of(text)
    no_kana = F.regexp_replace(t, scripts.KANA, "")
    no_kanji = F.translate(no_kana, scripts.jis_level1_string(), "")
    return F.length(t) - F.length(no_kanji)


def judge_japanese_ratio(text, min_ratio: float = 0.8) -> Judgement:
    t = col_of(text)
    r = japanese_count(t).cast("double") / (dense(t).cast("double") + F.lit(EPS))
    return {"japanese_ratio": r, "keep": _keep(r >= min_ratio)}


def judge_chinese_ratio(text, min_ratio: float = 0.8) -> Judgement:
    return judge_script_ratio(text, scripts.CHINESE, min_ratio, "chinese_ratio")


def judge_thai_ratio(text, min_ratio: float = 0.8) -> Judgement:
    return judge_script_ratio(text, scripts.THAI, min_ratio, "thai_ratio")


def judge_romance_ratio(text, min_ratio: float = 0.2, langs=("es", "pt", "fr", "it", "ro")) -> Judgement:
    """Letter-run density per Romance language; all must reach ``min_ratio``.

    Runs of letters are counted, not letters, so ordinary prose scores near
    0.2 (about one word per five dense characters).
    """
    t = col_of(text)
    low = F.lower(t)
    d = dense(t).cast("double") + F.lit(EPS)
    out: Judgement = {}
    keep = F.lit(True)
    for lang in langs:
        r = count_matches(low, scripts.ROMANCE_LETTERS[lang] + "+").cast("double") / d
        out[f"{lang}_ratio"] = r
        keep = keep & (r >= min_ratio)
    out["keep"] = _keep(keep)
    return out


def judge_blocklist(text, block_terms: list[str]) -> Judgement:
    """Number of distinct blocklisted terms present as case-sensitive substrings."""
    t = col_of(text)
    hits = F.coalesce(count_present(t, block_terms), F.lit(0))
    return {"hits": hits, "keep": _keep(t.isNotNull() & (hits == 0))}


def _token_count(t: Column) -> Column:
    return count_matches(t, scripts.TOKEN)


def judge_token_mean_length(text, lo: float = 1, hi: float = 10) -> Judgement:
    """Mean code points per script-run token (see ``split.tokenize_japanese``)."""
    t = col_of(text)
    n = _token_count(t)
    total = count_chars(t, NOT_WS)
    mean = F.when(n > 0, total.cast("double") / n.cast("double"))
    return {"mean_token_len": mean, "keep": _keep(mean.between(lo, hi))}


_SYMBOL_TOKEN = (
    rf"(?<!{scripts.TOKEN_OTHER}){scripts.TOKEN_OTHER}*?(?:#|\.\.\.|…){scripts.TOKEN_OTHER}*"
)


def judge_token_symbol_ratio(text, max_ratio: float = 0.1) -> Judgement:
    t = col_of(text)
    ratio = count_matches(t, _SYMBOL_TOKEN).cast("double") / (_token_count(t).cast("double") + F.lit(EPS))
    return {"symbol_ratio": ratio, "keep": _keep(ratio <= max_ratio)}


def judge_function_words(text, function_terms: list[str], min_found: int = 1) -> Judgement:
    t = col_of(text)
    n = F.coalesce(count_present(t, function_terms), F.lit(0))
    return {"n_found": n, "keep": _keep(t.isNotNull() & (n >= min_found))}


def judge_stopword_coverage(text, stop_terms: list[str], max_share: float = 0.9) -> Judgement:
    """Share of the listed stop words present; kept when strictly below ``max_share``.

    Pages stuffed with stop words score near 1.  With no stop words listed the
    share is undefined and every non-null text is kept.
    """
    t = col_of(text)
    if not stop_terms:
        return {"coverage": F.lit(None).cast("double"), "keep": t.isNotNull()}
    cov = count_present(t, stop_terms).cast("double") / F.lit(float(len(stop_terms)))
    return {"coverage": cov, "keep": _keep(cov < max_share)}


def judge_separators(text, max_ratio: float = 0.1) -> Judgement:
    """Density of word gaps and ideographic commas in unstripped text."""
    t = col_of(text)
    n = F.length(t)
    nz = F.when(n > 0, n.cast("double"))
    space = (n_words(t) - 1).cast("double") / nz
    comma = count_chars(t, "、").cast("double") / nz
    return {
        "space_ratio": space,
        "comma_ratio": comma,
        "keep": _keep((space <= max_ratio) & (comma <= max_ratio)),
    }


def apply(df: DataFrame, judgement: Judgement) -> DataFrame:
    """Keep the rows a judgement passes."""
    return df.filter(judgement["keep"])


def with_judgement(df: DataFrame, judgement: Judgement, keep_name: str = "keep") -> DataFrame:
    """Add a judgement's measures and ``keep`` flag as columns."""
    cols = {(keep_name if k == "keep" else k): v for k, v in judgement.items()}
    return df.withColumns(cols)


def filter_length(df: DataFrame, text_col: str = "text", lo: int = 50, hi: int = 100_000) -> DataFrame:
    return apply(df, judge_length(text_col, lo, hi))


def filter_mean_word_length(df: DataFrame, text_col: str = "text", lo: float = 3, hi: float = 10) -> DataFrame:
    return apply(df, judge_mean_word_length(text_col, lo, hi))


def filter_symbol_ratio(df: DataFrame, text_col: str = "text", max_ratio: float = 0.1) -> DataFrame:
    return apply(df, judge_symbol_ratio(text_col, max_ratio))


def filter_bullet_ellipsis(
    df: DataFrame, text_col: str = "text", max_bullet: float = 0.9, max_ellipsis: float = 0.3
) -> DataFrame:
    return apply(df, judge_bullet_ellipsis(text_col, max_bullet, max_ellipsis))


def filter_blocklist(df: DataFrame, block_terms: list[str], text_col: str = "text") -> DataFrame:
    return apply(df, judge_blocklist(text_col, block_terms))
