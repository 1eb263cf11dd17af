"""Korean emoticon cleanup: split syllables fused into jamo runs, shorten repeats.

Chat text often fuses a Hangul syllable into a run of jamo, as in ``ㅋㅋㅋ쿠ㅜㅜ``
or ``앜ㅋㅋ``.  Each syllable next to a jamo of its own letters is split back
into jamo, then runs of one letter are shortened.  Only texts with a syllable
next to a jamo take the per-character path; the rest go straight to the
run-shortening regexes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.text import col_of, let, strip

# Unicode Hangul syllable composition: syllable = 0xAC00 + 588*initial + 28*vowel + final.
SYLLABLE_BASE = 0xAC00
# The 19 leading consonants, in composition order, as compatibility jamo.
INITIALS = "ㄱㄲㄴㄷㄸㄹㅁㅂㅃㅅㅆㅇㅈㅉㅊㅋㅌㅍㅎ"
# The 21 vowels, in composition order (U+314F-U+3163).
VOWELS = "ㅏㅐㅑㅒㅓㅔㅕㅖㅗㅘㅙㅚㅛㅜㅝㅞㅟㅠㅡㅢㅣ"
# The 27 trailing consonants, in composition order (index 1-27; 0 is "none").
FINALS = "ㄱㄲㄳㄴㄵㄶㄷㄹㄺㄻㄼㄽㄾㄿㅀㅁㅂㅄㅅㅆㅇㅈㅊㅋㅌㅍㅎ"

CONSONANT = "[ㄱ-ㅎ]"
VOWEL = "[ㅏ-ㅣ]"
SYLLABLE = "[가-힣]"


def _char(cp: Column) -> Column:
    """The character with code point ``cp``."""
    return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")


def _split_fused(chars: Column) -> Column:
    """Rewrite each syllable of a bound character array by its neighbours."""

    def one(c: Column, i: Column) -> Column:
        prev = F.get(chars, i - 1)
        nxt = F.get(chars, i + 1)
        cp = F.ascii(c)
        s = cp - F.lit(SYLLABLE_BASE)
        ini = F.substring(F.lit(INITIALS), (s / 588).cast("int") + 1, 1)
        vow = F.substring(F.lit(VOWELS), ((s % 588) / 28).cast("int") + 1, 1)
        fin_idx = s % 28
        fin = F.substring(F.lit(FINALS), fin_idx, 1)
        prev_c = F.coalesce(prev.rlike(CONSONANT), F.lit(False))
        next_v = F.coalesce(nxt.rlike(VOWEL), F.lit(False))
        next_c = F.coalesce(nxt.rlike(CONSONANT), F.lit(False))
        is_syl = c.rlike(SYLLABLE)
        return (
            F.when(~is_syl, c)
            .when(prev_c & next_v & (fin_idx == 0) & (prev == ini) & (nxt == vow), F.concat(ini, vow))
            .when(next_c & (fin_idx > 0) & (nxt == fin), F.concat(_char(cp - fin_idx), fin))
            .when(prev_c & (prev == ini), F.concat(ini, vow))
            .otherwise(c)
        )

    return F.array_join(F.transform(chars, one), "")


# A syllable touching a jamo (the only places where splitting can apply).
_FUSED = f"{SYLLABLE}[ㄱ-ㅣ]|{CONSONANT}{SYLLABLE}"


def reduce_korean_repeats_expr(text, num_repeats: int = 2) -> Column:
    t = col_of(text)
    split = F.when(
        t.rlike(_FUSED),
        let(F.regexp_extract_all(t, F.lit("(?s)."), 0), _split_fused),
    ).otherwise(t)
    rep = "$1" * num_repeats
    runs = F.regexp_replace(split, rf"([\p{{L}}_])\1{{{num_repeats},}}+", rep)
    spaced = F.regexp_replace(runs, r"[\t\x0b\x0c\x1c-\x20\x85\p{Z}]+", " ")
    return strip(spaced)


def reduce_korean_repeats(df: DataFrame, text_col: str = "text", num_repeats: int = 2) -> DataFrame:
    return df.withColumn(text_col, reduce_korean_repeats_expr(text_col, num_repeats))
