"""Character classes of the scripts the refinery measures, as Java regex classes."""

from __future__ import annotations

from functools import lru_cache

# Hangul range used by the Korean ratio; it also spans the Han ideographs.
KOREAN = r"[ㄱ-힣]"
# CJK unified ideographs (basic block only).
CHINESE = r"[一-鿿]"
# Thai consonants, vowels, tone marks, digits and signs.
THAI = r"[ก-๛]"
# Conjoining (decomposed) Hangul jamo.
CONJOINING_JAMO = r"[ᄀ-ᇿ]"


def _class_from_chars(chars: list[str]) -> str:
    """Compress a set of BMP characters into a character class of ranges."""
    cps = sorted({ord(c) for c in chars})
    parts: list[str] = []
    start = prev = cps[0]
    for cp in cps[1:] + [None]:
        if cp is not None and cp == prev + 1:
            prev = cp
            continue
        parts.append(f"\\x{{{start:X}}}" if start == prev else f"\\x{{{start:X}}}-\\x{{{prev:X}}}")
        if cp is not None:
            start = prev = cp
    return "".join(parts)


@lru_cache(maxsize=None)
def jis_level1_kanji() -> list[str]:
    """The 2,965 level-1 kanji of JIS X 0208, generated from EUC-JP rows 0xB0-0xCF."""
    out = []
    for row in range(0xB0, 0xD0):
        for cell in range(0xA1, 0xFF):
            try:
                out.append(bytes([row, cell]).decode("euc_jp"))
            except UnicodeDecodeError:
                continue
    return out


# Kana counted by the Japanese ratio (the kanji are counted separately).
KANA = r"[ぁ-ゖァ-ヶｦ-ﾟ]"


@lru_cache(maxsize=None)
def jis_level1_string() -> str:
    return "".join(jis_level1_kanji())


@lru_cache(maxsize=None)
def japanese_class() -> str:
    """Hiragana, katakana, half-width katakana and level-1 kanji.

    The long-vowel mark U+30FC and punctuation are not included.
    """
    return (
        r"[ぁ-ゖァ-ヶｦ-ﾟ"
        + _class_from_chars(jis_level1_kanji())
        + "]"
    )


# Letter classes of the Romance languages, applied to lower-cased text.
ROMANCE_LETTERS = {
    "es": r"[a-záéíóúñ]",
    "pt": r"[a-zà-ú]",
    "fr": r"[a-zà-ÿœ]",
    "it": r"[a-zà-ÿ]",
    "ro": r"[a-zăâîșț]",
}

# Token classes for text written without spaces.
_KANA = r"ぁ-ゟ゠-ヿㇰ-ㇿｦ-ﾟ"
TOKEN_HAN = r"[\p{IsHan}々]"
TOKEN_HIRAGANA = r"[ぁ-ゟ]"
TOKEN_KATAKANA = r"[゠-ヿㇰ-ㇿｦ-ﾟ]"
TOKEN_LETTER = rf"[\p{{L}}\p{{N}}&&[^\p{{IsHan}}々{_KANA}]]"
TOKEN_OTHER = (
    rf"[^\t-\r\x1c-\x20\x85\p{{Z}}\p{{L}}\p{{N}}\p{{IsHan}}々{_KANA}]"
)
TOKEN = (
    f"{TOKEN_HAN}+|{TOKEN_HIRAGANA}+|{TOKEN_KATAKANA}+|{TOKEN_LETTER}+|{TOKEN_OTHER}+"
)
