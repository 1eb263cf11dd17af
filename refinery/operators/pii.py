"""Personal-data masking.

A text is carried as an array of segments ``struct<k, v>``: ``k`` is null for
plain text and the kind (``email``, ``tel``...) for a masked span.  Rules run
in order and each one only looks at plain segments, so a later rule never sees
what an earlier rule matched.  A match becomes ``<|kind_start|>value<|kind_end|>``.

Modes:

* ``scramble`` (default): every ASCII digit of a match is replaced by a digit
  drawn from a seeded hash of the row, the match position and the digit
  position, so reruns give the same output and each match keeps its own value;
* ``tag``: the value is kept as is;
* ``redact``: the value is dropped, leaving an empty marker pair.

Everything is built from ``split``/``regexp_extract_all`` and higher-order
array functions: it runs in the JVM, per row, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.text import BOUNDARY, WORD, col_of, let


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str


def marker(kind: str, end: bool = False) -> str:
    return f"<|{kind}_{'end' if end else 'start'}|>"


def _plain() -> Column:
    return F.lit(None).cast("string")


def _seg(k: Column, v: Column) -> Column:
    return F.struct(k.alias("k"), v.alias("v"))


def _split_segment(s: Column, rule: Rule) -> Column:
    """Split one plain segment into plain pieces and ``rule.kind`` matches."""

    def body(found: Column) -> Column:
        pieces = F.split(s["v"], rule.pattern, -1)
        inter = F.flatten(
            F.transform(
                pieces,
                lambda p, i: F.array(_seg(_plain(), p), _seg(F.lit(rule.kind), F.get(found, i))),
            )
        )
        return F.filter(inter, lambda e: e["v"].isNotNull() & (e["k"].isNotNull() | (e["v"] != "")))

    return let(F.regexp_extract_all(s["v"], F.lit(rule.pattern), 0), body)


def _apply_rule(segs: Column, rule: Rule) -> Column:
    return F.flatten(
        F.transform(
            segs,
            lambda s: F.when(s["k"].isNull() & s["v"].rlike(rule.pattern), _split_segment(s, rule)).otherwise(
                F.array(s)
            ),
        )
    )


def segments(text, rules: list[Rule]) -> Column:
    """The segment array of ``text`` after applying ``rules`` in order."""
    t = col_of(text)
    segs = F.array(_seg(_plain(), t))
    for rule in rules:
        segs = let(segs, _applier(rule))
    return segs


def _applier(rule: Rule):
    return lambda s: _apply_rule(s, rule)


def _scramble(value: Column, row_seed: Column, pos: Column) -> Column:
    chars = F.regexp_extract_all(value, F.lit("(?s)."), 0)
    return F.array_join(
        F.transform(
            chars,
            lambda c, i: F.when(
                c.rlike("[0-9]"), F.pmod(F.xxhash64(row_seed, pos, i), F.lit(10)).cast("string")
            ).otherwise(c),
        ),
        "",
    )


def render(segs: Column, row_seed: Column, mode: str = "scramble") -> Column:
    """Join a segment array back into text with typed markers."""

    def one(s: Column, j: Column) -> Column:
        k = s["k"]
        if mode == "scramble":
            value = _scramble(s["v"], row_seed, j)
        elif mode == "tag":
            value = s["v"]
        elif mode == "redact":
            value = F.lit("")
        else:
            raise ValueError(f"unknown mask mode {mode!r}")
        return F.when(k.isNull(), s["v"]).otherwise(
            F.concat(F.lit("<|"), k, F.lit("_start|>"), value, F.lit("<|"), k, F.lit("_end|>"))
        )

    return F.array_join(F.transform(segs, one), "")


def count_kind(segs: Column, kind: str) -> Column:
    return F.coalesce(F.size(F.filter(segs, lambda s: s["k"] == kind)), F.lit(0))


def mask(
    text,
    rules: list[Rule],
    kinds: list[str] | None = None,
    mode: str = "scramble",
    seed: int = 0,
) -> Column:
    """``struct<text, n_<kind>...>``: the masked text and per-kind match counts.

    Texts with no match of any rule skip the segment machinery.  Bind the
    struct to a column before reading several fields, so it is computed once.
    """
    t = col_of(text)
    kinds = kinds or list(dict.fromkeys(r.kind for r in rules))
    any_pattern = "|".join(f"(?:{r.pattern})" for r in rules)

    def body(segs: Column) -> Column:
        masked = let(F.xxhash64(F.lit(seed), t), lambda row_seed: render(segs, row_seed, mode))
        fields = [masked.alias("text")]
        fields += [count_kind(segs, k).alias(f"n_{k}") for k in kinds]
        return F.struct(*fields)

    plain = F.struct(t.alias("text"), *[F.lit(0).alias(f"n_{k}") for k in kinds])
    return F.when(t.rlike(any_pattern), let(segments(t, rules), body)).otherwise(plain)


def mask_columns(
    df: DataFrame,
    rules: list[Rule],
    text_col: str = "text",
    mode: str = "scramble",
    seed: int = 0,
    counts: bool = False,
) -> DataFrame:
    """Rewrite ``text_col`` with the rules; optionally add ``n_<kind>`` counts."""
    kinds = list(dict.fromkeys(r.kind for r in rules))
    tmp = "_masked"
    df = df.withColumn(tmp, mask(text_col, rules, kinds, mode=mode, seed=seed))
    df = df.withColumn(text_col, F.col(f"{tmp}.text"))
    if counts:
        df = df.withColumns({f"n_{k}": F.col(f"{tmp}.n_{k}") for k in kinds})
    return df.drop(tmp)


# ---------------------------------------------------------------- rule sets

# Octet 0-255 without a leading zero (except '0' itself).
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"

# E-mail: local part, '@', domain, '.', letters (any case). A local part is tried once, from its
# first character or from the end of the match before, so long letter runs take linear time.
EMAIL = Rule(
    "email", r"(?:(?<![A-Za-z0-9.+_\-])|\G)[A-Za-z0-9.+_\-]++@[A-Za-z0-9.+_\-]+\.[A-Za-z]+"
)
# URL: optional scheme; lower-case host ending in a 2-6 letter label, or IPv4;
# optional port; '/' path segments of word characters, '.' and '-'. A run of host characters is tried
# once, from its first word boundary: at its start, after the signs it starts with, or before its first
# sign where a word begins in front of it. After 32 such characters, and
# right after a match, every boundary is tried.
_HOST_START = (
    r"(?:\G|(?<![0-9a-z.\-])|(?<=(?:\A|[^\p{L}\p{N}_.\-])[.\-]{1,31})|(?<=[.\-]{32})"
    r"|(?=[.\-])(?:(?<=[\p{L}\p{N}_&&[^0-9a-z]][0-9a-z]{0,31})|(?<=[0-9a-z]{32})))"
)
URL = Rule(
    "url",
    rf"{BOUNDARY}(?:https?://)?(?:{_HOST_START}[0-9a-z.\-]+\.[a-z]{{2,6}}|{_IPV4})(?::[0-9]{{1,5}})?"
    rf"(?:/[\p{{L}}\p{{N}}_./\-]*)?{BOUNDARY}",
)
EMAIL_URL_RULES = [EMAIL, URL]

# Korean rules (applied without token boundaries).
KOREAN_RULES = [
    Rule("crd", r"[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{4}"),
    Rule("rrn", r"[0-9]{6}-[0-9]{7}"),
    Rule("tel", r"[0-9]{2,3}-[0-9]{3,4}-[0-9]{4}|[0-9]{9,11}"),
    Rule("acc", r"[0-9]{14}|[0-9]{12}|[0-9]{11}|[0-9]{3,6}-[0-9]{2,6}-[0-9]{2,7}"),
]

# Chinese rules: mobile, landline, card number.
CHINESE_RULES = [
    Rule("tel", r"(?:\+86)?1[3-9][0-9]{9}"),
    Rule("tel", r"0[0-9]{2}-[0-9]{8}|0[0-9]{3}-[0-9]{7,8}"),
    Rule("crd", rf"{BOUNDARY}(?:[0-9](?: +|-)?){{12,15}}[0-9]{BOUNDARY}"),
]

# A card number on token boundaries: four groups of four digits, or an undivided number with the
# first digits and the length of a card issuer. National ids are as long, but differ in these.
_CARD = (
    r"(?<![0-9A-Za-z])(?:[0-9]{4}(?:[ \-][0-9]{4}){3}|4[0-9]{15}|(?:5[1-5]|2[2-7])[0-9]{14}"
    r"|3[47][0-9]{13}|6(?:011|5[0-9]{2})[0-9]{12})(?![0-9A-Za-z])"
)
# An Indonesian national id: six digits of a region, then day (plus 40 for women), month and year of birth.
_NIK = r"[0-9]{6}(?:0[1-9]|[12][0-9]|3[01]|4[1-9]|[56][0-9]|7[01])(?:0[1-9]|1[0-2])[0-9]{6}"
# A bank account: 10-20 digits, or dashed groups, on token boundaries.
_ACCOUNT = r"(?<![0-9A-Za-z\-])(?:[0-9]{3,6}-[0-9]{2,6}-[0-9]{2,7}|[0-9]{10,20})(?![0-9A-Za-z\-])"

ROMANCE_RULES = [
    Rule("crd", _CARD),
    # National ids: Spanish DNI/NIE, Italian codice fiscale, French NIR,
    # Romanian CNP, Portuguese NIF.
    Rule(
        "rrn",
        r"(?<![0-9A-Za-z])(?:[XYZ]?[0-9]{7,8}[A-Z]|[A-Z]{6}[0-9]{2}[A-Z][0-9]{2}[A-Z][0-9]{3}[A-Z]"
        r"|[12][0-9]{2}(?:0[1-9]|1[0-2])[0-9]{2}[0-9]{3}[0-9]{3}(?: ?[0-9]{2})?"
        r"|[1-8][0-9]{12}|[1-35][0-9]{8})(?![0-9A-Za-z])",
    ),
    # Phones of Spain, Italy, France, Romania and Portugal, with or without
    # the country code.
    Rule(
        "tel",
        r"(?<![0-9])(?:(?:\+|00)(?:34|39|33|40|351)[ \-]?)?(?:[6-9][0-9]{2}(?:[ \-]?[0-9]{2,3}){2,3}"
        r"|0[1-9](?:[ \-.]?[0-9]{2}){4})(?![0-9])",
    ),
    Rule("acc", _ACCOUNT),
]

INDONESIAN_RULES = [
    Rule("crd", rf"(?!{_NIK}){_CARD}"),
    # Indonesian 16-digit NIK, or Malaysian MyKad 6-2-4.
    Rule("rrn", rf"(?<![0-9])(?:{_NIK}|[0-9]{{6}}-[0-9]{{2}}-[0-9]{{4}})(?![0-9])"),
    # Phones with the Singapore, Malaysia, Indonesia or India country code.
    Rule("tel", r"(?<![0-9])\+(?:65|60|62|91)[ \-]?[0-9]{1,4}(?:[ \-]?[0-9]{2,4}){1,3}(?![0-9])"),
    Rule("acc", _ACCOUNT),
]

# Opt-in identifier kinds.
IP_RULE = Rule("ip", rf"(?<![0-9])(?<![0-9]\.){_IPV4}(?![0-9])(?!\.[0-9])")
# Postal code: any four or five digits on boundaries (very broad, hence opt-in).
ZIP_RULE = Rule("zip", r"(?<![0-9])[0-9]{4,5}(?![0-9])")
# Base58 bitcoin address.
COIN_RULE = Rule("coin", rf"{BOUNDARY}[13][a-km-zA-HJ-NP-Z1-9]{{25,34}}{BOUNDARY}")
# URL with credentials or a query string.
CRED_URL_RULE = Rule("url", rf"{BOUNDARY}https?://(?:[^\s/@]+:[^\s/@]+@[^\s]+|[^\s?]+\?[^\s]+)")
IDENTIFIER_RULES = {"ip": IP_RULE, "zip": ZIP_RULE, "coin": COIN_RULE, "url": CRED_URL_RULE}

# IPv6 addresses: eight groups, or fewer with '::' for at least one group of zeros; the last two may be
# written as an IPv4 address. '::' alone is none. An address is a whole run of letters, digits, '_', ':' and
# dots before digits, so times and longer runs are none.
_GROUP = "[0-9A-Fa-f]{1,4}"


def _up_to(n: int) -> str:
    """At most ``n`` groups, the last two perhaps as IPv4."""
    plain = rf"{_GROUP}(?::{_GROUP}){{0,{n - 1}}}"
    return rf"(?:(?:{_GROUP}:){{0,{n - 2}}}{_IPV4}|{plain})?" if n > 1 else f"(?:{plain})?" if n else ""


_RUN_END = rf"(?!{WORD}|:|\.[0-9])"
_FULL = rf"(?:{_GROUP}:){{6}}(?:{_IPV4}|{_GROUP}:{_GROUP})"
_SHORT = "|".join(rf"{_GROUP}(?::{_GROUP}){{{n - 1}}}::{_up_to(7 - n)}{_RUN_END}" for n in range(1, 8))
_IPV6 = rf"(?:{_FULL}{_RUN_END}|{_SHORT}|::(?=[0-9A-Fa-f]){_up_to(7)}{_RUN_END})"
IPV6_RULES = [
    Rule("url", rf"https?://\[{_IPV6}\](?::[0-9]{{1,5}})?(?:/[\p{{L}}\p{{N}}_./\-]*)?"),
    Rule("ip", rf"(?<!{WORD}|:)(?:(?<!\.)|(?![0-9])){_IPV6}"),
]

# An ISO-style date, not touching other digits.
DATE_RULE = Rule("date", r"(?<![0-9])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9])")
