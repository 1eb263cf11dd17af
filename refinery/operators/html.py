"""HTML documents to prose, with Spark regular expressions.

For a text holding a tag:

1. delete ``head``, ``script``, ``style``, ``noscript`` and ``template``
   elements and comments (a ``"</p>"`` inside a script goes with the script);
2. cut the text into blocks at block tags; other tags are deleted, their text stays;
3. decode HTML entities, and delete URLs and e-mail addresses;
4. drop headings, buttons and options, blocks with more linked than other text
   (menus), and list items that do not end like a sentence;
5. split blocks into sentences after '.', '!' or '?' and drop each sentence that has
   a symbol for every 25 characters: code and markup;
6. cut each remaining sentence at its first "read more" phrase;
7. join with spaces, flatten whitespace and delete each ``" !"``.

A text with no tag is returned unchanged.  This is not a full HTML parser:
malformed markup degrades to stripped text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from refinery.functions.text import col_of, count_chars, let, lit_regex
from refinery.operators import pii
from refinery.operators.clean import unescape_html

TAG = r"<[A-Za-z!/][^>]*>"
# Private-use characters that mark headings and the like, list items, and where links begin and end.
HEADING, ITEM, LINK, LINK_END = "\ue000", "\ue001", "\ue002", "\ue003"
_REMOVED_BLOCKS = r"(?is)<(head|script|style|noscript|template)\b[^>]*>.*?</\1\s*>|<!--.*?-->"
_HEADING_TAGS = r"(?i)<(?:h[1-6]|th|button|input|select|option)\b[^>]*>"
_BLOCK_TAGS = r"(?i)</?(?:h[1-6]|li|th|button|select|option|p|div|br|tr|td|table|ul|ol|section|article|header|footer|nav|main|aside|blockquote|pre|hr|dd|dt|dl|form)\b[^>]*>"
_SENTENCE_END = r"""[.!?…。！？]['")\]»”’]*\s*\z"""
# All that is no letter, digit, blank or punctuation of prose.
_SYMBOL = r"""[^\p{L}\p{M}\p{N}\s.,:!?'"()\p{Pd}\p{Pi}\p{Pf}\p{Ps}\p{Pe}…。、，！？：・%&]|[\[\]{}]"""
MAX_SYMBOL_SHARE = 0.04


def _flatten(t: Column) -> Column:
    t = F.regexp_replace(t, r"[\r\n\f\x0B\t]", " ")
    return F.trim(F.regexp_replace(t, " {2,}", " "))


def _is_prose(block: Column) -> Column:
    linked = F.length(block) - F.length(F.regexp_replace(block, f"{LINK}[^{LINK_END}]*", ""))
    return ~block.contains(HEADING) & (2 * linked <= F.length(block)) & (~block.contains(ITEM) | block.rlike(_SENTENCE_END))


def html_to_prose_expr(text, read_more: list[str] | None = None) -> Column:
    t = col_of(text)
    # Line breaks of the source are blanks; those that stay stand for block tags.
    x = F.regexp_replace(F.when(t.rlike(TAG), t), r"[\r\n\f\x0B\t]", " ")
    x = F.regexp_replace(x, _REMOVED_BLOCKS, " ")
    for tags, mark in ((_HEADING_TAGS, f"\n{HEADING}"), (r"(?i)<li\b[^>]*>", f"\n{ITEM}"), (_BLOCK_TAGS, "\n"), (r"(?i)<a\b[^>]*>", LINK), (r"(?i)</a\s*>", LINK_END), (TAG, "")):
        x = F.regexp_replace(x, tags, mark)
    x = unescape_html(x)
    x = F.regexp_replace(x, r"<\|(email|url)_start\|>.*?<\|\1_end\|>", "")
    x = F.regexp_replace(x, pii.EMAIL.pattern, "")
    x = F.regexp_replace(x, pii.URL.pattern, "")
    cut = "|".join(lit_regex(s) for s in sorted(read_more or [], key=len, reverse=True))

    def body(blocks: Column) -> Column:
        plain = F.transform(F.filter(blocks, _is_prose), lambda b: F.regexp_replace(b, f"[{HEADING}-{LINK_END}]", ""))
        sents = F.flatten(F.transform(plain, lambda b: F.split(_flatten(b), r"(?<=[.!?])\s", -1)))
        kept = F.filter(sents, lambda s: count_chars(s, _SYMBOL) <= MAX_SYMBOL_SHARE * F.length(s))
        if cut:
            kept = F.transform(kept, lambda s: F.regexp_replace(s, rf"(?s)(?:{cut}).*\z", ""))
        return F.replace(_flatten(F.array_join(kept, " ")), F.lit(" !"), F.lit(""))

    return F.coalesce(let(F.split(x, "\n", -1), body), t)
