"""Benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names (capitalised words inside a sentence) and units after
a number turn into typed placeholders, all else into lower-case words. Windows of template
words are hashed and joined between documents and benchmark. A join partner counts if its
slots are consistent: equal values on one side stand where equal values stand on the other.
Windows of plain lower-case words go through the same join, so that short questions and those
made of numbers or names are found where they stand word for word. Items of one or two words,
such as "Yes.", stand in documents of every kind and are not looked for.

Document windows pass a bitmap of the benchmark's hashes first, so few of them are shuffled.
The bitmap has a fixed size; a larger benchmark only lets more windows through to the join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.inputs import documents, worker_cache
from refinery.sources.tables import table_path

WINDOW = 10
MIN_LITERALS = 5
MIN_WORDS = 3
BITMAP_BITS = 23
MAX_CACHED_TOKENS = 1 << 18
TEXTS_AT_ONCE = 200
TOKEN = re.compile(r"[^\W\d_]+|\d+(?:[.,]\d+)*|[.!?\n%$€£°]")
UNITS = frozenset("% $ € £ ° mm cm m km g kg t ml l s min h kmh mph ft in lb lbs oz euro euros dollar dollars cent cents pound pounds meter meters metre metres kilometer kilometers gram grams kilogram kilograms liter liters litre litres second seconds minute minutes hour hours day days week weeks month months year years".split())
ENDS = frozenset(".!?\n")
# Kinds of token: sentence end, word, capitalised word, number, unit, sign that is only a unit.
END, WORD, CAPITAL, NUMBER, UNIT, SIGN = range(6)
BASE = 0x9E3779B97F4A7C15


class Tokens(dict):
    """Numbers of tokens, with the kind and hash of each."""

    def __init__(self):
        super().__init__()
        self.kinds, self.hashes = np.zeros(1024, np.int8), np.zeros(1024, np.uint64)

    def __missing__(self, token: str) -> int:
        import xxhash

        low = token.lower()
        if token in ENDS:
            kind = END
        elif token[0].isdecimal():
            kind = NUMBER
        elif low in UNITS:
            kind = UNIT if token.isalpha() else SIGN
        else:
            kind = CAPITAL if token[0].isupper() and token[1:].islower() else WORD
        n = len(self)
        if n == len(self.kinds):
            self.kinds, self.hashes = (np.concatenate([a, np.zeros_like(a)]) for a in (self.kinds, self.hashes))
        self.kinds[n], self.hashes[n] = kind, xxhash.xxh64_intdigest(low)
        self[token] = n
        return n


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


class Words:
    """Words of texts that lie end to end: their hashes, texts and places in the texts, and which of them are slots."""

    def __init__(self, hashes: np.ndarray, text: np.ndarray, at: np.ndarray, slot: np.ndarray | None = None):
        self.text, self.at, self.slot = text, at, slot
        # The hash of any window is a difference of two prefix sums, moved to the start.
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(BASE, len(hashes)))])
        self.back = powers(pow(BASE, -1, 1 << 64), len(hashes))
        self.literals = None if slot is None else np.concatenate([[0], np.cumsum(~slot)])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``size`` words in one text, without those of too few literal words."""
        n = len(self.text) - size + 1
        if n <= 0 or size < (1 if self.slot is not None else MIN_WORDS):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        hashes = (self.sums[size:] - self.sums[:-size]) * self.back[:n] + np.uint64(size + (WINDOW + 1) * (self.slot is None))
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        whole = self.text[:n] == self.text[size - 1 :]
        if self.slot is not None:
            whole &= self.literals[size:] - self.literals[:-size] >= MIN_LITERALS
        first = np.flatnonzero(whole)
        return first, (hashes ^ hashes >> np.uint64(32))[first]


class Templates:
    """The plain words and the templates of some texts."""

    def __init__(self, texts: Sequence[str | None], tokens: Tokens):
        found = [TOKEN.findall(t or "") for t in texts]
        sizes = np.array([len(x) for x in found], np.int64)
        self.words, self.starts = list(chain.from_iterable(found)), np.cumsum(sizes) - sizes
        text = np.repeat(np.arange(len(found)), sizes)
        ids = np.fromiter(map(tokens.__getitem__, self.words), np.int64, len(self.words))
        kinds, hashes = tokens.kinds[ids], tokens.hashes[ids]
        before = np.roll(kinds, 1)
        before[self.starts[sizes > 0]] = END
        unit = (kinds >= UNIT) & (before == NUMBER)
        number, name = kinds == NUMBER, (kinds == CAPITAL) & (before != END)
        plain = np.flatnonzero((kinds != END) & (kinds != SIGN))
        self.plain = Words(hashes[plain], text[plain], plain)
        at = np.flatnonzero((kinds != END) & ((kinds != SIGN) | unit))
        hashes = np.where(number, np.uint64(1), np.where(unit, np.uint64(2), np.where(name, np.uint64(3), hashes)))
        self.template = Words(hashes[at], text[at], at, (number | unit | name)[at])

    def values(self, first: int, size: int) -> tuple[str, ...]:
        """What stands in the slots of a template window."""
        words = self.template
        return tuple(self.words[words.at[i]].lower() for i in range(first, first + size) if words.slot[i])

    def rows(self, size: int, plain: bool, bitmap: np.ndarray | None) -> Iterator[tuple]:
        """(text, size, hash, slots, plain, place in the text) of every window that the bitmap lets through."""
        words = self.plain if plain else self.template
        first, hashes = words.windows(size)
        if bitmap is not None:
            kept = bitmap[hashes >> np.uint64(64 - BITMAP_BITS)]
            first, hashes = first[kept], hashes[kept]
        for i, h in zip(first.tolist(), hashes.astype(np.int64).tolist(), strict=True):
            text = int(words.text[i])
            yield text, size, h, () if plain else self.values(i, size), plain, int(words.at[i] - self.starts[text])


def known_tokens() -> Tokens:
    cache = worker_cache("decontamination")
    if len(cache.get("template tokens", ())) >= MAX_CACHED_TOKENS or "template tokens" not in cache:
        cache["template tokens"] = Tokens()
    return cache["template tokens"]


def window_rows(df: DataFrame, id_col: str, text_col: str, sizes: list[tuple[int, bool]] | None, bitmap: np.ndarray | None) -> DataFrame:
    """Windows as (id, hash, slots, size, plain, start), plain ones without slots.

    ``sizes``: the window sizes, each for plain or template words, with one row per distinct pair of hash and slots
    in a text. None takes ``WINDOW`` words, or the whole text if that is shorter, with one row per place in the text.
    ``bitmap``: the slots of hashes worth keeping; None keeps all.
    """
    shared = None if bitmap is None else df.sparkSession.sparkContext.broadcast(bitmap)

    def found(texts: list[str | None]) -> list[tuple]:
        if sizes is None:
            single = [Templates([t], known_tokens()) for t in texts]
            return [(i, *row[1:]) for i, t in enumerate(single) for plain, words in ((False, t.template), (True, t.plain)) for row in t.rows(min(WINDOW, len(words.text)), plain, None)]
        together = Templates(texts, known_tokens())
        return sorted({(*row[:5], 0) for size, plain in sizes for row in together.rows(size, plain, shared.value)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in (b.slice(i, TEXTS_AT_ONCE) for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
                rows = found(part.column(1).to_pylist())
                text, size, hashes, slots, plain, place = zip(*rows, strict=True) if rows else [()] * 6
                columns = [part.column(0).take(pa.array(text, pa.int64())), pa.array(hashes, pa.int64()), pa.array(slots, pa.list_(pa.string())), pa.array(size, pa.int32()), pa.array(plain, pa.bool_()), pa.array(place, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "hash", "slots", "size", "plain", "start"])

    texts = df.select(df[id_col].alias("id"), df[text_col].cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, hash long, slots array<string>, size int, plain boolean, start long")


def find_leaks(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that share plain windows, or template windows with consistent slots.

    ``n_windows`` counts the item's windows that the document has, ``n_templates`` all its template windows with at
    least ``MIN_LITERALS`` literal words. ``reworded`` is true if no window is the same word for word. Benchmark
    texts shorter than ``WINDOW`` words are looked for as a whole, those of fewer than ``MIN_WORDS`` not at all. Null and
    empty texts have no windows; repeated rows count once.
    """
    asked = window_rows(benchmark, item_col, item_text_col, None, None).persist()
    sizes = sorted(map(tuple, asked.select("size", "plain").distinct().collect())) or [(WINDOW, True)]
    # At most 2**BITMAP_BITS small integers, whatever the size of the benchmark.
    filled = asked.select(F.shiftrightunsigned("hash", 64 - BITMAP_BITS).cast("int").alias("slot")).distinct().toPandas()["slot"]
    bitmap = np.zeros(1 << BITMAP_BITS, bool)
    bitmap[filled.to_numpy(np.int64)] = True
    templates_of = asked.groupBy("id").agg(F.count_distinct(F.when(~F.col("plain"), F.col("start"))).alias("n_templates"))
    items = asked.join(templates_of, "id").select(F.col("id").alias("item"), "hash", F.col("slots").alias("asked"), F.col("start").alias("place"), "n_templates")
    pairs = window_rows(df, id_col, text_col, sizes, bitmap).join(items, "hash")
    kinds = lambda c: F.size(F.array_distinct(c))
    same = (kinds(F.arrays_zip("slots", "asked")) == kinds("slots")) & (kinds("slots") == kinds("asked"))
    leaks = pairs.where(same).groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col))
    return leaks.agg(F.count_distinct("place").alias("n_windows"), (~F.bool_or(F.col("slots") == F.col("asked"))).alias("reworded"), F.max("n_templates").alias("n_templates"))


def find_document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return find_leaks(documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
