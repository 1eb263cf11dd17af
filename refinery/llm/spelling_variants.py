"""Spelling variants: words that differ by one character, grouped below the most frequent spelling.

Every pair is found by a search scheme over FM-indexes. A word is divided into spans, two halves at
first. One wrong character lies in one span, so all else must match exactly: each span is searched
by itself, the index being read from the longer exact side, across the span with one error, and
on to the end of the word. A pair has one error position, the last of a run of equal characters,
and so is found once.

Spark brings together the words that are equal outside a span, so each task indexes a part of the
vocabulary in which all partners of its words lie. Where a group of words that share a half is too
large for that, the words are divided into more spans, which leaves less room outside them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.sources.workspace import saved

MAX_GROUP = 50_000
ROWS_PER_TASK = 200_000
QUERIES_AT_ONCE = 1 << 14


class WordIndex:
    """An FM-index of words that grows a pattern from a word's end towards its start.

    ``symbols`` holds the words one after another, each followed by 0. Equal suffixes are in the order of their
    words, as if every 0 were a symbol of its own.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        ends = symbols == 0
        self.words, self.size, self.letters = int(ends.sum()), n, int(symbols.max(initial=0))
        word = np.cumsum(ends) - ends
        rank = np.where(ends, word, self.words + symbols)
        order, width = np.argsort(rank, kind="stable"), 1
        while True:
            _, rank = np.unique(rank, return_inverse=True)
            if rank.max(initial=-1) == n - 1:
                break
            later = np.minimum(np.arange(n) + width, n - 1)
            rank, width = rank * n + rank[later], 2 * width
        order = np.empty(n, np.int64)
        order[rank] = np.arange(n)
        before = np.where(order == 0, 0, symbols[order - 1])
        self.before = before
        # Places by symbol: how many entries lie before (symbol, place) is where the symbol's row moves to.
        self.places = np.sort(before * n + np.arange(n))
        self.moves = np.searchsorted(self.places, before * n + np.arange(n))
        same = np.concatenate([[False], self.places[1:] // max(n, 1) == self.places[:-1] // max(n, 1)])
        self.last_same = np.where(same, np.roll(self.places, 1) % max(n, 1), -1)[self.moves]
        self.whole = word[order[before == 0]]

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that begin with ``symbol``, followed by one of the rows from ``low`` to ``high``."""
        at = symbol * self.size
        return np.searchsorted(self.places, at + low), np.searchsorted(self.places, at + high)

    def children(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """All extensions by one letter: number of the range, letter, and the new range."""
        wide = high - low > self.letters
        ranges = np.flatnonzero(~wide)
        sizes = (high - low)[ranges]
        row = np.repeat(ranges, sizes)
        at = np.repeat(low[ranges] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(row))
        first = (self.last_same[at] < low[row]) & (self.before[at] > 0)
        row, at = row[first], at[first]
        letter = self.before[at]
        begin, end = self.moves[at], self.extend(letter, low[row], high[row])[1] if len(row) else at
        if wide.any():
            many = np.repeat(np.flatnonzero(wide), self.letters)
            all_letters = np.tile(np.arange(1, self.letters + 1), int(wide.sum()))
            a, b = self.extend(all_letters, low[many], high[many])
            found = b > a
            row, letter = np.concatenate([row, many[found]]), np.concatenate([letter, all_letters[found]])
            begin, end = np.concatenate([begin, a[found]]), np.concatenate([end, b[found]])
        return row, letter, begin, end

    def complete(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the ranges hold a whole word, and that word."""
        first, end = self.extend(np.zeros_like(low), low, high)
        found = np.flatnonzero(end > first)
        return found, self.whole[first[found]]


def span(length, piece, pieces: int) -> tuple:
    """Start and end of one of the spans of words, for arrays or columns of lengths and span numbers."""
    divide = (lambda x: F.floor(x / pieces).cast("int")) if isinstance(length, Column) else (lambda x: x // pieces)
    return divide(length * piece), divide(length * (piece + 1))


def flipped(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every word back to front, its closing 0 in place."""
    word = np.repeat(np.arange(len(lengths)), lengths + 1)
    inside = np.arange(len(symbols)) - starts[word]
    return symbols[np.where(inside < lengths[word], starts[word] + lengths[word] - 1 - inside, starts[word] + lengths[word])]


def one_error(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, asked: np.ndarray, piece: np.ndarray, pieces: int, forward: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, word) with one error inside the query's span; ``asked`` are the words of the queries."""
    backward = flipped(symbols, starts, lengths)
    index, text = (WordIndex(backward), symbols) if forward else (WordIndex(symbols), backward)
    found = []
    for at in range(0, len(asked), QUERIES_AT_ONCE):
        word, part = asked[at : at + QUERIES_AT_ONCE], piece[at : at + QUERIES_AT_ONCE]
        start, size = starts[word], lengths[word]
        first, last = span(size, part, pieces)
        # The span and the gaps between letters that belong to it, in the order of reading.
        first, last = (first, last) if forward else (size - last, size - first)
        gap_first, gap_last = (first, np.where(part == pieces - 1, last, last - 1)) if forward else (first + 1, last)

        def read(query: np.ndarray, place: int) -> np.ndarray:
            """The queries' letters at a place; 0 outside the word."""
            inside = (place >= 0) & (place < size[query])
            return np.where(inside, text[np.where(inside, start[query] + place, 0)], 0)

        query = np.arange(len(word))
        low, high = np.zeros(len(word), np.int64), np.full(len(word), index.words)
        wrong = tuple(np.zeros(0, np.int64) for _ in range(3))  # query and range of those with one error so far
        for place in range(int(size.max(initial=0)) + 1):
            gap = (gap_first[query] <= place) & (place <= gap_last[query])
            change = (first[query] <= place) & (place < last[query])
            here, beside = read(query, place), read(query, place + 1 if forward else place - 1)
            some = np.flatnonzero(gap | change)
            row, letter, begin, end = index.children(low[some], high[some])
            row = some[row]
            added = gap[row] & (letter != (here if forward else beside)[row])
            wrong = tuple(np.concatenate(x) for x in zip(wrong, (query[row[added]], begin[added], end[added]), strict=True))
            done = size[wrong[0]] == place
            full, near = index.complete(wrong[1][done], wrong[2][done])
            found.append((at + wrong[0][done][full], near))
            wrong = tuple(x[~done] for x in wrong)
            going = index.extend(read(wrong[0], place), wrong[1], wrong[2])
            replaced = change[row] & (letter != here[row])
            left_out = change & (here != beside)
            parts = [(wrong[0], *going), (query[row[replaced]], begin[replaced], end[replaced]), (query[left_out], low[left_out], high[left_out])]
            wrong = tuple(np.concatenate(x) for x in zip(*parts, strict=True))
            wrong = tuple(x[wrong[2] > wrong[1]] for x in wrong)
            ahead = size[query] > place
            query, low, high = query[ahead], *index.extend(here[ahead], low[ahead], high[ahead])
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (asked[:0], asked[:0])


def coded(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as numbers from 1 in the order of their characters, each word closed by 0; starts and lengths."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    _, numbers = np.unique(letters, return_inverse=True)
    return np.insert(numbers.astype(np.int64) + 1, np.cumsum(lengths), 0), np.cumsum(lengths + 1) - lengths - 1, lengths


def search(batches: Iterator[pa.RecordBatch], pieces: int) -> Iterator[pa.RecordBatch]:
    """Near words of the queries in one partition: how many, and the most frequent one."""
    batches = list(batches)
    if not batches:
        return
    rows = pa.Table.from_batches(batches).combine_chunks()
    all_pieces = rows["piece"].to_numpy()
    for forward in (False, True):
        part = rows.filter(pa.array((2 * all_pieces >= pieces) == forward))
        if not part.num_rows:
            continue
        encoded = part["word"].combine_chunks().dictionary_encode()
        words, word = encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
        count = np.zeros(len(words), np.int64)
        count[word] = part["n"].to_numpy()
        order = np.empty(len(words), np.int64)
        order[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
        queries = np.flatnonzero(part["query"].to_numpy(zero_copy_only=False))
        asked = word[queries]
        query, near = one_error(*coded(words), asked, part["piece"].to_numpy()[queries].astype(np.int64), pieces, forward)
        best = np.lexsort((order[near], -count[near], query))
        answered, first = np.unique(query[best], return_index=True)
        form = np.full(len(asked), -1)
        form[answered] = near[best][first]
        none = form < 0
        columns = [words.take(pa.array(asked)), pa.array(count[asked]), pa.array(np.bincount(query, minlength=len(asked))),
                   pa.array(np.where(none, 0, count[form]), mask=none), words.take(pa.array(form, mask=none))]
        yield pa.RecordBatch.from_arrays(columns, ["word", "n", "n_near", "form_n", "form"])


def routes(words: DataFrame, pieces: int) -> DataFrame:
    """Every word under a hash of what it would share with a near word that has its error in a given span.

    A near word can be a letter shorter or longer, so a word is looked for under the spans of all three lengths;
    it asks under those of its own.
    """
    size = F.length("word")

    def key(length: Column) -> Column:
        start, end = span(length, F.col("piece"), pieces)
        fits = (end > start) & (start + length - end <= size)
        return F.when(fits, F.xxhash64("piece", F.left("word", start), F.right("word", length - end)))

    own, shorter, longer = key(size), key(size - 1), key(size + 1)
    row = lambda k, query: F.struct(k.alias("key"), F.lit(query).alias("query"))
    rows = F.array(row(own, True), row(F.nullif(shorter, own), False), row(F.when(~longer.eqNullSafe(own) & ~longer.eqNullSafe(shorter), longer), False))
    parts = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("piece"))
    return parts.select("word", "n", "piece", F.explode(rows).alias("r")).select("word", "n", "piece", "r.*").where("key IS NOT NULL")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near``, and ``form_n`` and ``form`` of the most frequent near word; ``words`` are distinct."""
    pieces, longest = 2, words.agg(F.coalesce(F.max(F.length("word")), F.lit(0))).first()[0]
    while True:
        routed = routes(words, pieces)
        rows, largest = routed.groupBy("key").count().agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
        if largest <= MAX_GROUP or pieces > longest:
            break
        pieces *= 2
    columns = "word string, n long, n_near long, form_n long, form string"
    found = routed.repartition(rows // ROWS_PER_TASK + 1, "key").mapInArrow(lambda batches: search(batches, pieces), columns)
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form"))).alias("best")
    return found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best).select("word", "n", "n_near", (-F.col("best.less")).alias("form_n"), "best.form")


def with_roots(forms: DataFrame) -> DataFrame:
    """Adds ``root``, the last word reached from ``word`` by following ``form``.

    Every step leads to a word at least twice as frequent, and every round doubles the steps taken, so a few
    rounds are enough.
    """
    linked = saved(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = linked.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = linked.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        moved = saved(moved, "spelling-roots")
        linked = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(linked, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(words: DataFrame, word_col: str = "word", min_chars: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word that is long and frequent enough.

    ``words`` holds one row per occurrence. ``n_near`` counts the words that differ by one inserted, deleted or
    replaced code point. The most frequent of them, the first in code-point order among equals, is the form if it
    occurs at least ``ratio`` (2 or more) times as often. Case counts as written. Null words are left out, other
    columns are not read, and an empty table gives no rows.
    """
    counts = words.select(words[word_col].cast("string").alias("word")).groupBy("word").agg(F.count("word").alias("n"))
    vocabulary = saved(counts.where((F.length("word") >= max(min_chars, 1)) & (F.col("n") >= min_count)), "vocabulary")
    near = near_words(vocabulary)
    accepted = F.col("form_n") >= ratio * F.col("n")
    forms = near.select("word", "n", "n_near", F.when(accepted, F.col("form_n")).alias("form_n"), F.when(accepted, F.col("form")).alias("form"))
    return with_roots(saved(forms, "spelling-forms")).select("word", "form", "root", "n", "n_near", "form_n")
