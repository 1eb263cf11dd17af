"""Exact token counts from finite-state tables compiled out of a BPE vocabulary.

The last token of the encoding of every prefix of a text is unique: it is the one
vocabulary piece that ends there and that stays apart from the last token before it.
So a deterministic machine can read a text character by character. Its state is a node
of an Aho-Corasick automaton over the pieces, with the last tokens of as many positions
as the longest piece has characters. Transitions and answers to "do these two tokens
stay apart?" are kept in hash tables of packed integers, filled when first needed, so
that NumPy advances thousands of chunks of text at once.

A chunk in the middle of a text first runs from a guessed state. Then its map from entry
state to tokens is evaluated for the state in which the chunk before it really ends, only
as far as the two runs differ, which is a few characters as a rule. This repeats until
the maps of all chunks compose. The tokens are then counted backwards from places that
no token can span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from refinery.llm.inputs import documents, tokenizer_file, worker_cache

SPACE = "▁"
CHUNK = 256
BATCH_CHARS = 1 << 23
MAX_ENTRIES = 1 << 23


class Memo:
    """A function of small integers, remembered in an open-addressing table.

    ``fill`` computes the values (below 2**20) of an array of keys (below 2**40).
    """

    def __init__(self, fill: Callable[[np.ndarray], np.ndarray]):
        self.fill = fill
        self.clear()

    def clear(self) -> None:
        self.table, self.filled = np.full(1 << 18, -1, np.int64), 0

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.int64(0x1E3779B97F4A7C15)) >> np.int64(33)) & np.int64(len(self.table) - 1)

    def add(self, entries: np.ndarray) -> None:
        self.filled += len(entries)
        if self.filled * 4 > len(self.table):
            entries = np.concatenate([self.table[self.table >= 0], entries])
            self.table = np.full(len(self.table) * 4, -1, np.int64)
        at = self.slots(entries >> 20)
        while len(entries):
            free = self.table[at] < 0
            self.table[at[free]] = entries[free]
            left = self.table[at] != entries
            entries, at = entries[left], (at[left] + 1) & (len(self.table) - 1)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.slots(keys)
        found = self.table[at]
        wrong = np.flatnonzero((found >> 20) != keys)
        while len(wrong):
            new = wrong[found[wrong] < 0]
            if len(new):
                fresh = np.unique(keys[new])
                self.add(fresh << 20 | self.fill(fresh))
                at[wrong] = self.slots(keys[wrong])
            else:
                at[wrong] = (at[wrong] + 1) & (len(self.table) - 1)
            found[wrong] = self.table[at[wrong]]
            wrong = wrong[(found[wrong] >> 20) != keys[wrong]]
        return found & 0xFFFFF


class Transducer:
    """The compiled form of a SentencePiece BPE model with byte fallback.

    Token 0 is a barrier: an unknown character, which becomes its UTF-8 bytes.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        norm = proto.normalizer_spec
        plain = not norm.precompiled_charsmap and norm.add_dummy_prefix and not norm.remove_extra_whitespaces
        if not plain or not proto.trainer_spec.byte_fallback or any(p.type in (4, 5) for p in proto.pieces):
            raise ValueError("the model needs identity normalisation, a leading space, byte fallback and normal pieces")
        rank = {p.piece: int(-p.score) for p in proto.pieces if p.type == 1}
        built = {p: steps for p in rank if (steps := self.merges(p, rank)) is not None}
        self.pieces = ["", *built]
        number = {p: i for i, p in enumerate(self.pieces)}
        self.longest = max(map(len, built))
        self.length = np.array([1, *map(len, built)], np.int64)
        suffix = lambda text, least: next((number[text[k:]] for k in range(least, len(text)) if text[k:] in number), 0)
        self.shorter = np.array([suffix(p, 1) for p in self.pieces], np.int64)

        self.nodes = sorted({p[:k] for p in self.pieces for k in range(len(p) + 1)})
        self.node = {p: i for i, p in enumerate(self.nodes)}
        self.ends_with = np.array([suffix(p, 0) for p in self.nodes], np.int64)
        self.symbols = sorted(p for p in built if len(p) == 1)
        # Symbols 0 to 3 stand for unknown characters of 1 to 4 UTF-8 bytes.
        self.symbol_of = np.zeros(0x110000, np.int16)
        self.symbol_of[0x80:], self.symbol_of[0x800:], self.symbol_of[0x10000:] = 1, 2, 3
        self.symbol_of[[ord(c) for c in self.symbols]] = np.arange(len(self.symbols)) + 4
        self.space = self.symbol_of[ord(" ")] = self.symbol_of[ord(SPACE)]

        # Merges that build each piece, by their outer parts: on the right edge for a left neighbour, on the left edge for a right one.
        never = 1 << 40
        deepest = max(map(len, built.values())) + 1
        self.merge_rank = np.full((len(self.pieces), deepest), never, np.int64)
        self.left_part, self.right_part = (np.zeros((len(self.pieces), deepest), np.int64) for _ in range(2))
        for p, steps in built.items():
            i = number[p]
            self.left_part[i, 0], self.right_part[i, 0] = number[p[0]], number[p[-1]]
            for k, (r, left, right) in enumerate(steps):
                self.merge_rank[i, k], self.left_part[i, k + 1], self.right_part[i, k + 1] = r, number.get(left, 0), number.get(right, 0)
        joins = sorted((number[p[:k]] << 20 | number[p[k:]], rank[p]) for p in built for k in range(1, len(p)) if p[:k] in number and p[k:] in number)
        self.join_keys, self.join_ranks = np.array(joins, np.int64).reshape(-1, 2).T
        self.never = never
        self.follow, self.apart = Memo(self.next_nodes), Memo(self.stay_apart)

    @staticmethod
    def merges(piece: str, rank: dict[str, int]) -> list[tuple[int, str, str]] | None:
        """The merges that build a piece, with the outer parts after each; None if several parts are left."""
        parts, steps = list(piece), []
        while len(parts) > 1:
            ranks = [rank.get(a + b, 1 << 40) for a, b in zip(parts, parts[1:], strict=False)]
            if (best := min(ranks)) == 1 << 40:
                return None
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            steps.append((best, parts[0], parts[-1]))
        return steps

    def next_nodes(self, keys: np.ndarray) -> np.ndarray:
        """Automaton transitions: the longest suffix that some piece begins with."""
        out = []
        for k in keys.tolist():
            text = self.nodes[k >> 12] + self.symbols[(k & 0xFFF) - 4]
            out.append(next(self.node[text[i:]] for i in range(len(text) + 1) if text[i:] in self.node))
        return np.array(out, np.int64)

    def stay_apart(self, keys: np.ndarray) -> np.ndarray:
        """Whether merging two tokens' characters from scratch never joins across their seam.

        The merges on both sides run by rank; the seam joins if its rank comes first at any time.
        """
        a, b = keys >> 20, keys & 0xFFFFF
        i, j, out, live = np.zeros_like(a), np.zeros_like(b), np.ones_like(a), np.arange(len(a))
        while len(live):
            x, y, p, q = a[live], b[live], i[live], j[live]
            seam = self.right_part[x, p] << 20 | self.left_part[y, q]
            at = np.minimum(np.searchsorted(self.join_keys, seam), len(self.join_keys) - 1)
            joined = np.where(self.join_keys[at] == seam, self.join_ranks[at], self.never)
            left, right = self.merge_rank[x, p], self.merge_rank[y, q]
            joins = (joined < left) & (joined <= right) & (joined < self.never)
            out[live[joins]] = 0
            on_left = left <= right
            i[live] += on_left
            j[live] += ~on_left
            live = live[~joins & (np.minimum(left, right) < self.never)]
        return out

    def step(self, nodes: np.ndarray, at: np.ndarray, from_start: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Read one character of each run: new nodes and last tokens.

        ``from_start``: characters read before if the runs started from nothing.
        """
        symbols = self.text[at].astype(np.int64)
        known = np.flatnonzero(symbols > 3)
        new, tokens = np.zeros_like(nodes), np.zeros_like(nodes)
        new[known] = self.follow(nodes[known] << 12 | symbols[known])
        tokens[known] = self.ends_with[new[known]]
        open_ = known
        while len(open_):
            piece = tokens[open_]
            size = self.length[piece]
            before = self.last[at[open_] - size].astype(np.int64)
            if from_start is not None:
                before[size > from_start] = 0
            asked = np.flatnonzero(before)
            open_, piece = open_[asked], piece[asked]
            wrong = self.apart(before[asked] << 20 | piece) == 0
            open_ = open_[wrong]
            tokens[open_] = self.shorter[piece[wrong]]
        return new, tokens

    def count(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of non-empty texts that lie end to end in ``codes`` (code points), each led by a space."""
        for memo in (self.follow, self.apart):
            if memo.filled > MAX_ENTRIES:
                memo.clear()
        self.text = self.symbol_of[codes]
        self.last = np.zeros(len(codes), np.int32)
        begins = np.concatenate([[0], ends[:-1]])
        chunks = -(-(ends - begins) // CHUNK)
        text = np.repeat(np.arange(len(ends)), chunks)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        begin = begins[text] + nth * CHUNK
        end = np.minimum(begin + CHUNK, ends[text])

        leave = np.zeros(len(text), np.int64)
        lanes, nodes = np.arange(len(text)), np.zeros(len(text), np.int64)
        for j in range(CHUNK):
            more = begin[lanes] + j < end[lanes]
            lanes, nodes = lanes[more], nodes[more]
            if not len(lanes):
                break
            nodes, self.last[begin[lanes] + j] = self.step(nodes, begin[lanes] + j, j)
            leave[lanes] = nodes
        due = np.flatnonzero(nth)
        while len(due):
            lanes, nodes, same, unsettled, j = due, leave[due - 1], np.zeros(len(due), np.int64), [], 0
            while len(lanes):
                at = begin[lanes] + j
                nodes, tokens = self.step(nodes, at, None)
                same = np.where(self.last[at] == tokens, same + 1, 0)
                self.last[at] = tokens
                ended, go_on = at + 1 == end[lanes], same < self.longest
                unsettled.append(lanes[ended & go_on])
                lanes, nodes, same, j = lanes[go_on & ~ended], nodes[go_on & ~ended], same[go_on & ~ended], j + 1
            due = np.concatenate(unsettled) + 1
            due = np.sort(due[(due < len(nth)) & (nth[np.minimum(due, len(nth) - 1)] > 0)])

        # A token never spans the place before a space that follows another character.
        seam = np.zeros(len(codes) + 1, bool)
        seam[1:-1] = (self.text[1:] == self.space) & (self.text[:-1] != self.space)
        seam[ends] = seam[0] = True
        stops = np.flatnonzero(seam)
        stops = np.union1d(stops[:: CHUNK // 8], np.concatenate([[0], ends]))
        floor, at = stops[:-1], stops[1:] - 1
        tokens, lanes = np.zeros(len(at), np.int64), np.arange(len(at))
        while len(lanes):
            piece = self.last[at]
            tokens[lanes] += np.where(piece == 0, self.text[at] + 1, 1)
            at = at - self.length[piece]
            more = at >= floor[lanes]
            lanes, at = lanes[more], at[more]
        return np.add.reduceat(tokens, np.searchsorted(floor, begins))


def count_texts(machine: Transducer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and tokens of each text; null counts as empty."""
    raw = [t or "" for t in texts.to_pylist()]
    n_bytes = np.array([len(t.encode("utf-8", "replace")) for t in raw], np.int64)
    counts = np.zeros(len(raw), np.int64)
    filled = np.flatnonzero(n_bytes)
    group = np.cumsum(n_bytes[filled]) // BATCH_CHARS
    for rows in np.split(filled, np.flatnonzero(np.diff(group)) + 1):
        if len(rows):
            part = [" " + raw[i] for i in rows]
            codes = np.frombuffer("".join(part).encode("utf-32-le", "replace"), np.uint32)
            counts[rows] = machine.count(codes, np.cumsum([len(t) for t in part]))
    return n_bytes, counts


def with_token_counts(df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` of every row, as the SentencePiece model counts.

    No begin, end or special tokens are added. Null and empty texts have 0 of both; repeated
    rows and ids give repeated rows; other columns are not read.
    """
    with open(model_file, "rb") as f:
        model = df.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache("token counts")
        key = ("transducer", hash(model.value))
        if key not in cache:
            cache[key] = Transducer(model.value)
        for b in batches:
            n_bytes, n_tokens = count_texts(cache[key], b.column(1))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n_bytes), pa.array(n_tokens)], ["id", "n_bytes", "n_tokens"])

    rows = df.select(df[id_col].alias("id"), df[text_col].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    counted = with_token_counts(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", counted.n_tokens > limit)
