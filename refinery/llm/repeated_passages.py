"""Removal of byte strings that occur more than once in a corpus.

Every string of ``length`` bytes that starts anywhere else too is removed, in all its places.
Instead of sorting all suffixes, one suffix stands for many: in each window of ``length``
bytes the substring with the least hash is the anchor, so equal windows have equal anchors
at equal places. Neighbouring windows share an anchor and form one row. Rows are grouped by
anchor and then by content; whole rows that occur twice are settled. Only where one anchor
occurs in different contents are parts of them compared, once per content: first blocks of
windows, then single windows in blocks that agree in the bytes all their windows share.

All comparisons use 128-bit hashes and Spark's spilling aggregations and joins, so no step
holds a group, a shard or its suffixes in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.inputs import documents
from refinery.sources.workspace import saved

ANCHOR = 40
BLOCK = 16
BATCH_BYTES = 1 << 22
RANDOM = np.random.default_rng(5)
BYTE_VALUES = RANDOM.integers(1, 1 << 63, (2, 256), np.uint64)
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any substrings of a byte array, from prefix sums of powers modulo 2**64."""

    def __init__(self, raw: np.ndarray):
        self.sums, self.back = [], []
        for values, base in zip(BYTE_VALUES, BASES, strict=True):
            self.sums.append(np.zeros(len(raw) + 1, np.uint64))
            np.cumsum(values[raw] * self.powers(base, len(raw)), out=self.sums[-1][1:])
            self.back.append(self.powers(pow(base, -1, 1 << 64), len(raw) + 1))

    @staticmethod
    def powers(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[:1] = 1
        return np.cumprod(out)

    def of(self, start: np.ndarray, end: np.ndarray, which: int = 0) -> np.ndarray:
        sums = self.sums[which]
        return mix((sums[end] - sums[start]) * self.back[which][start])


@dataclass
class Runs:
    """Neighbouring windows with one anchor, in texts that lie end to end: text, first and last window, anchor."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


def find_runs(hashes: Hashes, ends: np.ndarray, length: int) -> Runs:
    """All runs; the leftmost of equal least hashes is the anchor."""
    size, total = min(ANCHOR, length), len(hashes.sums[0]) - 1
    if total < length:
        return Runs(*(np.zeros(0, np.int64) for _ in range(4)))
    at = np.arange(total - size + 1)
    keys = hashes.of(at, at + size)
    best, reach, want = at, 1, length - size + 1
    while reach < want:  # the least hash of ever longer stretches
        step = min(reach, want - reach)
        a, b = best[: len(best) - step], best[step:]
        best, reach = np.where(keys[b] < keys[a], b, a), reach + step
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[: len(best)]
    inside = np.arange(len(best)) + length <= ends[text]
    new = np.concatenate([[True], (best[1:] != best[:-1]) | (text[1:] != text[:-1])])
    first = np.flatnonzero(new & inside)
    last = np.flatnonzero(np.concatenate([(new | ~inside)[1:], [True]]) & inside)
    return Runs(text[first], first, last, best[first])


def anchored_rows(raw: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For each run its text, first and last window there, anchor hash and two hashes of its content."""
    hashes = Hashes(raw)
    runs = find_runs(hashes, ends, length)
    place = (runs.anchor - runs.first).astype(np.uint64) << np.uint64(32) | (runs.last - runs.first).astype(np.uint64)
    contents = [mix(hashes.of(runs.first, runs.last + length, i) + place) for i in (0, 1)]
    begin = (ends - np.diff(ends, prepend=0))[runs.text]
    return runs.text, runs.first - begin, runs.last - begin, hashes.of(runs.anchor, runs.anchor + min(ANCHOR, length)), *contents


def blocks(raw: np.ndarray, ends: np.ndarray, length: int, width: int) -> tuple[np.ndarray, ...]:
    """Blocks of up to ``width`` windows of runs, each run given as a text of its own.

    Blocks begin at fixed distances from the anchor. For each its run, first and last window there, the hash of
    the bytes that all windows of a full block share, and two hashes of all its bytes. Equal windows lie in
    blocks that share the former; in blocks with the latter equal, all windows are.
    """
    hashes = Hashes(raw)
    runs = find_runs(hashes, ends, length)
    n = runs.last - runs.first + 1
    run = np.repeat(np.arange(len(n)), n)
    window = runs.first[run] + np.arange(len(run)) - (np.cumsum(n) - n)[run]
    block = (runs.anchor[run] - window) // width
    first = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (block[1:] != block[:-1])])) if len(run) else run
    last = np.append(first[1:], len(run))[: len(first)] - 1
    near, anchor, begin = block[first] * width, runs.anchor[run[first]], runs.first[run[first]]
    far = np.minimum(near + width - 1, length - min(ANCHOR, length))
    shared = mix(hashes.of(anchor - near, anchor - far + length) + near.astype(np.uint64))
    whole = [hashes.of(window[first], window[last] + length, i) for i in (0, 1)]
    return runs.text[run[first]], window[first] - begin, window[last] - begin, shared, *whole


def parts(b: pa.RecordBatch, column: int = 1) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of a batch with some megabytes in a binary column, and its values there; null is empty."""
    raw = [t or b"" for t in b.column(column).to_pylist()]
    group = np.cumsum([len(t) for t in raw]) // BATCH_BYTES
    for rows in np.split(np.arange(len(raw)), np.flatnonzero(np.diff(group)) + 1):
        if len(rows):
            yield b.slice(rows[0], len(rows)), raw[rows[0] : rows[-1] + 1]


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (bytes) and ``kept_sha256`` for every row.

    Null texts count as empty. Every row is a text of its own, whatever its id, so repeated rows lose all that
    is long enough. Matches never cross texts. An empty table gives an empty one.
    """
    text = df[text_col].cast("string")
    own = F.struct(df[id_col].alias("id"), F.xxhash64(text).alias("text"))
    texts = df.select(own.alias("id"), text.cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, raw in (x for b in batches for x in parts(b)):
            own, *numbers = anchored_rows(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(t) for t in raw]), length)
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(own)), *(pa.array(x.astype(np.int32)) for x in numbers[:2]), *(pa.array(x.view(np.int64)) for x in numbers[2:])], ["id", "first", "last", "anchor", "c1", "c2"])

    def snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for raw, rows in zip(b.column(1).to_pylist(), b.column(2).to_pylist(), strict=True):
                found = [[r["c1"] for r in rows], [r["c2"] for r in rows], [raw[r["first"] : r["last"] + length] for r in rows]]
                kinds = (pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([0] * len(rows), pa.int32()), *map(pa.array, found, kinds)], ["start", "c1", "c2", "bytes"])

    def compare(snippets: DataFrame, width: int) -> DataFrame:
        """Blocks that may have windows in common with others, and how often their bytes occur.

        ``unclear`` marks one example of each where blocks with other bytes may share windows too.
        """

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, raw in (x for b in batches for x in parts(b, 3)):
                own, first, last, *hashes = blocks(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(t) for t in raw]), length, width)
                start, *contents = (part.column(i).take(pa.array(own)) for i in range(3))
                start = start.to_numpy()
                yield pa.RecordBatch.from_arrays([*contents, *(pa.array((start + x).astype(np.int32)) for x in (first, last)), *(pa.array(x.view(np.int64)) for x in hashes)], ["c1", "c2", "first", "last", "shared", "h1", "h2"])

        cut = saved(snippets.select("start", "c1", "c2", "bytes").mapInArrow(run, "c1 long, c2 long, first int, last int, shared long, h1 long, h2 long"), "blocks")
        own = F.struct("c1", "c2", "first", "last")
        equal = cut.groupBy("shared", "h1", "h2").agg(F.count("*").alias("n"), F.min(own).alias("example"))
        often = equal.groupBy("shared").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).where("total > 1")
        common = cut.join(equal.join(often, "shared"), ["shared", "h1", "h2"])
        return saved(common.select("c1", "c2", "first", "last", "n", ((own == F.col("example")) & (F.col("kinds") > 1)).alias("unclear")), "common-blocks")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for raw, rows in zip(b.column(1).to_pylist(), b.column(2).to_pylist(), strict=True):
                raw, keep, done, spans = raw or b"", [], 0, 0
                for first, last in sorted((r["first"], r["last"]) for r in rows or ()):
                    if first > done or not spans:
                        keep.append(raw[done:first])
                        spans += 1
                    done = max(done, last + length)
                kept = b"".join([*keep, raw[done:]])
                out.append((len(raw), len(raw) - len(kept), spans, kept, hashlib.sha256(kept).hexdigest()))
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()))], ["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    rows = saved(texts.mapInArrow(anchor, f"id {kind}, first int, last int, anchor long, c1 long, c2 long"), "anchors")
    contents = rows.groupBy("anchor", "c1", "c2").agg(F.count("*").alias("n"), F.min(F.struct("id", "first", "last")).alias("at"))
    counts = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.sum("n").alias("rows")).where("rows > 1")
    contents = saved(contents.join(counts, "anchor").select("c1", "c2", "n", "contents", "at"), "contents")

    # One example of each content whose anchor also stands in others.
    mixed = contents.where("contents > 1").groupBy(F.col("at.id").alias("id")).agg(F.collect_list(F.struct("at.first", "at.last", "c1", "c2")).alias("rows"))
    single = saved(texts.join(mixed, "id").select("id", "text", "rows").mapInArrow(snippets, "start int, c1 long, c2 long, bytes binary"), "snippets")
    common = compare(single, BLOCK)
    unclear = single.join(common.where("unclear"), ["c1", "c2"])
    unclear = unclear.select(F.col("first").alias("start"), "c1", "c2", F.substring("bytes", F.col("first") + 1, F.col("last") - F.col("first") + length).alias("bytes"))
    found = common.union(compare(unclear, 1)).where("n > 1").select("c1", "c2", "first", "last")
    whole = rows.join(contents.where("n > 1").select("c1", "c2"), ["c1", "c2"]).select("id", "first", "last")
    partly = contents.where("n = 1").join(found, ["c1", "c2"])
    partly = partly.select("at.id", *[(F.col("at.first") + F.col(c)).alias(c) for c in ("first", "last")])
    spans = saved(whole.union(partly), "spans").groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("rows"))
    columns = f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return texts.join(spans, "id", "left").select("id", "text", "rows").mapInArrow(cut, columns).withColumn("id", F.col("id.id")).withColumnRenamed("id", id_col)


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere too."""
    return remove_repeats(documents(spark, tables_dir)).drop("kept")
