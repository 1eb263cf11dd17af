"""Training sequences packed from neighbouring documents along a Hilbert curve.

Every document is tokenized once. Its hashed vector, the mean of a fixed random vector per
token, has few dimensions, and the Hilbert key of that point keeps similar documents close
in one order. Spark sorts the documents by range of that key, and each range fills whole
sequences in order, cutting documents where a sequence ends. What is left at the end of a
range goes into sequences whose lengths are powers of two, so nothing is padded.

The limits of the ranges come from a small sample, as when Spark partitions by range itself. Doing
it here means that the other documents are tokenized once without a copy of their tokens on disk.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.inputs import documents, tokenizer_file, worker_cache

DIMENSIONS, BITS = 3, 10
END_ID = 1
SAMPLED_PER_RANGE = 50
# About 150 bytes each, so some 80 MB in a Python worker.
MAX_CACHED_WORDS = 1 << 19
BLANKS = re.compile(r"[ \t\n\r]+")
SEPARATORS = "\x1c\x1d\x1e\x1f"  # blanks to Python, characters to the tokenizer
LATIN = re.compile(r"([a-zA-ZÀ-ÖØ-öø-ÿ]+)([.,;:!?%$&#*|)(-]*)")


class WordIds(dict):
    """Token ids of words, as bytes; a word is what lies between blanks.

    The tokenizer drops white space and never joins characters across it, nor letters with signs,
    so the ids of a text are those of its words in order. Lower-case words of Latin letters go
    straight to the merge table, all others through the whole tokenizer.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        size = self.tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.end = np.array([END_ID], self.kind).tobytes()
        self.places = np.random.default_rng(7).standard_normal((size, DIMENSIONS)).astype(np.float32)
        # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = iter(range(256, 512))
        self.letters = [chr(b if b in shown else next(hidden)) for b in range(256)]

    def __missing__(self, word: str) -> bytes:
        parts = LATIN.fullmatch(word)
        if parts and (parts[2] or word != word.lower()):
            ids = self[parts[1].lower()] + (self[parts[2]] if parts[2] else b"")
        else:
            found = [t.id for t in self.tokenizer.model.tokenize("".join([self.letters[b] for b in word.encode()]))] if parts else self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = np.array(found, self.kind).tobytes()
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a text and the end id."""
        text = text or ""
        words = BLANKS.split(text) if any(c in text for c in SEPARATORS) else text.split()
        return b"".join(map(self.__getitem__, words)) + self.end


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of integer points with ``bits`` bits per axis."""
    x, n = points.T.astype(np.int64).copy(), points.shape[1]
    for b in range(bits - 1, 0, -1):  # undo the rotations and reflections of each level
        low = (1 << b) - 1
        for i in range(n):
            turned = (x[i] >> b) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> b) & 1 == 1, (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b) & 1
    return key


def curve_keys(ids: list[bytes], words: WordIds) -> np.ndarray:
    """Hilbert keys of documents, given their token ids."""
    sizes = np.array([len(b) // words.kind.itemsize for b in ids])
    sums = np.add.reduceat(words.places[np.frombuffer(b"".join(ids), words.kind)], np.cumsum(sizes) - sizes, axis=0)
    points = np.clip((sums / sizes[:, None] + 1) * (1 << BITS - 1), 0, (1 << BITS) - 1)
    return hilbert_key(points)


def fill(docs: Iterator[tuple[object, np.ndarray]], length: int, first_id: int) -> Iterator[tuple]:
    """Pieces of documents in sequences of ``length`` tokens; the rest in sequences as long as powers of two."""
    held, n_held, sequence = [], 0, first_id

    def cut(size: int) -> Iterator[tuple]:
        """Take ``size`` tokens from what is held as the next sequence."""
        nonlocal held, n_held, sequence
        offset, left = 0, []
        for doc_id, ids, start, total in held:
            now = ids[: size - offset]
            if len(now):
                yield doc_id, start, len(now), zlib.crc32(now.astype("<u4").tobytes()), total, sequence, offset
            if len(now) < len(ids):
                left.append((doc_id, ids[len(now) :], start + len(now), total))
            offset += len(now)
        held, n_held, sequence = left, n_held - size, sequence + 1

    for doc_id, ids in docs:
        held.append((doc_id, ids, 0, len(ids)))
        n_held += len(ids)
        while n_held >= length:
            yield from cut(length)
    while n_held:
        yield from cut(1 << n_held.bit_length() - 1)


def pack(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = 2048) -> DataFrame:
    """One row per piece of a document: where its tokens lie, their checksum and their sequence.

    Every document ends with token 1; null and empty texts are that token alone. Repeated rows are packed
    as often as they occur. An empty table gives no pieces. Other columns are not read.
    """
    with open(tokenizer, encoding="utf-8") as f:
        model = df.sparkSession.sparkContext.broadcast(f.read())

    def cached() -> WordIds:
        cache = worker_cache("packing")
        key = ("word ids", hash(model.value))
        if key not in cache:
            cache[key] = WordIds(model.value)
        return cache[key]

    def encode(batches: Iterator[pa.RecordBatch], limits: np.ndarray) -> Iterator[pa.RecordBatch]:
        words = cached()
        for b in batches:
            for part in (b.slice(i, 1000) for i in range(0, b.num_rows, 1000)):
                ids = [words.encode(t) for t in part.column(2).to_pylist()]
                # The hash splits documents with one key, such as copies, over several ranges.
                place = curve_keys(ids, words) << 32 | part.column(1).to_numpy()
                ranges = pa.array(np.searchsorted(limits, place, "right"), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(0), ranges, pa.array(place), pa.array(ids, pa.binary())], ["id", "range", "place", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, rows = cached().kind, []
        docs = ((i, np.frombuffer(b, kind)) for x in batches for i, b in zip(x.column(0).to_pylist(), x.column(1).to_pylist(), strict=True))
        names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        build = lambda: pa.RecordBatch.from_arrays([pa.array(c, id_type if n == "id" else pa.int64()) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)
        for row in fill(docs, length, TaskContext.get().partitionId() << 40):
            rows.append(row)
            if len(rows) == 10_000:
                yield build()
                rows = []
        if rows:
            yield build()

    tie = F.shiftrightunsigned(F.xxhash64(df[id_col]), 32)
    texts = df.select(df[id_col].alias("id"), tie.alias("tie"), df[text_col].cast("string").alias("text"))
    id_name = texts.schema["id"].dataType.simpleString()
    id_type = pa.string() if id_name == "string" else pa.int32() if id_name == "int" else pa.int64()
    encoded = f"id {id_name}, range int, place long, ids binary"
    n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, SAMPLED_PER_RANGE * n_ranges / max(df.count(), 1))
    sample = texts.sample(share, seed=1).mapInArrow(lambda batches: encode(batches, np.zeros(0, np.int64)), encoded)
    places = np.sort(sample.select("place").toPandas()["place"].to_numpy(np.int64))
    limits = places[np.arange(1, n_ranges) * len(places) // n_ranges] if len(places) else places
    ordered = texts.mapInArrow(lambda batches: encode(batches, limits), encoded).repartitionById(n_ranges, "range").sortWithinPartitions("place")
    columns = f"id {id_name}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return ordered.select("id", "ids").mapInArrow(run, columns).withColumnRenamed("id", id_col)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens."""
    return pack(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
