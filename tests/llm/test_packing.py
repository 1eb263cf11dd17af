"""Packed sequences: every token in one place, no padding, neighbours on the curve."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from refinery.llm.inputs import tokenizer_file
from refinery.llm.packing import hilbert_key, pack

VOCABULARY = "word_bpe_49k.json"


def test_pieces_hold_every_token_once(spark):
    rng = random.Random(4)
    texts = [None, "", "x<|endoftext|>y <|startoftext|>", "word " * 5000, "a" * 3000]
    texts += ["".join(rng.choice("aB's 't1\x1cé \n<|endoftext|>漢\x85 ll") for _ in range(rng.randrange(300))) for _ in range(300)]
    library = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, key int").repartition(3)
    pieces = pack(df, tokenizer_file(VOCABULARY)).toPandas()
    for p in pieces.itertuples():
        own = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert (len(own), zlib.crc32(own.tobytes()), len(ids[p.doc_id])) == (p.length, p.ids_crc32, p.doc_tokens)
    for by, at in (("doc_id", "start"), ("sequence_id", "offset")):
        for _, group in pieces.sort_values(at).groupby(by):
            assert list(group[at]) == [0, *group["length"].cumsum()[:-1]]
    assert set(pieces.doc_id) == set(ids)
    sizes = pieces.groupby("sequence_id")["length"].sum()
    assert sizes.sum() == sum(map(len, ids.values()))
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sizes)
    assert pack(df.limit(0), tokenizer_file(VOCABULARY)).collect() == []


def test_curve_visits_all_points_in_steps_of_one():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_key(points, 3)
    walk = points[np.argsort(keys)]
    assert len(set(keys)) == 512
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()
