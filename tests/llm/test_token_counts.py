"""Token counts against the SentencePiece library."""

from __future__ import annotations

import random

import sentencepiece

from refinery.llm.inputs import tokenizer_file
from refinery.llm.token_counts import with_token_counts

MODEL = "piece_bpe_32k.model"


def test_counts_equal_the_library(spark):
    rng = random.Random(1)
    letters, scripts = "abcdef ghIJ.,  1\n▁éあ漢", [range(32, 127), range(0x4E00, 0x5000), range(0x400, 0x450)]
    texts = ["", None, " ", "  ", "\n", "x  y   z     ", " " * 1000, "a" * 3000, "日本語のテキスト" * 200, "\U0001f600 hi <s> </s> ▁▁ x", "<0x41>", "ab" * 900 + " " + "1234567890" * 99]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(900))) for _ in range(100)]
    texts += ["".join(chr(rng.choice(rng.choice(scripts))) for _ in range(rng.randrange(900))) for _ in range(50)]
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, id int").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in with_token_counts(df, tokenizer_file(MODEL)).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)}
    assert with_token_counts(df.limit(0), tokenizer_file(MODEL)).collect() == []
