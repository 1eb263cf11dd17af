"""Splitting documents: sentences, paragraphs, word-limited chunks, line
chunks for language identification, and script-run tokens.

All splitting is done per row with array expressions and ``posexplode``; none
of it shuffles.  Pieces keep their separators, so a document's pieces
concatenate back to the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions import scripts
from refinery.functions.text import NON_WORD, WORD, WS, col_of, let

# End-of-sentence marks: Latin, Devanagari, CJK, Arabic.
EOS_MARKS = "[.?!।|。！？⋯…؟]"
# Paragraph separators: end marks and whitespace up to its last newline, or a blank
# line. A run of marks is tried once, from its first mark.
PARAGRAPH_SEP_BLANK = rf"\n{WS}*\n"
PARAGRAPH_SEP_EOS = rf"(?<!{EOS_MARKS}){EOS_MARKS}++{WS}*\n|{PARAGRAPH_SEP_BLANK}"

# Line breaks that end a sentence piece (CR LF counts once; a lone CR does not).
_LINE_BREAKS = r"\r\n|\n|\t|\x0B|\f"
# One whitespace character right after '.', '!' or '?'.
_SENTENCE_BREAK = rf"(?<=[.!?]){WS}"


def sentences(text) -> Column:
    """Sentence pieces, empty pieces kept; ``['']`` for empty text."""
    t = col_of(text)
    return F.flatten(F.transform(F.split(t, _LINE_BREAKS, -1), lambda line: F.split(line, _SENTENCE_BREAK, -1)))


def paragraphs(text, use_eos: bool = True) -> Column:
    """Paragraph pieces, each ending with its separator; no empty pieces."""
    sep = PARAGRAPH_SEP_EOS if use_eos else PARAGRAPH_SEP_BLANK
    pieces = F.regexp_extract_all(col_of(text), F.lit(rf"(?s).*?(?:{sep}|\z)"), 0)
    return F.filter(pieces, lambda x: x != "")


def n_word_gaps(text) -> Column:
    """Number of maximal runs of non-word characters (the chunker's word count)."""
    return F.length(F.regexp_replace(col_of(text), f"({NON_WORD}){NON_WORD}*+|{WORD}++", "$1"))


# A word run with the non-word run after it (a leading non-word run is an item).
_ITEM = f"{WORD}*+{NON_WORD}++|{WORD}++"


def _slices(piece: Column, max_words: int) -> Column:
    """A piece cut into slices of ``max_words`` items."""

    def body(items: Column) -> Column:
        n = F.size(items)
        k = ((n + max_words - 1) / max_words).cast("int")
        return F.transform(
            F.sequence(F.lit(0), k - 1), lambda j: F.array_join(F.slice(items, j * max_words + 1, max_words), "")
        )

    return let(F.regexp_extract_all(piece, F.lit(_ITEM), 0), body)


def _range(s: Column, e: Column) -> Column:
    return F.struct(s.cast("int").alias("s"), e.cast("int").alias("e"))


def chunks(text, min_words: int = 200, max_words: int = 1000, use_eos: bool = True) -> Column:
    """Greedy packing of paragraph pieces into chunks (array of strings).

    With ``b`` words buffered and a piece of ``p`` words: buffer it while
    ``b + p <= min_words``; else emit buffer and piece together while
    ``b + p < max_words``; else emit the buffer, then the piece alone, cut into
    ``max_words``-item slices when ``p >= max_words``.  Zero disables a limit.
    The chunks concatenate to the text; none is empty.
    """
    pieces = paragraphs(text, use_eos)
    if not min_words and not max_words:
        return pieces

    def unit(t: Column) -> Column:
        p = n_word_gaps(t)
        single = F.array(F.struct(t.alias("t"), p.alias("p"), F.lit(False).alias("f")))
        if not max_words:
            return single
        return F.when(p >= max_words, F.transform(_slices(t, max_words), lambda s: F.struct(
            s.alias("t"), F.lit(0).alias("p"), F.lit(True).alias("f")))).otherwise(single)

    def pack(units: Column) -> Column:
        empty = F.array().cast("array<struct<s:int,e:int>>")
        init = F.struct(empty.alias("out"), F.lit(0).alias("bs"), F.lit(0).alias("b"), F.lit(0).alias("i"))

        def step(acc: Column, u: Column) -> Column:
            i, bs, b, out = acc["i"], acc["bs"], acc["b"], acc["out"]
            has = i > bs
            flush = F.when(has, F.array(_range(bs, i))).otherwise(empty)
            alone = F.concat(out, flush, F.array(_range(i, i + 1)))
            together = F.concat(out, F.array(_range(bs, i + 1)))
            nb = b + u["p"]
            buffer_it = F.lit(False) if not min_words else (nb <= min_words)
            fits = F.lit(True) if not max_words else (nb < max_words)
            new_out = F.when(u["f"], alone).when(buffer_it, out).when(fits, together).otherwise(alone)
            new_bs = F.when(~u["f"] & buffer_it, bs).otherwise(i + 1)
            new_b = F.when(~u["f"] & buffer_it, nb).otherwise(F.lit(0))
            return F.struct(new_out.alias("out"), new_bs.alias("bs"), new_b.alias("b"), (i + 1).alias("i"))

        def finish(acc: Column) -> Column:
            return F.concat(acc["out"], F.when(acc["i"] > acc["bs"], F.array(_range(acc["bs"], acc["i"]))).otherwise(empty))

        ranges = F.aggregate(units, init, step, finish)
        texts = F.transform(units, lambda u: u["t"])
        return let(texts, lambda ts: F.transform(ranges, lambda r: F.array_join(F.slice(ts, r["s"] + 1, r["e"] - r["s"]), "")))

    return let(F.flatten(F.transform(pieces, unit)), pack)


def explode_parts(df: DataFrame, parts: Column, text_col: str = "text") -> DataFrame:
    """One row per element of ``parts`` with a 1-based ``part`` number."""
    keep = [c for c in df.columns if c != text_col]
    return df.select(*keep, F.posexplode(parts).alias("_pos", text_col)).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("part"), text_col
    )


def with_part_id(df: DataFrame, id_col: str, out_col: str = "id") -> DataFrame:
    """``id-part`` (null when the id is null)."""
    return df.withColumn(out_col, F.concat(F.col(id_col), F.lit("-"), F.col("part").cast("string")))


def line_chunks(text, chunk_lines: int = 20) -> Column:
    """Lines (runs without CR/LF) grouped by ``chunk_lines`` and joined by spaces."""
    t = col_of(text)

    def body(lines: Column) -> Column:
        n = F.size(lines)
        k = ((n + chunk_lines - 1) / chunk_lines).cast("int")
        return F.when(n == 0, F.array().cast("array<string>")).otherwise(
            F.transform(
                F.sequence(F.lit(0), k - 1),
                lambda j: F.array_join(F.slice(lines, j * chunk_lines + 1, chunk_lines), " "),
            )
        )

    return F.when(t.isNotNull(), let(F.regexp_extract_all(t, F.lit(r"[^\r\n]+"), 0), body))


def choose_chunks(chunks: Column, doc_key: Column, max_chunks: int = 10, seed: int = 0) -> Column:
    """``array<struct<j, c>>`` from a bound chunk array: all chunks when there
    are at most ``max_chunks``, else ``max_chunks`` of them chosen by a seeded
    hash of (document key, chunk number), so reruns pick the same ones."""
    return F.transform(
        F.slice(
            F.array_sort(
                F.transform(
                    chunks,
                    lambda c, j: F.struct(F.xxhash64(F.lit(seed), doc_key, j).alias("h"), j.alias("j"), c.alias("c")),
                )
            ),
            1,
            max_chunks,
        ),
        lambda s: F.struct(s["j"].cast("int").alias("j"), s["c"].alias("c")),
    )


def with_chosen_chunks(df: DataFrame, key: Column, text_col: str = "text", chunk_lines: int = 20,
                       max_chunks: int = 10, seed: int = 0) -> DataFrame:
    """Adds ``_n_chunks`` and ``_pick`` (the chosen line chunks) per row."""
    df = df.withColumn("_lc", line_chunks(text_col, chunk_lines))
    return df.withColumn("_n_chunks", F.size("_lc").cast("int")).withColumn(
        "_pick", choose_chunks(F.col("_lc"), key, max_chunks, seed)
    ).drop("_lc")


def sample_line_chunks(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_lines: int = 20,
    max_chunks: int = 10,
    seed: int = 0,
) -> DataFrame:
    """``(id, chunk_no, chunk, n_chunks)`` for the chosen chunks of every row."""
    df = with_chosen_chunks(df.filter(F.col(text_col).isNotNull()), F.col(id_col), text_col, chunk_lines,
                            max_chunks, seed)
    return df.select(id_col, "_n_chunks", F.explode("_pick").alias("_p")).select(
        id_col, F.col("_p.j").alias("chunk_no"), F.col("_p.c").alias("chunk"), F.col("_n_chunks").alias("n_chunks")
    )


def tokenize_japanese(text) -> Column:
    """Maximal runs of one script class (Han, hiragana, katakana, other letters
    and digits, other non-space); whitespace separates and is dropped."""
    return F.regexp_extract_all(col_of(text), F.lit(scripts.TOKEN), 0)
