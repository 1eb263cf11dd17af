"""Fill-in-the-middle training texts: a document's middle part moves behind its end.

A text is cut at two places into prefix, middle and suffix, written in the order prefix, suffix,
middle or suffix, prefix, middle, with a mark before each part. Cuts fall between units: words
(runs of ASCII letters, and every other character by itself), characters or bytes.

Texts are cut as UTF-8 bytes. Characters of several bytes are the exceptions of an index that
holds their places and how many bytes they take beyond the first. A binary search among them
turns places in characters into places in bytes and back; between exceptions the two differ by
a constant, so the index of an ASCII text is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.inputs import documents

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
UNITS = ("words", "characters", "bytes")
ROWS_AT_ONCE = 500


class WideCharacters:
    """The characters of several bytes in a UTF-8 text: where they stand and how many bytes they add."""

    def __init__(self, raw: np.ndarray):
        self.at_byte = np.flatnonzero(raw >= 0xC0)
        lead = raw[self.at_byte]
        self.added = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.at_char = self.at_byte - self.added[:-1]

    def byte_of(self, char: int) -> int:
        return char + int(self.added[np.searchsorted(self.at_char, char)])

    def char_of(self, byte: int) -> int:
        """The character that holds a byte."""
        before = np.searchsorted(self.at_byte, byte)
        char = byte - int(self.added[before])
        return max(char, int(self.at_char[before - 1])) if before else char


def word_starts(raw: np.ndarray) -> np.ndarray:
    """Bytes at which a run of ASCII letters or any other character begins."""
    letter = (raw | 0x20) - np.uint8(97) < 26
    starts = raw & 0xC0 != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def draws(key: object, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the key and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12)]


def rearrange(text: bytes, numbers: list[int], units: str, plain_percent: int, suffix_first_percent: int) -> tuple:
    """Number of units, form, characters of prefix and of middle, and the text written in that form."""
    raw = np.frombuffer(text, np.uint8)
    wide = WideCharacters(raw)
    if units == "words":
        starts = word_starts(raw)
        n = len(starts)
        place = lambda unit: int(starts[unit]) if unit < n else len(text)
    elif units == "characters":
        n = len(text) - int(wide.added[-1])
        place = wide.byte_of
    else:
        n = len(text)
        place = lambda unit: wide.byte_of(wide.char_of(unit))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or numbers[2] % 100 >= 100 - plain_percent:
        return n, "plain", None, None, text
    first, last = (place(unit) for unit in sorted(number % (n + 1) for number in numbers[:2]))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    before, until = wide.char_of(first), wide.char_of(last)
    if numbers[3] % 100 < suffix_first_percent:
        return n, "spm", before, until - before, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", before, until - before, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def with_middle_last(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", units: str = "words", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row per row: its id, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the text as ``output``.

    The cuts and the form follow from the id and the seed, so repeated ids are cut alike. ``form`` is ``psm``,
    ``spm`` or ``plain``: unchanged, for empty texts, texts that hold a mark and ``plain_percent`` of the others.
    Null texts count as empty, a null id as an empty one. An empty table gives no rows; other columns are not read.
    """
    if units not in UNITS:
        raise ValueError(f"units must be one of {UNITS}, not {units!r}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in (b.slice(i, ROWS_AT_ONCE) for i in range(0, b.num_rows, ROWS_AT_ONCE)):
                ids, texts = part.column(0), part.column(1).cast(pa.binary())
                rows = [rearrange(t or b"", draws(i, seed), units, plain_percent, suffix_first_percent) for i, t in zip(ids.to_pylist(), texts.to_pylist(), strict=True)]
                n, form, prefix, middle, output = zip(*rows, strict=True)
                longs = [pa.array(x, pa.int64()) for x in (n, prefix, middle)]
                columns = [ids, longs[0], pa.array(form), *longs[1:], pa.array(output, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    texts = df.select(df[id_col].alias("id"), F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    out = texts.mapInArrow(run, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return out.withColumnRenamed("id", id_col)


def restored(output: Column, form: Column) -> Column:
    """The document's text, rebuilt from the rearranged text and its form."""
    parts = F.split(output, "<[PSM]>", -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut at words, with checksums of the new text and of the text rebuilt from it."""
    cut = with_middle_last(documents(spark, tables_dir))
    texts = {"output_sha256": F.col("output"), "restored_sha256": restored(F.col("output"), F.col("form"))}
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *[F.sha2(text.cast("binary"), 256).alias(name) for name, text in texts.items()])


# The same in SQL, with every unit of a text as an element of a list.
FILL_IN_MIDDLE_SQL = """
WITH cut AS (
  SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS units,
         list_transform([1, 9, 17, 25], lambda i: ('0x' || sha256('1:' || doc_id)[i:i + 7])::BIGINT) AS h
  FROM documents),
placed AS (
  SELECT doc_id, text, len(units) AS n, units, h,
         least(h[1] % (len(units) + 1), h[2] % (len(units) + 1)) AS a, greatest(h[1] % (len(units) + 1), h[2] % (len(units) + 1)) AS b,
         CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
              WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
  FROM cut),
parts AS (
  SELECT *, array_to_string(units[1:a], '') AS p, array_to_string(units[a + 1:b], '') AS m, array_to_string(units[b + 1:n], '') AS s
  FROM placed)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN length(p) END AS prefix_chars, CASE WHEN form <> 'plain' THEN length(m) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || p || '<S>' || s || '<M>' || m ELSE '<S>' || s || '<P>' || p || '<M>' || m END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""
