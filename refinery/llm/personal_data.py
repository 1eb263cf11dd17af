"""Personal data in text: fixed patterns, and a conditional random field for other forms.

The patterns find e-mail addresses, IPv4 addresses, card numbers with a valid check digit
and international phone numbers. A linear-chain conditional random field over word shapes
adds what they miss, such as phone numbers without a country code, mistyped card numbers
access keys and addresses that are spelled out. It is trained from a small table of labelled
sentences and reads every word. Many texts are decoded together by Viterbi in NumPy.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.inputs import documents, worker_cache

KINDS = ("email", "ip", "card", "phone", "key")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]+|[(\[{](?:at|AT)[)\]}]|[A-Za-z]{24,}+")
WRITTEN_AT = re.compile(r"[(\[{](?:at|AT)[)\]}]|\s(?:at|AT)\s")
# What lies between blanks; an address with its signs written as words is one word.
SPELLED = r"\S+\s(?:at|AT)\s(?!the\s|a\s)[\w-]+(?:\s(?:dot|DOT)\s[\w-]+)+"
WORD = re.compile(rf"{SPELLED}|\S+")
RUNS = re.compile(r"(9+|a+|A+)")
# Words that introduce a key tell more than their shape.
TELLING = frozenset("key token secret password".split())
CHARS_AT_ONCE = 1 << 21
MAX_CACHED_WORDS = 1 << 18

# All addresses, numbers and keys below are made up for training; <kind ...> marks what to find.
EXAMPLES = """
please call <phone (555) 010-4477> after lunch
her number is <phone 555-010-2299> at home
phone <phone 0555 010 3388> or write to us
reach the office on <phone 555.010.7711> any day
the desk answers <phone 0555-0101234> until six
fax <phone (0555) 010 9182> is no longer in use
write to <email mara.lund(at)mail.example.org> for details
send it to <email tom@localhost> before noon
ask <email info@host> about the lease
paid with card <card 4000123412341231> last week
the card <card 4000 1234 1234 1239> was declined
charge <card 4000-1234-1234-1237> once more
it went to <card 9870123456789012> by mistake
and <card 5731080300000253> was printed there
key = <key "1eb9c654e721b4f812088970e66a6345cee33dd6"> in the file
token = <key "6df57b16f87eabefefcab67b433efd90636bb6bd"> expired
secret = <key "a0b1c2d3e4f5a6b7c8d9e0f1a2b3c4d5e6f7a8b9"> was leaked
password: <key 9f8e7d6c5b4a39281706f5e4d3c2b1a0> must change
token = <key "qhZxvKmWtRbLpYcNdGsJfUeAoTiXwBzQ"> was revoked
secret: <key kqzvxwjhtrbnmplcdfgsyqzkxvwjhtrb> is in the log
the server at <ip 10.0.0.12:8080> is slow
open <ip 192.168.1.7/24> on the router
please write to <email mara at mail dot example dot org> for details
ask <email tom.lund at example dot com> about the lease
you reach her under <email jan at post dot example dot net> until monday
token = <key "kqZxWvJhTrBn"> was revoked
the password: <key xKqvZtRw> must change
secret = <key "QwRtZpLkJhGf"> was leaked
she looked at the dot on the map and at the door
there was a red dot at the end of the line
he lost the key of the house at the station
the secret of the old mill was a token of love
the password was long and she wrote it down
they met at noon at the market dot and all
far far far away they sat and sang and sang and sang again
Ma Ma calls calls calls Calls the the the children
erhest anthon heingnd paeauan. steinie schlichach
Der Mann geht mit seiner Tochter nach Hause, und alle warten.
La maison était très grande, mais personne ne vivait là.
El río corre despacio por el valle; nadie lo oye.
He came home. "Who is there?" she asked, and nobody answered!
THE OLD MILL WAS SOLD TO HER BROTHER
Free internationally recognised administrations notwithstanding
so (as they said) the well-known half-open doors - all of them - were shut
McDonald and O'Brien wrote JavaScript for the YouTube channel
a b c d e f g
in 1984 the town had 12,500 people
chapter 12 begins on page 345 of the book
version 3.0 came out in May 2019
the price rose from 1,250.00 to 1,300.50 in 2021
he ran 42.195 km in 2:58:31 that day
rooms 101, 102 and 103 are free
about 50% of 2000 readers agreed
under the License, Version 2.0.
the General Public License, version 3.
copyright 2001-2015 by the authors
on 12.05.2020 at 14:30 we met
on 2020-05-12 it rained 7 mm
order 66 has 3 parts and 15 screws
see section 4.3.2 and figure 7-1
the year 2024 and the year 2025
a total of 1234567 votes were cast
10 of 20 tests passed in 0.5 s
follow @reader and @writer for news
""".strip().splitlines()


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def patterns(text: str) -> list[tuple[int, int, int]]:
    """Matches of the fixed patterns as (start, kind, end), leftmost and apart within each kind."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c.isdecimal() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def shape(word: str) -> str:
    """Letters and digits by class with the length of their runs: ``Ab-2020`` gives ``A1a1-94``."""
    plain = "".join("9" if "0" <= c <= "9" else "A" if c.isupper() else "a" if c.isalpha() else c for c in word)
    return RUNS.sub(lambda m: f"{m[0][0]}{min(len(m[0]), 20)}", plain)


def words_of(text: str) -> list[str]:
    return WORD.findall(text) if " dot " in text.lower() else text.split()


class Classes(dict):
    """Characters by what the shape of a word tells of them."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = "9" if "0" <= c <= "9" else "A" if c.isupper() else "a" if c.isalpha() else c
        return self[code]


class KnownWords(dict):
    """Words by number of their row in a table of scores; words of one shape share a row."""

    def __init__(self, field: Field):
        super().__init__()
        self.field, self.classes, self.shapes = field, Classes(), {}
        self.table = np.zeros((1 << 10, 3, len(field.moves)), np.float32)

    def __missing__(self, word: str) -> int:
        special = TELLING.intersection(re.split(r"\W+", word)) or WRITTEN_AT.search(word)
        kind = word if special else word.translate(self.classes)
        row = self.shapes.setdefault(kind, len(self.shapes))
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        if row == len(self.shapes) - 1:
            self.table[row] = self.field.added(word)
        self[word] = row
        return row


def features(word: str) -> list[str]:
    """Shape features of one word."""
    core = word.strip(".,;:!?\"'()<>[]{}$%&*#")
    digits, letters = sum("0" <= c <= "9" for c in core), sum(c.isalpha() for c in core)
    mixed = digits > 4 and letters > 4 and len(core) >= 24 and core.isalnum()
    return [
        f"shape {shape(core)[:24]}", f"digits {min(digits, 20)} {bool(letters)}", f"mixed {mixed}",
        f"signs {''.join(sorted({c for c in core if not c.isalnum()}))[:4]}", f"size {min(len(core), 40) // 4} {bool(digits)}",
        f"at {'@' in core or bool(WRITTEN_AT.search(core))}", f"bare {not TRIGGER.search(core)}",
        f"word {core if core in TELLING else ''} {word[-1:] if word[-1:] in ':=' else ''}",
        f"turns {min(sum(a.islower() and b.isupper() for a, b in pairwise(core)), 3)}",
    ]


@dataclass
class Field:
    """Weights of a linear-chain conditional random field; label 0 means none, label k + 1 means ``KINDS[k]``."""

    index: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def emissions(self, words: list[str]) -> np.ndarray:
        """What the shape of every word adds to the label scores of the word before, itself and the word after."""
        cache = worker_cache("personal data")
        own = hash(self.weights.tobytes())
        if cache.get("field") != own or len(cache["words"]) > MAX_CACHED_WORDS:
            cache.update(field=own, words=KnownWords(self))
        rows = np.fromiter(map(cache["words"].__getitem__, words), np.int64, len(words))
        return cache["words"].table[rows]

    def added(self, word: str) -> np.ndarray:
        own = features(word)
        rows = [[self.index[k] for f in own if (k := f"{place} {f}") in self.index] for place in (-1, 0, 1)]
        return np.stack([self.weights[r].sum(axis=0) for r in rows])

    def decode(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The best labels of each text's words, all texts at once.

        A word whose score for label 0 is ahead by more than its neighbours can make up has that label in every best
        labelling. Such words part the texts into short stretches, which are decoded side by side.
        """
        sizes = np.array([len(words) for words in texts], np.int64)
        labels = np.zeros(int(sizes.sum()), np.int8)
        if not len(labels):
            return [labels[:0] for _ in texts]
        part = self.emissions(list(chain.from_iterable(texts)))
        score = part[:, 1].astype(float)
        joined = np.ones(len(score), bool)  # to the word before
        joined[(np.cumsum(sizes) - sizes)[sizes > 0]] = False
        after = np.flatnonzero(joined)
        score[after] += part[after - 1, 2]
        score[after - 1] += part[after, 0]
        moves = self.moves
        through = (moves[:, :, None] + moves[None] - moves[:, :1, None] - moves[None, :1]).max(axis=(0, 2))
        at_an_end = np.maximum((moves - moves[:, :1]).max(axis=0), (moves - moves[:1]).max(axis=1))
        open_words = np.flatnonzero((score[:, :1] - score <= np.maximum(np.maximum(through, at_an_end), 0))[:, 1:].any(axis=1))
        if len(open_words):
            first = np.concatenate([[True], (np.diff(open_words) > 1) | ~joined[open_words[1:]]])
            begin = np.flatnonzero(first)
            length = np.diff(np.append(begin, len(open_words)))
            start, end = open_words[begin], open_words[begin + length - 1]
            score[start] += np.where(joined[start][:, None], moves[0], 0)
            followed = np.append(joined[1:], False)[end]
            score[end] += np.where(followed[:, None], moves[:, 0], 0)
            labels[open_words] = self.best(score[open_words], begin, length)
        return np.split(labels, np.cumsum(sizes)[:-1])

    def best(self, score: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Viterbi's labels of stretches that lie end to end."""
        came = np.zeros(score.shape, np.int8)
        order = np.argsort(-sizes, kind="stable")
        for j in range(1, int(sizes.max())):
            at = begin[order[: np.searchsorted(-sizes[order], -j)]] + j
            ways = score[at - 1][:, :, None] + self.moves
            came[at] = ways.argmax(axis=1)
            score[at] += ways.max(axis=1)
        labels = np.zeros(len(score), np.int8)
        last = begin + sizes - 1
        labels[last] = score[last].argmax(axis=1)
        for j in range(1, int(sizes.max())):
            at = last[order[: np.searchsorted(-sizes[order], -j)]] - j
            labels[at] = came[at + 1, labels[at + 1]]
        return labels


def read_example(line: str) -> tuple[list[str], list[int]]:
    """Words and labels of a sentence with marks such as ``<phone 555 0142>``."""
    words, labels = [], []
    for plain, kind, marked in re.findall(r"([^<]+)|<(\w+) ([^>]+)>", line):
        new = words_of(plain or marked)
        words += new
        labels += [KINDS.index(kind) + 1 if kind else 0] * len(new)
    return words, labels


def train(examples: Iterable[str] = EXAMPLES, rounds: int = 150, rate: float = 0.3, ridge: float = 0.02) -> Field:
    """Maximum-likelihood weights by gradient steps of adaptive size."""
    rows = [read_example(x) for x in examples]
    n = len(KINDS) + 1
    index: dict[str, int] = {}
    used = []
    for words, _ in rows:
        own = [features(w) for w in words]
        # A feature's name says where the labelled word stands, seen from the word with that shape.
        used.append([[index.setdefault(f"{i - j} {f}", len(index)) for j in (i - 1, i, i + 1) if 0 <= j < len(words) for f in own[j]] for i in range(len(words))])
    weights, moves = np.zeros((len(index), n)), np.zeros((n, n))
    seen_w, seen_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(rounds):
        slope_w, slope_m = -ridge * weights, -ridge * moves
        for (words, labels), own in zip(rows, used, strict=True):
            score = np.array([weights[f].sum(axis=0) for f in own])
            ahead, behind = score.copy(), np.zeros_like(score)
            for i in range(1, len(words)):
                ahead[i] += np.logaddexp.reduce(ahead[i - 1][:, None] + moves, axis=0)
            for i in range(len(words) - 2, -1, -1):
                behind[i] = np.logaddexp.reduce(moves + score[i + 1] + behind[i + 1], axis=1)
            whole = np.logaddexp.reduce(ahead[-1])
            miss = -np.exp(ahead + behind - whole)
            miss[np.arange(len(words)), labels] += 1
            for i, f in enumerate(own):
                slope_w[f] += miss[i]
                if i:
                    slope_m -= np.exp(ahead[i - 1][:, None] + moves + score[i] + behind[i] - whole)
                    slope_m[labels[i - 1], labels[i]] += 1
        seen_w += slope_w**2
        seen_m += slope_m**2
        weights += rate * slope_w / np.sqrt(seen_w)
        moves += rate * slope_m / np.sqrt(seen_m)
    return Field(index, weights, moves)


def together(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in groups of bounded size; a longer text is a group of its own. Null texts are empty ones."""
    group, size = [], 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > CHARS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def labelled_spans(text: str, labels: np.ndarray, base: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Runs of words with one label, without the signs around them."""
    spans = np.array([m.span() for m in WORD.finditer(text)])
    if base:  # words that a pattern has matched are settled
        starts, ends = np.array([a for a, _, _ in base]), np.maximum.accumulate([b for _, _, b in base])
        last = np.searchsorted(starts, spans[:, 1]) - 1
        labels = np.where((last >= 0) & (ends[last] > spans[:, 0]), 0, labels)
    turns = np.flatnonzero(np.diff(labels, prepend=-1, append=-1))
    for first, end in pairwise(turns.tolist()):
        if labels[first]:
            a, b = int(spans[first, 0]), int(spans[end - 1, 1])
            while a < b and not (text[a].isalnum() or text[a] in "(+"):
                a += 1
            while a < b and not text[b - 1].isalnum():
                b -= 1
            if a < b:
                yield a, int(labels[first]) - 1, b


def find_spans(texts: Iterable[str | None], field: Field) -> list[tuple[list, list]]:
    """For each text the pattern matches and all spans, as (start, kind, end) in order; the field reads every word."""
    out = []
    for group in together(texts):
        filled = [text for text in group if text and not text.isspace()]
        decoded = iter(field.decode([words_of(text) for text in filled]))
        for text in group:
            base = patterns(text) if text else []
            labels = next(decoded) if text and not text.isspace() else np.zeros(0, np.int8)
            out.append((base, sorted([*base, *labelled_spans(text, labels, base)]) if labels.any() else base))
    return out


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def with_personal_data(df: DataFrame, text_col: str = "text", field: Field | None = None) -> DataFrame:
    """``df`` with the struct ``personal``: counts by pattern, ``patterns`` and ``spans`` as lists, and ``masked``.

    Spans read ``kind:start:end`` in code points, the end exclusive. ``masked`` is the text with every span
    replaced by its kind in square brackets. Null texts have no spans and stay null; each row stands alone.
    """
    shared = df.sparkSession.sparkContext.broadcast(field or train())

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, patterns string, spans string, masked string")
    def find(text: pd.Series) -> pd.DataFrame:
        rows = []
        for t, (base, every) in zip(text, find_spans(text, shared.value), strict=True):
            parts, done = [], 0
            for a, k, b in every:
                if b > done:
                    parts += [t[done : max(a, done)], f"[{KINDS[k]}]" if a >= done else ""]
                    done = b
            masked = "".join([*parts, t[done:]]) if every else t
            rows.append((*(sum(k == i for _, k, _ in base) for i in range(4)), listed(base), listed(every), masked))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "patterns", "spans", "masked"])

    return df.withColumn("personal", find(df[text_col].cast("string")))


def find_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the pattern matches, and all spans."""
    found = with_personal_data(documents(spark, tables_dir).select("doc_id", "text"))
    counts = [F.col(f"personal.{c}") for c in ("n_email", "n_ip", "n_card", "n_phone")]
    digest = F.sha2(F.col("personal.patterns").cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), F.col("personal.spans").alias("spans"))
