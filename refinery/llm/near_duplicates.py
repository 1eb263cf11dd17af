"""Near-duplicate documents by a similarity join over chosen paths.

A document is the set of its word shingles, and a fixed number of minwise tokens stand for the
set: two sets agree in a token with the probability of their Jaccard similarity. In every one
of several trees a document goes down the branches of a few randomly selected tokens, so that
similar sets meet in some node and others part. Nodes with few documents are compared, large
ones branch again.

The tokens only say which documents may belong together. Such groups then get the full sets,
once each, and are searched exactly: from one member to all it resembles, then on from those.
Equal sets are one member from the start. A group too large for one task is first searched in
blocks, which links most of what is much alike. Then its parts are searched crosswise, so that
any two members not linked so far meet in some task. Where those are many, the group branches
like the trees above first.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.components import connected_components
from refinery.llm.inputs import documents
from refinery.sources.workspace import saved

TOKENS = 64
# Chance that two sets at the wanted similarity part in all trees, at the last level that is used.
MISSED = 5e-4
MAX_COMPARED = 256
# Most shingles that one exact search holds: 8 bytes each, and as much again for its index.
MAX_SHINGLES = 4_000_000
MAX_MEMBERS = 4_096
# A group with more parts of unlinked members branches before every two of them are compared.
MAX_CROSSED = 8
BATCH_BYTES = 1 << 22

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.isin(np.arange(256), [*range(9, 14), 32])
RANDOM = np.random.default_rng(11)
BYTE_VALUES = RANDOM.integers(1, 1 << 63, 256, np.uint64)
POWERS = np.cumprod(np.full(1 << 10, 0x9E3779B97F4A7C15, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in UTF-8 bytes, A to Z lower-cased."""
    blank = BLANK[raw]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]])))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return start, np.zeros(0, np.uint64)
    place = np.arange(len(raw)) - np.repeat(np.concatenate([[0], start]), np.diff(np.concatenate([[0], start, [len(raw)]])))
    values = BYTE_VALUES[LOWER[raw]] * POWERS[place % len(POWERS)]
    values = np.where(blank, np.uint64(0), values if place.max() < len(POWERS) else mix(values + (place // len(POWERS)).astype(np.uint64)))
    return start, mix(np.add.reduceat(values, start) + (end - start).astype(np.uint64))


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``size`` words.

    A text with fewer words is one shingle, one without words has none.
    """
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    ends = np.cumsum([len(r) + 1 for r in raw])
    start, hashes = word_hashes(np.frombuffer(b" ".join(raw) + b" ", np.uint8))
    first = np.searchsorted(start, np.concatenate([[0], ends]))
    for a, b in zip(first[:-1], first[1:], strict=True):
        own = hashes[a:b]
        n = max(len(own) - size + 1, min(len(own), 1))
        out = np.full(n, min(len(own), size), np.uint64)
        for i in range(min(size, len(own))):
            out = mix(out * np.uint64(3) + own[i : i + n])
        yield np.unique(out)


def with_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of batches with some megabytes of text each, and the shingle sets of their second column."""
    for b in batches:
        length = np.cumsum([len(t or "") for t in b.column(1).to_pylist()]) // BATCH_BYTES
        for rows in np.split(np.arange(b.num_rows), np.flatnonzero(np.diff(length)) + 1):
            if len(rows):
                part = b.slice(rows[0], len(rows))
                yield part, list(shingle_sets(part.column(1).to_pylist(), words))


def digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """The least hash in each of ``TOKENS`` ranges; an empty range borrows from another one."""
    bits = TOKENS.bit_length() - 1
    at = np.searchsorted(shingles, np.arange(TOKENS, dtype=np.uint64) << np.uint64(64 - bits))
    full = np.diff(np.append(at, len(shingles))) > 0
    out = np.zeros(TOKENS, np.uint32)
    out[full] = (shingles[at[full]] >> np.uint64(20)).astype(np.uint32)
    filled, turn = full.copy(), 0
    while not filled.all():
        empty, turn = np.flatnonzero(~filled), turn + 1
        donor = (mix(empty.astype(np.uint64) + np.uint64(turn * TOKENS)) % np.uint64(TOKENS)).astype(int)
        out[empty] = out[donor]
        filled[empty[full[donor]]] = True
    return out


def branches(nodes: np.ndarray, tokens: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and child nodes: each row takes about ``1 / similarity`` tokens, the same ones in the same node.

    Two sets of that similarity so share one branch on average, however deep the tree.
    """
    names = mix(tokens.astype(np.uint64) * np.uint64(TOKENS) + np.arange(TOKENS, dtype=np.uint64))
    draws = mix(names + mix(nodes)[:, None])
    row, token = np.nonzero(draws < np.uint64(int(2**64 / (similarity * TOKENS))))
    return row, mix(draws[row, token] + np.uint64(1))


def independent_trees(levels: int) -> int:
    """Trees needed for ``MISSED``. With one shared branch a node on average, fewer pairs stay together at every level."""
    together = 1.0
    for _ in range(levels):
        together = 1 - math.exp(-together)
    return math.ceil(math.log(MISSED) / math.log(1 - together))


def branch(df: DataFrame, similarity: float, trees: int) -> DataFrame:
    """Send rows (``node``, ``id``, ``size``, ``tokens``) to child nodes, in ``trees`` independent ways."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in (b.slice(i, 1000) for i in range(0, b.num_rows, 1000)):
                node = part.column(0).to_numpy().view(np.uint64)
                tokens = np.frombuffer(b"".join(part.column(3).to_pylist()), np.uint32).reshape(-1, TOKENS)
                for tree in range(trees):
                    row, child = branches(mix(node + np.uint64(tree)), tokens, similarity)
                    child, keep = np.unique(np.stack([child, row.astype(np.uint64)]), axis=1)
                    rest = part.take(pa.array(keep.astype(np.int64)))
                    yield pa.RecordBatch.from_arrays([pa.array(child.view(np.int64)), *rest.columns[1:]], part.schema.names)

    return df.select("node", "id", "size", "tokens").mapInArrow(run, df.select("node", "id", "size", "tokens").schema)


def descend(df: DataFrame, similarity: float, levels: int, max_members: int, max_size: int) -> tuple[DataFrame, DataFrame]:
    """Nodes (``node``, ``id``) of two or more rows that keep both limits, and those still larger at the last level."""
    done, trees = None, independent_trees(levels)
    for level in range(levels):
        below = saved(branch(df, similarity, trees).select("node", "id", "size"), "paths")
        sizes = below.groupBy("node").agg(F.count("*").alias("n"), F.sum("size").alias("total")).where("n > 1")
        met = saved(below.join(sizes, "node"), "nodes")
        fits = (F.col("n") <= max_members) & (F.col("total") <= max_size)
        small, large = met.where(fits).select("node", "id"), met.where(~fits)
        done = small if done is None else done.union(small)
        if level == levels - 1 or large.isEmpty():
            break
        df, trees = large.select("node", "id", "size").join(df.select("id", "tokens").distinct(), "id"), 1
    return done, large.select("node", "id")


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by their first column."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        if not b.num_rows:
            continue
        keys = b.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1].column(0)[-1].as_py() != keys[0]):
            first = int(np.searchsorted(keys, held[-1].column(0)[-1].as_py(), side="right"))
            yield pa.Table.from_batches([*held, b.slice(0, first)])
            held, b, cut = [], b.slice(first), cut - first
        if cut > 0:
            yield pa.Table.from_batches([b.slice(0, cut)])
            b = b.slice(cut)
        held.append(b)
    if held:
        yield pa.Table.from_batches(held)


def loose_links(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """In each node, hang every row below the first row that it reaches by pairs agreeing in enough tokens."""
    for t in groups(batches):
        node = t.column(0).to_numpy()
        tokens = np.frombuffer(b"".join(t.column(2).to_pylist()), np.uint32).reshape(-1, TOKENS)
        left, right, ahead = [], [], np.arange(len(node))
        for d in range(1, len(node)):
            ahead = ahead[ahead + d < len(node)]
            ahead = ahead[node[ahead] == node[ahead + d]]
            if not len(ahead):
                break
            alike = ahead[(tokens[ahead] == tokens[ahead + d]).sum(axis=1) >= least * TOKENS]
            left.append(alike)
            right.append(alike + d)
        root = np.arange(len(node))
        if left:
            i, j = np.concatenate(left), np.concatenate(right)
            while (root[i] != root[j]).any():
                low = np.minimum(root[i], root[j])
                np.minimum.at(root, root[i], low)
                np.minimum.at(root, root[j], low)
                root = root[root]
        moved = np.flatnonzero(root != np.arange(len(node)))
        ids = t.column(1)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(x)).combine_chunks() for x in (moved, root[moved])], ["a", "b"])


def exact_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """In each group, hang every row below the member from which a search over full sets reaches it."""
    for t in groups(batches):
        node = t.column(0).to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1], [True]]))
        raw = t.column(2)
        rows, roots = [], []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            sets = [np.frombuffer(x, np.uint64) for x in raw.slice(a, b - a).to_pylist()]
            sizes = np.array([len(x) for x in sets])
            names, flat = np.unique(np.concatenate(sets), return_inverse=True)
            flags, begin = np.zeros(len(names), bool), np.cumsum(sizes) - sizes
            rest, near = np.arange(len(sets)), []
            while len(rest):
                if not near:
                    root, near, rest = rest[0], [rest[0]], rest[1:]
                    continue
                x = near.pop()
                own = flat[begin[x] : begin[x] + sizes[x]]
                fits = rest[(100 * sizes[rest] >= percent * sizes[x]) & (percent * sizes[rest] <= 100 * sizes[x])]
                if not len(fits):
                    continue
                flags[own] = True
                shared = np.array([np.count_nonzero(flags[flat[begin[y] : begin[y] + sizes[y]]]) for y in fits])
                flags[own] = False
                found = fits[100 * shared >= percent * (sizes[x] + sizes[fits] - shared)]
                near += found.tolist()
                rest = rest[~np.isin(rest, found)]
                rows += (a + found).tolist()
                roots += [a + root] * len(found)
        ids = t.column(1)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(x, pa.int64())).combine_chunks() for x in (rows, roots)], ["a", "b"])


def by_group(df: DataFrame, search, kind: str) -> DataFrame:
    """Run ``search`` over rows whose first column is their group, groups kept together."""
    key = df.columns[0]
    return df.repartition(key).sortWithinPartitions(key, "id").mapInArrow(search, f"a {kind}, b {kind}")


def find_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents are linked if ``100 * intersection >= percent * union`` of their sets of shingles of
    ``words`` words; a component is all that links reach, named by its lowest id, which is kept.
    Texts without words, null ones included, are linked with nothing. Rows without an id are kept and have no
    component; rows with one id are one document. An empty table gives an empty one; other columns are not read.
    """
    texts = df.select(df[id_col].alias("id"), df[text_col].cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in with_sets(batches, words):
            columns = [[len(x) for x in sets], [digest(x) for x in sets], [minwise_tokens(x).tobytes() if len(x) else None for x in sets]]
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns, (pa.int64(), pa.binary(), pa.binary()))], ["id", "size", "same", "tokens"])

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Full sets; rows come in the order of their ids, so repeated ones are dropped on the way."""
        last, seen = None, set()
        for part, sets in with_sets(batches, words):
            keep = []
            for row, (own, x) in enumerate(zip(part.column(0).to_pylist(), sets, strict=True)):
                if own != last:
                    last, seen = own, set()
                if len(x) and (name := digest(x)) not in seen:
                    seen.add(name)
                    keep.append(row)
            at = pa.array(keep, pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0).take(at), part.column(2).take(at), pa.array([sets[i].tobytes() for i in keep], pa.binary())], ["id", "nodes", "shingles"])

    every = saved(texts.mapInArrow(read, f"id {kind}, size long, same binary, tokens binary"), "tokens")
    linked = every.where("size > 0 AND id IS NOT NULL")
    first = linked.groupBy("same").agg(F.min("id").alias("first"))
    single = linked.join(first.select(F.col("first").alias("id"), "same"), ["id", "same"]).dropDuplicates(["id", "same"])
    heads = saved(single.select(F.lit(0).cast("long").alias("node"), "id", "size", "tokens"), "heads")

    similarity = percent / 100
    small, large = descend(heads, similarity, 3, MAX_COMPARED, 1 << 62)
    tokens = heads.select("id", "tokens")
    loose = by_group(small.join(tokens, "id").select("node", "id", "tokens"), lambda b: loose_links(b, similarity - 0.2), kind)
    # Texts that meet in a large node after several selected tokens are alike enough to be searched together.
    star = large.join(large.groupBy("node").agg(F.min("id").alias("b")), "node").select(F.col("id").alias("a"), "b")
    member = connected_components(loose.union(star))

    sized = member.join(heads.select("id", "size", "tokens"), "id")
    total = sized.groupBy("root").agg(F.count("*").alias("n"), F.sum("size").alias("total"))
    sized = saved(sized.join(total, "root").select(F.xxhash64("root").alias("node"), "id", "size", "tokens", ((F.col("n") <= MAX_MEMBERS) & (F.col("total") <= MAX_SHINGLES)).alias("fits")), "groups")
    searched, large = sized.where("fits").select("node", "id"), sized.where("NOT fits")

    def search(nodes: DataFrame) -> DataFrame:
        # Texts outside all groups, which are most of a corpus, have no set to move.
        sets = texts.join(nodes.groupBy("id").agg(F.collect_set("node").alias("nodes")), "id").select("id", "text", "nodes")
        sets = sets.mapInArrow(spell_out, f"id {kind}, nodes array<long>, shingles binary")
        return by_group(sets.select(F.explode("nodes").alias("node"), "id", "shingles"), lambda b: exact_links(b, percent), kind)

    links = None
    if not large.isEmpty():
        roots = connected_components(search(blocks(large)))
        known = saved(large.select("id", "size").join(roots, "id", "left").select("id", "size", F.coalesce("root", "id").alias("root")), "known")
        links = known.select(F.col("id").alias("a"), F.col("root").alias("b"))
        open_groups = saved(unsettled(large.select("node", "id"), known), "open-groups")
        searched = searched.union(cells(large.select("node", "id"), known, open_groups.where(F.col("others") <= MAX_CROSSED)))
        mixed = large.join(open_groups.where(F.col("others") > MAX_CROSSED).select("node"), "node", "left_semi")
        if not mixed.isEmpty():
            parts, still = descend(mixed.select("node", "id", "size", "tokens"), similarity, 12, MAX_MEMBERS, MAX_SHINGLES)
            nodes = parts.union(still)
            searched = searched.union(cells(nodes, known, unsettled(nodes, known)))
    links = search(searched) if links is None else search(searched).union(links)
    # One id may have come with several texts.
    again = linked.join(first, "same").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    roots = connected_components(links.union(again))

    out = every.select("id", "size").join(roots, "id", "left").select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("root", "id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def tasks(n: Column, total: Column) -> Column:
    """Parts of ``n`` rows with ``total`` shingles of which two fit one task."""
    return F.least(n, F.greatest(F.ceil(n * 2 / MAX_MEMBERS), F.ceil(total * 2 / MAX_SHINGLES)))


def blocks(large: DataFrame) -> DataFrame:
    """Cut groups (``node``, ``id``, ``size``) by chance, for a first search that links most of what is much alike.

    Every block also gets the lowest member and a small sample of the group, which tie the blocks together.
    """
    total = large.groupBy("node").agg(F.min("id").alias("pivot"), tasks(F.count("*"), F.sum("size")).alias("parts"))
    own = F.pmod(F.xxhash64("id"), "parts")
    shared = (F.col("id") == F.col("pivot")) | (F.pmod(F.xxhash64("id", F.lit(1)), 16 * F.col("parts")) == 0)
    placed = F.when(shared, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(own))
    return large.join(total, "node").select("node", "id", F.explode(placed).alias("block")).select(F.xxhash64("node", "block").alias("node"), "id")


def unsettled(nodes: DataFrame, known: DataFrame) -> DataFrame:
    """Nodes whose members have several roots: the root of most members, and in how many parts all and the other members go."""
    by_root = nodes.join(known, "id").groupBy("node", "root").agg(F.count("*").alias("n"), F.sum("size").alias("total"))
    sized = by_root.groupBy("node").agg(F.max(F.struct("n", "total", "root")).alias("main"), F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > main.n")
    fits = (F.col("n") <= MAX_MEMBERS) & (F.col("total") <= MAX_SHINGLES)
    parts = lambda n, total: F.when(fits, 1).otherwise(tasks(n, total)).cast("long")
    return sized.select("node", "main.root", parts(F.col("n"), F.col("total")).alias("parts"), parts(F.col("n") - F.col("main.n"), F.col("total") - F.col("main.total")).alias("others"))


def cells(nodes: DataFrame, known: DataFrame, sized: DataFrame) -> DataFrame:
    """Cut nodes so that any two members with different roots meet in some part.

    At least one of them is outside the main root. So each part of all members meets each part of those others.
    """
    rows = nodes.join(known.select("id", F.col("root").alias("own")), "id").join(sized, "node")
    part, other = F.pmod(F.xxhash64("id"), "parts"), F.pmod(F.xxhash64("id", F.lit(2)), "others")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    across = rows.select("node", "id", part.alias("part"), every("others").alias("other"))
    down = rows.where("own <> root").select("node", "id", every("parts").alias("part"), other.alias("other"))
    return across.union(down).select(F.xxhash64("node", "part", "other").alias("node"), "id").distinct()


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return find_groups(documents(spark, tables_dir), words=3, percent=85)
