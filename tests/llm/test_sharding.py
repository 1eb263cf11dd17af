"""Shard placement: even tables, few moves and equal keys together."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from refinery.llm.sharding import assign_shards, fill_table, shard_documents
from refinery.llm.url_filter import RULES, judge_urls

SHARDS = [f"s{i}" for i in range(20)]


def test_slots_are_even_and_rarely_move():
    before, after = fill_table(SHARDS, 10_007), fill_table(SHARDS[:-1], 10_007)
    sizes = Counter(before).values()
    assert max(sizes) - min(sizes) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 19)
    assert moved < 0.1 * len(before)
    with pytest.raises(ValueError):
        fill_table(SHARDS, 10_000)
    with pytest.raises(ValueError):
        fill_table(["a", "a"])


def test_equal_keys_share_a_shard(spark):
    rows = [(i % 500, f"t{i}", "old") for i in range(1000)] + [(None, None, "old"), (None, "x", "old"), (None, "x", "old")]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(4)
    placed = assign_shards(df, SHARDS).collect()
    assert len(placed) == len(rows)
    homes = {(r.doc_id, r.text if r.doc_id is None else None, r.shard) for r in placed}
    assert len(homes) == 502 and {r.shard for r in placed} == set(SHARDS)
    assert assign_shards(df.limit(0), SHARDS).collect() == []


def test_no_python_on_executors(spark, tables_dir):
    plan = shard_documents(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan) and "BroadcastHashJoin" in plan


def test_table_equals_claiming_from_written_out_preferences():
    size = 101
    wishes = []
    for s in SHARDS:
        seed = hashlib.blake2b(s.encode(), digest_size=16).digest()
        first, step = int.from_bytes(seed[:8], "big") % size, int.from_bytes(seed[8:], "big") % (size - 1) + 1
        wishes.append([(first + k * step) % size for k in range(size)])
        assert sorted(wishes[-1]) == list(range(size))
    owner: dict[int, int] = {}
    for turn in range(size):
        shard = turn % len(SHARDS)
        owner[next(slot for slot in wishes[shard] if slot not in owner)] = shard
    assert fill_table(SHARDS, size) == [owner[i] for i in range(size)]


def test_other_columns_may_have_any_names(spark):
    df = spark.createDataFrame([(1, "a", 5, 6)], "doc_id long, text string, _slot int, _owner int")
    assert assign_shards(df, SHARDS).select("_slot", "_owner").collect() == [(5, 6)]
    urls = df.select(df.text.alias("url"), df._slot.alias("_judged"))
    assert judge_urls(urls, RULES).select("_judged").collect() == [(5,)]
