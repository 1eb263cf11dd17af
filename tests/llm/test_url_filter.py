"""URL rules: host and path, and the longest match."""

from __future__ import annotations

import random

import pytest

from refinery.llm.url_filter import RULES, build_trie, judge_urls, match

CASES = {
    "https://a.com/x": ("a.com", "/x", "com/", "allow"),
    "https://EXAMPLE.com/en/a?b#c": ("example.com", "/en/a", "example.com/en/", "block"),
    "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "https://www.example.com/en/a": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
    "https://example.com/en": ("example.com", "/en", "com/", "allow"),
    "https://example.com/EN/a": ("example.com", "/EN/a", "com/", "allow"),
    "http://b.net/es/1": ("b.net", "/es/1", "net/es/", "block"),
    "http://b.net/de/1": ("b.net", "/de/1", None, "allow"),
    "http://notcom/": ("notcom", "/", None, "allow"),
    "http://a.com": ("a.com", "", None, "allow"),
    "http://a.com?x=/en/": ("a.com", "", None, "allow"),
    "x://y://z.com/": ("y:", "//z.com/", None, "allow"),
    "http:\n//a.com/": ("", "", None, "allow"),
    "no url": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://.com/": (".com", "/", "com/", "allow"),
}


def test_longest_rule_wins(spark):
    df = spark.createDataFrame([(u, "old") for u in CASES], "url string, rule string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, RULES).collect()}
    assert got == CASES
    assert judge_urls(df.limit(0), RULES).collect() == []


def test_bad_rules_are_refused():
    for rule in (("allow", "com"), ("allow", "/x/"), ("deny", "com/"), ("allow", "com/x")):
        with pytest.raises(ValueError):
            build_trie([rule])


def test_random_urls_agree_with_a_scan_of_all_rules():
    """The most specific host decides, then the longest path, then block over allow."""
    rng = random.Random(7)
    host = lambda: ".".join(rng.choices(["a", "b", "com"], k=rng.randrange(1, 4)))
    path = lambda: "/" + "".join(f"{x}/" for x in rng.choices(["x", "y", "xy"], k=rng.randrange(4)))
    for _ in range(200):
        rules = [(rng.choice(["allow", "block"]), host() + path()) for _ in range(12)]
        trie = build_trie(rules)
        for _ in range(20):
            h, p = host(), path() + rng.choice(["", "x", "index"])
            fits = []
            for verdict, rule in rules:
                rule_host, _, rule_path = rule.partition("/")
                if f".{h}".endswith(f".{rule_host}") and p.startswith(f"/{rule_path}"):
                    fits.append((rule_host.count("."), len(rule_path), verdict == "block", rule, verdict))
            assert match(trie, h, p) == (max(fits)[3:] if fits else (None, None))
