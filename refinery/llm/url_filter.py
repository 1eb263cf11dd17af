"""Allow and block rules for URLs, matched in one walk down a trie.

The trie runs over the labels of the host from the right (``com``, ``example``, ``www``),
then over whole path segments. The longest match decides: the most host labels, then the
most path segments. The trie is broadcast; its size is that of the rule list, which is
checked.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.inputs import unused_name
from refinery.sources.tables import table_path

MAX_RULE_CHARS = 100_000_000
# Example policy: commercial sites are welcome, except English pages of example.com outside www,
# and Spanish and French pages of the net domain.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Nested dicts; the key ``""`` of a host node leads to its paths, the key ``None`` to (rule, verdict).

    A rule is a host, a slash and whole path segments, each ended by a slash. If a rule is listed with
    both verdicts, block wins.
    """
    root: dict = {}
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        if verdict not in ("allow", "block") or not host or not slash or path and not path.endswith("/"):
            raise ValueError(f"not a rule: {verdict} {rule}")
        node = root
        for label in reversed(host.split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault("", {})
        for segment in path.split("/")[:-1]:
            node = node.setdefault(("segment", segment), {})
        if node.get(None, ("", ""))[1] != "block":
            node[None] = (rule, verdict)
    return root


def match(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """The rule with the longest match and its verdict; a pair of None if none fits."""
    found = (None, None)
    if not host or not path.startswith("/"):
        return found
    segments, node = path.split("/")[1:-1], trie
    for label in reversed(host.split(".")):
        node = node.get(label) if label else None
        if node is None:
            break
        at = node.get("")
        if at is not None:
            best = at.get(None)
            for s in segments:
                at = at.get(("segment", s))
                if at is None:
                    break
                best = at.get(None, best)
            found = best or found
    return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge_urls(df: DataFrame, rules: Iterable[tuple[str, str]], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict`` (replaced if there are any).

    URLs that no rule fits, null ones included, have a null rule and the verdict ``default``. Every
    row is judged by itself, so repeated rows agree.
    """
    rules = list(rules)
    if sum(len(r) for _, r in rules) > MAX_RULE_CHARS:
        raise ValueError("the rule list is too large to broadcast")
    trie = df.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [match(trie.value, h, p) for h, p in zip(host, path, strict=True)]
        return pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    host, path = host_and_path(df[url_col])
    own = unused_name(df, "_judged")
    judged = df.withColumns({"host": host, "path": path}).withColumn(own, judge("host", "path"))
    return judged.withColumns({"rule": F.col(f"{own}.rule"), "verdict": F.coalesce(f"{own}.verdict", F.lit(default))}).drop(own)


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the example policy on every page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    return judge_urls(pages, RULES).drop("url")
