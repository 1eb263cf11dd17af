"""Exact deduplication: one record per distinct text.

Texts are grouped by a 128-bit digest (two seeded ``xxhash64`` values plus a
null flag), so the exchange carries fixed-width keys and Spark's partial
aggregation collapses repeated texts on the map side before the shuffle; a
text repeated by a third of the corpus costs one row per map task, not one per
copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.hashing import text_key


def with_text_key(df: DataFrame, text_col: str = "text") -> DataFrame:
    t = F.col(text_col)
    return df.select("*", *text_key(t), t.isNull().alias("_knull"))


KEY_COLS = ["_k1", "_k2", "_knull"]


def dedup_exact(
    df: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    copies_col: str | None = "copies",
) -> DataFrame:
    """Keep, for each distinct value of ``text_col`` (no normalisation; all
    nulls form one group), the row with the lowest ``id_col``.

    ``copies_col`` (when given) counts the input rows of the group, repeats
    included.  All other columns of the winning row pass unchanged.
    """
    cols = df.columns
    keyed = with_text_key(df, text_col)
    aggs = [F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(id_col)).alias("_row")]
    if copies_col:
        aggs.append(F.count(F.lit(1)).alias(copies_col))
    out = keyed.groupBy(*KEY_COLS).agg(*aggs)
    sel = [F.col("_row")[c].alias(c) for c in cols]
    if copies_col:
        sel.append(F.col(copies_col))
    return out.select(*sel)
