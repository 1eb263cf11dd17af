"""Table access, paths of tokenizer files and worker-wide caches."""

from __future__ import annotations

import os
import sys
import types

from pyspark.sql import DataFrame, SparkSession

from refinery.sources.tables import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or the same with more underscores in front if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def worker_cache(owner: str) -> dict:
    """A dict that lives as long as the Python worker, or until another operator asks for its own.

    Functions of this package are pickled by value, so their module globals start
    afresh in every task; tables that are costly to build are kept here instead.
    """
    holder = sys.modules.setdefault("_refinery_worker_cache", types.ModuleType("_refinery_worker_cache"))
    if getattr(holder, "owner", None) != owner:
        holder.owner, holder.values = owner, {}
    return holder.values
