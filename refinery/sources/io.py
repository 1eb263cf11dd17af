"""Readers and writers.

* ``read_jsonl_targets``: JSON lines under ``base/<target>`` for each target
  (file or folder; integer targets allowed), one corpus, declared schema,
  failing on malformed lines.
* ``read_jsonl_glob``: every ``*.jsonl`` file in chosen folders, or in all
  folders under ``base`` for the target ``all``.
* ``read_source``: any Spark format from a config ``{format, base, paths,
  options}``; ``jsonl`` means JSON lines; paths are ``base + path`` with no
  separator added.
* ``write_jsonl``: as many JSON-lines shards as asked for, non-ASCII left
  unescaped, null fields kept as explicit nulls.
* ``write_dest``: any Spark format from a config ``{format, name, mode,
  partitions, options}``; mode defaults to ``errorifexists``.

All go through Spark's own data sources, so compression (gzip, bzip2, ...),
object stores and globbing work as in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refinery.sources.few_files import write_few, writes_inside_files
from refinery.sources.schemas import TIMESTAMP_FORMAT
from refinery.sources.workspace import settings

# Whole texts that a Python step of a job holds at a time: what bounds the memory of its workers.
PYTHON_ROWS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}

# Compressions whose files, one after the other, are one file of that compression.
JOINABLE = ("none", "uncompressed", "gzip", "bzip2")


def _join(base: str, target) -> str:
    return f"{base.rstrip('/')}/{target}"


def _parse_lines(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """One row per non-blank line; a line that is no JSON object of the schema fails the job."""
    value = F.trim("value")
    line = F.when(value.startswith("{"), value).otherwise(F.raise_error(F.concat(F.lit("not a JSON object: "), F.left(value, F.lit(200)))))
    options = {"mode": "FAILFAST", "timestampFormat": TIMESTAMP_FORMAT}
    return lines.filter(value != "").select(F.from_json(line, schema, options).alias("_row")).select("_row.*")


def read_jsonl_targets(
    spark: SparkSession, base_dir: str, targets: Iterable, schema: StructType | str
) -> DataFrame:
    """Read JSON lines from ``base_dir/<target>`` for every target as one corpus.

    Lines that are not JSON objects of the schema fail the job (``FAILFAST``).
    """
    return _parse_lines(spark.read.text([_join(base_dir, str(t)) for t in targets]), schema)


def read_jsonl_glob(
    spark: SparkSession, base_dir: str, targets: Iterable[str], schema: StructType | str
) -> DataFrame:
    """Read ``*.jsonl`` files from the target folders, or from every folder
    under ``base_dir`` when ``targets`` is ``['all']``."""
    targets = list(targets)
    if targets == ["all"]:
        paths = [_join(base_dir, "*")]
    else:
        paths = [_join(base_dir, str(t)) for t in targets]
    return _parse_lines(spark.read.option("pathGlobFilter", "*.jsonl").text(paths), schema)


def _format(fmt: str) -> str:
    return "json" if fmt in ("jsonl", "jsonlines") else fmt


def read_source(spark: SparkSession, config: Mapping, schema: StructType | str | None = None) -> DataFrame:
    """Read a configured source: ``{format, base, paths, options}``."""
    base = config.get("base", "")
    paths = [f"{base}{p}" for p in config.get("paths", [""])]
    reader = spark.read.format(_format(config.get("format", "parquet")))
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (config.get("options") or {}).items():
        reader = reader.option(k, v)
    return reader.load(paths)


def write_jsonl(df: DataFrame, output_dir: str, n_output: int | None = None, compression: str | None = None) -> None:
    """Write JSON-lines files into a new folder: exactly ``n_output``, or one per partition.

    With a number, rows are spread by ``repartition`` (round robin), so no file is empty
    unless there are fewer rows than files.  Many tasks write each file where the file
    system and the compression allow it, else one.  Null fields are written as
    explicit nulls; non-ASCII characters are written as UTF-8, not escaped.
    """

    def write(part: DataFrame, folder: str) -> None:
        w = part.write.mode("errorifexists").option("ignoreNullFields", "false").option("timestampFormat", TIMESTAMP_FORMAT)
        if compression:
            w = w.option("compression", compression)
        w.json(folder)

    spark, n = df.sparkSession, int(n_output or 0)
    tasks_per_file = math.ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) / n) if n else 1
    with settings(spark, PYTHON_ROWS):
        if tasks_per_file > 1 and (compression or "none").lower() in JOINABLE and writes_inside_files(spark, output_dir):
            write_few(df if n == 1 else df.repartition(n * tasks_per_file), output_dir, n, write)
        else:
            write(df.repartition(n) if n else df, output_dir)


def write_dest(df: DataFrame, config: Mapping) -> None:
    """Write to a configured destination: ``{format, name, mode, partitions, options}``."""
    n = config.get("partitions")
    out = df.repartition(int(n)) if n else df
    fmt = _format(config.get("format", "parquet"))
    w = out.write.format(fmt).mode(config.get("mode", "errorifexists"))
    if fmt == "json":
        w = w.option("ignoreNullFields", "false").option("timestampFormat", TIMESTAMP_FORMAT)
    for k, v in (config.get("options") or {}).items():
        w = w.option(k, v)
    w.save(config["name"])
