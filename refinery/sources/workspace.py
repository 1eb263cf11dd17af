"""Shared working folders for jobs that persist state between steps.

Jobs that commit output, keep ledgers or streaming checkpoints, or cut
lineage write below the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a real cluster), never below a machine-local
temporary folder.  Each run takes a fresh sub-folder of its own.  Where all of
Spark runs on one machine and the setting is missing, a new temporary folder
takes its place.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_local_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if not root and context.master.startswith("local") and "cluster" not in context.master:
        if context.applicationId not in _local_roots:
            _local_roots[context.applicationId] = tempfile.mkdtemp(prefix="refinery-")
        root = _local_roots[context.applicationId]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that persist state need a shared folder"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of job ``name`` (not created)."""
    return f"{checkpoint_root(spark)}/refinery/{name}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Run the block with other settings of the session."""
    before = {k: spark.conf.get(k) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def shuffle_files_dropped(spark: SparkSession):
    """Queries of the block delete their shuffle files when they end."""
    return settings(spark, {DROP_SHUFFLE_FILES: "true"})


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it, so the shuffle files
    of the write go at once. The table stays, as the result may be read at any time; clear the checkpoint
    folder as for any other job.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    with shuffle_files_dropped(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and start a new lineage.

    Used where a result is read several times and recomputing it after an
    executor loss would be expensive.
    """
    spark = df.sparkSession
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
