"""DataFrame-level helpers shared by operators and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def barrier(df: DataFrame) -> DataFrame:
    """Route the rows through a generator.

    Catalyst cannot push a later filter below it, nor inline an earlier
    projection into later expressions.  This keeps a final filter from re-running
    a cleaning chain, keeps filters after a rebalance, computes an expensive
    measure once before filtering on it, and keeps a Python UDF result out of
    the lambdas that read it.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
