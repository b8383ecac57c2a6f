"""Sizing rules: broadcast joins behind a size check, and spreading CPU-heavy
row work over the cluster.

A broadcast copies one side of a join to every executor.  That is the right
plan for a configuration table or a per-partition summary, and a failure
(driver or executor out of memory) when the side turns out to grow with the
data.  :func:`broadcast_if_small` counts the side first and adds the hint
only under a row bound; above it the join is left to the planner (sort-merge
with adaptive skew handling).  Count only frames that are cheap to count:
configuration tables, or small frames already written as a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows a hinted side may hold.  Sides here are a few narrow columns, so this
#: stays within a few tens of MB on every executor.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least the cluster's parallelism when it has
    fewer partitions (a table stored as few large files).

    Text work is CPU-bound (normalisation, O(n*m) alignments), so a scan of
    one or two splits would leave most cores idle.  Inputs that
    already have enough partitions - any large table - are left untouched, so
    no shuffle is added at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism * 2
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
