"""Size checks before broadcasting.

A broadcast copies a table to every executor, so it is only safe for a side
whose size is known.  :func:`bounded_broadcast` counts the rows first (a cheap
job on a small dimension table) and only then adds the broadcast hint; a
larger table is left to the planner, which shuffles it (or lets adaptive
execution broadcast it after measuring it at run time).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) this library broadcasts on its own.
MAX_BROADCAST_ROWS = 1_000_000
# Rows of a grouping key that one task gets when many rows per key are grouped in memory.
ROWS_PER_TASK = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` as is."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Deal out the rows of ``df`` evenly when its scan yields fewer partitions than the cluster's cores.

    A small table stored as one Parquet row group is read by a single task, and
    every step before its first shuffle would run in that task.  Rows are dealt out
    regardless of their values, so a key that holds most rows is split as well and
    the aggregate that follows combines its rows in every task before they meet.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def in_bounded_parts(df: DataFrame, key: str, n_rows: int, rows_per_task: int | None = None) -> DataFrame:
    """Deal ``df``, which has at most ``n_rows`` rows, by ``key`` to so many tasks that each gets about ``rows_per_task``
    (``ROWS_PER_TASK`` unless given).

    Adaptive execution merges shuffle partitions by their compressed size, and a few
    compressed megabytes can become very many groups.  It keeps a number of partitions
    that was asked for, so the memory of what is grouped by ``key`` afterwards stays the
    same however large the input is.  Keys should be (nearly) unique: copies are to be
    dropped before.  Inputs that fit one task are left as they are.
    """
    rows_per_task = rows_per_task or ROWS_PER_TASK
    if n_rows <= rows_per_task:
        return df
    return df.repartition(max(math.ceil(n_rows / rows_per_task), df.sparkSession.sparkContext.defaultParallelism), key)
