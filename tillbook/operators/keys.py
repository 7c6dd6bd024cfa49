"""Dense, repeatable surrogate keys without a single-partition window.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id`` depends on how the data happens to be
partitioned.  Line ids here are exact global row numbers in the order of
(group key, order key) computed in a few narrow steps:

1. count the rows of each group (groups are receipts, which the line items
   are already partitioned by, so this needs no shuffle);
2. cut the group keys into range buckets whose bounds come from an
   approximate quantile of the key, so buckets hold similar numbers of groups;
3. running sums of group sizes inside each bucket (a window partitioned by
   bucket over one narrow row per group) plus the running sum of bucket sizes
   (one row per bucket, a bounded table) give each group's first id;
4. the group start is joined back to the rows, which add their rank inside
   the group.

The result equals the global numbering whatever the bucket bounds are, so
ids do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000


def default_bucket_count(spark: SparkSession) -> int:
    """One range bucket per shuffle partition (at least one)."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def range_bounds(df: DataFrame, key: str, n_buckets: int) -> list[int]:
    """Approximate ``n_buckets``-quantiles of a numeric key (one small aggregate job).

    Returns at most ``n_buckets - 1`` increasing bounds; the list is as large
    as the bucket count the caller asks for, never as large as the data.
    """
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    accuracy = max(DEFAULT_ACCURACY, 20 * n_buckets)
    row = df.select(F.percentile_approx(F.col(key), probs, accuracy).alias("b")).first()
    values = row["b"] if row is not None and row["b"] is not None else []
    return sorted({int(v) for v in values if v is not None})


def with_bucket(df: DataFrame, key: str, bounds: list[int], out: str) -> DataFrame:
    """Add ``out`` = range bucket of ``key``: how many bounds are <= key.

    Uses Spark ML's ``Bucketizer``, a binary search in the JVM, so the cost per
    row grows with log(buckets).
    """
    if not bounds:
        return df.withColumn(out, F.lit(0))
    from pyspark.ml.feature import Bucketizer

    splits = [float("-inf")] + sorted({float(b) for b in bounds}) + [float("inf")]
    tmp = f"{out}_key"
    bucketizer = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    keyed = df.withColumn(tmp, F.col(key).cast("double"))
    # Keys are never NULL, so neither is the bucket; saying so lets joins on
    # the bucket add no NULL filter, and plans that read ``df`` twice stay
    # identical (their shuffles are then reused).
    bucket = F.coalesce(F.col(out).cast("int"), F.lit(0))
    return bucketizer.transform(keyed).withColumn(out, bucket).drop(tmp)


def group_starts(sizes: DataFrame, group_key: str, size_col: str, bounds: list[int]) -> DataFrame:
    """First id (0-based) of each group: the total size of all groups with a smaller key.

    ``sizes`` holds one narrow row per group (key, size).  Groups are cut into
    range buckets; a window per bucket sums the sizes of earlier groups and the
    bucket table (one row per bucket, bounded by the bucket count) supplies the
    sizes of earlier buckets.  Returns ``group_key, _group_start``.
    """
    per_group = with_bucket(sizes.select(group_key, F.col(size_col).alias("_n")), group_key, bounds, "_bucket")

    bucket_sizes = per_group.groupBy("_bucket").agg(F.sum("_n").alias("_bucket_n"))
    before_bucket = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_start = bucket_sizes.select(
        "_bucket", F.coalesce(F.sum("_bucket_n").over(before_bucket), F.lit(0)).alias("_bucket_start")
    )

    before_group = (
        Window.partitionBy("_bucket").orderBy(group_key).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        per_group.select(
            group_key,
            "_bucket",
            F.coalesce(F.sum("_n").over(before_group), F.lit(0)).alias("_in_bucket"),
        )
        .join(F.broadcast(bucket_start), "_bucket")
        .select(group_key, (F.col("_bucket_start") + F.col("_in_bucket")).cast("bigint").alias("_group_start"))
    )


def ids_from_starts(rows: DataFrame, group_key: str, order_key: str, id_col: str, start_col: str = "_group_start") -> DataFrame:
    """``id_col`` = group start + rank of the row inside its group (by ``order_key``)."""
    in_group = Window.partitionBy(group_key).orderBy(order_key)
    return rows.withColumn(id_col, (F.col(start_col) + F.row_number().over(in_group)).cast("bigint")).drop(start_col)


def assign_dense_ids(
    rows: DataFrame,
    group_key: str,
    order_key: str,
    id_col: str,
    bounds: list[int],
) -> DataFrame:
    """Add ``id_col`` = 1, 2, ... over ``rows`` in the order (group_key, order_key).

    ``(group_key, order_key)`` must be unique; ``group_key`` must be numeric
    and never NULL.  ``bounds`` come from :func:`range_bounds` on the key.
    The group sizes are counted from ``rows`` itself, so its lineage is
    evaluated twice; callers that can count group sizes more cheaply use
    :func:`group_starts` and :func:`ids_from_starts` directly.
    """
    sizes = rows.groupBy(group_key).agg(F.count(F.lit(1)).alias("_n"))
    starts = group_starts(sizes, group_key, "_n", bounds)
    return ids_from_starts(rows.join(starts, group_key), group_key, order_key, id_col)


def number_small_table(df: DataFrame, id_col: str, order: list[Column], first: bool = True) -> DataFrame:
    """Number a bounded dimension table (such as a menu) 1, 2, ... in ``order``.

    Uses one global window: only for tables whose size is known to be small.
    """
    numbered = df.withColumn(id_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    if first:
        return numbered.select(id_col, *[c for c in df.columns])
    return numbered
