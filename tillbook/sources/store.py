"""Writers for stored stages and versioned tables.

Spark tables are immutable files, so an "update" of a source table is a new
version written beside the old one: the old version stays readable and a
rerun rewrites the same version with the same rows.  Each write replaces its
target as a whole (``mode("overwrite")``), which makes every stage safe to
rerun after a stop at any point.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state put their files below it,
    and the folder is also registered as the SparkContext checkpoint folder.
    When the setting is absent on a local-mode session (a laptop or a test),
    a fresh scratch folder is used; on a cluster the absence is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tillbook-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def materialize_table(df: DataFrame, target: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` at path ``target``, replacing an earlier copy; return the stored rows.

    The returned DataFrame reads the written files, so later stages start from
    the stored stage instead of recomputing its lineage.  Rows that are read
    from ``target`` itself are refused: the overwrite would delete their input.
    """
    target_abs = os.path.abspath(target) if "://" not in target else target
    for f in df.inputFiles():
        path = f.split("://", 1)[-1] if f.startswith("file:") else f
        if path.startswith(target_abs.rstrip("/") + "/"):
            raise ValueError(f"{target} is read by the rows being written; write them to a new location")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)


def load_typed_table(df: DataFrame, schema: T.StructType, target: str | None = None) -> DataFrame:
    """Fit ``df`` to a declared schema: listed columns are cast, missing ones are typed NULLs.

    With ``target`` the result is stored (replacing an earlier copy), the
    counterpart of inserting a query result into a declared table.
    """
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    typed = df.select(*cols)
    if target is None:
        return typed
    return materialize_table(typed, target)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` for SQL users without storing it."""
    df.createOrReplaceTempView(name)
    return df
