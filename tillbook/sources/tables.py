"""Readers for the source tables.

Tables are Parquet files or folders named after the table inside a base
folder (``<base_dir>/<name>.parquet``).  Reads use the declared schema and
fail when the stored schema disagrees with it, so a changed upstream export
stops a job instead of silently producing wrong numbers.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillbook.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatchError(ValueError):
    """The stored table does not carry the declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise when a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{name}: " + "; ".join(problems))


def read_source(
    spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read source table ``name`` with its declared schema, failing on a mismatch.

    Only the Parquet footers are inspected for the check; the data itself is
    read lazily with the declared schema, so column pruning and filter
    pushdown still reach the scan.
    """
    declared = schema or SOURCE_SCHEMAS[name]
    path = table_path(base_dir, name)
    check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def scan_table(spark: SparkSession, source: str) -> DataFrame:
    """Read a whole stored table: a registered table/view name or a Parquet path."""
    if os.path.sep in source or source.endswith(".parquet"):
        return spark.read.parquet(source)
    return spark.table(source)


@dataclass(frozen=True)
class SourceTables:
    """The four point-of-sale inputs, read lazily with declared schemas."""

    customers: DataFrame
    prices: DataFrame
    receipts: DataFrame
    points: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "SourceTables":
        return cls(
            customers=read_source(spark, base_dir, "shop_customers"),
            prices=read_source(spark, base_dir, "price_list"),
            receipts=read_source(spark, base_dir, "receipts"),
            points=read_source(spark, base_dir, "member_points"),
        )


def read_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_source(spark, base_dir, "receipts")


def read_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_source(spark, base_dir, "price_list")


def read_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_source(spark, base_dir, "shop_customers")


def read_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_source(spark, base_dir, "member_points")
