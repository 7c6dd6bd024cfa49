"""Stages shared by the ready-made queries, built from a folder of source tables.

Each function reads what it needs with declared schemas and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import items as I
from tillbook.operators.cleaning import price_list_ids
from tillbook.operators.sizing import spread
from tillbook.sources.tables import read_customers, read_points, read_prices, read_receipts


def receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts, dealt out evenly over the cluster when the files are too few to split."""
    return spread(read_receipts(spark, base_dir))


def unique_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.distinct_receipts(receipts(spark, base_dir))


def prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_prices(spark, base_dir)


def customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_customers(spark, base_dir)


def points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_points(spark, base_dir)


def menu_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_list_ids(read_prices(spark, base_dir))


def staged_lines(
    spark: SparkSession, base_dir: str, with_ids: bool = True, keep: tuple[str, ...] = I.RECEIPT_ATTRS
) -> DataFrame:
    """Staged line items (lenient parsing, substring naming) with the receipt attributes ``keep`` and prices."""
    return I.line_items(receipts(spark, base_dir), read_prices(spark, base_dir), I.STAGED, with_ids=with_ids, keep=keep)


def inplace_lines(
    spark: SparkSession, base_dir: str, with_ids: bool = True, keep: tuple[str, ...] = I.RECEIPT_ATTRS
) -> DataFrame:
    """In-place line items (strict parsing, prefix naming) with the receipt attributes ``keep`` and prices."""
    return I.line_items(receipts(spark, base_dir), read_prices(spark, base_dir), I.INPLACE, with_ids=with_ids, keep=keep)


def staged_fact(
    spark: SparkSession, base_dir: str, with_ids: bool = False, keep: tuple[str, ...] = I.RECEIPT_ATTRS
) -> DataFrame:
    """The staged fact table (``sales_lines_full``) with the receipt attributes ``keep``; ids only when asked for."""
    return I.sales_lines_full(staged_lines(spark, base_dir, with_ids=with_ids, keep=keep))
