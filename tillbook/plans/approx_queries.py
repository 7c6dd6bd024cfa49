"""Approximate and sampled queries, each taking ``(spark, base_dir)``.

Their results may deviate from the exact answer within stated bounds, so
they carry no reference SQL; tests compare them with exact computations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import approx as A
from tillbook.plans import stages

AUDIT_SAMPLE_SEED = 20240101


def approx_daily_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sale date: estimated distinct members who bought something, and exact receipts."""
    return A.approx_daily_members(stages.receipts(spark, base_dir))


def approx_payment_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sale month: estimated median, 90th and 99th percentile of recorded payment."""
    return A.approx_payment_quantiles(stages.receipts(spark, base_dir))


def approx_heavy_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged line names holding at least 1% of all units, with their units."""
    return A.heavy_products(stages.staged_lines(spark, base_dir, with_ids=False, keep=()))


def receipt_audit_sample(spark: SparkSession, base_dir: str, seed: int = AUDIT_SAMPLE_SEED) -> DataFrame:
    """A repeatable 1% sample of receipts for manual payment audit (each cashier in proportion)."""
    return A.receipt_audit_sample(stages.receipts(spark, base_dir), seed)
