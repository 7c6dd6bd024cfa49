"""Approximate answers and the audit sample.

Sketches keep memory per group bounded however large the data grows:
HyperLogLog++ (``approx_count_distinct``) for distinct members and
Greenwald-Khanna (``percentile_approx``) for payment quantiles.  Both merge
partial sketches map-side, so a busy day or month costs one sketch per task.

The audit sample picks each receipt by a hash of its number and the seed,
not by ``rand()``: the choice is the same however the data is partitioned or
re-read after a lost executor, and copies of a receipt are chosen together,
so the dedup runs on the 1% sample instead of on all receipts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import is_blank_name, member_key

# Relative standard deviation of the distinct-member sketch.
MEMBERS_RSD = 0.01
# Quantile sketch accuracy: rank error about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10000
PAYMENT_QUANTILES = (0.5, 0.9, 0.99)
HEAVY_SHARE = 0.01
SAMPLE_FRACTION = 0.01


def approx_daily_members(receipts: DataFrame, rsd: float = MEMBERS_RSD) -> DataFrame:
    """Per sale date: estimated distinct members (case-insensitive) and the exact receipt count."""
    named = F.when(~is_blank_name("member_name"), member_key("member_name"))
    # Copies of a receipt go first: an exact distinct count beside the sketch would build a sketch per receipt.
    visits = (
        receipts.filter(F.col("tanggal").isNotNull())
        .select("tanggal", "transaction_id", named.alias("_member"))
        .distinct()
    )
    return visits.groupBy("tanggal").agg(
        F.approx_count_distinct("_member", rsd).cast("double").alias("members_estimate"),
        F.count(F.lit(1)).alias("receipts"),
    )


def approx_payment_quantiles(
    receipts: DataFrame, quantiles: tuple[float, ...] = PAYMENT_QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per sale month: receipts with a payment and approximate p50, p90, p99 of the payment.

    Copies are removed on the narrow (receipt, month, payment) projection.
    """
    paid = (
        receipts.filter(F.col("tanggal").isNotNull() & F.col("total_bayar").isNotNull())
        .select("transaction_id", F.trunc("tanggal", "month").alias("sale_month"), "total_bayar")
        .dropDuplicates(["transaction_id"])
    )
    agg = paid.groupBy("sale_month").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.percentile_approx("total_bayar", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(
        "sale_month", "receipts", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)]
    )


def heavy_products(lines: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Line names (NULL included) holding at least ``share`` of all units, with their units.

    Units per name are a partial-then-final aggregate; the grand total is a
    scalar subquery, so no row ever meets a cross join.
    """
    units = lines.groupBy("product_name").agg(F.sum("quantity").alias("_units"))
    total = lines.agg(F.sum("quantity")).scalar()
    return units.filter(F.col("_units") >= F.lit(share) * total).select(
        "product_name", F.col("_units").cast("double").alias("units_estimate")
    )


def sample_unit(key: str, seed: int):
    """A number in [0, 1) that is a fixed function of (key, seed)."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def receipt_audit_sample(receipts: DataFrame, seed: int, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Each distinct receipt chosen independently with probability ``fraction``; same seed, same sample."""
    chosen = receipts.filter(sample_unit("transaction_id", seed) < F.lit(fraction))
    return chosen.dropDuplicates(["transaction_id"])
