"""Payment reconciliation: recorded payments against price-list values.

Two forms exist and their signs are opposite on purpose:

* validation (expected - recorded) over mapped lines only; a receipt with no
  mapped line is absent;
* variance (recorded - expected) over the fact, where unmapped lines add 0
  and a wholly unmapped receipt appears with an expected value of 0.

A NULL payment or value gives a NULL difference, which is neither balanced
nor mismatched.  Line items are partitioned by receipt, so the per-receipt
aggregates add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.sales import per_receipt


def receipt_validation(lines: DataFrame) -> DataFrame:
    """Per receipt with a mapped line: list value, recorded payment and expected - recorded."""
    agg = (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.sum(F.col("unit_price") * F.col("quantity")).cast("bigint").alias("total_seharusnya"),
            F.max("total_bayar").cast("bigint").alias("total_tercatat"),
        )
    )
    return agg.withColumn("selisih_harga", (F.col("total_seharusnya") - F.col("total_tercatat")).cast("bigint"))


def balanced_receipts(validation: DataFrame) -> DataFrame:
    """Receipts whose difference is exactly 0."""
    return validation.filter(F.col("selisih_harga") == 0)


def mismatched_receipts(validation: DataFrame) -> DataFrame:
    """Receipts whose difference is neither 0 nor NULL, with the short-form column names."""
    return validation.filter(F.col("selisih_harga") != 0).select(
        "transaction_id",
        F.col("total_seharusnya").alias("Total_Penjualan"),
        F.col("total_tercatat").alias("Total_Dibayar"),
        F.col("selisih_harga").alias("Selisih_Harga"),
    )


def receipt_variance(fact: DataFrame) -> DataFrame:
    """Every receipt of the fact with system value, recorded payment and recorded - expected."""
    agg = fact.groupBy("transaction_id").agg(
        F.sum("subtotal_sistem").cast("bigint").alias("total_harga_asli"),
        F.max("total_bayar_kasir").cast("bigint").alias("total_input_kasir"),
    )
    return agg.withColumn(
        "selisih_pembayaran", (F.col("total_input_kasir") - F.col("total_harga_asli")).cast("bigint")
    )


def payment_variance(fact: DataFrame) -> DataFrame:
    """Receipts whose recorded payment differs from the system subtotal (recorded - expected)."""
    return receipt_variance(fact).filter(F.col("selisih_pembayaran") != 0)


def cashier_variance(fact: DataFrame) -> DataFrame:
    """Per normalized cashier: receipts, mismatched receipts, total over- and under-payment."""
    receipts = per_receipt(fact).withColumn(
        "_diff", F.col("total_bayar_kasir") - F.col("system_total")
    )
    diff = F.col("_diff")
    return receipts.groupBy(F.lower(F.trim("cashier_name")).alias("cashier")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count(F.when(diff != 0, 1)).alias("mismatched"),
        F.coalesce(F.sum(F.when(diff > 0, diff)), F.lit(0)).cast("bigint").alias("over_paid"),
        F.coalesce(F.sum(F.when(diff < 0, diff)), F.lit(0)).cast("bigint").alias("under_paid"),
    )


# Kinds of payment difference, checked in this order: no payment recorded,
# exact, zero recorded, refund (negative), a +1000 slip, a -500 slip, a
# round-up of the system value to the next 1000, a 10% promo, anything else.
DIFFERENCE_PATTERNS = (
    "no_payment",
    "exact",
    "zero",
    "refund",
    "plus_1000",
    "minus_500",
    "round_up_1000",
    "promo_10pct",
    "other",
)


def difference_pattern(recorded: str = "total_bayar_kasir", system: str = "system_total"):
    """The kind of a receipt's payment difference (recorded - system)."""
    r, s = F.col(recorded), F.col(system)
    d = r - s
    return (
        F.when(r.isNull(), F.lit("no_payment"))
        .when(d == 0, F.lit("exact"))
        .when(r == 0, F.lit("zero"))
        .when(r < 0, F.lit("refund"))
        .when(d == 1000, F.lit("plus_1000"))
        .when(d == -500, F.lit("minus_500"))
        .when((F.pmod(r, F.lit(1000)) == 0) & (d > 0) & (d < 1000), F.lit("round_up_1000"))
        .when(r * 10 == s * 9, F.lit("promo_10pct"))
        .otherwise(F.lit("other"))
    )


def payment_difference_patterns(fact: DataFrame) -> DataFrame:
    """Per normalized cashier and kind of payment difference: receipts and their summed difference."""
    receipts = per_receipt(fact).select(
        F.lower(F.trim("cashier_name")).alias("cashier"),
        difference_pattern().alias("pattern"),
        (F.col("total_bayar_kasir") - F.col("system_total")).alias("_d"),
    )
    return receipts.groupBy("cashier", "pattern").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("_d").cast("bigint").alias("total_difference")
    )
