"""Payment reconciliation queries, each taking ``(spark, base_dir)``, with reference SQL beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import reconcile as C
from tillbook.plans import stages
from tillbook.plans.stages_sql import with_stages


def receipt_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per receipt with a mapped staged line: list value, recorded payment, expected - recorded."""
    return C.receipt_validation(stages.staged_lines(spark, base_dir, with_ids=False, keep=("total_bayar",)))


def _validation_sql(details: str) -> str:
    return f"""SELECT transaction_id, CAST(sum(unit_price * quantity) AS BIGINT) AS total_seharusnya,
       max(total_bayar) AS total_tercatat,
       CAST(sum(unit_price * quantity) - max(total_bayar) AS BIGINT) AS selisih_harga
FROM {details} WHERE product_id IS NOT NULL GROUP BY transaction_id"""


RECEIPT_VALIDATION_SQL = with_stages(_validation_sql("staged_details"))


def balanced_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts whose recorded payment equals the list value of their mapped lines."""
    return C.balanced_receipts(receipt_validation(spark, base_dir))


BALANCED_RECEIPTS_SQL = with_stages(f"SELECT * FROM ({_validation_sql('staged_details')}) WHERE selisih_harga = 0")


def mismatched_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts whose mapped-line value differs from the recorded payment (expected - recorded)."""
    return C.mismatched_receipts(receipt_validation(spark, base_dir))


def _mismatched_sql(details: str) -> str:
    return with_stages(
        f"""SELECT transaction_id, total_seharusnya AS Total_Penjualan, total_tercatat AS Total_Dibayar,
       selisih_harga AS Selisih_Harga
FROM ({_validation_sql(details)}) WHERE selisih_harga != 0"""
    )


MISMATCHED_RECEIPTS_SQL = _mismatched_sql("staged_details")


def mismatched_receipts_inplace(spark: SparkSession, base_dir: str) -> DataFrame:
    """As mismatched_receipts, over in-place line items."""
    return C.mismatched_receipts(
        C.receipt_validation(stages.inplace_lines(spark, base_dir, with_ids=False, keep=("total_bayar",)))
    )


MISMATCHED_RECEIPTS_INPLACE_SQL = _mismatched_sql("inplace_details")


def payment_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts whose recorded payment differs from the system subtotal (recorded - expected)."""
    return C.payment_variance(stages.staged_fact(spark, base_dir, keep=("total_bayar",)))


PAYMENT_VARIANCE_SQL = with_stages(
    """SELECT transaction_id, CAST(sum(subtotal_sistem) AS BIGINT) AS total_harga_asli,
       max(total_bayar_kasir) AS total_input_kasir,
       CAST(max(total_bayar_kasir) - sum(subtotal_sistem) AS BIGINT) AS selisih_pembayaran
FROM staged_fact GROUP BY transaction_id
HAVING max(total_bayar_kasir) - sum(subtotal_sistem) != 0"""
)


def cashier_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cashier: receipts, mismatched receipts, total over- and under-payment."""
    return C.cashier_variance(stages.staged_fact(spark, base_dir))


CASHIER_VARIANCE_SQL = with_stages(
    """SELECT cashier, count(*) AS receipts, count(*) FILTER (WHERE d != 0) AS mismatched,
       CAST(coalesce(sum(d) FILTER (WHERE d > 0), 0) AS BIGINT) AS over_paid,
       CAST(coalesce(sum(d) FILTER (WHERE d < 0), 0) AS BIGINT) AS under_paid
FROM (
    SELECT transaction_id, lower(trim(any_value(cashier_name), ' ')) AS cashier,
           max(total_bayar_kasir) - sum(subtotal_sistem) AS d
    FROM staged_fact GROUP BY transaction_id
) GROUP BY cashier"""
)


def payment_difference_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cashier: how many receipts show each kind of payment difference, and its total."""
    return C.payment_difference_patterns(stages.staged_fact(spark, base_dir))


PAYMENT_DIFFERENCE_PATTERNS_SQL = with_stages(
    """SELECT cashier, pattern, count(*) AS receipts, CAST(sum(d) AS BIGINT) AS total_difference
FROM (
    SELECT lower(trim(any_value(cashier_name), ' ')) AS cashier,
           max(total_bayar_kasir) - sum(subtotal_sistem) AS d,
           CASE
               WHEN max(total_bayar_kasir) IS NULL THEN 'no_payment'
               WHEN max(total_bayar_kasir) - sum(subtotal_sistem) = 0 THEN 'exact'
               WHEN max(total_bayar_kasir) = 0 THEN 'zero'
               WHEN max(total_bayar_kasir) < 0 THEN 'refund'
               WHEN max(total_bayar_kasir) - sum(subtotal_sistem) = 1000 THEN 'plus_1000'
               WHEN max(total_bayar_kasir) - sum(subtotal_sistem) = -500 THEN 'minus_500'
               WHEN ((max(total_bayar_kasir) % 1000) + 1000) % 1000 = 0
                    AND max(total_bayar_kasir) - sum(subtotal_sistem) > 0
                    AND max(total_bayar_kasir) - sum(subtotal_sistem) < 1000 THEN 'round_up_1000'
               WHEN max(total_bayar_kasir) * 10 = sum(subtotal_sistem) * 9 THEN 'promo_10pct'
               ELSE 'other' END AS pattern
    FROM staged_fact GROUP BY transaction_id
) GROUP BY cashier, pattern"""
)
