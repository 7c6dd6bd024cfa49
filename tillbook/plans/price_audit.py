"""The payment audit with a completed price list, and what explains the differences that remain."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import price_audit as A
from tillbook.operators.cleaning import price_list_ids, product_lookup
from tillbook.operators.history import implied_item_prices
from tillbook.plans import stages
from tillbook.plans.history_queries import IMPLIED_ITEM_PRICES_SQL
from tillbook.plans.incremental import BatchStore
from tillbook.plans.stages_sql import with_stages
from tillbook.sources.store import checkpoint_root

TABLES = ("price_list", "unpriced_receipts", "differences")


def _audited(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """All receipts with their priced items, and the prices implied by payments."""
    checkpoint_root(spark)
    # Both the implied prices and the audit read the lines; stored once, receipts are parsed once.
    lines = stages.staged_lines(spark, base_dir, with_ids=False, keep=("total_bayar",)).checkpoint()
    implied = implied_item_prices(lines).checkpoint()
    return A.audited_receipts(lines, implied), implied


def completed_price_audit(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Receipts paid with another amount than their items cost, unlisted items at the prices they were sold for.

    Writes three tables below ``store_dir`` that become valid together: the completed price
    list, the receipts with items that have no price, and the returned differences.
    """
    receipts, implied = _audited(spark, base_dir)
    store = BatchStore(spark, store_dir or os.path.join(checkpoint_root(spark), f"price-audit-{uuid.uuid4().hex}"))
    run = f"v{uuid.uuid4().hex}"
    store.write("price_list", run, A.completed_price_list(price_list_ids(stages.prices(spark, base_dir)), implied).coalesce(1))
    receipts = receipts.checkpoint()
    store.write("unpriced_receipts", run, receipts.filter("NOT priced").select("transaction_id", "total_bayar", "items"))
    differences = A.true_differences(receipts).select(
        "transaction_id",
        F.col("total").alias("total_harga_asli"),
        "implied_total",
        F.col("total_bayar").alias("total_input_kasir"),
        F.col("difference").alias("selisih_pembayaran"),
    )
    store.write("differences", run, differences)
    store.commit(run)
    return store.batch("differences", run)


_AUDIT_SQL = f""", implied AS ({IMPLIED_ITEM_PRICES_SQL}),
audited_lines AS (
    SELECT d.transaction_id, d.total_bayar, d.product_name, d.quantity, d.product_id IS NULL AS implied,
           CASE WHEN d.product_id IS NULL THEN i.unit_price ELSE d.unit_price END AS price,
           d.product_id IS NULL AND coalesce(d.product_name = '', false) AS ignored
    FROM staged_details d LEFT JOIN implied i USING (product_name)
),
differences AS (
    SELECT transaction_id, CAST(coalesce(sum(price * quantity) FILTER (WHERE NOT ignored), 0) AS BIGINT) AS total_harga_asli,
           CAST(coalesce(sum(price * quantity) FILTER (WHERE implied AND NOT ignored), 0) AS BIGINT) AS implied_total,
           any_value(total_bayar) AS total_input_kasir,
           any_value(total_bayar) - total_harga_asli AS selisih_pembayaran
    FROM audited_lines GROUP BY transaction_id
    HAVING count(*) FILTER (WHERE price IS NULL AND NOT ignored) = 0 AND total_input_kasir != total_harga_asli
)"""

COMPLETED_PRICE_AUDIT_SQL = with_stages(f"{_AUDIT_SQL}\nSELECT * FROM differences")


def payment_difference_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smallest till mistakes that explain each payment difference exactly."""
    receipts, _ = _audited(spark, base_dir)
    menu = product_lookup(price_list_ids(stages.prices(spark, base_dir)))
    return A.difference_causes(A.true_differences(receipts), menu)


PAYMENT_DIFFERENCE_CAUSES_SQL = with_stages(
    f"""{_AUDIT_SQL}, items AS (
    SELECT transaction_id, selisih_pembayaran AS difference, product_name, any_value(price) AS price, sum(quantity) AS q
    FROM audited_lines JOIN differences USING (transaction_id) WHERE NOT ignored GROUP BY ALL
),
changes AS (
    SELECT *, 'missed' AS cause, NULL AS charged_as, -price AS per_unit FROM items
    UNION ALL SELECT *, 'doubled', NULL, price FROM items
    UNION ALL SELECT i.*, 'swapped', l.product_name, l.price - i.price
    FROM items i JOIN product_lookup l ON l.product_name != i.product_name AND l.price IS NOT NULL
),
mistakes AS (
    SELECT transaction_id, cause, product_name, charged_as, difference // per_unit AS units,
           min(difference // per_unit) OVER (PARTITION BY transaction_id) AS fewest
    FROM changes WHERE per_unit != 0 AND difference % per_unit = 0 AND difference // per_unit BETWEEN 1 AND q
)
SELECT d.transaction_id, selisih_pembayaran AS difference, cause, product_name, charged_as, CAST(units AS BIGINT) AS units
FROM differences d LEFT JOIN (SELECT * FROM mistakes WHERE units = fewest) m USING (transaction_id)"""
)
