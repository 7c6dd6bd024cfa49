"""True payment differences and their causes, on receipts made up for the test."""

from __future__ import annotations

import os

from tests.conftest import rows
from tillbook.plans import price_audit as A
from tillbook.plans.incremental import BatchStore
from tillbook.sources.schemas import PRICES_SCHEMA, RECEIPTS_SCHEMA

PRICES = [("Latte", 20), ("Donut", 12), ("Bagel", 12), ("Bagel", 15), ("Mocha", None)]
RECEIPTS = [
    (1, "Latte x3", 20),  # two not charged
    (2, "Latte | Donut", 44),  # one charged twice
    (3, "Latte x2", 24),  # both charged as something for 12
    (4, "Donut x2 | Latte x2", 56),  # a difference of -8 is one latte charged as something for 12
    (5, "Latte", 21),
    (6, "Teh", 5),
    (7, "Teh x2", 10),
    (8, "Teh | Latte", 30),  # a teh charged twice
    (9, "Mocha", 99),
    (10, None, 9),
    (11, "", 3),
    (12, "Latte", None),
    (13, "Donut", 12),
    (14, "Air | Kue", 12),
]


def test_causes_are_the_smallest_mistakes(spark, scratch_dir):
    full = [(i, None, "Kiki", None, text, paid) for i, text, paid in RECEIPTS]
    base = os.path.join(scratch_dir, "base")
    spark.createDataFrame(full + full[:3], RECEIPTS_SCHEMA).write.parquet(f"{base}/receipts.parquet")
    spark.createDataFrame(PRICES, PRICES_SCHEMA).write.parquet(f"{base}/price_list.parquet")
    assert rows(A.payment_difference_causes(spark, base)) == sorted(
        [
            (1, -40, "missed", "latte", None, 2),
            (2, 12, "doubled", "donut", None, 1),
            (3, -16, "swapped", "latte", "bagel", 2),
            (3, -16, "swapped", "latte", "donut", 2),
            (4, -8, "swapped", "latte", "bagel", 1),
            (4, -8, "swapped", "latte", "donut", 1),
            (5, 1, None, None, None, None),
            (8, 5, "doubled", "teh", None, 1),
            (11, 3, None, None, None, None),
        ],
        key=lambda t: tuple((v is None, str(v)) for v in t),
    )
    store = os.path.join(scratch_dir, "audit")
    differences = A.completed_price_audit(spark, base, store)
    assert (8, 25, 5, 30, 5) in rows(differences) and differences.count() == 7
    kept = BatchStore(spark, store)
    run = kept.latest_id()
    assert {r.transaction_id for r in kept.batch("unpriced_receipts", run).collect()} == {9, 10, 14}
    prices = kept.batch("price_list", run)
    assert prices.filter("implied").select("product_name", "price").collect() == [("teh", 5)] and prices.count() == 6
    assert rows(A.completed_price_audit(spark, base, store)) == rows(differences)
