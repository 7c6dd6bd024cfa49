"""Operator results on the small made-up data set (see fixture_data)."""

from __future__ import annotations

import pytest

from tests.conftest import rows
from tests.fixture_data import tables
from tillbook.operators import cleaning as K
from tillbook.operators import items as I
from tillbook.operators import loyalty as L
from tillbook.operators import reconcile as C
from tillbook.operators import sales as S


@pytest.fixture(scope="module")
def data(spark):
    customers, prices, receipts, points = tables(spark)
    lines = I.line_items(receipts, prices, I.STAGED, n_buckets=3)
    inplace = I.line_items(receipts, prices, I.INPLACE, n_buckets=2)
    return {
        "customers": customers,
        "prices": prices,
        "receipts": receipts,
        "unique": I.distinct_receipts(receipts),
        "points": points,
        "lines": lines,
        "inplace": inplace,
        "fact": I.sales_lines_full(lines),
    }


def test_price_ids(data):
    got = rows(K.price_list_ids(data["prices"]).select("product_name", "product_id"))
    assert got == [("bagel", 1), ("donut", 2), ("iced latte", 3), ("latte", 4), ("mocha", 5), ("muffin", 6)]


def test_tokens_and_lines(data):
    tokens = I.split_items(data["unique"])
    assert tokens.count() == 14
    details = I.receipt_details(data["lines"])
    assert details.count() == 13
    assert [r.detail_id for r in details.orderBy("detail_id").collect()] == list(range(1, 14))
    four = rows(details.filter("transaction_id = 4").select("product_name", "quantity"))
    assert four == [("latte", 1), ("latte", 2)]


def test_ids_follow_receipt_and_position(data):
    ordered = data["lines"].orderBy("transaction_id", "first_pos").select("detail_id").collect()
    assert [r[0] for r in ordered] == list(range(1, 14))


def test_unmapped(data):
    assert rows(I.unmapped_products(I.receipt_details(data["lines"]))) == [("",), ("matcha",), (None,)]
    assert rows(I.unmapped_products(I.receipt_details(data["inplace"]))) == [("",), ("hot mocha",), ("matcha",), (None,)]


def test_line_tables(data):
    assert I.sales_lines_matched(data["inplace"]).count() == 8
    assert data["fact"].count() == 13


def test_validation(data):
    v = C.receipt_validation(data["lines"])
    assert rows(v) == [
        (1, 74100, 74100, 0),
        (2, 75000, 76000, -1000),
        (3, 56000, 76000, -20000),
        (4, 75000, 75000, 0),
        (5, 60000, 60000, 0),
        (8, 12050, None, None),
    ]
    assert sorted(r[0] for r in C.balanced_receipts(v).collect()) == [1, 4, 5]
    assert sorted(r[0] for r in C.mismatched_receipts(v).collect()) == [2, 3]


def test_payment_variance(data):
    assert rows(C.payment_variance(data["fact"])) == [
        (2, 75000, 76000, 1000),
        (3, 56000, 76000, 20000),
        (6, 0, 180000, 180000),
    ]


def test_product_revenue_order(data):
    got = [tuple(r) for r in S.product_revenue(data["fact"]).collect()]
    assert got == [
        ("latte", 5, 125000),
        ("mocha", 3, 90000),
        ("iced latte", 2, 56000),
        ("muffin", 3, 45000),
        ("donut", 3, 36150),
        (None, 12, 0),
    ]
    mapped = [tuple(r) for r in S.product_revenue_mapped(data["lines"]).collect()]
    assert mapped == got[:-1]


def test_best_and_top(data):
    assert [tuple(r) for r in S.best_seller(data["fact"]).collect()] == [(None, 12)]
    assert [tuple(r) for r in S.best_seller_details(data["lines"]).collect()] == [("matcha", 10)]
    assert [tuple(r) for r in S.top_member(data["fact"]).collect()] == [("Ani", 149100)]
    assert [tuple(r) for r in S.top_member_recorded(data["unique"]).collect()] == [("  ", 180000)]


def test_points(data):
    earned = L.earned_points(data["fact"])
    assert rows(earned) == [("Ani", 149100, 1491), ("Budi", 56000, 560), ("Citra", 12050, 120)]
    assert rows(L.points_errors(data["points"], earned)) == [
        ("Ani", 1400, 1491, -91),
        ("Budi", 700, 560, 140),
        ("Budi", 760, 560, 200),
    ]
    assert rows(L.audit_points(data["points"], data["unique"])) == [
        ("Ani", 150100, 1400, 1501, -101),
        ("Budi", 76000, 700, 760, -60),
        ("Budi", 76000, 760, 760, 0),
    ]
    assert rows(L.audit_points_max(data["points"], data["unique"])) == [
        ("Ani", 150100, 1400, 1501, -101),
        ("Budi", 152000, 760, 1520, -760),
    ]
    repaired = L.repaired_points(data["points"], data["unique"])
    assert rows(repaired) == [("Ani", 1501), ("Budi", 760), ("Budi", 760), ("Dewi", 50)]
    assert rows(L.repaired_points(repaired, data["unique"])) == rows(repaired)
    assert rows(L.recheck_points(repaired, data["unique"])) == [
        ("Ani", 150100, 1501, 1501, 0),
        ("Budi", 152000, 760, 1520, -760),
    ]


def test_null_spend_member_gets_null_points(spark):
    from tillbook.sources.schemas import POINTS_SCHEMA, RECEIPTS_SCHEMA

    ledger = spark.createDataFrame([("Zed", 10), ("Yan", 5)], POINTS_SCHEMA)
    receipts = spark.createDataFrame([(1, None, "c", "zed", "Latte", None)], RECEIPTS_SCHEMA)
    assert rows(L.repaired_points(ledger, receipts)) == [("Yan", 5), ("Zed", None)]


def test_customer_flags(data):
    invalid = sorted(r.customer_id for r in K.find_invalid_flags(data["customers"]).collect())
    assert invalid == [0, 1, 3, 6]
    short = dict((r.customer_id, r.member_flag) for r in K.standardize_flag_short(data["customers"]).collect())
    assert short[0] == "y" and short[1] == "Yes" and short[2] == "yes" and short[3] == "No"
    full = K.standardize_flag(data["customers"])
    assert rows(K.standardize_flag(full)) == rows(full)
