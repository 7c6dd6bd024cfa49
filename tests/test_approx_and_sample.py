"""Approximate answers against exact ones; the audit sample against its promises."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tillbook.operators import approx as A
from tillbook.operators import items as I
from tillbook.sources.tables import read_prices, read_receipts


def test_daily_members_within_bounds(spark, mid_dir):
    receipts = read_receipts(spark, mid_dir)
    est = {r.tanggal: (r.members_estimate, r.receipts) for r in A.approx_daily_members(receipts).collect()}
    dated = receipts.filter(F.col("tanggal").isNotNull())
    named = dated.filter(F.col("member_name").isNotNull() & (F.trim("member_name") != ""))
    exact_members = {r[0]: r[1] for r in named.groupBy("tanggal").agg(F.countDistinct(F.lower("member_name"))).collect()}
    exact_receipts = {r[0]: r[1] for r in dated.groupBy("tanggal").agg(F.countDistinct("transaction_id")).collect()}
    assert set(est) == set(exact_receipts)
    for day, (m, n) in est.items():
        assert n == exact_receipts[day]
        exact = exact_members.get(day, 0)
        assert abs(m - exact) <= max(0.05 * exact, 2 if exact < 40 else 0)


def test_payment_quantiles_rank_error(spark, mid_dir):
    receipts = read_receipts(spark, mid_dir)
    got = {r.sale_month: r for r in A.approx_payment_quantiles(receipts).collect()}
    paid = (
        receipts.filter(F.col("tanggal").isNotNull() & F.col("total_bayar").isNotNull())
        .dropDuplicates(["transaction_id"])
        .select(F.trunc("tanggal", "month").alias("m"), "total_bayar")
    )
    by_month = {}
    for r in paid.collect():
        by_month.setdefault(r.m, []).append(r.total_bayar)
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[month].receipts == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[month][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_products_exact(spark, small_dir):
    lines = I.line_items(read_receipts(spark, small_dir), read_prices(spark, small_dir), with_ids=False)
    units = {r[0]: r[1] for r in lines.groupBy("product_name").agg(F.sum("quantity")).collect()}
    total = sum(units.values())
    got = {r.product_name: r.units_estimate for r in A.heavy_products(lines).collect()}
    assert set(got) == {k for k, v in units.items() if v >= 0.01 * total}
    for k, v in got.items():
        assert abs(v - units[k]) <= 0.001 * total


def test_audit_sample_repeatable_and_proportional(spark, mid_dir):
    receipts = read_receipts(spark, mid_dir)
    a = A.receipt_audit_sample(receipts, seed=11)
    b = A.receipt_audit_sample(receipts.repartition(5), seed=11)
    ids_a = sorted(r.transaction_id for r in a.collect())
    assert ids_a == sorted(r.transaction_id for r in b.collect())
    assert len(ids_a) == len(set(ids_a))
    other = sorted(r.transaction_id for r in A.receipt_audit_sample(receipts, seed=12).collect())
    assert other != ids_a
    unique = receipts.dropDuplicates(["transaction_id"]).withColumn("c", F.lower(F.trim("cashier_name")))
    totals = {r[0]: r[1] for r in unique.groupBy("c").count().collect()}
    chosen = {r[0]: r[1] for r in a.withColumn("c", F.lower(F.trim("cashier_name"))).groupBy("c").count().collect()}
    for c, n in totals.items():
        k = chosen.get(c, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
