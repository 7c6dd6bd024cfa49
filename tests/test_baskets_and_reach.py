"""Products bought together against a count of all sets, and members of a period against exact counts."""

from __future__ import annotations

import datetime
import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tillbook.operators import reach as R
from tillbook.operators.baskets import basket_rules, baskets
from tillbook.plans import sales_queries as sq
from tillbook.plans import stages


def plain_rules(held, share):
    """Rules by counting every set of products there is."""
    products = sorted({p for b in held for p in b})
    count = {s: sum(set(s) <= set(b) for b in held) for k in range(1, len(products) + 1) for s in itertools.combinations(products, k)}
    out = {}
    for s in (s for s, n in count.items() if len(s) > 1 and n and n * 100 >= share * len(held)):
        for p in s:
            rest = tuple(q for q in s if q != p)
            confidence = count[s] / count[rest]
            out[rest, p] = (count[s], pytest.approx(confidence), pytest.approx(confidence * len(held) / count[p,]))
    return out


@pytest.mark.parametrize("size,share", [(100, 7), (700, 1), (3, 50)])
def test_rules_equal_a_count_of_all_sets(spark, size, share):
    draw = np.random.default_rng(size)
    held = [[p for k, p in enumerate("abcdef") if draw.random() < 0.7 / (k + 1)] or ["f"] for _ in range(size)]
    table = spark.createDataFrame([(i, b) for i, b in enumerate(held)], "transaction_id long, items array<string>")
    got = {(tuple(r.antecedent), r.consequent): (r.receipts, r.confidence, r.lift) for r in basket_rules(table, str(share / 100)).collect()}
    assert got == plain_rules(held, share) and got


def test_rules_of_stored_receipts_agree_with_pairs(spark, small_dir):
    pairs = {(r.product_a, r.product_b): r.receipts for r in sq.product_pairs(spark, small_dir).collect()}
    rules = sq.basket_rules(spark, small_dir).collect()
    single = [r for r in rules if len(r.antecedent) == 1]
    assert single and all(pairs[tuple(sorted([r.antecedent[0], r.consequent]))] == r.receipts for r in single)
    least = 0.01 * baskets(stages.staged_fact(spark, small_dir)).count()
    assert len(single) == 2 * sum(n >= least for n in pairs.values())


def test_no_rules_without_baskets(spark):
    assert basket_rules(spark.createDataFrame([], "transaction_id long, items array<string>")).collect() == []


def close(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_members_of_every_period_are_near_the_exact_count(spark, mid_dir, scratch_dir):
    got = sq.member_reach(spark, mid_dir, scratch_dir).collect()
    named = stages.receipts(spark, mid_dir).filter("tanggal IS NOT NULL")
    pairs = named.select("tanggal", F.when(F.trim("member_name") != "", F.lower("member_name")).alias("m")).distinct().toPandas()
    by_day = pairs.groupby("tanggal").m.agg(lambda m: set(m.dropna())).to_dict()
    assert sorted(r.tanggal for r in got) == sorted(by_day)
    so_far = set()
    for r in sorted(got, key=lambda r: r.tanggal):
        so_far |= by_day[r.tanggal]
        for days, estimate in ((7, r.members_7d), (30, r.members_30d)):
            span = (r.tanggal - datetime.timedelta(days=d) for d in range(days))
            assert close(estimate, len(set().union(*(by_day.get(d, set()) for d in span)))), r
        assert close(r.members_to_date, len(so_far)), r


def test_batches_and_repeats_give_the_same_estimates_and_other_periods(spark, small_dir, scratch_dir):
    receipts = stages.receipts(spark, small_dir)
    cut = datetime.date(2024, 9, 1)
    store = os.path.join(scratch_dir, "days")
    for part in ("tanggal < '2024-09-01'", "tanggal >= '2024-08-20' OR tanggal IS NULL", "transaction_id % 2 = 0"):
        days = R.add_receipts(spark, receipts.filter(part), store)
    assert rows(R.member_reach(days)) == rows(sq.member_reach(spark, small_dir))
    periods = spark.createDataFrame([(datetime.date(2024, 1, 1), cut), (cut, cut), (datetime.date(1999, 1, 1), datetime.date(1999, 1, 2))], "first date, last date")
    for r in R.members_between(days, periods).collect():
        bought = receipts.filter(F.col("tanggal").between(r.first, r.last) & (F.trim("member_name") != ""))
        assert close(r.members, bought.select(F.lower("member_name")).distinct().count())
