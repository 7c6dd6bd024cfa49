"""Demand forecast by back-test, name matcher by held-out accuracy, anomaly scores by recount."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import functions as F

from tillbook.operators import insights as N
from tillbook.operators import items as I
from tillbook.operators.sales import per_receipt
from tillbook.plans.insight_queries import parsed_spellings
from tillbook.sources.tables import read_prices, read_receipts


def test_forecast_is_close_to_flat_mean_where_weekdays_are_alike(spark, mid_dir):
    fact = I.sales_lines_full(I.line_items(read_receipts(spark, mid_dir), read_prices(spark, mid_dir), with_ids=False))
    daily = {(r.product_name, r.tanggal): r.units for r in N.daily_units(fact).collect()}
    last = max(d for _, d in daily)
    cutoff = last.fromordinal(last.toordinal() - 14)
    train = fact.filter(F.col("tanggal") <= F.lit(cutoff))
    forecast = {(r.product_name, r.tanggal): r.units_forecast for r in N.demand_forecast(train).collect()}
    products = {p for p, _ in forecast}
    assert len(forecast) == 14 * len(products)
    history = {}
    for (p, d), u in daily.items():
        if d <= cutoff and (cutoff - d).days < 56:
            history[p] = history.get(p, 0.0) + u
    err_model = err_flat = 0.0
    for (p, d), f in forecast.items():
        actual = daily.get((p, d), 0.0)
        err_model += abs(f - actual)
        err_flat += abs(history.get(p, 0.0) / 56 - actual)
    assert err_model <= err_flat * 1.05


def test_forecast_of_closed_days_and_new_products(spark):
    # Sales made up for the test: closed on Sundays; tea is sold for the last week only; one date is a typing error.
    days = [date(2025, 3, 1) + timedelta(days=i) for i in range(70)]
    sales = [("latte", d, 10) for d in days if d.isoweekday() != 7] + [("tea", d, 10) for d in days[-7:] if d.isoweekday() != 7]
    fact = spark.createDataFrame(sales + [("latte", date(2999, 1, 1), 1)], "product_name string, tanggal date, quantity long")
    got = N.demand_forecast(fact).collect()
    assert len(got) == 28 and min(r.tanggal for r in got) == days[-1] + timedelta(days=1)
    for r in got:
        assert r.units_forecast == 0 if r.tanggal.isoweekday() == 7 else abs(r.units_forecast - 10) < 0.5


def test_name_matcher_held_out_accuracy(spark, mid_dir):
    spell = N.spelling_table(parsed_spellings(read_receipts(spark, mid_dir), read_prices(spark, mid_dir)))
    mapped = spell.filter(F.col("product").isNotNull())
    held = F.pmod(F.xxhash64("parsed_name"), F.lit(5)) == 0
    train, test = mapped.filter(~held), mapped.filter(held)
    got = N.match_names(test, N.product_profiles(train)).join(test.select("parsed_name", "product"), "parsed_name")
    results = [(r.matched_product, r.product) for r in got.collect()]
    assert len(results) > 20
    accuracy = sum(1 for m, p in results if m == p) / len(results)
    assert accuracy >= 0.8


def test_name_matcher_covers_unmapped_names(spark, mid_dir):
    spell = N.spelling_table(parsed_spellings(read_receipts(spark, mid_dir), read_prices(spark, mid_dir)))
    out = N.name_matcher(spell)
    unmapped = {r.parsed_name for r in spell.filter(F.col("product").isNull()).collect()}
    got = {r.product_name: r.matched_product for r in out.collect()}
    assert set(got) == unmapped
    assert got.get("capucino") == "cappuccino"
    assert got.get("teh tarik") is None


def test_anomaly_scores_recount(spark, small_dir):
    fact = I.sales_lines_full(I.line_items(read_receipts(spark, small_dir), read_prices(spark, small_dir), with_ids=False))
    totals = per_receipt(fact).withColumnRenamed("total_bayar_kasir", "total_bayar")
    scores = N.payment_anomaly_scores(totals).collect()
    diffs = [r.total_bayar - r.system_total for r in totals.collect() if r.total_bayar is not None]
    assert len(scores) == len(diffs)
    counts = {}
    for d in diffs:
        counts[d] = counts.get(d, 0) + 1
    for r in scores:
        share = counts[r.selisih_pembayaran] / len(diffs)
        assert math.isclose(r.difference_share, share)
        assert math.isclose(r.receipt_score, -math.log10(share))
        assert r.unusual == (r.receipt_score >= N.UNUSUAL_SCORE and r.selisih_pembayaran != 0)


def _brute_force_accuracy(spellings, folds, threshold):
    # Plain-Python k-fold: profiles from the other folds, cosine over trigram sets.
    def grams(name):
        padded = f" {name} "
        return {padded[i : i + 3] for i in range(max(len(padded) - 2, 1))}

    out = {}
    for name, product, lines, fold in spellings:
        weights = {}
        for n2, p2, _, f2 in spellings:
            if f2 != fold:
                for g in grams(n2):
                    weights[(p2, g)] = weights.get((p2, g), 0) + 1
        norms = {}
        for (p2, _), w in weights.items():
            norms[p2] = norms.get(p2, 0.0) + w * w
        mine = grams(name)
        best = None
        for p2 in norms:
            dot = sum(weights.get((p2, g), 0) for g in mine)
            if dot == 0:
                continue
            sim = dot / (math.sqrt(norms[p2]) * math.sqrt(len(mine)))
            if best is None or (sim, p2) > best:
                best = (sim, p2)
        matched = best[1] if best is not None and best[0] >= threshold else None
        s, n, c, u, rl, tl = out.get(product, (0, 0, 0, 0, 0, 0))
        out[product] = (s + 1, n + lines, c + (matched == product), u + (matched is None), rl + (lines if matched == product else 0), tl + lines)
    return {p: (s, n, c, u, c / s, rl / tl) for p, (s, n, c, u, rl, tl) in out.items()}


def test_matcher_accuracy_equals_brute_force(spark):
    # Made-up spellings, including an empty-looking one and an unmapped name that must be ignored.
    data = [
        ("latte", "latte", 5), ("late", "latte", 2), ("lattee", "latte", 1), ("caffe latte", "latte", 3),
        ("mocha", "mocha", 4), ("mocca", "mocha", 1), ("moka", "mocha", 2), ("mocha x", "mocha", 1),
        ("donut", "donut", 6), ("donat", "donut", 2), ("doughnut", "donut", 1), ("x", "donut", 1),
        ("teh tarik", None, 9),
    ]
    spell = spark.createDataFrame(data, "parsed_name string, product string, lines long")
    folds = 3
    with_fold = spell.filter(F.col("product").isNotNull()).select(
        "parsed_name", "product", "lines", N.spelling_fold("parsed_name", folds).alias("f")
    )
    expected = _brute_force_accuracy([tuple(r) for r in with_fold.collect()], folds, N.MATCH_THRESHOLD)
    got = {
        r.product_name: (r.spellings, r.lines, r.correct, r.unmatched, r.accuracy, r.line_accuracy)
        for r in N.matcher_accuracy(spell, folds).collect()
    }
    assert set(got) == set(expected)
    for p, want in expected.items():
        assert got[p][:4] == want[:4]
        assert math.isclose(got[p][4], want[4]) and math.isclose(got[p][5], want[5])


def test_matcher_accuracy_on_sales_history(spark, mid_dir):
    spell = N.spelling_table(parsed_spellings(read_receipts(spark, mid_dir), read_prices(spark, mid_dir)))
    report = N.matcher_accuracy(spell).collect()
    mapped = spell.filter(F.col("product").isNotNull())
    assert sum(r.spellings for r in report) == mapped.count()
    assert sum(r.lines for r in report) == mapped.agg(F.sum("lines")).first()[0]
    overall = sum(r.correct for r in report) / sum(r.spellings for r in report)
    assert overall >= 0.8
