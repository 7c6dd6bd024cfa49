"""Price changes against a search over all histories, on receipts made up for the tests."""

from __future__ import annotations

import datetime
import itertools

import numpy as np

from tests.conftest import rows
from tillbook.operators import price_history as P
from tillbook.operators.items import STAGED, line_items
from tillbook.plans import insight_queries as nq
from tillbook.sources.schemas import PRICES_SCHEMA, RECEIPTS_SCHEMA

START = datetime.date(2024, 3, 1)


def plain_history(days, penalty):
    """The best of all histories over (price -> receipts) per day."""
    prices = sorted({p for day in days for p in day})

    def rank(history):
        changes = [a != b for a, b in zip(history, history[1:])]
        cost = sum(n for day, p in zip(days, history) for q, n in day.items() if q != p) + penalty * sum(changes)
        return cost, [(c, p) for c, p in zip([False, *changes], history)]

    return min(itertools.product(prices, repeat=len(days)), key=rank)


def test_the_cheapest_history_equals_a_full_search(spark):
    draw = np.random.default_rng(5)
    for trial in range(60):
        penalty = int(draw.integers(1, 5))
        days = [{int(p): int(draw.integers(1, 6)) for p in draw.choice(4, draw.integers(1, 4), replace=False)} for _ in range(5)]
        prices = sorted({p for day in days for p in day})
        agreeing = np.array([[day.get(p, 0) for p in prices] for day in days])
        got = P.cheapest_history(agreeing.sum(axis=1), agreeing, penalty)
        assert tuple(prices[i] for i in got) == plain_history(days, penalty), (trial, days, penalty)


def test_leaving_out_rare_prices_changes_nothing(spark):
    draw = np.random.default_rng(6)
    table, want = [], []
    for item in range(40):
        days = [{int(p): int(draw.integers(1, 5)) for p in draw.choice(5, draw.integers(1, 4), replace=False)} for _ in range(5)]
        table += [(f"item {item}", START + datetime.timedelta(d), p, n) for d, day in enumerate(days) for p, n in day.items()]
        history = plain_history(days, 4)
        for d, price in enumerate(history):
            if d == 0 or price != history[d - 1]:
                want.append((f"item {item}", START + datetime.timedelta(d), price))
    payments = spark.createDataFrame(table, "product_name string, tanggal date, unit_price long, receipts long")
    found = P.price_changes(payments, penalty=4)
    assert sorted(tuple(r)[:3] for r in found.collect()) == sorted(want)


def receipt(number, day, text, paid):
    return (number, day, "Kiki", None, text, paid)


def test_planted_changes_are_found_to_the_day(spark):
    number, receipts = itertools.count(), []
    for day in (START + datetime.timedelta(d) for d in range(60)):
        dearer, units = day >= START + datetime.timedelta(33), 1 + day.day % 3
        receipts += [receipt(next(number), day, f"Matcha x{units}", (12 if dearer else 10) * units) for _ in range(3)]
        receipts += [receipt(next(number), day, "Teh | Teh", 16), receipt(next(number), day, "Teh | Matcha", 99)]
        receipts.append(receipt(next(number), day, "Matcha", 9 if day.day % 5 == 0 else None))
    # None of these shows a price: no date, no whole unit price, a refund, no item.
    receipts += [receipt(9001, None, "Teh", 3), receipt(9002, START, "Teh x3", 10), receipt(9003, START, "Teh", -8), receipt(9004, START, None, 5)]
    receipts += receipts[:40]
    lines = line_items(spark.createDataFrame(receipts, RECEIPTS_SCHEMA), spark.createDataFrame([], PRICES_SCHEMA), STAGED, with_ids=False)
    found = {(r.product_name, r.valid_from, r.unit_price): (r.receipts, r.agreeing) for r in P.price_changes(P.unit_payments(lines)).collect()}
    names = sorted({name for name, _, _ in found})
    assert len(names) == 2 and set(found) == {(names[0], START, 10), (names[0], START + datetime.timedelta(33), 12), (names[1], START, 8)}
    assert found[names[1], START, 8] == (60, 60)
    assert sum(n for (name, _, _), (_, n) in found.items() if name == names[0]) == 180


def test_runs_hold_all_evidence_of_stored_receipts(spark, small_dir):
    changes = nq.price_change_dates(spark, small_dir)
    assert changes.filter("agreeing > receipts OR agreeing < 0").count() == 0 < changes.count()
    assert rows(changes) == rows(nq.price_change_dates(spark, small_dir))
