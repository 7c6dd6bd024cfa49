"""Monthly books: closed months stay, late receipts become adjustments, and no run loses or repeats a receipt."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tillbook.plans import books as B
from tillbook.plans import sales_queries as sq
from tillbook.plans import stages
from tillbook.sources.schemas import ARRIVALS_SCHEMA, PRICES_SCHEMA, RECEIPTS_SCHEMA
from tillbook.sources.tables import read_source

MONTHS = [datetime.date(2024 + m // 12, m % 12 + 1, 1) for m in range(2, 30)]


@pytest.fixture(scope="module")
def source(spark, small_dir):
    receipts, arrivals = stages.receipts(spark, small_dir).cache(), read_source(spark, small_dir, "receipt_arrivals").cache()
    yield receipts, arrivals, stages.prices(spark, small_dir)
    # Plans of later tests would read the cached rows instead of the files.
    receipts.unpersist()
    arrivals.unpersist()


def test_month_by_month_equals_one_run(spark, source, scratch_dir, small_dir):
    receipts, arrivals, prices = source
    whole = rows(B.close_months(receipts, arrivals, prices, os.path.join(scratch_dir, "whole")))
    store = os.path.join(scratch_dir, "steps")
    for day in MONTHS[5::7] + [MONTHS[-1]]:
        # What the head office knows on that day.
        known = arrivals.filter(F.col("arrived_at") < F.lit(day))
        B.close_months(receipts, known, prices, store, day)
    assert rows(B.close_months(receipts, arrivals, prices, store)) == whole
    by_sale_month = B.close_months(receipts, arrivals, prices, store).groupBy("sale_month").agg(
        *[F.sum(c).alias(c) for c in ("receipts", "recorded_total", "system_total")]
    )
    assert rows(by_sale_month) == rows(sq.monthly_revenue(spark, small_dir).drop("walk_in_receipts"))


def made_up(spark, deliveries):
    """Receipts (number, sale date, payment) and their arrivals, made up for the test; every receipt is one Donut for 10."""
    receipts = [(i, sold, "Ana", None, "Donut", paid) for i, sold, paid, _ in deliveries]
    arrivals = [(i, at) for i, _, _, at in deliveries]
    return spark.createDataFrame(receipts, RECEIPTS_SCHEMA), spark.createDataFrame(arrivals, ARRIVALS_SCHEMA)


def test_closed_months_stay_and_each_receipt_is_booked_once(spark, scratch_dir, monkeypatch):
    day, at, store = datetime.date, datetime.datetime, os.path.join(scratch_dir, "books")
    prices = spark.createDataFrame([("Donut", 10)], PRICES_SCHEMA)
    first = [(1, day(2024, 1, 5), 10, at(2024, 1, 5)), (2, day(2024, 1, 31), 12, at(2024, 2, 1)), (3, None, 9, at(2024, 1, 9)), (4, day(2024, 1, 7), 8, None)]
    january = (day(2024, 1, 1), day(2024, 1, 1), 1, 10, 10)
    undated = (day(2024, 1, 1), None, 1, 9, 10)
    got = rows(B.close_months(*made_up(spark, first), prices, store, day(2024, 2, 3)))
    assert got == rows(spark.createDataFrame([january, undated, (day(2024, 2, 1), day(2024, 1, 1), 1, 12, 10), (None, day(2024, 1, 1), 1, 8, 10)], B.BOOKS_SCHEMA))

    # Later a booked receipt is sent again, an arrival of January is logged at last, and the price changes.
    later = first[:3] + [(1, day(2024, 1, 5), 10, at(2024, 2, 9)), (4, day(2024, 1, 7), 8, at(2024, 1, 8)), (5, day(2024, 2, 2), 7, at(2024, 2, 2))]
    dearer = spark.createDataFrame([("Donut", 11)], PRICES_SCHEMA)
    commit = B.BatchStore.commit

    def stopped(*_):
        raise InterruptedError

    monkeypatch.setattr(B.BatchStore, "commit", stopped)
    with pytest.raises(InterruptedError):
        B.close_months(*made_up(spark, later), dearer, store, day(2024, 3, 1))
    monkeypatch.setattr(B.BatchStore, "commit", commit)
    february = [(day(2024, 2, 1), day(2024, 1, 1), 2, 20, 22), (day(2024, 2, 1), day(2024, 2, 1), 1, 7, 11)]
    want = rows(spark.createDataFrame([january, undated, *february], B.BOOKS_SCHEMA))
    assert rows(B.close_months(*made_up(spark, later), dearer, store, day(2024, 3, 1))) == want
    assert rows(B.close_months(*made_up(spark, later), prices, store, day(2024, 3, 20))) == want


def test_empty_tables(spark, scratch_dir):
    empty = [spark.createDataFrame([], s) for s in (RECEIPTS_SCHEMA, ARRIVALS_SCHEMA, PRICES_SCHEMA)]
    assert B.close_months(*empty, os.path.join(scratch_dir, "books")).collect() == []
