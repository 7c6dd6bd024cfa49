"""Monthly books: receipts booked by the month in which they reach the head office, closed month by month.

A receipt belongs to the month of its first arrival, or to its sale month if that is later.
When a month has ended, its receipts are written to the store and its totals are taken from
them; from then on they are read, never computed or written again.  What arrives later is
booked in the month of its arrival, as an adjustment of its sale month.

The store keeps the number of every booked receipt, so each is booked exactly once, whatever
is delivered again or logged late.  A run's tables count only once its log entry is written, and
every run writes to folders of its own: a run that stopped leaves nothing behind that is read,
and the next one books the same receipts again.
"""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.operators import items as I
from tillbook.operators.history import first_arrivals
from tillbook.plans import stages
from tillbook.plans.incremental import BatchStore
from tillbook.plans.stages_sql import with_stages
from tillbook.sources.store import checkpoint_root
from tillbook.sources.tables import read_source

ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("book_month", T.DateType()),
        T.StructField("sale_month", T.DateType()),
        T.StructField("recorded", T.LongType()),
        T.StructField("system", T.LongType()),
    ]
)
BOOKS_SCHEMA = T.StructType(
    [
        T.StructField("book_month", T.DateType()),
        T.StructField("sale_month", T.DateType()),
        T.StructField("receipts", T.LongType()),
        T.StructField("recorded_total", T.LongType()),
        T.StructField("system_total", T.LongType()),
    ]
)


def closed_through(store: BatchStore) -> datetime.date | None:
    """First day of the last closed month; runs are named after the last month that they closed."""
    return max((datetime.date.fromisoformat(name[:10]) for name in store.committed_ids()), default=None)


def book_entries(receipts: DataFrame, arrivals: DataFrame, prices: DataFrame, first_open: datetime.date | None = None) -> DataFrame:
    """Each receipt with its book month, sale month, recorded payment and value by the price list.

    Copies of a receipt count once.  Without a known arrival, the book month is NULL; no receipt
    is booked before ``first_open``.
    """
    fact = I.sales_lines_full(I.line_items(receipts, prices, I.STAGED, keep=("tanggal", "total_bayar"), with_ids=False))
    totals = fact.groupBy("transaction_id", "tanggal", "total_bayar_kasir").agg(F.sum("subtotal_sistem").alias("system"))
    arrived, sold = (F.trunc(F.col(c).cast("date"), "month") for c in ("arrived_at", "tanggal"))
    return totals.join(first_arrivals(arrivals), "transaction_id", "left").select(
        "transaction_id",
        F.when(arrived.isNotNull(), F.greatest(arrived, sold, F.lit(first_open).cast("date"))).alias("book_month"),
        sold.alias("sale_month"),
        F.col("total_bayar_kasir").alias("recorded"),
        "system",
    )


def book_totals(entries: DataFrame) -> DataFrame:
    """Receipts and both totals per book month and sale month."""
    return entries.groupBy("book_month", "sale_month").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("recorded").alias("recorded_total"),
        F.sum("system").alias("system_total"),
    )


def close_months(
    receipts: DataFrame, arrivals: DataFrame, prices: DataFrame, store_dir: str, as_of: datetime.date | None = None
) -> DataFrame:
    """Close every month that ended before ``as_of`` and return the books, open months included.

    ``as_of`` is the day of the latest arrival if not given.  Months that are closed already stay as they are,
    also under a new price list.  Open months, and receipts that have not arrived, are
    computed anew in each run.  One run at a time may write to a store.
    """
    spark = receipts.sparkSession
    checkpoint_root(spark)
    store = BatchStore(spark, store_dir)
    today = as_of or arrivals.agg(F.max("arrived_at").cast("date")).first()[0]
    last = closed_through(store)
    first_open = last and (last + datetime.timedelta(days=31)).replace(day=1)

    booked = store.table("entries", ENTRIES_SCHEMA).select("transaction_id")
    unbooked = I.distinct_receipts(receipts).join(booked, "transaction_id", "left_anti")
    entries = book_entries(unbooked, arrivals, prices, first_open).checkpoint()
    ended = (today.replace(day=1) - datetime.timedelta(days=1)).replace(day=1) if today else None
    if ended and (last is None or ended > last):
        run = f"{ended.isoformat()}-{uuid.uuid4().hex}"
        store.write("entries", run, entries.filter(F.col("book_month") <= F.lit(ended)))
        store.write("books", run, book_totals(store.batch("entries", run)).coalesce(1))
        store.commit(run)
        last = ended
    still_open = entries if last is None else entries.filter(F.col("book_month").isNull() | (F.col("book_month") > F.lit(last)))
    return store.table("books", BOOKS_SCHEMA).unionByName(book_totals(still_open))


def monthly_books(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The books of ``base_dir``, kept in ``store_dir``; without it, all months are closed in a new store."""
    return close_months(
        stages.receipts(spark, base_dir),
        read_source(spark, base_dir, "receipt_arrivals"),
        stages.prices(spark, base_dir),
        store_dir or os.path.join(checkpoint_root(spark), f"monthly-books-{uuid.uuid4().hex}"),
    )


MONTHLY_BOOKS_SQL = with_stages(
    """SELECT CASE WHEN arrived IS NOT NULL THEN greatest(arrived, sale_month) END AS book_month, sale_month,
       count(*) AS receipts, CAST(sum(recorded) AS BIGINT) AS recorded_total, CAST(sum(system) AS BIGINT) AS system_total
FROM (
    SELECT transaction_id, CAST(date_trunc('month', any_value(tanggal)) AS DATE) AS sale_month,
           any_value(total_bayar_kasir) AS recorded, sum(subtotal_sistem) AS system
    FROM staged_fact GROUP BY transaction_id
)
LEFT JOIN (
    SELECT transaction_id, CAST(date_trunc('month', min(arrived_at)) AS DATE) AS arrived
    FROM receipt_arrivals GROUP BY transaction_id
) USING (transaction_id)
GROUP BY 1, 2"""
)
