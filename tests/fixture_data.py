"""A small point-of-sale data set, made up for the tests, with its odd cases.

Receipts cover quotes, repeated names on one receipt, partly and wholly
unmapped items, walk-in names (NULL, '', spaces), a NULL text, an empty
token and a NULL payment.
"""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from tillbook.sources.schemas import CUSTOMERS_SCHEMA, POINTS_SCHEMA, PRICES_SCHEMA, RECEIPTS_SCHEMA

PRICES = [
    (" Latte ", 25000),
    ("ICED LATTE", 28000),
    ("Mocha", 30000),
    ("Donut", 12050),
    ("Muffin", 15000),
    ("Bagel", 18000),
]

POINTS = [("Ani", 1400), ("Budi", 700), ("Budi", 760), ("Dewi", 50)]

DAY = datetime.date(2024, 1, 1)

RECEIPTS = [
    (1, DAY, "Sari", "Ani", '"Latte x2 | Donut | Donut"', 74100),
    (2, DAY, "Sari", "ani", "Mocha x 1|Muffin 3", 76000),
    (3, DAY, "Sari", "Budi", "Iced  Latte X2 | Matcha 1", 76000),
    (4, DAY, "Tono", None, "Latte | Latte large 2", 75000),
    (5, DAY, "Tono", "", "hot Mocha 2", 60000),
    (6, DAY, "Tono", "  ", "Matcha 9", 180000),
    (7, DAY, "Tono", "Budi", None, 0),
    (8, DAY, "Tono", "Citra", "Donut|", None),
]

CUSTOMERS = [
    (0, "Test", "0800", "y"),
    (1, "Ani", "0811", "Y"),
    (2, "Budi", "0812", "yes"),
    (3, "Citra", "0813", "n"),
    (4, "Dewi", "0814", "NO"),
    (5, "Eko", "0815", "unknown"),
    (6, "Fajar", "0816", " y"),
    (7, "Gita", "0817", None),
]


def tables(spark: SparkSession):
    """(customers, prices, receipts, points) DataFrames with the declared schemas."""
    return (
        spark.createDataFrame(CUSTOMERS, CUSTOMERS_SCHEMA),
        spark.createDataFrame(PRICES, PRICES_SCHEMA),
        spark.createDataFrame(RECEIPTS, RECEIPTS_SCHEMA),
        spark.createDataFrame(POINTS, POINTS_SCHEMA),
    )


def write_tables(spark: SparkSession, folder: str) -> str:
    """Store the tables as ``<folder>/<name>.parquet`` and return ``folder``."""
    customers, prices, receipts, points = tables(spark)
    for name, df in (
        ("shop_customers", customers),
        ("price_list", prices),
        ("receipts", receipts),
        ("member_points", points),
    ):
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
