"""Learned views of the sales history, each taking ``(spark, base_dir)``.

Their outputs are not fixed by a reference answer; tests check them by
back-testing (forecast), held-out accuracy (name matcher), a brute-force
recount (its cross-validated report) and exact recounts (anomaly scores).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import insights as N
from tillbook.operators import items as I
from tillbook.operators.cleaning import price_list_ids, product_lookup
from tillbook.operators.price_history import price_changes, unit_payments
from tillbook.operators.returning import return_probabilities
from tillbook.operators.sales import per_receipt
from tillbook.operators.sizing import bounded_broadcast
from tillbook.plans import stages


def parsed_spellings(receipts: DataFrame, prices: DataFrame) -> DataFrame:
    """Per line of the deduplicated receipts: its leniently parsed name and the menu product it maps to."""
    tokens = I.parse_items(I.split_items(I.distinct_receipts(receipts)), I.STAGED.suffix)
    named = tokens.select(
        F.col("product_name").alias("parsed_name"),
        I.STAGED.namer(F.col("product_name")).alias("_line"),
        "quantity",
    )
    menu = product_lookup(price_list_ids(prices)).select(F.col("product_name").alias("_line"), F.lit(True).alias("_mapped"))
    mapped = named.join(bounded_broadcast(menu), "_line", "left")
    return mapped.select("parsed_name", F.when(F.col("_mapped"), F.col("_line")).alias("product"), "quantity")


def daily_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per product for each of the next 14 days after the last sale date."""
    return N.demand_forecast(stages.staged_fact(spark, base_dir, keep=("tanggal",)))


def product_name_matcher(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unmapped line names with the menu product they most resemble, learned from names that mapped."""
    spellings = N.spelling_table(parsed_spellings(stages.receipts(spark, base_dir), stages.prices(spark, base_dir)))
    return N.name_matcher(spellings)


def product_name_matcher_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per menu product, how often the name matcher recovers its spellings when they are held out."""
    spellings = N.spelling_table(parsed_spellings(stages.receipts(spark, base_dir), stages.prices(spark, base_dir)))
    return N.matcher_accuracy(spellings)


def payment_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt and cashier scores for unusual payment differences."""
    receipts = per_receipt(stages.staged_fact(spark, base_dir)).withColumnRenamed("total_bayar_kasir", "total_bayar")
    return N.payment_anomaly_scores(receipts)


def member_return_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each member was to buy again within the last 30 days, judged on the day before them."""
    return return_probabilities(stages.unique_receipts(spark, base_dir))


def price_change_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The days on which each item's price changed, by the payments of receipts with a single item."""
    lines = stages.staged_lines(spark, base_dir, with_ids=False, keep=("tanggal", "total_bayar"))
    return price_changes(unit_payments(lines))
