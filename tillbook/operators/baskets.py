"""Which products are bought together: frequent sets of any size and the rules they give."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(fact: DataFrame) -> DataFrame:
    """``transaction_id, items``: the different products of each receipt; receipts without a mapped product are left out."""
    sold = fact.filter(F.col("product_name").isNotNull())
    return sold.groupBy("transaction_id").agg(F.collect_set("product_name").alias("items"))


def basket_rules(sets: DataFrame, share: str = "0.01") -> DataFrame:
    """``antecedent, consequent, receipts, confidence, lift`` for each frequent set of ``items`` and each product in it.

    A set is frequent if at least ``share`` of all baskets hold it.  Sets grow from single
    products by their patterns: every task sees the baskets of its own products only, merged
    into trees, so no set is counted that has an infrequent part.
    """
    total = sets.count()
    least = math.ceil(total * Decimal(share))
    if total == 0:
        return sets.sparkSession.createDataFrame([], "antecedent array<string>, consequent string, receipts long, confidence double, lift double")
    # Half a basket below the limit, so that rounding can't exclude a set that just reaches it.
    model = FPGrowth(itemsCol="items", minSupport=max(0.0, (least - 0.5) / total)).fit(sets)
    frequent = model.freqItemsets.select(F.array_sort("items").alias("items"), "freq").checkpoint()
    product = F.explode("items").alias("consequent")
    rules = frequent.filter(F.size("items") > 1).select("items", product, F.col("freq").alias("receipts"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    known = frequent.select(F.col("items").alias("antecedent"), F.col("freq").alias("_with_antecedent"))
    single = frequent.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("_with_consequent"))
    confidence = F.col("receipts") / F.col("_with_antecedent")
    return rules.join(known, "antecedent").join(single, "consequent").select(
        "antecedent", "consequent", "receipts", confidence.alias("confidence"), (confidence / (F.col("_with_consequent") / total)).alias("lift")
    )
