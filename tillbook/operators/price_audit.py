"""Payment differences that remain once unlisted items have the prices at which they were really sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.sizing import bounded_broadcast


def completed_price_list(price_ids: DataFrame, implied: DataFrame) -> DataFrame:
    """``product_name, price, product_id, implied``: the numbered price list and the unlisted items that were sold."""
    listed = price_ids.select("product_name", "price", "product_id", F.lit(False).alias("implied"))
    sold = implied.select("product_name", F.col("unit_price").alias("price"), F.lit(None).cast("long").alias("product_id"), F.lit(True).alias("implied"))
    return listed.unionByName(sold)


def audited_receipts(lines: DataFrame, implied: DataFrame) -> DataFrame:
    """Each receipt with the items it should have been paid for, and what they cost.

    ``lines`` are priced line items with ``total_bayar``, ``implied`` gives unlisted items a
    ``unit_price``.  ``items`` holds name, price and quantity, lines of the same name put
    together; unlisted lines named '' are left out.  ``priced`` tells whether every item has a price.
    """
    sold = implied.select(F.col("product_name").alias("_item"), F.col("unit_price").alias("_sold_at"))
    listed = F.col("product_id").isNotNull()
    # The condition on the left side keeps listed lines, which need no other price, out of the match.
    match = (F.col("_item") == F.col("product_name")) & ~listed
    price = F.when(listed, F.col("unit_price")).otherwise(F.col("_sold_at"))
    counts = listed | ~F.col("product_name").eqNullSafe("")
    item = F.struct(F.col("product_name").alias("name"), "price", "quantity", (~listed).alias("implied"))
    receipts = (
        lines.join(bounded_broadcast(sold), match, "left")
        .withColumn("price", price)
        .groupBy("transaction_id", "total_bayar", "product_name", "product_id", "price")
        .agg(F.sum("quantity").alias("quantity"))
        .groupBy("transaction_id", "total_bayar")
        .agg(F.collect_list(F.when(counts, item)).alias("items"))
    )

    def cost(only_implied: bool) -> Column:
        chosen = F.filter("items", lambda i: i["implied"]) if only_implied else F.col("items")
        return F.aggregate(chosen, F.lit(0).cast("long"), lambda total, i: total + F.coalesce(i["price"], F.lit(0)) * i["quantity"])

    return receipts.select(
        "*", cost(False).alias("total"), cost(True).alias("implied_total"), F.forall("items", lambda i: i["price"].isNotNull()).alias("priced")
    )


def true_differences(receipts: DataFrame) -> DataFrame:
    """Rows of :func:`audited_receipts` that are priced and were paid with another amount, with the ``difference``."""
    known = receipts.filter(F.col("priced") & (F.col("total_bayar") != F.col("total")))
    return known.withColumn("difference", F.col("total_bayar") - F.col("total"))


def difference_causes(receipts: DataFrame, menu: DataFrame) -> DataFrame:
    """``transaction_id, difference, cause, product_name, charged_as, units``: the smallest mistakes that explain a difference.

    A mistake concerns some units of one item: they were missed, charged twice (doubled) or
    charged as another item of the ``menu`` (product_name, price; one row per name).  Each of
    them changes the payment by a fixed amount per unit, so the units follow by division.  All
    mistakes with the fewest units are returned; a receipt that none explains has one row
    with NULLs.  ``receipts`` come from :func:`true_differences`.
    """
    menu = menu.filter(F.col("price").isNotNull())
    # One sorted list of the different prices; names join later, only where one is needed.
    prices = menu.agg(F.sort_array(F.collect_set("price")).alias("p")).scalar()

    def mistakes(item: Column) -> Column:
        def change(cause: str, per_unit: Column, charged: Column) -> Column:
            units = F.when(F.try_mod(F.col("difference"), per_unit) == 0, F.try_divide(F.col("difference"), per_unit).cast("long"))
            return F.struct(units.alias("units"), F.lit(cause).alias("cause"), item["name"].alias("name"), charged.alias("charged"))

        none = F.lit(None).cast("long")
        swapped = F.transform(F.col("_prices"), lambda p: change("swapped", p - item["price"], p))
        all_changes = F.concat(F.array(change("missed", -item["price"], none), change("doubled", item["price"], none)), swapped)
        return F.filter(all_changes, lambda m: m["units"].between(1, item["quantity"]))

    found = receipts.withColumn("_prices", prices).withColumn("_found", F.flatten(F.transform("items", mistakes)))
    fewest = F.array_min(F.transform("_found", lambda m: m["units"]))
    smallest = found.withColumn("_fewest", fewest).select(
        "transaction_id", "difference", F.explode_outer(F.filter("_found", lambda m: m["units"] == F.col("_fewest"))).alias("m")
    )
    names = menu.select(F.col("product_name").alias("charged_as"), F.col("price").alias("_charged"))
    return smallest.join(bounded_broadcast(names), F.col("m.charged") == F.col("_charged"), "left").select(
        "transaction_id", "difference", "m.cause", F.col("m.name").alias("product_name"), "charged_as", "m.units"
    )
