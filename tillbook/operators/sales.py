"""Sales reports over line items and the fact table.

All are partial-then-final aggregates (Spark combines map-side, so a hot
product or the corporate member account costs one row per task before the
shuffle).  Rankings use ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k merged in one small step, never a global sort.

Ties break by name ascending with NULL last, spelled out explicitly because
engines differ in where they put NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import is_blank_name, is_named, member_key, normalize_name
from tillbook.operators.keys import default_bucket_count, group_starts, range_bounds
from tillbook.sources.store import checkpoint_root


def _ranked(df: DataFrame, value: str, name: str, k: int) -> DataFrame:
    return df.orderBy(F.col(value).desc_nulls_last(), F.col(name).asc_nulls_last()).limit(k)


def product_revenue(fact: DataFrame) -> DataFrame:
    """Units and system revenue per menu product, unmapped lines as one NULL group, highest revenue first."""
    agg = fact.groupBy("product_name").agg(
        F.sum("quantity").cast("bigint").alias("total_item_terjual"),
        F.sum("subtotal_sistem").cast("bigint").alias("total_pendapatan"),
    )
    return agg.orderBy(F.col("total_pendapatan").desc_nulls_last(), F.col("product_name").asc_nulls_last())


def product_revenue_mapped(lines: DataFrame) -> DataFrame:
    """Units and revenue per line name over mapped lines only (``Produk``, ``Total_Terjual``, ``Total_Penjualan``)."""
    agg = (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_name")
        .agg(
            F.sum("quantity").cast("bigint").alias("Total_Terjual"),
            F.sum(F.col("quantity") * F.col("unit_price")).cast("bigint").alias("Total_Penjualan"),
        )
        .withColumnRenamed("product_name", "Produk")
    )
    return agg.orderBy(F.col("Total_Penjualan").desc_nulls_last(), F.col("Produk").asc_nulls_last())


def best_seller(fact: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` products (NULL group competing) with the most units."""
    agg = fact.groupBy("product_name").agg(F.sum("quantity").cast("bigint").alias("total_item_terjual"))
    return _ranked(agg, "total_item_terjual", "product_name", k)


def best_seller_details(lines: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` line names with the most units, unmapped names competing under their own names."""
    agg = lines.groupBy(F.col("product_name").alias("Produk")).agg(
        F.sum("quantity").cast("bigint").alias("Total_Terjual")
    )
    return _ranked(agg, "Total_Terjual", "Produk", k)


def member_groups(df: DataFrame, value: F.Column, value_name: str, name_col: str = "member_name", shown: str = "member_name") -> DataFrame:
    """Group rows by member (case-insensitive), show the smallest spelling and sum ``value``."""
    return df.groupBy(member_key(name_col).alias("_member")).agg(
        F.min(name_col).alias(shown), F.sum(value).cast("bigint").alias(value_name)
    ).drop("_member")


def top_member(fact: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` members with the largest system-computed spend (``status_member`` 'Member')."""
    members = fact.filter(F.col("status_member") == F.lit("Member"))
    agg = member_groups(members, F.col("subtotal_sistem"), "total_belanja")
    return _ranked(agg, "total_belanja", "member_name", k)


def recorded_spend(receipts: DataFrame) -> DataFrame:
    """Per named customer (not NULL, not exactly ''): smallest spelling ``Nama`` and ``Total_Transaksi``.

    ``receipts`` must be deduplicated.
    """
    named = receipts.filter(is_named("member_name"))
    return member_groups(named, F.col("total_bayar"), "Total_Transaksi", shown="Nama")


def top_member_recorded(receipts: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` named customers with the largest recorded payments (NULL totals last)."""
    return _ranked(recorded_spend(receipts), "Total_Transaksi", "Nama", k)


def top_members_k(receipts: DataFrame, k: int = 10) -> DataFrame:
    """Ranked ``k`` named customers by recorded payments, with ``rank_no`` 1..k."""
    top = top_member_recorded(receipts, k)
    # At most k rows remain, so numbering them in one task is bounded.
    order = Window.orderBy(F.col("Total_Transaksi").desc_nulls_last(), F.col("Nama").asc_nulls_last())
    return top.select(F.row_number().over(order).cast("int").alias("rank_no"), "Nama", "Total_Transaksi")


def revenue_by_membership(fact: DataFrame) -> DataFrame:
    """Units and system revenue per (member status, product)."""
    return fact.groupBy("status_member", "product_name").agg(
        F.sum("quantity").cast("bigint").alias("total_item_terjual"),
        F.sum("subtotal_sistem").cast("bigint").alias("total_pendapatan"),
    )


def daily_product_sales(fact: DataFrame) -> DataFrame:
    """Units, system revenue and receipts per (sale date, product)."""
    return fact.groupBy("tanggal", "product_name").agg(
        F.sum("quantity").cast("bigint").alias("total_item_terjual"),
        F.sum("subtotal_sistem").cast("bigint").alias("total_pendapatan"),
        F.countDistinct("transaction_id").cast("bigint").alias("receipts"),
    )


def per_receipt(fact: DataFrame) -> DataFrame:
    """One row per receipt from the fact: its attributes, system total and mapped-line flag.

    The fact is partitioned by receipt after its dedup step, so this aggregate
    adds no shuffle.
    """
    return fact.groupBy(
        "transaction_id", "tanggal", "cashier_name", "member_name", "status_member", "total_bayar_kasir"
    ).agg(
        F.sum("subtotal_sistem").cast("bigint").alias("system_total"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.max(F.col("product_id").isNotNull()).alias("has_mapped"),
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Per calendar month: receipts, recorded payments, system value and walk-in receipts."""
    receipts = per_receipt(fact)
    return receipts.groupBy(F.trunc("tanggal", "month").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("total_bayar_kasir").cast("bigint").alias("recorded_total"),
        F.sum("system_total").cast("bigint").alias("system_total"),
        F.count(F.when(F.col("status_member") == F.lit("Non-Member"), 1)).alias("walk_in_receipts"),
    )


def totals_by_all_levels(fact: DataFrame) -> DataFrame:
    """Receipts, units and revenue by month, cashier and product, for every choice of these three.

    ``by_month``, ``by_cashier`` and ``by_product`` tell which are chosen; the others are NULL.
    Lines are summed once to the finest level.  A receipt counts there for each of its products and,
    separately, for one of them, so both counts add up on every level and no receipt
    has to be counted anew.
    """
    month, cashier = F.trunc("tanggal", "month").alias("sale_month"), normalize_name("cashier_name").alias("cashier")
    per_product = fact.groupBy("transaction_id", month, cashier, "product_name").agg(
        F.sum("quantity").alias("units"), F.sum("subtotal_sistem").alias("revenue")
    )
    first = F.row_number().over(Window.partitionBy("transaction_id").orderBy("product_name")) == 1
    finest = (
        per_product.withColumn("_first", first)
        .groupBy("sale_month", "cashier", "product_name")
        .agg(F.count(F.lit(1)).alias("_with_product"), F.count_if("_first").alias("_receipts"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    chosen = {by: F.grouping(c) == 0 for by, c in (("by_month", "sale_month"), ("by_cashier", "cashier"), ("by_product", "product_name"))}
    return finest.cube("sale_month", "cashier", "product_name").agg(
        *[flag.alias(by) for by, flag in chosen.items()],
        F.when(chosen["by_product"], F.sum("_with_product")).otherwise(F.sum("_receipts")).alias("receipts"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    ).select(*chosen, "sale_month", "cashier", "product_name", "receipts", "units", "revenue")


def member_summary(fact: DataFrame) -> DataFrame:
    """Per member (case-insensitive): receipts, recorded and system spend, first and last visit."""
    receipts = per_receipt(fact).filter(F.col("status_member") == F.lit("Member"))
    return receipts.groupBy(member_key("member_name").alias("_member")).agg(
        F.min("member_name").alias("member_name"),
        F.count(F.lit(1)).alias("receipts"),
        F.sum("total_bayar_kasir").cast("bigint").alias("recorded_spend"),
        F.sum("system_total").cast("bigint").alias("system_spend"),
        F.min("tanggal").alias("first_date"),
        F.max("tanggal").alias("last_date"),
    ).drop("_member")


def member_segments(receipts: DataFrame, scores: int = 5) -> DataFrame:
    """Each member with a score from 1 to ``scores`` for how recently, how often and for how much they bought.

    A score tells in which fifth (by default) of all members one stands: it grows with the number of
    members who have a strictly lower value.  Members with equal values score alike, and a
    missing value is the lowest.  ``receipts`` must be deduplicated.  Members are counted per
    value and added up over ranges of values, so no task sorts them all.
    """
    spark = receipts.sparkSession
    checkpoint_root(spark)
    known = (
        receipts.filter(~is_blank_name("member_name"))
        .groupBy(member_key("member_name").alias("_member"))
        .agg(
            F.min("member_name").alias("member_name"),
            F.unix_date(F.max("tanggal")).cast("bigint").alias("recency"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("total_bayar").alias("spend"),
        )
        .fillna(-(1 << 62), ["recency", "spend"])
        .checkpoint()
    )
    members, result = known.count(), known
    for measure in ("recency", "frequency", "spend"):
        counts = known.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
        lower = group_starts(counts, measure, "_n", range_bounds(known, measure, default_bucket_count(spark)))
        score = F.expr(f"cast(1 + ({scores} * _group_start) div {max(members, 1)} as int)").alias(f"{measure}_score")
        result = result.join(lower.select(measure, score), measure)
    return result.select("member_name", "recency_score", "frequency_score", "spend_score")


def nonpositive_payments(fact: DataFrame) -> DataFrame:
    """Receipts recorded with a zero or negative payment, with their system value."""
    receipts = per_receipt(fact.filter(F.col("total_bayar_kasir") <= 0))
    return receipts.select(
        "transaction_id",
        "tanggal",
        "cashier_name",
        "member_name",
        F.col("total_bayar_kasir").alias("total_bayar"),
        "system_total",
    )


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """How many receipts have each number of lines, with their units."""
    per = lines.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units")
    )
    return per.groupBy(F.col("lines").cast("bigint").alias("lines")).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("units").cast("bigint").alias("units")
    )


def product_pairs(fact: DataFrame) -> DataFrame:
    """Receipts containing each unordered pair of different mapped products.

    Pairs are formed inside one receipt from its set of mapped product names,
    which is bounded by the menu size; the pair counts are then a normal
    partial-then-final aggregate.
    """
    sets = (
        fact.filter(F.col("product_name").isNotNull())
        .groupBy("transaction_id")
        .agg(F.array_sort(F.collect_set("product_name")).alias("_names"))
    )
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("_names"),
                    lambda a, i: F.transform(
                        F.slice(F.col("_names"), i + 2, F.greatest(F.size(F.col("_names")) - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("product_a"), b.alias("product_b")),
                    ),
                )
            )
        ).alias("_pair")
    )
    return pairs.groupBy(F.col("_pair.product_a").alias("product_a"), F.col("_pair.product_b").alias("product_b")).agg(
        F.count(F.lit(1)).alias("receipts")
    )


def cashier_daily_takings(receipts: DataFrame) -> DataFrame:
    """Per (normalized cashier, sale date): receipts, recorded takings, NULL payments, refunds.

    Copies are removed on a narrow projection (receipt, cashier, date,
    payment), which Spark combines map-side.
    """
    unique = receipts.select(
        "transaction_id",
        F.lower(F.trim("cashier_name")).alias("cashier"),
        "tanggal",
        "total_bayar",
    ).dropDuplicates(["transaction_id"])
    return unique.groupBy("cashier", "tanggal").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("total_bayar").cast("bigint").alias("recorded_total"),
        F.count(F.when(F.col("total_bayar").isNull(), 1)).alias("null_payments"),
        F.count(F.when(F.col("total_bayar") < 0, 1)).alias("refunds"),
    )


def ordered_listing(df: DataFrame, keys: list[str]) -> DataFrame:
    """The whole table sorted ascending on ``keys`` (for viewing a stage in a stable order).

    Spark range-partitions by the keys and sorts each range, so the sort is
    spread over the cluster; apply it only to final output.
    """
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
