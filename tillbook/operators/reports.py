"""Data-quality and profile reports over customers, the menu, receipts and the ledger."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.flags import standardized_flag
from tillbook.functions.items import QUANTITY_SUFFIX, parsed_name
from tillbook.functions.text import is_blank_name, member_key
from tillbook.operators.cleaning import price_list_ids, standardize_flag
from tillbook.operators.items import INPLACE, STAGED, ItemRules, distinct_receipts, split_items


def flag_profile(customers: DataFrame) -> DataFrame:
    """Customers per raw flag value (exact, NULL one group) with the value it standardizes to."""
    counts = customers.groupBy("member_flag").agg(F.count(F.lit(1)).alias("customers"))
    return counts.select("member_flag", standardized_flag("member_flag").alias("standardized_flag"), "customers")


def flag_ledger_conflicts(customers: DataFrame, points: DataFrame) -> DataFrame:
    """Customers flagged 'No' who are in the ledger, and 'Yes' who are not (names ignoring case)."""
    clean = standardize_flag(customers).withColumn("_member", member_key("nama"))
    ledger = points.select(member_key("member_name").alias("_member")).distinct()
    in_ledger = clean.filter(F.col("member_flag") == F.lit("No")).join(ledger, "_member", "left_semi")
    not_in_ledger = clean.filter(F.col("member_flag") == F.lit("Yes")).join(ledger, "_member", "left_anti")
    cols = ["customer_id", "nama", "member_flag"]
    return in_ledger.select(*cols, F.lit("no_but_in_ledger").alias("conflict")).unionByName(
        not_in_ledger.select(*cols, F.lit("yes_but_not_in_ledger").alias("conflict"))
    )


def price_list_duplicates(prices: DataFrame) -> DataFrame:
    """Normalized menu names held by two or more rows, with their price spread and the price used."""
    ids = price_list_ids(prices)
    agg = ids.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min(F.struct("product_id", "price")).alias("_first"),
    )
    return agg.filter(F.col("price_rows") >= 2).select(
        "product_name", "price_rows", "min_price", "max_price", F.col("_first.price").alias("used_price")
    )


def duplicate_receipts(receipts: DataFrame) -> DataFrame:
    """Receipt numbers delivered more than once, with their number of copies."""
    counts = receipts.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") > 1)


def membership_status_report(receipts: DataFrame) -> DataFrame:
    """One row per receipt: its member name and member / walk-in status."""
    from tillbook.operators.cleaning import membership_status

    unique = receipts.select("transaction_id", "member_name").dropDuplicates(["transaction_id"])
    return unique.select("transaction_id", "member_name", membership_status("member_name").alias("status_member"))


def unmapped_token_counts(lines: DataFrame) -> DataFrame:
    """Per unmapped line name: lines, units and receipts."""
    return (
        lines.filter(F.col("product_id").isNull())
        .groupBy("product_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.countDistinct("transaction_id").alias("receipts"),
        )
    )


def units_by_rule_variant(receipts: DataFrame, staged: ItemRules = STAGED, inplace: ItemRules = INPLACE) -> DataFrame:
    """Units per line name under the staged and the in-place rules, side by side.

    Merging lines does not change units per final name, so both variants are
    computed from one explode of the deduplicated receipts; the two name
    columns are stacked and summed in a single aggregate.
    """
    tokens = split_items(distinct_receipts(receipts))
    qty = F.coalesce(F.regexp_substr("raw_part", F.lit(QUANTITY_SUFFIX)).cast("bigint"), F.lit(1).cast("bigint"))
    both = tokens.select(
        staged.namer(parsed_name("raw_part", staged.suffix)).alias("_staged"),
        inplace.namer(parsed_name("raw_part", inplace.suffix)).alias("_inplace"),
        qty.alias("_q"),
    )
    stacked = both.select(
        F.explode(
            F.array(
                F.struct(F.col("_staged").alias("product_name"), F.col("_q").alias("s"), F.lit(0).cast("bigint").alias("i")),
                F.struct(F.col("_inplace").alias("product_name"), F.lit(0).cast("bigint").alias("s"), F.col("_q").alias("i")),
            )
        ).alias("_v")
    )
    agg = stacked.groupBy(F.col("_v.product_name").alias("product_name")).agg(
        F.sum("_v.s").cast("bigint").alias("staged_units"), F.sum("_v.i").cast("bigint").alias("inplace_units")
    )
    return agg.withColumn("difference", (F.col("staged_units") - F.col("inplace_units")).cast("bigint"))


def member_name_variants(receipts: DataFrame, points: DataFrame) -> DataFrame:
    """Names spelled in more than one exact way across receipts and the ledger (case-insensitive groups)."""
    receipt_names = (
        receipts.select("transaction_id", "member_name")
        .dropDuplicates(["transaction_id"])
        .filter(~is_blank_name("member_name"))
        .select("member_name", F.lit(1).alias("_r"), F.lit(0).alias("_l"))
    )
    ledger_names = points.filter(~is_blank_name("member_name")).select(
        "member_name", F.lit(0).alias("_r"), F.lit(1).alias("_l")
    )
    agg = receipt_names.unionByName(ledger_names).groupBy(member_key("member_name").alias("_member")).agg(
        F.min("member_name").alias("member_name"),
        F.countDistinct("member_name").alias("spellings"),
        F.sum("_r").cast("bigint").alias("receipt_rows"),
        F.sum("_l").cast("bigint").alias("ledger_rows"),
    )
    return agg.filter(F.col("spellings") >= 2).drop("_member")


QUALITY_METRICS = (
    "rows",
    "receipts",
    "repeated_rows",
    "null_items_text",
    "null_total_bayar",
    "null_tanggal",
    "walk_in",
    "quoted_text",
    "empty_tokens",
    "unmapped_lines",
    "mismatched",
    "unvalidated",
)


def receipt_quality_report(receipts: DataFrame, lines: DataFrame, sep: str = "|", quote: str = '"') -> DataFrame:
    """Twelve data-quality measures of the receipts and their parsed lines, one row each.

    ``lines`` are staged line items (with receipt attributes and prices).
    Each source is reduced to one partial row; the partial rows are combined
    by a union and a global aggregate, then turned into (metric, value) rows.
    """
    raw = receipts.agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("transaction_id").alias("receipts")
    )
    text = F.col("items_text")
    pieces = F.split(F.translate(text, quote, ""), re.escape(sep), -1)
    empty = F.coalesce(F.size(F.filter(pieces, lambda p: F.trim(p) == F.lit(""))), F.lit(0))
    unique = receipts.dropDuplicates(["transaction_id"])
    per_receipt = unique.agg(
        F.count(F.when(text.isNull(), 1)).alias("null_items_text"),
        F.count(F.when(F.col("total_bayar").isNull(), 1)).alias("null_total_bayar"),
        F.count(F.when(F.col("tanggal").isNull(), 1)).alias("null_tanggal"),
        F.count(F.when(is_blank_name("member_name"), 1)).alias("walk_in"),
        F.count(F.when(F.instr(text, quote) > 0, 1)).alias("quoted_text"),
        F.sum(empty).alias("empty_tokens"),
    )
    receipt_lines = lines.groupBy("transaction_id", "total_bayar").agg(
        F.count(F.when(F.col("product_id").isNull(), 1)).alias("_unmapped"),
        F.sum(F.coalesce(F.col("unit_price"), F.lit(0)) * F.col("quantity")).alias("_system"),
        F.max(F.col("product_id").isNotNull()).alias("_has_mapped"),
    )
    line_part = receipt_lines.agg(
        F.sum("_unmapped").alias("unmapped_lines"),
        F.count(F.when((F.col("total_bayar") - F.col("_system")) != 0, 1)).alias("mismatched"),
        F.count(F.when(~F.col("_has_mapped"), 1)).alias("unvalidated"),
    )
    parts = raw.unionByName(per_receipt, allowMissingColumns=True).unionByName(line_part, allowMissingColumns=True)
    one = parts.agg(*[F.max(c).cast("bigint").alias(c) for c in QUALITY_METRICS if c != "repeated_rows"])
    one = one.withColumn("repeated_rows", F.col("rows") - F.col("receipts"))
    return one.unpivot([], list(QUALITY_METRICS), "metric", "value")
