"""From free-text receipts to priced line items.

Plan shape (one wide shuffle for the whole chain, two for large inputs):

* copies of a receipt are dropped with ``dropDuplicates`` on the receipt
  number; Spark combines copies map-side before the shuffle, so even a
  receipt re-sent millions of times reaches one task as a handful of rows;
* many receipts are then dealt to tasks of bounded size, because their lines
  and whatever is summed per receipt later are grouped in memory;
* the text is split with one ``posexplode_outer`` (no recursion) and every
  token is parsed with JVM regular expressions;
* repeats of a parsed name on one receipt are merged by an aggregate on
  (receipt, name), which reuses the receipt partitioning of the dedup step;
* names are mapped to menu names with one ``when`` chain, dense line ids are
  added by :mod:`tillbook.operators.keys`, and product ids come from a
  size-checked broadcast of the menu.

Receipt attributes (date, cashier, member, payment) travel with the tokens,
so the fact table needs no join back to the receipts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.items import (
    LENIENT_SUFFIX,
    STRICT_SUFFIX,
    canonical_contains,
    canonical_prefix,
    parsed_name,
    parsed_quantity,
)
from tillbook.operators.cleaning import membership_status, price_list_ids, product_lookup
from tillbook.operators.keys import default_bucket_count, group_starts, ids_from_starts, range_bounds
from tillbook.operators.sizing import bounded_broadcast, in_bounded_parts

RECEIPT_KEY = "transaction_id"
# Receipt columns carried onto every line item.
RECEIPT_ATTRS = ("tanggal", "cashier_name", "member_name", "total_bayar")


@dataclass(frozen=True)
class ItemRules:
    """How tokens become line names: a parser (quantity ending) and a naming rule."""

    label: str
    suffix: str
    namer: Callable[[Column], Column]


# The staged rules: lenient parsing, substring naming.
STAGED = ItemRules("staged", LENIENT_SUFFIX, canonical_contains)
# The in-place rules: strict parsing, prefix naming.
INPLACE = ItemRules("inplace", STRICT_SUFFIX, canonical_prefix)


def distinct_receipts(receipts: DataFrame, key: str = RECEIPT_KEY) -> DataFrame:
    """One row per receipt number; re-sent copies are identical, so any copy serves."""
    return receipts.dropDuplicates([key])


def receipts_to_group(receipts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per receipt number with its text and ``keep``, in tasks small enough to group the lines in memory."""
    unique = distinct_receipts(receipts.select(RECEIPT_KEY, *keep, "items_text"))
    return in_bounded_parts(unique, RECEIPT_KEY, receipts.count())


def split_items(
    receipts: DataFrame,
    text_col: str = "items_text",
    sep: str = "|",
    quote: str = '"',
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per ``sep``-separated token: ``transaction_id, *keep, pos, raw_part``.

    Quotes are removed from the whole text first, then each piece is trimmed
    of spaces.  Empty pieces (after a trailing separator) are kept as ''.  A
    NULL text yields one row with pos 1 and a NULL token.
    """
    cleaned = F.translate(F.col(text_col), quote, "")
    pieces = F.split(cleaned, re.escape(sep), -1)
    exploded = receipts.select(RECEIPT_KEY, *keep, F.posexplode_outer(pieces).alias("_pos", "_piece"))
    return exploded.select(
        RECEIPT_KEY,
        *keep,
        (F.coalesce(F.col("_pos"), F.lit(0)) + 1).cast("int").alias("pos"),
        F.trim(F.col("_piece")).alias("raw_part"),
    )


def parse_items(tokens: DataFrame, suffix: str, token_col: str = "raw_part") -> DataFrame:
    """Add ``product_name`` and ``quantity`` parsed from each token; drops the token."""
    return tokens.withColumn("product_name", parsed_name(token_col, suffix)).withColumn(
        "quantity", parsed_quantity(token_col)
    ).drop(token_col)


def parse_items_strict(tokens: DataFrame) -> DataFrame:
    return parse_items(tokens, STRICT_SUFFIX)


def parse_items_lenient(tokens: DataFrame) -> DataFrame:
    return parse_items(tokens, LENIENT_SUFFIX)


def merge_items(items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Merge repeats of one parsed name on one receipt: quantities summed, first position kept.

    ``keep`` columns are receipt attributes (equal on all lines of a receipt).
    """
    # Receipt attributes are grouping keys (they are functions of the receipt), which
    # keeps the aggregation buffers fixed-width and the aggregate hash-based.
    return items.groupBy(RECEIPT_KEY, "product_name", *keep).agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.min("pos").alias("first_pos"),
    )


def canonicalize(df: DataFrame, namer: Callable[[Column], Column], col: str = "product_name") -> DataFrame:
    """Rename ``col`` by a naming rule; NULL stays NULL."""
    return df.withColumn(col, namer(F.col(col)))


def map_product_ids(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join product ids (and prices) by exact name; unmatched lines keep NULL ids.

    ``lookup`` holds one row per name, so the row count never changes.
    """
    ids = lookup.filter(F.col("product_name").isNotNull()).select(
        F.col("product_name").alias("_menu_name"), "product_id", F.col("price").alias("unit_price")
    )
    # Null-safe equality (the menu has no NULL names, so matches are the same):
    # with a plain equi-join, a later filter on product_id would make Spark
    # infer "line name is not NULL" and push it below the merge, re-running
    # the parse and naming rules on every token.
    joined = lines.join(ids, lines["product_name"].eqNullSafe(ids["_menu_name"]), "left")
    return joined.drop("_menu_name")


def distinct_name_count(text_col: str, suffix: str, sep: str = "|", quote: str = '"') -> Column:
    """Number of merged lines a receipt text yields: its distinct parsed names.

    Uses the same split and parse as :func:`split_items` and
    :func:`parse_items`, evaluated on the text as an array (no explode); a
    NULL text yields one line.
    """
    text = F.col(text_col)
    pieces = F.split(F.translate(text, quote, ""), re.escape(sep), -1)
    names = F.transform(pieces, lambda piece: parsed_name(F.trim(piece), suffix))
    return F.when(text.isNull(), F.lit(1)).otherwise(F.size(F.array_distinct(names))).cast("bigint")


def named_lines(
    receipts: DataFrame,
    rules: ItemRules = STAGED,
    keep: tuple[str, ...] = RECEIPT_ATTRS,
) -> DataFrame:
    """Merged, renamed lines of deduplicated receipts (no ids yet).

    Columns: transaction_id, ``keep``..., product_name, quantity, first_pos.
    """
    tokens = split_items(receipts_to_group(receipts, keep), keep=keep)
    merged = merge_items(parse_items(tokens, rules.suffix), keep=keep)
    return canonicalize(merged, rules.namer)


def line_items(
    receipts: DataFrame,
    prices: DataFrame,
    rules: ItemRules = STAGED,
    n_buckets: int | None = None,
    keep: tuple[str, ...] = RECEIPT_ATTRS,
    with_ids: bool = True,
    price_ids: DataFrame | None = None,
) -> DataFrame:
    """Priced line items of deduplicated receipts under ``rules``.

    Columns: detail_id (when ``with_ids``), transaction_id, ``keep``...,
    product_name (line name after the naming rule), quantity, first_pos,
    product_id, unit_price.

    ``detail_id`` numbers lines 1, 2, ... by (transaction_id, first_pos).  The
    number of lines per receipt is known from its text alone, so the first id
    of each receipt comes from a narrow (receipt, line count) table; copies of
    a receipt collapse map-side in its ``distinct``.  One small job up front
    finds range bounds of the receipt numbers for that computation.  Reports
    that never show ``detail_id`` pass ``with_ids=False`` and skip all of it.
    ``price_ids`` is an already numbered menu (for example a stored stage);
    without it the menu is numbered from ``prices``.
    """
    numbered_menu = price_ids if price_ids is not None else price_list_ids(prices)
    lookup = bounded_broadcast(product_lookup(numbered_menu))
    if not with_ids:
        mapped = map_product_ids(named_lines(receipts, rules, keep), lookup)
        return mapped.select(RECEIPT_KEY, *keep, "product_name", "quantity", "first_pos", "product_id", "unit_price")

    spark = receipts.sparkSession
    bounds = range_bounds(receipts, RECEIPT_KEY, n_buckets or default_bucket_count(spark))
    # Receipts without a number never join their start below.  Filtering them
    # here too keeps both uses of ``sizes`` identical, so their shuffle is reused.
    sizes = (
        receipts.filter(F.col(RECEIPT_KEY).isNotNull())
        .select(RECEIPT_KEY, distinct_name_count("items_text", rules.suffix).alias("_n"))
        .distinct()
    )
    starts = group_starts(sizes, RECEIPT_KEY, "_n", bounds)

    unique = in_bounded_parts(distinct_receipts(receipts).join(starts, RECEIPT_KEY), RECEIPT_KEY, receipts.count())
    carried = (*keep, "_group_start")
    tokens = split_items(unique, keep=carried)
    merged = merge_items(parse_items(tokens, rules.suffix), keep=carried)
    named = canonicalize(merged, rules.namer)
    numbered = ids_from_starts(named, RECEIPT_KEY, "first_pos", "detail_id")
    mapped = map_product_ids(numbered, lookup)
    return mapped.select(
        "detail_id",
        RECEIPT_KEY,
        *keep,
        "product_name",
        "quantity",
        "first_pos",
        "product_id",
        "unit_price",
    )


def receipt_details(lines: DataFrame) -> DataFrame:
    """The line-item table: detail_id, transaction_id, product_name, quantity, product_id."""
    return lines.select("detail_id", RECEIPT_KEY, "product_name", "quantity", "product_id")


def unmapped_products(details: DataFrame) -> DataFrame:
    """Distinct line names that found no product (NULL and '' included)."""
    return details.filter(F.col("product_id").isNull()).select("product_name").distinct()


def sales_lines_full(lines: DataFrame) -> DataFrame:
    """The staged fact: every line, unmapped ones kept with NULL name/price and subtotal 0.

    Receipt attributes (and the member status, which needs the member name)
    appear when the line items were built with them; reports that need
    fewer build lighter line items.
    """
    mapped = F.col("product_id").isNotNull()
    have = set(lines.columns)
    ids = ["detail_id"] if "detail_id" in have else []
    attrs = [c for c in ("tanggal", "cashier_name", "member_name") if c in have]
    status = [membership_status("member_name").alias("status_member")] if "member_name" in have else []
    paid = [F.col("total_bayar").alias("total_bayar_kasir")] if "total_bayar" in have else []
    return lines.select(
        *ids,
        RECEIPT_KEY,
        *attrs,
        *status,
        "product_id",
        F.when(mapped, F.col("product_name")).alias("product_name"),
        F.col("unit_price").alias("harga_satuan"),
        "quantity",
        (F.coalesce(F.col("unit_price"), F.lit(0)) * F.col("quantity")).cast("bigint").alias("subtotal_sistem"),
        *paid,
    )


def sales_lines_matched(lines: DataFrame) -> DataFrame:
    """The in-place sales view: mapped lines only, subtotal = price x quantity (NULL price -> NULL)."""
    ids = ["detail_id"] if "detail_id" in lines.columns else []
    return lines.filter(F.col("product_id").isNotNull()).select(
        *ids,
        RECEIPT_KEY,
        "member_name",
        membership_status("member_name").alias("status_member"),
        "product_id",
        "product_name",
        F.col("unit_price").alias("price"),
        "quantity",
        (F.col("unit_price") * F.col("quantity")).cast("bigint").alias("subtotal"),
        "total_bayar",
    )


def priced_details(details: DataFrame, price_ids: DataFrame) -> DataFrame:
    """Stored line items with the unit price of their product id (NULL when unmapped)."""
    prices = bounded_broadcast(price_ids.select("product_id", F.col("price").alias("unit_price")))
    return details.join(prices, "product_id", "left")
