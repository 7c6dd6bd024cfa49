"""Cleaning operators for customers, the price list and receipts.

All are narrow projections or filters except :func:`price_list_ids`, which
numbers the (small, bounded) menu.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.flags import (
    FLAG_SYNONYMS,
    YES_NO_PATTERN,
    flag_lacks_yes_no,
    standardized_flag,
    standardized_flag_short,
)
from tillbook.functions.text import is_blank_name, normalize_name
from tillbook.operators.keys import number_small_table

MEMBER = "Member"
NON_MEMBER = "Non-Member"


def find_invalid_flags(customers: DataFrame, flag_col: str = "member_flag", pattern: str = YES_NO_PATTERN) -> DataFrame:
    """Customers whose flag contains neither 'yes' nor 'no' (any case); NULL flags are not reported."""
    return customers.filter(flag_lacks_yes_no(flag_col, pattern))


def standardize_flag_short(
    customers: DataFrame, flag_col: str = "member_flag", id_col: str = "customer_id", min_id: int = 0
) -> DataFrame:
    """'y'/'Y' -> 'Yes', 'n'/'N' -> 'No' for ids above ``min_id``; everything else unchanged.

    The guard keeps the test account (id 0) as it is.  Idempotent.
    """
    guard = F.col(id_col) > F.lit(min_id)
    return customers.withColumn(flag_col, standardized_flag_short(flag_col, guard))


def standardize_flag(customers: DataFrame, flag_col: str = "member_flag", synonyms: dict = FLAG_SYNONYMS) -> DataFrame:
    """yes/y -> 'Yes' and no/n -> 'No' in any case, untrimmed; all other values kept. Idempotent."""
    return customers.withColumn(flag_col, standardized_flag(flag_col, synonyms))


def membership_status(name_col: str = "member_name"):
    """'Non-Member' when the name is NULL, empty or spaces only, else 'Member'."""
    return F.when(is_blank_name(name_col), F.lit(NON_MEMBER)).otherwise(F.lit(MEMBER))


def price_list_ids(prices: DataFrame, name_col: str = "product_name", price_col: str = "price") -> DataFrame:
    """Normalize menu names and number the rows 1, 2, ... by (name, price, NULL price last).

    Repeated names keep separate rows and ids.  The menu is a small bounded
    dimension table, numbered with one global window.
    """
    normalized = prices.select(normalize_name(name_col).alias(name_col), F.col(price_col))
    return number_small_table(
        normalized,
        "product_id",
        [F.col(name_col).asc_nulls_last(), F.col(price_col).asc_nulls_last()],
    ).select("product_id", name_col, price_col)


def product_lookup(price_ids: DataFrame) -> DataFrame:
    """One row per menu name: its smallest product_id and that row's price.

    Line items map to the smallest id when a name repeats in the price list.
    """
    best = price_ids.groupBy("product_name").agg(F.min(F.struct("product_id", "price")).alias("_m"))
    return best.select(
        "product_name",
        F.col("_m.product_id").alias("product_id"),
        F.col("_m.price").alias("price"),
    )
