"""Statements of points: what each receipt earned and the balance after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import points_for
from tillbook.functions.text import member_key
from tillbook.operators.keys import default_bucket_count, range_bounds, with_bucket

#: Stands for a missing date, after all others.
_NO_DAY = 2**31 - 1


def points_statement(receipts: DataFrame) -> DataFrame:
    """One row per receipt of a named member: its place, the points it earned and the balance after it.

    ``receipts`` hold one row per receipt.  A member's receipts are ordered by date, missing
    dates last, then by number.  The balance is the 1% rule on all that was paid so far, so
    the points of all receipts add up to it without rounding losses.

    Running sums go over pieces of a member's history, a day and a range of receipt numbers each,
    and inside each piece.  So a member with a large part of all receipts is spread over many tasks.
    """
    bounds = range_bounds(receipts, "transaction_id", default_bucket_count(receipts.sparkSession))
    named = with_bucket(receipts.filter(F.col("member_name") != ""), "transaction_id", bounds, "_range").select(
        "transaction_id",
        "member_name",
        "tanggal",
        "total_bayar",
        "_range",
        member_key("member_name").alias("_member"),
        F.coalesce(F.unix_date("tanggal"), F.lit(_NO_DAY)).alias("_day"),
        F.coalesce("total_bayar", F.lit(0)).alias("_paid"),
    )
    piece = ["_member", "_day", "_range"]
    history = Window.partitionBy("_member").orderBy("_day", "_range").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        named.groupBy(*piece)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_paid").alias("_sum"), F.min("member_name").alias("_name"))
        .select(
            *piece,
            F.coalesce(F.sum("_n").over(history), F.lit(0)).alias("_n_before"),
            F.coalesce(F.sum("_sum").over(history), F.lit(0)).alias("_paid_before"),
            F.min("_name").over(Window.partitionBy("_member")).alias("_name"),
        )
    )
    inside = Window.partitionBy(*piece).orderBy("transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    summed = (
        named.withColumn("_place", F.row_number().over(inside))
        .withColumn("_so_far", F.sum("_paid").over(inside))
        .join(pieces, piece)
        .withColumn("_so_far", F.col("_paid_before") + F.col("_so_far"))
    )
    balance = points_for("_so_far")
    return summed.select(
        "transaction_id",
        F.col("_name").alias("member_name"),
        (F.col("_n_before") + F.col("_place")).cast("bigint").alias("receipt_no"),
        "tanggal",
        "total_bayar",
        (balance - points_for(F.col("_so_far") - F.col("_paid"))).alias("points"),
        balance.alias("balance"),
    )
