"""How many different members bought in any period, from one small summary per sale date.

A summary is a sketch of the day's members.  Sketches of several days are merged into that of
the whole period, in which a member who came often counts once.  So receipts are
read once, and any period of whole days is answered from the summaries.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.text import is_blank_name, member_key
from tillbook.operators.sizing import bounded_broadcast

#: Size of a sketch as a power of two; 14 gives a standard error of 0.8% in 16 KB.
SKETCH_BITS = 14


def daily_members(receipts: DataFrame) -> DataFrame:
    """``tanggal, members``: a sketch of the members for each sale date; copies of a receipt change nothing.

    Names compare ignoring case; blank names are no members.  Each task sketches its own receipts first,
    so a date or member with very many of them costs one sketch per task.
    """
    member = F.when(~is_blank_name("member_name"), member_key("member_name"))
    dated = receipts.filter(F.col("tanggal").isNotNull())
    return dated.groupBy("tanggal").agg(F.hll_sketch_agg(member, F.lit(SKETCH_BITS)).alias("members"))


def merged_days(summaries: DataFrame) -> DataFrame:
    """One summary per date, merged from those of several batches."""
    return summaries.groupBy("tanggal").agg(F.hll_union_agg("members").alias("members"))


def members_between(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (first, last) with the estimated number of ``members`` who bought from first to last day."""
    days = F.explode(F.sequence("first", "last")).alias("tanggal")
    return (
        periods.select("first", "last")
        .distinct()
        .select("first", "last", days)
        .join(bounded_broadcast(summaries), "tanggal", "left")
        .groupBy("first", "last")
        .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("members")), F.lit(0)).alias("members"))
    )


def member_reach(summaries: DataFrame) -> DataFrame:
    """``tanggal, members_7d, members_30d, members_to_date`` from one summary per date."""
    # One row per sale date, so this window stays small however many receipts there are.
    by_day = Window.orderBy(F.unix_date("tanggal"))

    def members(first: int) -> F.Column:
        return F.hll_sketch_estimate(F.hll_union_agg("members").over(by_day.rangeBetween(first, 0))).cast("double")

    return summaries.select(
        "tanggal",
        members(-6).alias("members_7d"),
        members(-29).alias("members_30d"),
        members(Window.unboundedPreceding).alias("members_to_date"),
    )


def add_receipts(spark: SparkSession, receipts: DataFrame, store_dir: str) -> DataFrame:
    """Store the summaries of a batch of receipts below ``store_dir``; return all summaries, one per date.

    A batch adds summaries for its own dates only.  Adding it again changes no estimate, and a
    batch that stopped halfway is simply added again.
    """
    daily_members(receipts).coalesce(1).write.parquet(os.path.join(store_dir, f"batch-{uuid.uuid4().hex}"))
    return stored_days(spark, store_dir)


def stored_days(spark: SparkSession, store_dir: str) -> DataFrame:
    """All stored summaries, one per date."""
    return merged_days(spark.read.parquet(os.path.join(store_dir, "batch-*")))
