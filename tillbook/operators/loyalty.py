"""Loyalty points: earned points, audits, repair and ledger checks.

Members are matched by name ignoring case only (spaces and accents count).
Receipt spend is always aggregated per member key *before* it meets the
ledger, so every join is one row per key on the receipt side: a member (or
the corporate account) holding a third of all receipts costs one row, not a
third of the join.  Audits that pair each ledger row with each receipt
become ``ledger rows x summed spend``, which is the same number.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import POINTS_RATE, points_for
from tillbook.functions.text import is_named, member_key


def earned_points(fact: DataFrame, rate: Decimal = POINTS_RATE) -> DataFrame:
    """Per member on the fact: system spend and the points the rate gives for it (floored once)."""
    members = fact.filter(F.col("status_member") == F.lit("Member"))
    agg = members.groupBy(member_key("member_name").alias("_member")).agg(
        F.min("member_name").alias("member_name"),
        F.sum("subtotal_sistem").cast("bigint").alias("total_belanja_valid"),
    )
    return agg.select(
        "member_name", "total_belanja_valid", points_for("total_belanja_valid", rate).alias("poin_didapat_seharusnya")
    )


def spend_by_member(receipts: DataFrame, candidates_only: bool = False) -> DataFrame:
    """Recorded spend per member key: ``_member, _spend`` (NULL when every payment is NULL).

    ``receipts`` must be deduplicated.  With ``candidates_only`` names that are
    exactly '' are left out (names of spaces stay), as the repair rule asks.
    """
    rows = receipts.filter(is_named("member_name")) if candidates_only else receipts.filter(
        F.col("member_name").isNotNull()
    )
    return rows.groupBy(member_key("member_name").alias("_member")).agg(
        F.sum("total_bayar").cast("bigint").alias("_spend")
    )


def points_errors(points: DataFrame, earned: DataFrame) -> DataFrame:
    """Ledger rows whose stored points differ from earned points (stored - earned); NULLs not reported."""
    keyed = earned.select(member_key("member_name").alias("_member"), "poin_didapat_seharusnya")
    paired = points.withColumn("_member", member_key("member_name")).join(keyed, "_member")
    return paired.filter(F.col("poin_didapat") != F.col("poin_didapat_seharusnya")).select(
        "member_name",
        F.col("poin_didapat").alias("poin_di_sistem_lama"),
        F.col("poin_didapat_seharusnya").alias("poin_aturan_1_persen"),
        (F.col("poin_didapat") - F.col("poin_didapat_seharusnya")).cast("bigint").alias("selisih_poin_error"),
    )


def audit_points(points: DataFrame, receipts: DataFrame, rate: Decimal = POINTS_RATE) -> DataFrame:
    """Per (member, stored points): spend counted once per equal ledger row, expected points, difference.

    Columns ``Nama, total_belanja, poin_didapat, poin_seharusnya, selisih``.
    Ledger rows without a matching receipt are absent.
    """
    groups = points.groupBy(member_key("member_name").alias("_member"), "poin_didapat").agg(
        F.min("member_name").alias("Nama"), F.count(F.lit(1)).alias("_rows")
    )
    joined = groups.join(spend_by_member(receipts), "_member")
    total = (F.col("_spend") * F.col("_rows")).cast("bigint")
    return joined.select(
        "Nama",
        total.alias("total_belanja"),
        "poin_didapat",
        points_for(total, rate).alias("poin_seharusnya"),
        (F.col("poin_didapat") - points_for(total, rate)).cast("bigint").alias("selisih"),
    )


def audit_points_max(points: DataFrame, receipts: DataFrame, rate: Decimal = POINTS_RATE) -> DataFrame:
    """Per member: spend counted once per ledger row, highest stored points, expected points, difference."""
    groups = points.groupBy(member_key("member_name").alias("_member")).agg(
        F.min("member_name").alias("member_name"),
        F.count(F.lit(1)).alias("_rows"),
        F.max("poin_didapat").alias("poin_tercatat"),
    )
    joined = groups.join(spend_by_member(receipts), "_member")
    total = (F.col("_spend") * F.col("_rows")).cast("bigint")
    return joined.select(
        "member_name",
        total.alias("total_belanja"),
        "poin_tercatat",
        points_for(total, rate).alias("poin_seharusnya"),
        (F.col("poin_tercatat") - points_for(total, rate)).cast("bigint").alias("selisih_poin"),
    )


def repaired_points(points: DataFrame, receipts: DataFrame, rate: Decimal = POINTS_RATE) -> DataFrame:
    """The ledger with points set to the rate on recorded spend where the member has candidate receipts.

    Every ledger row is kept; members without a candidate receipt keep their
    stored value; a member whose payments are all NULL gets NULL.  Repairing
    the output again changes nothing.
    """
    spend = spend_by_member(receipts, candidates_only=True).withColumn("_matched", F.lit(True))
    joined = points.withColumn("_member", member_key("member_name")).join(spend, "_member", "left")
    return joined.select(
        "member_name",
        F.when(F.col("_matched"), points_for("_spend", rate)).otherwise(F.col("poin_didapat")).alias("poin_didapat"),
    )


def recheck_points(repaired: DataFrame, receipts: DataFrame, rate: Decimal = POINTS_RATE) -> DataFrame:
    """:func:`audit_points` on the repaired ledger, with the after-repair column names."""
    audit = audit_points(repaired, receipts, rate)
    return audit.select(
        F.col("Nama").alias("member_name"),
        "total_belanja",
        F.col("poin_didapat").alias("poin_setelah_update"),
        "poin_seharusnya",
        "selisih",
    )


def points_liability(points: DataFrame, repaired: DataFrame, earned: DataFrame) -> DataFrame:
    """One row: ledger rows, ledger members, points stored, after repair, and earned by system spend.

    Each source is reduced to one partial row and the rows are combined by a
    union and a global aggregate (no cross join).
    """
    stored = points.agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.countDistinct(member_key("member_name")).alias("ledger_members"),
        F.sum("poin_didapat").cast("bigint").alias("stored_points"),
    )
    after = repaired.agg(F.sum("poin_didapat").cast("bigint").alias("repaired_points"))
    owed = earned.agg(F.sum("poin_didapat_seharusnya").cast("bigint").alias("earned_points"))
    parts = stored.unionByName(after, allowMissingColumns=True).unionByName(owed, allowMissingColumns=True)
    return parts.agg(
        F.max("ledger_rows").cast("bigint").alias("ledger_rows"),
        F.max("ledger_members").cast("bigint").alias("ledger_members"),
        F.max("stored_points").alias("stored_points"),
        F.max("repaired_points").alias("repaired_points"),
        F.max("earned_points").alias("earned_points"),
    )


def ledger_duplicates(points: DataFrame) -> DataFrame:
    """Members with two or more ledger rows and the spread of their stored points."""
    agg = points.groupBy(member_key("member_name").alias("_member")).agg(
        F.min("member_name").alias("member_name"),
        F.count(F.lit(1)).alias("ledger_rows"),
        F.countDistinct("poin_didapat").alias("distinct_points"),
        F.min("poin_didapat").alias("min_points"),
        F.max("poin_didapat").alias("max_points"),
    )
    return agg.filter(F.col("ledger_rows") >= 2).drop("_member")


def members_missing_from_ledger(earned: DataFrame, points: DataFrame) -> DataFrame:
    """Members who earned points by system spend but have no ledger row."""
    # One row per ledger member: repeated ledger rows must not pile up on one key.
    ledger = points.select(member_key("member_name").alias("_member")).distinct()
    return (
        earned.withColumn("_member", member_key("member_name"))
        .join(ledger, "_member", "left_anti")
        .drop("_member")
    )


def ledger_without_receipts(points: DataFrame, receipts: DataFrame) -> DataFrame:
    """Ledger rows whose member never appears on a receipt (repeats kept)."""
    seen = receipts.filter(F.col("member_name").isNotNull()).select(member_key("member_name").alias("_member"))
    return (
        points.withColumn("_member", member_key("member_name"))
        .join(seen.distinct(), "_member", "left_anti")
        .select("member_name", "poin_didapat")
    )
