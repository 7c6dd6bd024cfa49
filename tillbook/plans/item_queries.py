"""Queries from receipt text to line items, each taking ``(spark, base_dir)``.

Every function has a reference SQL constant beside it (DuckDB dialect, over
the source tables registered as views) that states the same result for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import items as I
from tillbook.operators import reports as R
from tillbook.operators import sales as S
from tillbook.plans import stages
from tillbook.plans.stages_sql import (
    CONTAINS_NAMING_SQL,
    PREFIX_NAMING_SQL,
    STATUS_SQL,
    with_stages,
)


def receipt_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per pipe-separated token of each receipt: transaction_id, pos, raw_part."""
    return I.split_items(stages.unique_receipts(spark, base_dir))


RECEIPT_TOKENS_SQL = with_stages("SELECT transaction_id, pos, raw_part FROM receipt_tokens")


def parse_tokens_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens parsed into name and quantity by the strict (in-place) pattern."""
    return I.parse_items_strict(receipt_tokens(spark, base_dir))


PARSE_TOKENS_STRICT_SQL = with_stages("SELECT transaction_id, pos, product_name, quantity FROM parsed_strict")


def parse_tokens_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens parsed into name and quantity by the lenient (staged) pattern."""
    return I.parse_items_lenient(receipt_tokens(spark, base_dir))


PARSE_TOKENS_LENIENT_SQL = with_stages("SELECT transaction_id, pos, product_name, quantity FROM parsed_lenient")


def merged_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leniently parsed tokens with repeats of a name on one receipt merged."""
    tokens = I.split_items(I.receipts_to_group(stages.receipts(spark, base_dir)))
    return I.merge_items(I.parse_items_lenient(tokens)).select(
        "transaction_id", "product_name", "quantity", "first_pos"
    )


MERGED_ITEMS_SQL = with_stages("SELECT transaction_id, product_name, quantity, first_pos FROM merged_lenient")


def _distinct_parsed_names(spark: SparkSession, base_dir: str, rules: I.ItemRules) -> DataFrame:
    # Copies of a receipt add no new names, so the raw receipts serve directly.
    tokens = I.split_items(stages.receipts(spark, base_dir))
    names = I.parse_items(tokens, rules.suffix).select(F.col("product_name").alias("parsed_name"))
    return names.filter(F.col("parsed_name").isNotNull()).distinct()


def canonical_names_contains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct leniently parsed name with its staged (substring rule) menu name."""
    names = _distinct_parsed_names(spark, base_dir, I.STAGED)
    return names.select("parsed_name", I.STAGED.namer(F.col("parsed_name")).alias("canonical_name"))


CANONICAL_NAMES_CONTAINS_SQL = with_stages(
    "SELECT parsed_name, "
    + CONTAINS_NAMING_SQL.replace("product_name", "parsed_name")
    + " AS canonical_name FROM (SELECT DISTINCT product_name AS parsed_name FROM parsed_lenient"
    " WHERE product_name IS NOT NULL)"
)


def canonical_names_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct strictly parsed name with its in-place (prefix rule) menu name."""
    names = _distinct_parsed_names(spark, base_dir, I.INPLACE)
    return names.select("parsed_name", I.INPLACE.namer(F.col("parsed_name")).alias("canonical_name"))


CANONICAL_NAMES_PREFIX_SQL = with_stages(
    "SELECT parsed_name, "
    + PREFIX_NAMING_SQL.replace("product_name", "parsed_name")
    + " AS canonical_name FROM (SELECT DISTINCT product_name AS parsed_name FROM parsed_strict"
    " WHERE product_name IS NOT NULL)"
)


def membership_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each receipt with its member name and member / walk-in status."""
    return R.membership_status_report(stages.receipts(spark, base_dir))


MEMBERSHIP_STATUS_SQL = with_stages(
    f"SELECT transaction_id, member_name, {STATUS_SQL} AS status_member FROM unique_receipts"
)


def receipt_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged line-item table with dense detail ids and product ids."""
    return I.receipt_details(stages.staged_lines(spark, base_dir))


RECEIPT_DETAILS_SQL = with_stages(
    "SELECT detail_id, transaction_id, product_name, quantity, product_id FROM staged_details"
)


def receipt_details_inplace(spark: SparkSession, base_dir: str) -> DataFrame:
    """The in-place line-item table with dense detail ids and product ids."""
    return I.receipt_details(stages.inplace_lines(spark, base_dir))


RECEIPT_DETAILS_INPLACE_SQL = with_stages(
    "SELECT detail_id, transaction_id, product_name, quantity, product_id FROM inplace_details"
)


def unmapped_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct staged line names without a product."""
    return I.unmapped_products(stages.staged_lines(spark, base_dir, with_ids=False, keep=()))


UNMAPPED_PRODUCTS_SQL = with_stages("SELECT DISTINCT product_name FROM staged_details WHERE product_id IS NULL")


def unmapped_products_inplace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct in-place line names without a product."""
    return I.unmapped_products(stages.inplace_lines(spark, base_dir, with_ids=False, keep=()))


UNMAPPED_PRODUCTS_INPLACE_SQL = with_stages(
    "SELECT DISTINCT product_name FROM inplace_details WHERE product_id IS NULL"
)


def unmapped_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, units and receipts per unmapped staged line name."""
    return R.unmapped_token_counts(stages.staged_lines(spark, base_dir, with_ids=False, keep=()))


UNMAPPED_TOKEN_COUNTS_SQL = with_stages(
    """SELECT product_name, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT transaction_id) AS receipts
FROM staged_details WHERE product_id IS NULL GROUP BY product_name"""
)


def rule_variant_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per line name under the staged and the in-place rules, and their difference."""
    return R.units_by_rule_variant(stages.receipts(spark, base_dir))


RULE_VARIANT_DIFFERENCES_SQL = with_stages(
    """SELECT product_name, CAST(sum(s) AS BIGINT) AS staged_units, CAST(sum(i) AS BIGINT) AS inplace_units,
       CAST(sum(s) - sum(i) AS BIGINT) AS difference
FROM (
    SELECT product_name, quantity AS s, 0 AS i FROM staged_details
    UNION ALL
    SELECT product_name, 0 AS s, quantity AS i FROM inplace_details
) GROUP BY product_name"""
)


def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts and units per number of staged lines on a receipt."""
    return S.basket_size_distribution(stages.staged_lines(spark, base_dir, with_ids=False, keep=()))


BASKET_SIZE_DISTRIBUTION_SQL = with_stages(
    """SELECT lines, count(*) AS receipts, CAST(sum(units) AS BIGINT) AS units
FROM (SELECT transaction_id, count(*) AS lines, sum(quantity) AS units FROM staged_details GROUP BY transaction_id)
GROUP BY lines"""
)


def duplicate_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt numbers delivered more than once, with their copies."""
    return R.duplicate_receipts(stages.receipts(spark, base_dir))


DUPLICATE_RECEIPTS_SQL = (
    "SELECT transaction_id, count(*) AS copies FROM receipts GROUP BY transaction_id HAVING count(*) > 1"
)


def receipt_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve data-quality measures of the receipts and their staged lines."""
    return R.receipt_quality_report(stages.receipts(spark, base_dir), stages.staged_lines(spark, base_dir, with_ids=False, keep=("total_bayar",)))


RECEIPT_QUALITY_REPORT_SQL = with_stages(
    f"""SELECT metric, CAST(value AS BIGINT) AS value FROM (
    SELECT 'rows' AS metric, (SELECT count(*) FROM receipts) AS value
    UNION ALL SELECT 'receipts', (SELECT count(DISTINCT transaction_id) FROM receipts)
    UNION ALL SELECT 'repeated_rows', (SELECT count(*) - count(DISTINCT transaction_id) FROM receipts)
    UNION ALL SELECT 'null_items_text', (SELECT count(*) FROM unique_receipts WHERE items_text IS NULL)
    UNION ALL SELECT 'null_total_bayar', (SELECT count(*) FROM unique_receipts WHERE total_bayar IS NULL)
    UNION ALL SELECT 'null_tanggal', (SELECT count(*) FROM unique_receipts WHERE tanggal IS NULL)
    UNION ALL SELECT 'walk_in', (SELECT count(*) FROM unique_receipts WHERE {STATUS_SQL} = 'Non-Member')
    UNION ALL SELECT 'quoted_text', (SELECT count(*) FROM unique_receipts WHERE contains(items_text, '"'))
    UNION ALL SELECT 'empty_tokens', (SELECT count(*) FROM receipt_tokens WHERE raw_part = '')
    UNION ALL SELECT 'unmapped_lines', (SELECT count(*) FROM staged_details WHERE product_id IS NULL)
    UNION ALL SELECT 'mismatched', (SELECT count(*) FROM (
        SELECT transaction_id FROM staged_fact GROUP BY transaction_id
        HAVING max(total_bayar_kasir) - sum(subtotal_sistem) != 0))
    UNION ALL SELECT 'unvalidated', (SELECT count(*) FROM (
        SELECT transaction_id FROM staged_details GROUP BY transaction_id HAVING count(product_id) = 0))
)"""
)
