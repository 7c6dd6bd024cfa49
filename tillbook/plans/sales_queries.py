"""Sales queries (the best seller, revenue per product, top members and trends).

Each takes ``(spark, base_dir)``; the reference SQL beside it states the same
result in DuckDB for tests.  Reports that never show a line id build the
line items without numbering them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import items as I
from tillbook.operators import reach
from tillbook.operators import sales as S
from tillbook.operators.baskets import basket_rules as rules_of
from tillbook.operators.baskets import baskets
from tillbook.plans import stages
from tillbook.plans.stages_sql import with_stages
from tillbook.sources.store import checkpoint_root

TOP_MEMBERS_K = 10


def sales_lines_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged fact: every line with its receipt, member status, list price and system subtotal."""
    return stages.staged_fact(spark, base_dir, with_ids=True)


SALES_LINES_FULL_SQL = with_stages("SELECT * FROM staged_fact")


def sales_lines_matched(spark: SparkSession, base_dir: str) -> DataFrame:
    """The in-place sales view: mapped in-place lines with receipt and price."""
    return I.sales_lines_matched(stages.inplace_lines(spark, base_dir))


SALES_LINES_MATCHED_SQL = with_stages(
    """SELECT detail_id, transaction_id, member_name,
       CASE WHEN member_name IS NULL OR trim(member_name, ' ') = '' THEN 'Non-Member' ELSE 'Member' END AS status_member,
       product_id, product_name, unit_price AS price, quantity,
       CAST(unit_price * quantity AS BIGINT) AS subtotal, total_bayar
FROM inplace_details WHERE product_id IS NOT NULL"""
)


def product_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and system revenue per product (unmapped lines as NULL), highest revenue first."""
    return S.product_revenue(stages.staged_fact(spark, base_dir, keep=()))


PRODUCT_REVENUE_SQL = with_stages(
    """SELECT product_name, CAST(sum(quantity) AS BIGINT) AS total_item_terjual,
       CAST(sum(subtotal_sistem) AS BIGINT) AS total_pendapatan
FROM staged_fact GROUP BY product_name
ORDER BY total_pendapatan DESC NULLS LAST, product_name ASC NULLS LAST"""
)


def product_revenue_mapped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and revenue per product over mapped staged lines only, highest revenue first."""
    return S.product_revenue_mapped(stages.staged_lines(spark, base_dir, with_ids=False, keep=()))


def _mapped_revenue_sql(details: str) -> str:
    return with_stages(
        f"""SELECT product_name AS Produk, CAST(sum(quantity) AS BIGINT) AS Total_Terjual,
       CAST(sum(quantity * unit_price) AS BIGINT) AS Total_Penjualan
FROM {details} WHERE product_id IS NOT NULL GROUP BY product_name
ORDER BY Total_Penjualan DESC NULLS LAST, Produk ASC NULLS LAST"""
    )


PRODUCT_REVENUE_MAPPED_SQL = _mapped_revenue_sql("staged_details")


def product_revenue_inplace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and revenue per product over mapped in-place lines, highest revenue first."""
    return S.product_revenue_mapped(stages.inplace_lines(spark, base_dir, with_ids=False, keep=()))


PRODUCT_REVENUE_INPLACE_SQL = _mapped_revenue_sql("inplace_details")


def best_seller(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product with the most units on the fact; the unmapped NULL group competes."""
    return S.best_seller(stages.staged_fact(spark, base_dir, keep=()))


BEST_SELLER_SQL = with_stages(
    """SELECT product_name, CAST(sum(quantity) AS BIGINT) AS total_item_terjual
FROM staged_fact GROUP BY product_name
ORDER BY total_item_terjual DESC, product_name ASC NULLS LAST LIMIT 1"""
)


def best_seller_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged line name with the most units."""
    return S.best_seller_details(stages.staged_lines(spark, base_dir, with_ids=False, keep=()))


def _best_line_sql(details: str) -> str:
    return with_stages(
        f"""SELECT product_name AS Produk, CAST(sum(quantity) AS BIGINT) AS Total_Terjual
FROM {details} GROUP BY product_name
ORDER BY Total_Terjual DESC, Produk ASC NULLS LAST LIMIT 1"""
    )


BEST_SELLER_DETAILS_SQL = _best_line_sql("staged_details")


def best_seller_inplace(spark: SparkSession, base_dir: str) -> DataFrame:
    """The in-place line name with the most units."""
    return S.best_seller_details(stages.inplace_lines(spark, base_dir, with_ids=False, keep=()))


BEST_SELLER_INPLACE_SQL = _best_line_sql("inplace_details")


def top_member(spark: SparkSession, base_dir: str) -> DataFrame:
    """The member with the largest system-computed spend."""
    return S.top_member(stages.staged_fact(spark, base_dir, keep=("member_name",)))


TOP_MEMBER_SQL = with_stages(
    """SELECT min(member_name) AS member_name, CAST(sum(subtotal_sistem) AS BIGINT) AS total_belanja
FROM staged_fact WHERE status_member = 'Member' GROUP BY lower(member_name)
ORDER BY total_belanja DESC NULLS LAST, member_name ASC LIMIT 1"""
)


def top_member_recorded(spark: SparkSession, base_dir: str) -> DataFrame:
    """The named customer with the largest recorded payments."""
    return S.top_member_recorded(stages.unique_receipts(spark, base_dir))


RECORDED_SPEND_SQL = """SELECT min(member_name) AS Nama, CAST(sum(total_bayar) AS BIGINT) AS Total_Transaksi
FROM unique_receipts WHERE member_name IS NOT NULL AND member_name != '' GROUP BY lower(member_name)"""

TOP_MEMBER_RECORDED_SQL = with_stages(
    RECORDED_SPEND_SQL + "\nORDER BY Total_Transaksi DESC NULLS LAST, Nama ASC LIMIT 1"
)


def top_members_k(spark: SparkSession, base_dir: str, k: int = TOP_MEMBERS_K) -> DataFrame:
    """The ``k`` named customers with the largest recorded payments, ranked from 1."""
    return S.top_members_k(stages.unique_receipts(spark, base_dir), k)


TOP_MEMBERS_K_SQL = with_stages(
    f"""SELECT CAST(row_number() OVER (ORDER BY Total_Transaksi DESC NULLS LAST, Nama ASC) AS INTEGER) AS rank_no,
       Nama, Total_Transaksi
FROM ({RECORDED_SPEND_SQL}) ORDER BY rank_no LIMIT {TOP_MEMBERS_K}"""
)


def revenue_by_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and system revenue per product, split into member and walk-in sales."""
    return S.revenue_by_membership(stages.staged_fact(spark, base_dir, keep=("member_name",)))


REVENUE_BY_MEMBERSHIP_SQL = with_stages(
    """SELECT status_member, product_name, CAST(sum(quantity) AS BIGINT) AS total_item_terjual,
       CAST(sum(subtotal_sistem) AS BIGINT) AS total_pendapatan
FROM staged_fact GROUP BY status_member, product_name"""
)


def daily_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, system revenue and receipts per sale date and product."""
    return S.daily_product_sales(stages.staged_fact(spark, base_dir, keep=("tanggal",)))


DAILY_PRODUCT_SALES_SQL = with_stages(
    """SELECT tanggal, product_name, CAST(sum(quantity) AS BIGINT) AS total_item_terjual,
       CAST(sum(subtotal_sistem) AS BIGINT) AS total_pendapatan, count(DISTINCT transaction_id) AS receipts
FROM staged_fact GROUP BY tanggal, product_name"""
)


PER_RECEIPT_SQL = """SELECT transaction_id, any_value(tanggal) AS tanggal, any_value(cashier_name) AS cashier_name,
       any_value(member_name) AS member_name, any_value(status_member) AS status_member,
       max(total_bayar_kasir) AS total_bayar, sum(subtotal_sistem) AS system_total
FROM staged_fact GROUP BY transaction_id"""


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar month: receipts, recorded payments, system value and walk-in receipts."""
    return S.monthly_revenue(stages.staged_fact(spark, base_dir))


MONTHLY_REVENUE_SQL = with_stages(
    f"""SELECT CAST(date_trunc('month', tanggal) AS DATE) AS sale_month, count(*) AS receipts,
       CAST(sum(total_bayar) AS BIGINT) AS recorded_total, CAST(sum(system_total) AS BIGINT) AS system_total,
       count(*) FILTER (WHERE status_member = 'Non-Member') AS walk_in_receipts
FROM ({PER_RECEIPT_SQL}) GROUP BY 1"""
)


def member_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per member: receipts, recorded and system spend, first and last visit."""
    return S.member_summary(stages.staged_fact(spark, base_dir))


MEMBER_SUMMARY_SQL = with_stages(
    f"""SELECT min(member_name) AS member_name, count(*) AS receipts,
       CAST(sum(total_bayar) AS BIGINT) AS recorded_spend, CAST(sum(system_total) AS BIGINT) AS system_spend,
       min(tanggal) AS first_date, max(tanggal) AS last_date
FROM ({PER_RECEIPT_SQL}) WHERE status_member = 'Member' GROUP BY lower(member_name)"""
)


def nonpositive_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts recorded with a zero or negative payment, with their system value."""
    return S.nonpositive_payments(stages.staged_fact(spark, base_dir))


NONPOSITIVE_PAYMENTS_SQL = with_stages(
    f"""SELECT transaction_id, tanggal, cashier_name, member_name, total_bayar, CAST(system_total AS BIGINT) AS system_total
FROM ({PER_RECEIPT_SQL}) WHERE total_bayar <= 0"""
)


def product_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts containing each pair of different mapped products."""
    return S.product_pairs(stages.staged_fact(spark, base_dir, keep=()))


PRODUCT_PAIRS_SQL = with_stages(
    """SELECT a.product_name AS product_a, b.product_name AS product_b, count(DISTINCT a.transaction_id) AS receipts
FROM (SELECT DISTINCT transaction_id, product_name FROM staged_fact WHERE product_name IS NOT NULL) a
JOIN (SELECT DISTINCT transaction_id, product_name FROM staged_fact WHERE product_name IS NOT NULL) b
  ON a.transaction_id = b.transaction_id AND a.product_name < b.product_name
GROUP BY 1, 2"""
)


def cashier_daily_takings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cashier and sale date: receipts, recorded takings, NULL payments and refunds."""
    return S.cashier_daily_takings(stages.receipts(spark, base_dir))


CASHIER_DAILY_TAKINGS_SQL = with_stages(
    """SELECT lower(trim(cashier_name, ' ')) AS cashier, tanggal, count(*) AS receipts,
       CAST(sum(total_bayar) AS BIGINT) AS recorded_total,
       count(*) FILTER (WHERE total_bayar IS NULL) AS null_payments,
       count(*) FILTER (WHERE total_bayar < 0) AS refunds
FROM unique_receipts GROUP BY 1, 2"""
)


def sales_totals_all_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales by month, cashier and product with every subtotal up to the grand total."""
    return S.totals_by_all_levels(stages.staged_fact(spark, base_dir, keep=("tanggal", "cashier_name")))


SALES_TOTALS_ALL_LEVELS_SQL = with_stages(
    """SELECT grouping(sale_month) = 0 AS by_month, grouping(cashier) = 0 AS by_cashier, grouping(product_name) = 0 AS by_product,
       sale_month, cashier, product_name, count(DISTINCT transaction_id) AS receipts,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(subtotal_sistem) AS BIGINT) AS revenue
FROM (
    SELECT *, CAST(date_trunc('month', tanggal) AS DATE) AS sale_month, lower(trim(cashier_name, ' ')) AS cashier FROM staged_fact
)
GROUP BY CUBE (sale_month, cashier, product_name)"""
)


def basket_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which products are bought together with which sets of others, and how much more often than by chance."""
    checkpoint_root(spark)
    return rules_of(baskets(stages.staged_fact(spark, base_dir, keep=())).checkpoint())


def member_reach(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """How many members bought within a week, a month and since the start, per sale date, from stored daily summaries."""
    target = store_dir or os.path.join(checkpoint_root(spark), f"member-days-{uuid.uuid4().hex}")
    return reach.member_reach(reach.add_receipts(spark, stages.receipts(spark, base_dir), target))


def member_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every member for how recently, how often and for how much they bought."""
    return S.member_segments(stages.unique_receipts(spark, base_dir))


MEMBER_SEGMENTS_SQL = f"""SELECT member_name,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_date NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY receipts) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY recorded_spend NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM ({MEMBER_SUMMARY_SQL})"""
