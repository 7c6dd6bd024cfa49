"""Reference SQL (DuckDB) for the final results of the streaming jobs, for tests.

After the whole table has streamed, each job's result equals a batch answer.
"""

from tillbook.plans.reconcile_queries import PAYMENT_VARIANCE_SQL
from tillbook.plans.sales_queries import PRODUCT_REVENUE_SQL
from tillbook.plans.stages_sql import points_sql, with_stages

STREAM_RECEIPT_INGEST_SQL = with_stages("SELECT * FROM unique_receipts")

STREAM_PRODUCT_REVENUE_SQL = PRODUCT_REVENUE_SQL

STREAM_PAYMENT_VARIANCE_SQL = PAYMENT_VARIANCE_SQL

STREAM_MEMBER_POINTS_SQL = with_stages(
    f"""SELECT min(member_name) AS member_name, CAST(sum(total_bayar) AS BIGINT) AS recorded_spend,
       {points_sql('sum(total_bayar)')} AS points
FROM unique_receipts WHERE member_name IS NOT NULL AND member_name != '' GROUP BY lower(member_name)"""
)

STREAM_DAILY_SALES_SQL = with_stages(
    """SELECT tanggal, count(*) AS receipts, CAST(sum(total_bayar) AS BIGINT) AS recorded_total
FROM unique_receipts WHERE tanggal IS NOT NULL GROUP BY tanggal"""
)

STREAM_LATE_RECEIPTS_SQL = with_stages(
    """, arrived AS (
    SELECT r.transaction_id, r.tanggal, r.cashier_name, r.total_bayar, min(a.arrived_at) AS arrived_at
    FROM unique_receipts r JOIN receipt_arrivals a USING (transaction_id)
    WHERE r.tanggal IS NOT NULL AND a.arrived_at IS NOT NULL GROUP BY ALL
)
SELECT * FROM arrived QUALIFY arrived_at > min(arrived_at) OVER (
    ORDER BY tanggal RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND UNBOUNDED FOLLOWING
) + INTERVAL 24 HOUR"""
)
