"""Moving the loyalty program from member names to customer ids.

One run writes three tables: the new ledger with one row per customer, the link from each
receipt to its customer, and the ledger rows that belong to no customer.  They become valid
together, by one log entry written last.  Every run writes to folders of its own, so a run that
stopped between two tables leaves the tables of the run before it in place.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import points_for
from tillbook.operators import history as H
from tillbook.operators.identity import customer_identity_groups
from tillbook.operators.items import distinct_receipts
from tillbook.plans import stages
from tillbook.plans.cleaning_queries import CUSTOMER_IDENTITY_GROUPS_SQL
from tillbook.plans.history_queries import PERSON_SQL, RECEIPT_CUSTOMER_LINKS_SQL
from tillbook.plans.incremental import BatchStore
from tillbook.plans.stages_sql import points_sql
from tillbook.sources.store import checkpoint_root

TABLES = ("ledger", "receipt_links", "unlinked_points")


def customer_ledger(points: DataFrame, links: DataFrame) -> DataFrame:
    """One row per customer with ledger rows: points by the 1% rule on what the customer paid.

    ``points`` are ledger rows with their ``customer_id``, ``links`` receipts with their
    ``customer_id`` and ``total_bayar``.  Customers without receipts keep their largest stored
    points; if no payment is known, points are NULL.
    """
    stored = points.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("ledger_rows"), F.max("poin_didapat").alias("stored_points")
    )
    # Summed per customer before the join, so a customer with very many receipts is one row in it.
    spend = links.groupBy("customer_id").agg(F.sum("total_bayar").alias("recorded_spend"), F.lit(True).alias("_buys"))
    points_now = F.when(F.col("_buys"), points_for("recorded_spend")).otherwise(F.col("stored_points"))
    return stored.join(spend, "customer_id", "left").select(
        "customer_id", "ledger_rows", "stored_points", "recorded_spend", points_now.alias("poin_didapat")
    )


def rekey_loyalty(customers: DataFrame, receipts: DataFrame, points: DataFrame, store_dir: str) -> dict[str, DataFrame]:
    """Write all three tables as a new version below ``store_dir`` and return them by name.

    Names match apart from case, accents and extra spaces, and a person who registered twice
    has one id.  The source tables are only read, so a rerun gives the same rows.
    """
    store, run = BatchStore(customers.sparkSession, store_dir), f"v{uuid.uuid4().hex}"
    groups = customer_identity_groups(customers)
    store.write("receipt_links", run, H.receipt_customers(distinct_receipts(receipts), customers, groups, keep=("total_bayar",)))
    owned = (
        points.withColumn("_name", H.person_name("member_name"))
        .join(H.people_by_name(customers, groups), "_name", "left")
        .select(*points.columns, "customer_id")
    )
    store.write("unlinked_points", run, owned.filter(F.col("customer_id").isNull()).drop("customer_id"))
    linked = store.batch("receipt_links", run).filter(F.col("customer_id").isNotNull())
    store.write("ledger", run, customer_ledger(owned.filter(F.col("customer_id").isNotNull()), linked))
    store.commit(run)
    return current_tables(customers.sparkSession, store_dir)


def current_tables(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    """The tables of the last run that ended, by name; none before the first."""
    store = BatchStore(spark, store_dir)
    run = store.latest_id()
    return {name: store.batch(name, run) for name in TABLES} if run else {}


def loyalty_rekey_job(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Move the loyalty program of ``base_dir`` to customer ids and return its new ledger."""
    target = store_dir or os.path.join(checkpoint_root(spark), f"loyalty-rekey-{uuid.uuid4().hex}")
    customers, points = stages.customers(spark, base_dir), stages.points(spark, base_dir)
    return rekey_loyalty(customers, stages.receipts(spark, base_dir), points, target)["ledger"]


LOYALTY_REKEY_JOB_SQL = f"""WITH people AS (
    SELECT {PERSON_SQL.format("nama")} AS name, min(group_id) AS customer_id
    FROM shop_customers JOIN ({CUSTOMER_IDENTITY_GROUPS_SQL}) USING (customer_id) WHERE trim(nama, ' ') != '' GROUP BY 1
),
ledger AS (
    SELECT customer_id, count(*) AS ledger_rows, max(poin_didapat) AS stored_points
    FROM member_points JOIN people ON name = {PERSON_SQL.format("member_name")} GROUP BY customer_id
),
spend AS (
    SELECT customer_id, CAST(sum(total_bayar) AS BIGINT) AS recorded_spend
    FROM ({RECEIPT_CUSTOMER_LINKS_SQL}) JOIN (SELECT DISTINCT transaction_id, total_bayar FROM receipts) USING (transaction_id)
    GROUP BY customer_id
)
SELECT l.*, recorded_spend, CASE WHEN s.customer_id IS NULL THEN stored_points ELSE {points_sql("recorded_spend")} END AS poin_didapat
FROM ledger l LEFT JOIN spend s USING (customer_id)"""
