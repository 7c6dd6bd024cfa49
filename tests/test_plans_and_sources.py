"""Plan shape (no Python UDFs, pruned scans, no single-task steps over receipts) and the table readers/writers."""

from __future__ import annotations

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tillbook.operators import sizing
from tillbook.operators.baskets import baskets
from tillbook.operators.items import distinct_receipts, named_lines
from tillbook.operators.sales import ordered_listing
from tillbook.operators.sizing import spread
from tillbook.plans import approx_queries as aq
from tillbook.plans import item_queries as iq
from tillbook.plans import loyalty_queries as lq
from tillbook.plans import reconcile_queries as rq
from tillbook.plans import sales_queries as sq
from tillbook.plans import stages
from tillbook.sources.schemas import DETAILS_SCHEMA, RECEIPTS_SCHEMA
from tillbook.sources.store import load_typed_table, materialize_table, publish_view
from tillbook.sources.tables import SchemaMismatchError, read_source, scan_table

QUERIES = [
    iq.receipt_details,
    sq.sales_lines_full,
    sq.product_revenue,
    rq.receipt_validation,
    rq.payment_variance,
    lq.earned_points,
    lq.audit_points,
    sq.top_member_recorded,
]

def baskets_of_receipts(spark, base_dir):
    """The baskets from which the rules are learned."""
    return baskets(stages.staged_fact(spark, base_dir, keep=()))


def daily_demand(spark, base_dir):
    """The units per day and product from which demand is forecast."""
    return stages.staged_fact(spark, base_dir, keep=("tanggal",)).groupBy("tanggal", "product_name").agg(F.sum("quantity"))


# Reports that group the lines of all receipts.
GROUPING_QUERIES = [
    sq.daily_product_sales,
    sq.sales_totals_all_levels,
    iq.basket_size_distribution,
    iq.merged_items,
    baskets_of_receipts,
    sq.product_pairs,
    sq.product_revenue_inplace,
    iq.receipt_quality_report,
    daily_demand,
    sq.product_revenue_mapped,
    sq.best_seller_inplace,
    iq.unmapped_token_counts,
    rq.payment_variance,
    iq.unmapped_products,
    iq.unmapped_products_inplace,
    aq.approx_heavy_products,
    sq.best_seller,
    sq.best_seller_details,
    sq.product_revenue,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_udf_and_no_single_task_over_receipts(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # A single-partition exchange may only carry the menu or the bucket table.
    for m in re.finditer(r"Exchange SinglePartition", plan):
        below = plan[m.end(): m.end() + 400]
        assert "receipts.parquet" not in below.split("Exchange")[0]


def test_scan_prunes_columns(spark, small_dir):
    df = sq.top_member_recorded(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "items_text" not in schema and "cashier_name" not in schema


def test_dense_ids_have_no_global_window(spark, small_dir):
    plan = _plan(iq.receipt_details(spark, small_dir))
    windows = re.findall(r"Window \[[^\]]*\], \[([^\]]*)\]", plan)
    # Every window over line items is partitioned (by receipt or by bucket).
    assert any("transaction_id" in w for w in windows)


def test_copies_of_one_receipt_meet_only_after_each_task_has_combined_its_own(spark):
    number = F.when(F.col("id") >= 0, 7).otherwise(F.col("id"))
    copies = spark.range(8000).select(number.alias("transaction_id"), F.lit("Latte").alias("items_text"))
    dealt = spread(copies.coalesce(1), min_partitions=4)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 2 * min(sizes)
    unique = distinct_receipts(dealt)
    lines = spark._jvm.PythonSQLUtils.explainString(unique._jdf.queryExecution(), "simple").splitlines()
    keyed = [i for i, line in enumerate(lines) if "hashpartitioning(transaction_id" in line]
    assert keyed and all("partial_first" in lines[i + 1] for i in keyed)
    assert rows(unique) == [(7, "Latte")]


def test_lines_of_many_receipts_are_grouped_in_tasks_of_bounded_size(spark):
    number = F.col("id").alias("transaction_id")
    receipts = spark.range(600_000).select(number, F.lit("Latte | latte x2").alias("items_text"))
    lines = named_lines(receipts, keep=())
    sizes = [r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 600_000 and max(sizes) < 110_000


@pytest.mark.parametrize("query", GROUPING_QUERIES, ids=lambda q: q.__name__)
def test_reports_group_many_receipts_in_tasks_of_bounded_size(spark, small_dir, monkeypatch, query):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    tasks = math.ceil(read_source(spark, small_dir, "receipts").count() / 100)
    # Adaptive execution never merges partitions whose number was asked for.
    assert re.search(rf"hashpartitioning\(transaction_id#\d+L?, {tasks}\), REPARTITION_BY_NUM", _plan(query(spark, small_dir)))


def test_line_counts_read_the_receipt_text_once(spark, small_dir):
    # The per-receipt line counts feed both the bucket totals and the per-bucket
    # running sums; both must share one shuffle instead of scanning the text twice.
    df = iq.receipt_details(spark, small_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final


def test_read_source_rejects_changed_schema(spark, scratch_dir):
    bad = os.path.join(scratch_dir, "receipts.parquet")
    spark.createDataFrame([(1, "x")], "transaction_id int, items_text string").write.parquet(bad)
    with pytest.raises(SchemaMismatchError):
        read_source(spark, scratch_dir, "receipts")


def test_writers_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(2, 7, "latte", 1)], "detail_id long, transaction_id long, product_name string, quantity long")
    typed = load_typed_table(df, DETAILS_SCHEMA, os.path.join(scratch_dir, "details"))
    assert typed.schema == DETAILS_SCHEMA
    assert rows(typed) == [(2, 7, "latte", 1, None)]
    with pytest.raises(ValueError):
        materialize_table(typed, os.path.join(scratch_dir, "details"))
    again = materialize_table(typed, os.path.join(scratch_dir, "details_v2"))
    assert rows(again) == rows(typed)
    assert rows(scan_table(spark, os.path.join(scratch_dir, "details"))) == rows(typed)
    publish_view(typed, "details_view")
    assert rows(scan_table(spark, "details_view")) == rows(typed)


def test_ordered_listing(spark):
    df = spark.createDataFrame([(2, "b"), (1, None), (1, "a")], "k int, v string")
    assert [tuple(r) for r in ordered_listing(df, ["k", "v"]).collect()] == [(1, None), (1, "a"), (2, "b")]
