"""End-to-end jobs rerun to identical stores; incremental stores survive repeats and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tests.fixture_data import write_tables
from tillbook.plans import cleaning_queries as cq
from tillbook.plans import incremental, jobs
from tillbook.plans import item_queries as iq
from tillbook.plans import loyalty_queries as lq
from tillbook.plans import reconcile_queries as rq
from tillbook.plans import sales_queries as sq
from tillbook.sources.schemas import RECEIPTS_SCHEMA
from tillbook.sources.tables import read_points, read_prices, read_receipts

STAGES = ["clean_customers", "price_list_ids", "receipt_details", "receipt_validation", "balanced_receipts", "sales_lines_full", "earned_points"]


def test_staged_job_rerun_identical(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "staged")
    first = jobs.run_staged_audit(spark, small_dir, out)
    snap = {s: rows(spark.read.parquet(os.path.join(out, s))) for s in STAGES}
    errors = rows(first["points_errors"])
    second = jobs.run_staged_audit(spark, small_dir, out)
    assert {s: rows(spark.read.parquet(os.path.join(out, s))) for s in STAGES} == snap
    assert rows(second["points_errors"]) == errors
    assert rows(second["sales_lines_full"]) == rows(sq.sales_lines_full(spark, small_dir))


ANSWERS = {
    "unmapped_products": iq.unmapped_products,
    "best_seller": sq.best_seller,
    "product_revenue": sq.product_revenue,
    "payment_variance": rq.payment_variance,
    "top_member": sq.top_member,
    "points_errors": lq.points_errors,
    "best_seller_details": sq.best_seller_details,
    "product_revenue_mapped": sq.product_revenue_mapped,
    "mismatched_receipts": rq.mismatched_receipts,
    "top_member_recorded": sq.top_member_recorded,
    "audit_points": lq.audit_points,
}
INPLACE_ANSWERS = {
    "invalid_member_flags": cq.invalid_member_flags,
    "unmapped_products": iq.unmapped_products_inplace,
    "audit_points_max": lq.audit_points_max,
    "recheck_points": lq.recheck_points,
    "best_seller_inplace": sq.best_seller_inplace,
    "product_revenue_inplace": sq.product_revenue_inplace,
    "mismatched_receipts_inplace": rq.mismatched_receipts_inplace,
    "top_member_recorded": sq.top_member_recorded,
}


class StoppedError(Exception):
    pass


@pytest.mark.parametrize(
    "run,answers,stop,version",
    [(jobs.run_staged_audit, ANSWERS, "top_member", ""), (jobs.run_inplace_repair, INPLACE_ANSWERS, "member_points", "version=1")],
)
def test_jobs_store_every_answer_also_after_a_stop(spark, small_dir, scratch_dir, monkeypatch, run, answers, stop, version):
    write = jobs.materialize_table

    def stopping(df, target, *rest):
        if stop in target.split(os.sep):
            raise StoppedError
        return write(df, target, *rest)

    monkeypatch.setattr(jobs, "materialize_table", stopping)
    with pytest.raises(StoppedError):
        run(spark, small_dir, scratch_dir)
    monkeypatch.setattr(jobs, "materialize_table", write)
    run(spark, small_dir, scratch_dir)
    for name, query in answers.items():
        ranked = name.startswith("product_revenue")
        stored = spark.read.parquet(os.path.join(scratch_dir, name, version))
        assert rows(stored, sort=not ranked) == rows(query(spark, small_dir), sort=not ranked), name


def test_inplace_job_keeps_sources_and_is_repeatable(spark, scratch_dir):
    src = write_tables(spark, os.path.join(scratch_dir, "src"))
    before = rows(spark.read.parquet(os.path.join(src, "member_points.parquet")))
    out = os.path.join(scratch_dir, "inplace")
    result = jobs.run_inplace_repair(spark, src, out)
    revenue = rows(result["product_revenue_inplace"])
    ledger = rows(result["member_points"])
    again = jobs.run_inplace_repair(spark, src, out)
    assert rows(again["product_revenue_inplace"]) == revenue
    assert rows(again["member_points"]) == ledger == [("Ani", 1501), ("Budi", 760), ("Budi", 760), ("Dewi", 50)]
    assert rows(spark.read.parquet(os.path.join(src, "member_points.parquet"))) == before
    assert spark.table(jobs.SALES_VIEW).count() == 8


def _batches(spark, small_dir, folder, n=4):
    receipts = read_receipts(spark, small_dir).withColumn("_b", F.pmod(F.col("transaction_id"), F.lit(n)))
    paths = []
    for i in range(n):
        p = os.path.join(folder, f"b{i}.parquet")
        receipts.filter(F.col("_b") == i).drop("_b").write.mode("overwrite").parquet(p)
        paths.append(p)
    return paths


def test_ingest_with_repeats_and_restart(spark, small_dir, scratch_dir):
    paths = _batches(spark, small_dir, scratch_dir)
    store = os.path.join(scratch_dir, "store")
    incremental.ingest_receipts(spark, paths[:2], store)
    # A batch written but stopped before its commit: its rows are ignored and written again.
    half = incremental.BucketStore(spark, store)
    half.write("receipts", incremental.batch_id_for(incremental.read_receipt_batch(spark, paths[2])), incremental.read_receipt_batch(spark, paths[2]).limit(3))
    result = incremental.ingest_receipts(spark, paths + [paths[0], paths[3]], store)
    want = read_receipts(spark, small_dir).dropDuplicates(["transaction_id"])
    assert rows(result) == rows(want)


def exchanged(df):
    """The columns by which a plan shuffles rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(" in line]


def test_the_history_is_not_shuffled(spark, small_dir, scratch_dir, monkeypatch):
    store = os.path.join(scratch_dir, "facts")
    paths = _batches(spark, small_dir, scratch_dir)
    incremental.refresh_fact(spark, paths[:3], read_prices(spark, small_dir), store)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = incremental.BucketStore(spark, store)
        history, fact = kept.table("receipts", RECEIPTS_SCHEMA), kept.table("sales_lines_full", incremental.FACT_SCHEMA)
        assert exchanged(history.join(fact, "transaction_id")) == []
        # A new batch is dealt to the buckets once; that is all.
        new = incremental._new_receipts(kept, incremental.read_receipt_batch(spark, paths[3]))
        assert len(exchanged(new)) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_fact_refresh_matches_batch_fact(spark, small_dir, scratch_dir):
    paths = _batches(spark, small_dir, scratch_dir, n=3)
    store = os.path.join(scratch_dir, "facts")
    prices = read_prices(spark, small_dir)
    first = incremental.refresh_fact(spark, paths[:2], prices, store)
    ids_before = {r.detail_id: (r.transaction_id, r.product_name, r.quantity) for r in first.collect()}
    fact = incremental.refresh_fact(spark, [paths[1], paths[2], paths[0]], prices, store)
    ids = [r.detail_id for r in fact.collect()]
    assert len(ids) == len(set(ids))
    after = {r.detail_id: (r.transaction_id, r.product_name, r.quantity) for r in fact.collect()}
    assert all(after[k] == v for k, v in ids_before.items())
    cols = [c for c in fact.columns if c != "detail_id"]
    assert rows(fact.select(*cols)) == rows(sq.sales_lines_full(spark, small_dir).select(*cols))


def test_ledger_upsert_is_idempotent(spark, small_dir, scratch_dir):
    from tillbook.sources.tables import read_points

    store = os.path.join(scratch_dir, "ledger")
    v1 = incremental.upsert_points_ledger(read_points(spark, small_dir), read_receipts(spark, small_dir), store, "1")
    v2 = incremental.upsert_points_ledger(v1, read_receipts(spark, small_dir), store, "2")
    assert rows(v1) == rows(v2)
    assert v1.count() == read_points(spark, small_dir).count()


def test_new_rows_at_a_known_path_arrive(spark, scratch_dir):
    # Receipts are made up for the test.
    path, store = os.path.join(scratch_dir, "inbox.parquet"), os.path.join(scratch_dir, "store")
    receipt = lambda i: (i, None, "Ana", None, "Latte", 10)
    for ids in ([1, 2], [2, 3], [3, 2]):
        spark.createDataFrame([receipt(i) for i in ids], incremental.RECEIPTS_SCHEMA).write.mode("overwrite").parquet(path)
        got = incremental.ingest_receipts(spark, [path], store)
        batches = incremental.BatchStore(spark, store).log().count()
    assert sorted(r.transaction_id for r in got.collect()) == [1, 2, 3]
    assert batches == 2


def test_ledger_version_is_stored_with_its_audit(spark, small_dir, scratch_dir):
    store = os.path.join(scratch_dir, "ledger")
    stored = incremental.points_ledger_upsert(spark, small_dir, store)
    assert spark.read.parquet(os.path.join(store, "version=1")).count() == stored.count() == read_points(spark, small_dir).count()
    audit = spark.read.parquet(os.path.join(store, "audit", "version=1"))
    assert rows(audit) == rows(incremental.ledger_recheck(stored, read_receipts(spark, small_dir)))
