"""The two end-to-end jobs: the staged audit and the in-place repair.

Both read the four source tables with declared schemas (failing on a
mismatch), store every stage as a whole table that replaces its earlier copy,
and compute later stages and the answers from the stored stages, so a rerun
or a restart after a stop at any point leaves identical stored tables.
Source tables are never changed: an "updated" table is a new version written
under the job's output folder, and the source stays readable beside it.

Line items are stored once with their receipt attributes and prices
(``line_items``); the published line-item table, validation and fact are
projections and aggregates of that stored stage, so the receipt text is
parsed once per run.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cleaning as K
from tillbook.operators import items as I
from tillbook.operators import loyalty as L
from tillbook.operators import reconcile as C
from tillbook.operators import sales as S
from tillbook.sources.schemas import DETAILS_SCHEMA
from tillbook.sources.store import checkpoint_root, load_typed_table, materialize_table, publish_view
from tillbook.sources.tables import SourceTables

# Name under which the in-place job publishes its matched sales lines.
SALES_VIEW = "matched_sales_lines"


def default_output_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """A per-source folder for a job's stored stages below the shared checkpoint folder."""
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), job, digest)


def _in_one_file(name: str, answer: DataFrame) -> DataFrame:
    """Rankings have a row for each product at most; one file keeps their order when they are read again."""
    return answer.coalesce(1) if name.startswith("product_revenue") else answer


def run_staged_audit(spark: SparkSession, source_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """The staged job: clean and stage all tables, store each stage, answer the five questions.

    Stages, the report of unmapped names and all ten answers are stored under their names and
    returned from there; ``points_errors`` is the report the job ends with.
    """
    src = SourceTables.read(spark, source_dir)

    def store(name: str, df: DataFrame) -> DataFrame:
        return materialize_table(df, os.path.join(output_dir, name))

    out: dict[str, DataFrame] = {}
    out["clean_customers"] = store("clean_customers", K.standardize_flag(src.customers))
    price_ids = out["price_list_ids"] = store("price_list_ids", K.price_list_ids(src.prices))
    lines = store("line_items", I.line_items(src.receipts, src.prices, I.STAGED, price_ids=price_ids))
    details = out["receipt_details"] = load_typed_table(
        I.receipt_details(lines), DETAILS_SCHEMA, os.path.join(output_dir, "receipt_details")
    )
    validation = out["receipt_validation"] = store("receipt_validation", C.receipt_validation(lines))
    out["balanced_receipts"] = store("balanced_receipts", C.balanced_receipts(validation))
    fact = out["sales_lines_full"] = store("sales_lines_full", I.sales_lines_full(lines))
    earned = out["earned_points"] = store("earned_points", L.earned_points(fact))
    out["unmapped_products"] = store("unmapped_products", I.unmapped_products(details))

    unique = I.distinct_receipts(src.receipts)
    answers = {
        "best_seller": S.best_seller(fact),
        "product_revenue": S.product_revenue(fact),
        "payment_variance": C.payment_variance(fact),
        "top_member": S.top_member(fact),
        "points_errors": L.points_errors(src.points, earned),
        "best_seller_details": S.best_seller_details(details),
        "product_revenue_mapped": S.product_revenue_mapped(I.priced_details(details, price_ids)),
        "mismatched_receipts": C.mismatched_receipts(validation),
        "top_member_recorded": S.top_member_recorded(unique),
        "audit_points": L.audit_points(src.points, unique),
    }
    return out | {name: store(name, _in_one_file(name, answer)) for name, answer in answers.items()}


def staged_audit_job(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the staged job on ``base_dir`` and return its points-error report."""
    target = output_dir or default_output_dir(spark, "staged_audit", base_dir)
    return run_staged_audit(spark, base_dir, target)["points_errors"]


def run_inplace_repair(
    spark: SparkSession, source_dir: str, output_dir: str, version: int = 1
) -> dict[str, DataFrame]:
    """The in-place job: fix flags, parse and map receipts, repair the ledger, publish the sales view.

    The customers, price list, line items and ledger are written as version
    ``version`` of each table under ``output_dir``; the sources remain as they
    were.  Invalid flags are reported from the source before they are fixed,
    and the points audit runs before and after the repair.  The repair always
    starts from the source ledger, so a rerun never repairs twice.  Reports and
    answers are stored and returned in the same way as the tables.
    """
    src = SourceTables.read(spark, source_dir)

    def store(table: str, df: DataFrame) -> DataFrame:
        return materialize_table(df, os.path.join(output_dir, table, f"version={version}"))

    unique = I.distinct_receipts(src.receipts)
    out: dict[str, DataFrame] = {}
    out["invalid_member_flags"] = store("invalid_member_flags", K.find_invalid_flags(src.customers))
    out["customers"] = store("customers", K.standardize_flag_short(src.customers))
    price_ids = out["price_list"] = store("price_list", K.price_list_ids(src.prices))
    lines = store("line_items", I.line_items(src.receipts, src.prices, I.INPLACE, price_ids=price_ids))
    details = out["receipt_details"] = store("receipt_details", I.receipt_details(lines))
    out["unmapped_products"] = store("unmapped_products", I.unmapped_products(details))
    validation = out["receipt_validation"] = store("receipt_validation", C.receipt_validation(lines))
    out["audit_points_max"] = store("audit_points_max", L.audit_points_max(src.points, unique))
    repaired = out["member_points"] = store("member_points", L.repaired_points(src.points, unique))
    out["recheck_points"] = store("recheck_points", L.recheck_points(repaired, unique))
    # Stored line items carry receipt attributes and menu prices; a mapped
    # line's name equals its menu name.
    matched = I.sales_lines_matched(lines)
    out["sales_lines_matched"] = publish_view(matched, SALES_VIEW)

    answers = {
        "best_seller_inplace": S.best_seller_details(details),
        "product_revenue_inplace": S.product_revenue_mapped(I.priced_details(details, price_ids)),
        "mismatched_receipts_inplace": C.mismatched_receipts(validation),
        "top_member_recorded": S.top_member_recorded(unique),
        "audit_points": L.audit_points(repaired, unique),
    }
    return out | {name: store(name, _in_one_file(name, answer)) for name, answer in answers.items()}


def inplace_repair_job(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the in-place job on ``base_dir`` and return sales per product from its stored stages."""
    target = output_dir or default_output_dir(spark, "inplace_repair", base_dir)
    return run_inplace_repair(spark, base_dir, target)["product_revenue_inplace"]


def _reference_sql():
    from tillbook.plans.loyalty_queries import POINTS_ERRORS_SQL
    from tillbook.plans.sales_queries import PRODUCT_REVENUE_INPLACE_SQL

    return POINTS_ERRORS_SQL, PRODUCT_REVENUE_INPLACE_SQL


# The staged job ends with the points-error report; the in-place job with sales per product.
STAGED_AUDIT_JOB_SQL, INPLACE_REPAIR_JOB_SQL = _reference_sql()
