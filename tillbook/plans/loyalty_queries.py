"""Loyalty-points queries, each taking ``(spark, base_dir)``, with reference SQL beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import loyalty as L
from tillbook.operators import reports as R
from tillbook.operators import statements as S
from tillbook.plans import stages
from tillbook.plans.stages_sql import points_sql, with_stages
from tillbook.sources.store import materialize_table


def earned_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per member: system-computed spend and the points the 1% rule gives for it."""
    return L.earned_points(stages.staged_fact(spark, base_dir, keep=("member_name",)))


EARNED_SQL = f"""SELECT min(member_name) AS member_name, CAST(sum(subtotal_sistem) AS BIGINT) AS total_belanja_valid,
       {points_sql('sum(subtotal_sistem)')} AS poin_didapat_seharusnya
FROM staged_fact WHERE status_member = 'Member' GROUP BY lower(member_name)"""

EARNED_POINTS_SQL = with_stages(EARNED_SQL)


def points_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows whose stored points differ from the points earned by system spend."""
    return L.points_errors(stages.points(spark, base_dir), earned_points(spark, base_dir))


POINTS_ERRORS_SQL = with_stages(
    f"""SELECT m.member_name, m.poin_didapat AS poin_di_sistem_lama, e.poin_didapat_seharusnya AS poin_aturan_1_persen,
       m.poin_didapat - e.poin_didapat_seharusnya AS selisih_poin_error
FROM member_points m JOIN ({EARNED_SQL}) e ON lower(m.member_name) = lower(e.member_name)
WHERE m.poin_didapat != e.poin_didapat_seharusnya"""
)


def _audit_sql(ledger: str) -> str:
    return f"""SELECT min(m.member_name) AS Nama, CAST(sum(t.total_bayar) AS BIGINT) AS total_belanja, m.poin_didapat,
       {points_sql('sum(t.total_bayar)')} AS poin_seharusnya,
       m.poin_didapat - {points_sql('sum(t.total_bayar)')} AS selisih
FROM ({ledger}) m JOIN unique_receipts t ON lower(m.member_name) = lower(t.member_name)
GROUP BY lower(m.member_name), m.poin_didapat"""


def audit_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per member and stored point value: recorded spend, expected points and the difference."""
    return L.audit_points(stages.points(spark, base_dir), stages.unique_receipts(spark, base_dir))


AUDIT_POINTS_SQL = with_stages(_audit_sql("SELECT * FROM member_points"))


def audit_points_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per member before repair: recorded spend, highest stored points, expected points, difference."""
    return L.audit_points_max(stages.points(spark, base_dir), stages.unique_receipts(spark, base_dir))


AUDIT_POINTS_MAX_SQL = with_stages(
    f"""SELECT min(m.member_name) AS member_name, CAST(sum(t.total_bayar) AS BIGINT) AS total_belanja,
       max(m.poin_didapat) AS poin_tercatat, {points_sql('sum(t.total_bayar)')} AS poin_seharusnya,
       max(m.poin_didapat) - {points_sql('sum(t.total_bayar)')} AS selisih_poin
FROM member_points m JOIN unique_receipts t ON lower(m.member_name) = lower(t.member_name)
GROUP BY lower(m.member_name)"""
)


def repaired_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger repaired to the 1% rule on recorded spend, every row kept, stored as a new version."""
    from tillbook.plans.jobs import default_output_dir

    repaired = L.repaired_points(stages.points(spark, base_dir), stages.unique_receipts(spark, base_dir))
    return materialize_table(repaired, f"{default_output_dir(spark, 'repaired_points', base_dir)}/version=1")


REPAIRED_SQL = f"""SELECT m.member_name,
       CASE WHEN c.k IS NOT NULL THEN c.p ELSE m.poin_didapat END AS poin_didapat
FROM member_points m LEFT JOIN (
    SELECT lower(member_name) AS k, {points_sql('sum(total_bayar)')} AS p
    FROM unique_receipts WHERE member_name IS NOT NULL AND member_name != '' GROUP BY 1
) c ON lower(m.member_name) = c.k"""

REPAIRED_POINTS_SQL = with_stages(REPAIRED_SQL)


def recheck_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The points audit run again on the repaired ledger."""
    receipts = stages.unique_receipts(spark, base_dir)
    return L.recheck_points(L.repaired_points(stages.points(spark, base_dir), receipts), receipts)


RECHECK_POINTS_SQL = with_stages(
    f"""SELECT Nama AS member_name, total_belanja, poin_didapat AS poin_setelah_update, poin_seharusnya, selisih
FROM ({_audit_sql(REPAIRED_SQL)})"""
)


def points_liability(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: ledger rows and members, points stored, after repair and earned by system spend."""
    points = stages.points(spark, base_dir)
    repaired = L.repaired_points(points, stages.unique_receipts(spark, base_dir))
    return L.points_liability(points, repaired, earned_points(spark, base_dir))


POINTS_LIABILITY_SQL = with_stages(
    f"""SELECT (SELECT count(*) FROM member_points) AS ledger_rows,
       (SELECT count(DISTINCT lower(member_name)) FROM member_points) AS ledger_members,
       (SELECT CAST(sum(poin_didapat) AS BIGINT) FROM member_points) AS stored_points,
       (SELECT CAST(sum(poin_didapat) AS BIGINT) FROM ({REPAIRED_SQL})) AS repaired_points,
       (SELECT CAST(sum(poin_didapat_seharusnya) AS BIGINT) FROM ({EARNED_SQL})) AS earned_points"""
)


def ledger_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members holding more than one ledger row, with the spread of their stored points."""
    return L.ledger_duplicates(stages.points(spark, base_dir))


LEDGER_DUPLICATES_SQL = """SELECT min(member_name) AS member_name, count(*) AS ledger_rows,
       count(DISTINCT poin_didapat) AS distinct_points, min(poin_didapat) AS min_points, max(poin_didapat) AS max_points
FROM member_points GROUP BY lower(member_name) HAVING count(*) >= 2"""


def members_missing_from_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members who earned points by system spend but have no ledger row."""
    return L.members_missing_from_ledger(earned_points(spark, base_dir), stages.points(spark, base_dir))


MEMBERS_MISSING_FROM_LEDGER_SQL = with_stages(
    f"""SELECT * FROM ({EARNED_SQL}) e
WHERE lower(e.member_name) NOT IN (SELECT lower(member_name) FROM member_points)"""
)


def ledger_without_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows whose member never appears on a receipt."""
    return L.ledger_without_receipts(stages.points(spark, base_dir), stages.receipts(spark, base_dir))


LEDGER_WITHOUT_RECEIPTS_SQL = """SELECT m.member_name, m.poin_didapat FROM member_points m
WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE lower(r.member_name) = lower(m.member_name))"""


def member_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names spelled in more than one way across receipts and the ledger."""
    return R.member_name_variants(stages.receipts(spark, base_dir), stages.points(spark, base_dir))


MEMBER_NAME_VARIANTS_SQL = with_stages(
    """SELECT min(n) AS member_name, count(DISTINCT n) AS spellings, CAST(sum(r) AS BIGINT) AS receipt_rows,
       CAST(sum(l) AS BIGINT) AS ledger_rows
FROM (
    SELECT member_name AS n, 1 AS r, 0 AS l FROM unique_receipts
    WHERE member_name IS NOT NULL AND trim(member_name, ' ') != ''
    UNION ALL
    SELECT member_name, 0, 1 FROM member_points WHERE trim(member_name, ' ') != ''
) GROUP BY lower(n) HAVING count(DISTINCT n) >= 2"""
)


def points_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """The points each member earned with every receipt, and the balance after it."""
    return S.points_statement(stages.unique_receipts(spark, base_dir))


POINTS_STATEMENT_SQL = with_stages(
    f""", named AS (
    SELECT *, lower(member_name) AS member, coalesce(total_bayar, 0) AS paid FROM unique_receipts WHERE member_name != ''
),
summed AS (
    SELECT *, min(member_name) OVER (PARTITION BY member) AS name, row_number() OVER history AS place, sum(paid) OVER history AS so_far
    FROM named WINDOW history AS (PARTITION BY member ORDER BY tanggal NULLS LAST, transaction_id)
)
SELECT transaction_id, name AS member_name, place AS receipt_no, tanggal, total_bayar,
       {points_sql('so_far')} - {points_sql('so_far - paid')} AS points, {points_sql('so_far')} AS balance
FROM summed"""
)
