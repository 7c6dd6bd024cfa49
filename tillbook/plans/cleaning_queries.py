"""Customer, menu and flag queries, each taking ``(spark, base_dir)``, with reference SQL beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cleaning as K
from tillbook.operators import identity
from tillbook.operators import reports as R
from tillbook.plans import stages

CLEAN_FLAG_SQL = """CASE WHEN lower(member_flag) IN ('yes', 'y') THEN 'Yes'
            WHEN lower(member_flag) IN ('no', 'n') THEN 'No'
            ELSE member_flag END"""


def invalid_member_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose flag contains neither 'yes' nor 'no' (any case)."""
    return K.find_invalid_flags(stages.customers(spark, base_dir))


INVALID_MEMBER_FLAGS_SQL = """SELECT * FROM shop_customers
WHERE NOT regexp_matches(member_flag, 'yes|no', 'i')"""


def standardize_flags_short(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-letter flags rewritten to Yes/No for every customer but the test account."""
    return K.standardize_flag_short(stages.customers(spark, base_dir))


STANDARDIZE_FLAGS_SHORT_SQL = """SELECT customer_id, nama, phone,
       CASE WHEN customer_id > 0 AND member_flag IN ('y', 'Y') THEN 'Yes'
            WHEN customer_id > 0 AND member_flag IN ('n', 'N') THEN 'No'
            ELSE member_flag END AS member_flag
FROM shop_customers"""


def clean_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """All customers with yes/y and no/n (any case) standardized to Yes and No."""
    return K.standardize_flag(stages.customers(spark, base_dir))


CLEAN_CUSTOMERS_SQL = f"SELECT customer_id, nama, phone, {CLEAN_FLAG_SQL} AS member_flag FROM shop_customers"


def price_list_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The menu with normalized names and product ids 1, 2, ..."""
    return K.price_list_ids(stages.prices(spark, base_dir))


PRICE_LIST_IDS_SQL = """SELECT CAST(row_number() OVER (
           ORDER BY lower(trim(product_name, ' ')) ASC NULLS LAST, price ASC NULLS LAST) AS BIGINT) AS product_id,
       lower(trim(product_name, ' ')) AS product_name, price
FROM price_list"""


def flag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per raw flag value, with its standardized value."""
    return R.flag_profile(stages.customers(spark, base_dir))


FLAG_PROFILE_SQL = f"""SELECT member_flag, {CLEAN_FLAG_SQL} AS standardized_flag, count(*) AS customers
FROM shop_customers GROUP BY member_flag"""


def price_list_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Menu names repeated after normalization, with their prices and the price used."""
    return R.price_list_duplicates(stages.prices(spark, base_dir))


PRICE_LIST_DUPLICATES_SQL = f"""SELECT product_name, count(*) AS price_rows, min(price) AS min_price, max(price) AS max_price,
       (SELECT q.price FROM ({PRICE_LIST_IDS_SQL}) q WHERE q.product_id = min(p.product_id)) AS used_price
FROM ({PRICE_LIST_IDS_SQL}) p GROUP BY product_name HAVING count(*) >= 2"""


def flag_ledger_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose standardized flag disagrees with the loyalty ledger."""
    return R.flag_ledger_conflicts(stages.customers(spark, base_dir), stages.points(spark, base_dir))


FLAG_LEDGER_CONFLICTS_SQL = f"""WITH c AS (SELECT customer_id, nama, {CLEAN_FLAG_SQL} AS member_flag FROM shop_customers),
ledger AS (SELECT DISTINCT lower(member_name) AS k FROM member_points)
SELECT customer_id, nama, member_flag, 'no_but_in_ledger' AS conflict FROM c
WHERE member_flag = 'No' AND lower(nama) IN (SELECT k FROM ledger)
UNION ALL
SELECT customer_id, nama, member_flag, 'yes_but_not_in_ledger' FROM c
WHERE member_flag = 'Yes' AND (nama IS NULL OR lower(nama) NOT IN (SELECT k FROM ledger))"""


def customer_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers grouped into one person through equal normalized names or phones, transitively."""
    return identity.customer_identity_groups(stages.customers(spark, base_dir))


CUSTOMER_IDENTITY_GROUPS_SQL = r"""WITH RECURSIVE keys AS (
    SELECT customer_id, 'n:' || regexp_replace(lower(trim(nama, ' ')), ' +', ' ', 'g') AS key FROM shop_customers
    WHERE nama IS NOT NULL AND trim(nama, ' ') != ''
    UNION
    SELECT customer_id, 'p:' || regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'), '^62', '0') FROM shop_customers
    WHERE length(regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'), '^62', '0')) >= 8
),
links AS (
    SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM keys a JOIN keys b ON a.key = b.key
),
reach(src, dst) AS (
    SELECT customer_id, customer_id FROM shop_customers
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
),
groups AS (SELECT src AS customer_id, min(dst) AS group_id FROM reach GROUP BY src)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups"""
