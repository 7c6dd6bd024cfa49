"""Reference SQL (DuckDB dialect) for the shared stages, used to test the Spark plans.

The tables are registered as views under their own names (``receipts``,
``price_list``, ``shop_customers``, ``member_points``).  ``POS_STAGES_SQL`` is
a ``WITH`` clause defining every stage; each query's reference SQL appends
its own ``SELECT``.  It states the results plainly (global row numbers,
explicit joins) and is meant for small test data, not for production.

DuckDB's ``$`` only matches at the very end, so "before one final line feed"
is spelled ``(\\n?)$`` with the line feed put back.
"""

UNIQUE_RECEIPTS_SQL = """unique_receipts AS (
    SELECT * EXCLUDE (_copy) FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id) AS _copy FROM receipts
    ) WHERE _copy = 1
)"""

RECEIPT_TOKENS_STAGE_SQL = """receipt_tokens AS (
    SELECT transaction_id, tanggal, cashier_name, member_name, total_bayar,
           CAST(unnest(generate_series(1, len(_pieces))) AS INTEGER) AS pos,
           trim(unnest(_pieces), ' ') AS raw_part
    FROM (
        SELECT *, coalesce(string_split(replace(items_text, '"', ''), '|'), [NULL::VARCHAR]) AS _pieces
        FROM unique_receipts
    )
)"""

QUANTITY_SQL = r"coalesce(CAST(nullif(regexp_extract(raw_part, '([0-9]+)\n?$', 1), '') AS BIGINT), 1)"

PARSED_LENIENT_SQL = (
    r"""parsed_lenient AS (
    SELECT transaction_id, tanggal, cashier_name, member_name, total_bayar, pos, raw_part,
           trim(lower(regexp_replace(raw_part, ' *[xX]? *[0-9]+(\n?)$', '\1')), ' ') AS product_name,
           """
    + QUANTITY_SQL
    + """ AS quantity
    FROM receipt_tokens
)"""
)

PARSED_STRICT_SQL = (
    r"""parsed_strict AS (
    SELECT transaction_id, tanggal, cashier_name, member_name, total_bayar, pos, raw_part,
           trim(lower(regexp_replace(raw_part, ' [xX]?[0-9]+(\n?)$', '\1')), ' ') AS product_name,
           """
    + QUANTITY_SQL
    + """ AS quantity
    FROM receipt_tokens
)"""
)


def _merged(name: str, source: str) -> str:
    return f"""{name} AS (
    SELECT transaction_id, product_name, CAST(sum(quantity) AS BIGINT) AS quantity, min(pos) AS first_pos,
           tanggal, cashier_name, member_name, total_bayar
    FROM {source}
    GROUP BY transaction_id, product_name, tanggal, cashier_name, member_name, total_bayar
)"""


MERGED_LENIENT_SQL = _merged("merged_lenient", "parsed_lenient")
MERGED_STRICT_SQL = _merged("merged_strict", "parsed_strict")

# Staged naming rule on a column called product_name.
CONTAINS_NAMING_SQL = """CASE
        WHEN product_name LIKE '%iced%latte%' THEN 'iced latte'
        WHEN contains(product_name, 'cheesecake') THEN 'cheesecake'
        WHEN contains(product_name, 'latte') THEN 'latte'
        WHEN contains(product_name, 'cappuccino') THEN 'cappuccino'
        WHEN contains(product_name, 'americano') THEN 'americano'
        WHEN contains(product_name, 'espresso') THEN 'espresso'
        WHEN contains(product_name, 'mocha') THEN 'mocha'
        WHEN contains(product_name, 'croissant') THEN 'croissant'
        WHEN contains(product_name, 'muffin') THEN 'muffin'
        WHEN contains(product_name, 'donut') THEN 'donut'
        ELSE product_name END"""

# In-place naming rule on a column called product_name.
PREFIX_NAMING_SQL = """CASE
        WHEN product_name LIKE '%iced%latte%' THEN 'iced latte'
        WHEN starts_with(product_name, 'latte') THEN 'latte'
        WHEN starts_with(product_name, 'cappuccino') THEN 'cappuccino'
        WHEN starts_with(product_name, 'americano') THEN 'americano'
        WHEN starts_with(product_name, 'mocha') THEN 'mocha'
        WHEN starts_with(product_name, 'muffin') THEN 'muffin'
        WHEN starts_with(product_name, 'croissant') THEN 'croissant'
        WHEN starts_with(product_name, 'donut') THEN 'donut'
        WHEN starts_with(product_name, 'cheesecake') THEN 'cheesecake'
        WHEN starts_with(product_name, 'espresso') THEN 'espresso'
        ELSE product_name END"""

PRICE_IDS_SQL = """price_ids AS (
    SELECT CAST(row_number() OVER (
               ORDER BY lower(trim(product_name, ' ')) ASC NULLS LAST, price ASC NULLS LAST) AS BIGINT) AS product_id,
           lower(trim(product_name, ' ')) AS product_name,
           price
    FROM price_list
),
product_lookup AS (
    SELECT p.product_name, p.product_id, p.price
    FROM price_ids p
    JOIN (SELECT product_name, min(product_id) AS product_id FROM price_ids GROUP BY product_name) m
      ON p.product_id = m.product_id
)"""


def _details(name: str, merged: str, naming: str) -> str:
    return f"""{name} AS (
    SELECT CAST(row_number() OVER (ORDER BY m.transaction_id, m.first_pos) AS BIGINT) AS detail_id,
           m.transaction_id, m.tanggal, m.cashier_name, m.member_name, m.total_bayar,
           m.product_name, m.quantity, m.first_pos, l.product_id, l.price AS unit_price
    FROM (SELECT * REPLACE ({naming} AS product_name) FROM {merged}) m
    LEFT JOIN product_lookup l ON m.product_name = l.product_name
)"""


STAGED_DETAILS_SQL = _details("staged_details", "merged_lenient", CONTAINS_NAMING_SQL)
INPLACE_DETAILS_SQL = _details("inplace_details", "merged_strict", PREFIX_NAMING_SQL)

STATUS_SQL = "CASE WHEN member_name IS NULL OR trim(member_name, ' ') = '' THEN 'Non-Member' ELSE 'Member' END"

STAGED_FACT_SQL = f"""staged_fact AS (
    SELECT detail_id, transaction_id, tanggal, cashier_name, member_name,
           {STATUS_SQL} AS status_member,
           product_id,
           CASE WHEN product_id IS NOT NULL THEN product_name END AS product_name,
           unit_price AS harga_satuan,
           quantity,
           CAST(coalesce(unit_price, 0) * quantity AS BIGINT) AS subtotal_sistem,
           total_bayar AS total_bayar_kasir
    FROM staged_details
)"""


def points_sql(spend: str) -> str:
    """floor(spend * 0.01) as BIGINT in exact decimal arithmetic."""
    return f"CAST(floor(CAST({spend} AS DECIMAL(20,0)) * 0.01) AS BIGINT)"


# Every shared stage; a query appends its own SELECT.
POS_STAGES_SQL = "WITH " + ",\n".join(
    [
        UNIQUE_RECEIPTS_SQL,
        RECEIPT_TOKENS_STAGE_SQL,
        PARSED_LENIENT_SQL,
        PARSED_STRICT_SQL,
        MERGED_LENIENT_SQL,
        MERGED_STRICT_SQL,
        PRICE_IDS_SQL,
        STAGED_DETAILS_SQL,
        INPLACE_DETAILS_SQL,
        STAGED_FACT_SQL,
    ]
)


def with_stages(select: str) -> str:
    """A full reference query: the shared stages followed by ``select``."""
    return POS_STAGES_SQL + "\n" + select
