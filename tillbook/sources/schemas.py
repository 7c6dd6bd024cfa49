"""Declared schemas of the point-of-sale source tables.

Money is whole rupiah held in BIGINT; names and free text are strings;
``tanggal`` (sale date) is a DATE.  Every column is nullable because the
till data is dirty.
"""

from pyspark.sql import types as T

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("nama", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("member_flag", T.StringType()),
    ]
)

PRICES_SCHEMA = T.StructType(
    [
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.LongType()),
    ]
)

RECEIPTS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("tanggal", T.DateType()),
        T.StructField("cashier_name", T.StringType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("items_text", T.StringType()),
        T.StructField("total_bayar", T.LongType()),
    ]
)

POINTS_SCHEMA = T.StructType(
    [
        T.StructField("member_name", T.StringType()),
        T.StructField("poin_didapat", T.LongType()),
    ]
)

ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

# The stored line-item table.
DETAILS_SCHEMA = T.StructType(
    [
        T.StructField("detail_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("product_id", T.LongType()),
    ]
)

# Table name on disk -> declared schema.
SOURCE_SCHEMAS = {
    "shop_customers": CUSTOMERS_SCHEMA,
    "price_list": PRICES_SCHEMA,
    "receipts": RECEIPTS_SCHEMA,
    "member_points": POINTS_SCHEMA,
    "receipt_arrivals": ARRIVALS_SCHEMA,
}
