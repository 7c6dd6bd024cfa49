"""Release of receipts, customers and points ledger without names or phone numbers.

Names become codes that only the holder of a secret key can work out.  One person has one
code in all three tables, so outside analysts can still follow members.  Neither the key nor a table from
names to codes is written.  Spark's plans hold a value made from the key, so keep event
logs of these runs as safe as the key itself.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.text import member_key
from tillbook.plans import stages
from tillbook.plans.jobs import default_output_dir
from tillbook.sources.store import materialize_table

#: Bytes that the hash function takes in at a time.
HASH_BLOCK = 64


def keyed_code(text: Column, key: str) -> Column:
    """The keyed hash (HMAC-SHA-256) of ``text`` under ``key``, as 64 characters of 0-9 and a-f."""
    if not key:
        raise ValueError("the key must not be empty")
    block = key.encode()
    if len(block) > HASH_BLOCK:
        raise ValueError(f"the key must take at most {HASH_BLOCK} bytes")
    block = block.ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def _coded(column: str, same: Column, role: str, key: str) -> Column:
    """Names as codes, equal where ``same`` is; missing and blank names stay as they are."""
    blank = F.col(column).isNull() | (F.trim(column) == "")
    return F.when(blank, F.col(column)).otherwise(keyed_code(F.concat(F.lit(f"{role}:"), same), key)).alias(column)


def _member(column: str, key: str) -> Column:
    return _coded(column, member_key(column), "member", key)


def release_tables(customers: DataFrame, receipts: DataFrame, points: DataFrame, key: str, output_dir: str) -> dict[str, DataFrame]:
    """Write the three released tables below ``output_dir``, in place of an earlier release, and return them by name.

    ``receipts`` hold one row per receipt.  Members are the same if their names are equal apart
    from case; cashiers also apart from outer spaces.
    """
    cashier = _coded("cashier_name", F.lower(F.trim("cashier_name")), "cashier", key)
    released = {
        "receipts": receipts.select("transaction_id", "tanggal", cashier, _member("member_name", key), "items_text", "total_bayar"),
        "shop_customers": customers.withColumn("nama", _member("nama", key)).withColumn("phone", F.lit(None).cast("string")),
        "member_points": points.withColumn("member_name", _member("member_name", key)),
    }
    return {name: materialize_table(table, os.path.join(output_dir, name)) for name, table in released.items()}


def anonymous_data_release(spark: SparkSession, base_dir: str, key: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Release all three tables and return the receipts.  Without a ``key``, each release gets a new random one."""
    tables = release_tables(
        stages.customers(spark, base_dir),
        stages.unique_receipts(spark, base_dir),
        stages.points(spark, base_dir),
        key or secrets.token_hex(32),
        output_dir or default_output_dir(spark, "anonymous_data_release", base_dir),
    )
    return tables["receipts"]
