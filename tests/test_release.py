"""The release without names: codes follow persons, not tables, and reveal nothing without the key."""

from __future__ import annotations

import glob
import hashlib
import hmac
import os

import pytest

from tillbook.plans.release import release_tables
from tillbook.sources.schemas import CUSTOMERS_SCHEMA, POINTS_SCHEMA, RECEIPTS_SCHEMA


def test_release(spark, scratch_dir):
    # All names and numbers are made up.
    receipts = spark.createDataFrame(
        [(1, None, " Rita ", "Édi", "Latte", 5), (2, None, "rita", "édi", None, None), (3, None, "", "edi", "", 1), (4, None, None, "  ", "x", 2)], RECEIPTS_SCHEMA
    )
    customers = spark.createDataFrame([(7, "ÉDI", "0555", "y"), (8, None, None, None)], CUSTOMERS_SCHEMA)
    points = spark.createDataFrame([("Édi", 3), ("édi ", 4), ("rita", 1)], POINTS_SCHEMA)
    release = lambda key: {n: [tuple(r) for r in t.orderBy(t.columns[0]).collect()] for n, t in release_tables(customers, receipts, points, key, scratch_dir).items()}
    first = release("one")
    edi = hmac.new(b"one", "member:édi".encode(), hashlib.sha256).hexdigest()
    rows = first["receipts"]
    assert [r[3] for r in rows[:2]] == [edi, edi] and rows[2][3] not in (edi, "edi") and rows[3][3] == "  "
    assert rows[0][2] == rows[1][2] != "rita" and [r[2] for r in rows[2:]] == ["", None]
    assert [r[4:] for r in rows] == [("Latte", 5), (None, None), ("", 1), ("x", 2)]
    assert first["shop_customers"] == [(7, edi, None, "y"), (8, None, None, None)]
    codes = {p: name for name, p in first["member_points"]}
    assert codes[3] == edi and len(set(codes.values())) == 3
    assert codes[1] != rows[1][2]  # a cashier who is also a member is not given away
    assert release("one") == first
    assert release("two")["receipts"][0][3] != edi
    assert sorted(os.path.basename(p) for p in glob.glob(f"{scratch_dir}/*")) == ["member_points", "receipts", "shop_customers"]
    with pytest.raises(ValueError):
        release("")
