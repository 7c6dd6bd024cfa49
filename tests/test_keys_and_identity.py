"""Dense ids do not depend on bucketing; identity groups match a brute-force union-find."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillbook.operators.identity import customer_identity_groups
from tillbook.operators.keys import assign_dense_ids, range_bounds
from tillbook.sources.schemas import CUSTOMERS_SCHEMA


def test_dense_ids_equal_global_order(spark):
    rnd = random.Random(7)
    data = [(rnd.choice([5, 17, 17, 300, 301, 9000, 10**12]) + g * 3, p) for g in range(60) for p in range(rnd.randint(1, 5))]
    data = list({(g, p) for g, p in data})
    df = spark.createDataFrame(data, "g long, p int")
    expected = {row: i + 1 for i, row in enumerate(sorted(data))}
    for buckets in (1, 2, 5, 50):
        got = assign_dense_ids(df, "g", "p", "id", range_bounds(df, "g", buckets))
        assert {(r.g, r.p): r.id for r in got.collect()} == expected


def _union_find(customers):
    parent = {c[0]: c[0] for c in customers}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = {}
    for cid, name, phone, _ in customers:
        links = []
        if name is not None:
            n = " ".join(name.strip(" ").lower().split(" "))
            n = " ".join(p for p in n.split(" ") if p != "") if "  " in name.strip(" ").lower() else n
            if n:
                links.append("n:" + n)
        if phone is not None:
            digits = "".join(ch for ch in phone if ch.isdigit())
            if digits.startswith("62"):
                digits = "0" + digits[2:]
            if len(digits) >= 8:
                links.append("p:" + digits)
        for k in links:
            if k in keys:
                a, b = find(cid), find(keys[k])
                parent[max(a, b)] = min(a, b)
            else:
                keys[k] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    return {cid: (min(g), len(g)) for g in groups.values() for cid in g}


def test_identity_groups_match_union_find(spark):
    # Made-up customers: chains through names and phones, an unlinked one, NULLs.
    customers = [
        (1, "Ani Putri", "0811-2222-333", "y"),
        (2, "ani  putri ", "+62 811 9999 000", "n"),
        (3, "Budi", "+62811 9999 000", None),
        (4, "Citra", "62811-9999-000", "yes"),
        (5, None, "0877", "n"),
        (6, "Dewi", None, "y"),
        (7, "", "", "y"),
        (8, "Eko", "0899 1111 222", "y"),
        (9, "Fajar", "0899-1111-222", "y"),
        (10, "DEWI", "0812 0000 111", "n"),
    ]
    df = spark.createDataFrame(customers, CUSTOMERS_SCHEMA)
    got = {r.customer_id: (r.group_id, r.group_size) for r in customer_identity_groups(df).collect()}
    assert got == _union_find(customers)


def test_identity_groups_long_chain(spark):
    # Made-up customers linked in a chain: name to the next, phone to the one after.
    n = 40
    customers = []
    for i in range(n):
        name = f"person {i // 2}"
        phone = f"0812{(i + 1) // 2:08d}"
        customers.append((n - i, name, phone, "y"))
    df = spark.createDataFrame(customers, CUSTOMERS_SCHEMA)
    got = {r.customer_id: (r.group_id, r.group_size) for r in customer_identity_groups(df).collect()}
    assert got == _union_find(customers)
    assert set(got.values()) == {(1, n)}
