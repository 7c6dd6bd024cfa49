"""Column rules: membership flags, token parsing, naming rules, points arithmetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.flags import flag_lacks_yes_no, standardized_flag, standardized_flag_short
from tillbook.functions.items import (
    LENIENT_SUFFIX,
    STRICT_SUFFIX,
    canonical_contains,
    canonical_prefix,
    parsed_name,
    parsed_quantity,
)

FLAGS = [
    # (customer_id, flag, reported as invalid, after short rule, after full rule)
    (0, "y", True, "y", "Yes"),
    (1, "Y", True, "Yes", "Yes"),
    (2, "yes", False, "yes", "Yes"),
    (3, "n", True, "No", "No"),
    (4, "NO", False, "NO", "No"),
    (5, "unknown", False, "unknown", "unknown"),
    (6, " y", True, " y", " y"),
    (7, None, None, None, None),
    (8, "tidak", True, "tidak", "tidak"),
    (9, "", True, "", ""),
]


def test_flag_rules(spark):
    df = spark.createDataFrame([(i, f) for i, f, *_ in FLAGS], "customer_id long, member_flag string")
    got = df.select(
        "customer_id",
        flag_lacks_yes_no().alias("bad"),
        standardized_flag_short(guard=F.col("customer_id") > 0).alias("short"),
        standardized_flag().alias("full"),
    ).orderBy("customer_id")
    assert [tuple(r)[1:] for r in got.collect()] == [(b, s, f) for _, _, b, s, f in FLAGS]


TOKENS = [
    # (token, strict name, lenient name, quantity)
    ("Latte", "latte", "latte", 1),
    ("Latte x2", "latte", "latte", 2),
    ("Latte X2", "latte", "latte", 2),
    ("Muffin 3", "muffin", "muffin", 3),
    ("Mocha x 1", "mocha x", "mocha", 1),
    ("Latte2", "latte2", "latte", 2),
    ("2x Latte", "2x latte", "2x latte", 1),
    ("Latte 2x", "latte 2x", "latte 2x", 1),
    ("Latte 1.5", "latte 1.5", "latte 1.", 5),
    ("Latte -2", "latte -2", "latte -", 2),
    ("Latte 0", "latte", "latte", 0),
    ("Flax 2", "flax", "fla", 2),
    ("7", "7", "", 7),
    ("", "", "", 1),
    (None, None, None, 1),
    ("Latte x2\n", "latte\n", "latte\n", 2),
    ("Latte\t2", "latte\t2", "latte\t", 2),
]


def test_token_parsing(spark):
    df = spark.createDataFrame([(i, t[0]) for i, t in enumerate(TOKENS)], "i int, raw_part string")
    got = df.select(
        "i",
        parsed_name("raw_part", STRICT_SUFFIX).alias("strict"),
        parsed_name("raw_part", LENIENT_SUFFIX).alias("lenient"),
        parsed_quantity("raw_part").alias("q"),
    ).orderBy("i")
    assert [tuple(r)[1:] for r in got.collect()] == [t[1:] for t in TOKENS]


def test_quantity_too_large_fails(spark):
    df = spark.createDataFrame([("Latte 99999999999999999999999",)], "raw_part string")
    with pytest.raises(Exception):
        df.select(parsed_quantity("raw_part")).collect()


NAMES = [
    # (parsed name, substring rule, prefix rule)
    ("mocha latte", "latte", "mocha"),
    ("hot mocha", "mocha", "hot mocha"),
    ("iced americano", "americano", "iced americano"),
    ("iced  latte", "iced latte", "iced latte"),
    ("caffe latte", "latte", "caffe latte"),
    ("latte2", "latte", "latte"),
    ("cheese cake", "cheese cake", "cheese cake"),
    ("blueberry cheesecake", "cheesecake", "blueberry cheesecake"),
    ("latte iced", "latte", "latte"),
    ("", "", ""),
    (None, None, None),
]


def test_naming_rules(spark):
    df = spark.createDataFrame([(i, n[0]) for i, n in enumerate(NAMES)], "i int, n string")
    got = df.select("i", canonical_contains(F.col("n")), canonical_prefix(F.col("n"))).orderBy("i")
    assert [tuple(r)[1:] for r in got.collect()] == [n[1:] for n in NAMES]


def test_naming_rules_are_idempotent(spark):
    df = spark.createDataFrame([(n[0],) for n in NAMES], "n string")
    once = df.select(canonical_contains(F.col("n")).alias("n"))
    twice = once.select(canonical_contains(F.col("n")).alias("n"))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
