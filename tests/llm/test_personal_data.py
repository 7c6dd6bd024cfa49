"""Personal data: fixed patterns against plain searches, and what the model learns from and finds."""

from __future__ import annotations

import os
import random
import re

import pytest

from tillbook.llm.personal_data import KINDS, LABELLED, find_spans, learn_shapes, well_formed

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([ -]?[0-9])+",
    r"\+[0-9][ ().0-9-]+[0-9]",
)


@pytest.fixture(scope="module")
def model():
    return learn_shapes()


def holds(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == 1:
        return all(int(part) <= 255 for part in text.split("."))
    if kind == 2:
        doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def test_fixed_patterns_match_plain_searches():
    draw = random.Random(5)
    # Pieces of made-up addresses and numbers, joined at random.
    pieces = ["a", "b.c", "@", "@x.org", ".", "-", " ", "+", "(", ")", "é", "0", "7", "255", "256", "10.0.0.1", "4111 1111 1111 1111", "+1 (212) 555-0118"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randrange(12)))
        want = [(*m.span(), k) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if holds(k, m[0])]
        assert well_formed(text) == sorted(want, key=lambda s: (s[0], s[2])), text


def test_no_training_value_occurs_in_the_test_tables(spark, data_root):
    values = re.findall(r"\{\w+:([^}]*)\}", LABELLED) + re.findall(r'"(\w{20,})"', LABELLED)
    assert len(values) > 30
    for folder in ("sf0.001", "sf0.01", "sf0.1"):
        texts = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet")).select("text").toPandas().text
        everything = "\n".join(t for t in texts if t)
        assert [v for v in values if v in everything] == []


def test_long_stretches_are_searched_whole(model):
    # A made-up number without a country code, every few words of one long text.
    line = "ring (020) 555-0142 now, or come by at 10\n"
    base, spans = find_spans(model, [line * 20_000])[0]
    assert base == []
    assert spans == [(k * len(line) + 5, k * len(line) + 19, KINDS.index("phone")) for k in range(20_000)]
