"""Hard negatives against a plain search over all pairs, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillbook.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain_negatives(rows, anchors, positives=5, negatives=3):
    rows = sorted({r[0]: r for r in rows if r[2] is not None and r[1] is not None and all(v is not None and np.isfinite(v) for v in r[1])}.values())
    length = max(len(r[1]) for r in rows)
    x = np.array([[int(np.floor(256 * float(np.float32(v)))) for v in r[1]] + [0] * (length - len(r[1])) for r in rows])
    out = []
    for k, a in enumerate(rows):
        if not anchors(a[0]):
            continue
        ranked = sorted((-int(s), r[0], r[2]) for s, r in zip(x @ x[k], rows) if r[0] != a[0])
        for s, p, _ in [r for r in ranked if r[2] == a[2]][:positives]:
            fitting = [r for r in ranked if r[2] != a[2] and -50 * s <= -100 * r[0] <= -95 * s][:negatives]
            out += [(a[0], p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(fitting, 1)]
    return sorted(out)


def made_up_vectors(seed, length=40, count=600):
    """Loose groups of vectors with few labels, ties, copies and unusable rows."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(0, 0.15, (6, length))
    rows = [(i, (centres[i % 6] * (i % 4 > 0) + draw.normal(0, 0.05, length)).round(2).tolist(), i // 2 % 3, "x") for i in range(count)]
    rows += [(count + i, rows[i][1], i % 3, "y") for i in range(30)]
    rows += [(900, [0.0] * length, 1, "z"), (901, rows[1][1][: length - 3], 2, "z"), rows[10]]
    return rows + [(902, None, 1, "z"), (903, [None] * length, 1, "z"), (904, [float("nan")] * length, 1, "z"), (905, rows[0][1], None, "z")]


@pytest.mark.parametrize("seed,block", [(1, 65_536), (2, 9)])
def test_equals_a_search_over_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(H, "BLOCK_ROWS", block * 20)
    rows = made_up_vectors(seed)
    got = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    want = plain_negatives(rows, lambda i: i % 10 == 0)
    assert len(want) > 300
    assert sorted(tuple(r) for r in got.collect()) == want


def test_pairs_above_a_threshold_are_complete():
    draw = np.random.default_rng(3)
    scale = np.geomspace(60, 1, 50)
    a, x = (np.rint(draw.normal(0, 1, (n, 50)) * scale) for n in (20, 700))
    for share in (0.0, 0.2, 0.6, 2.0):
        least = share * np.sqrt((a * a).sum(axis=1)) * 200
        i, j, score = H.pairs_above(a, x, least)
        want = np.nonzero(a @ x.T >= least[:, None])
        assert set(zip(i, j)) == set(zip(*want)) and (score == (a @ x.T)[i, j]).all()


def test_empty_tables_and_single_labels(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []
    rows = [(i, [0.1, 0.2], 1, "x") for i in range(5)]
    assert H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect() == []
