"""Large groups of near copies of which most are not linked, on texts made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tillbook.llm import near_duplicates as N


def made_up_copies(draw, copies, words=60):
    """One text with a few to many words changed; many copies are too far from all others."""
    base = [f"w{k}" for k in range(words)]
    texts = []
    for k in range(copies):
        text = list(base)
        for at in draw.choice(words, int(draw.integers(0, 9)), replace=False):
            text[at] = f"x{k if draw.random() < 0.7 else k % 5}"
        texts.append(" ".join(text))
    return texts


def plain_components(texts, size=4, percent=80):
    sets = [{tuple(t.split()[k : k + size]) for k in range(len(t.split()) - size + 1)} for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return dict(enumerate(component))


@pytest.mark.parametrize("turns,block", [(0, 40), (1, 1_000)])
def test_no_link_is_lost_in_a_large_loose_group(spark, monkeypatch, turns, block):
    monkeypatch.setattr(N, "STAR_TURNS", turns)
    monkeypatch.setattr(N, "BLOCK_DOCUMENTS", block)
    texts = made_up_copies(np.random.default_rng(turns), 300)
    got = N.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle_words=4)
    want = plain_components(texts)
    assert {r.doc_id: r.component_id for r in got.collect()} == want
    assert 50 < len(set(want.values())) < 290


def test_shared_counts_equal_intersections(monkeypatch):
    monkeypatch.setattr(N, "TABLE_CELLS", 200)
    draw = np.random.default_rng(3)
    x, y = ([np.unique(draw.integers(-50, 50, draw.integers(1, 60))) for _ in range(n)] for n in (7, 12))
    assert N.shared_counts(x, y).tolist() == [[len(np.intersect1d(a, b)) for b in y] for a in x]
