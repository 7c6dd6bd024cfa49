"""Vector codes against plain Python, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tillbook.llm import vector_codes as V

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts, entries, rounds, scale=256):
    """Codes, errors and codebooks by loops over all entries."""
    rows = sorted((r for r in rows if r[1] is not None and all(v is not None and np.isfinite(v) for v in r[1])), key=lambda r: r[:2])
    size = max([1] + [-(-len(r[1]) // parts) for r in rows])
    whole = [[int(np.floor(float(np.float32(v)) * scale)) for v in r[1]] for r in rows]
    cut = [[(w + [0] * (size * parts))[p * size : (p + 1) * size] for p in range(parts)] for w in whole]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            found = [near(c[p], books[p])[1] for c in cut]
            for e in set(found):
                mine = [c[p] for c, f in zip(cut, found) if f == e]
                books[p][e] = [sum(v) // len(mine) for v in zip(*mine)]
    best = [[near(c[p], books[p]) for p in range(parts)] for c in cut]
    return sorted((r[0], bytes(i for _, i in b), sum(d for d, _ in b)) for r, b in zip(rows, best)), books


@pytest.mark.parametrize("length,parts", [(24, 4), (10, 4), (5, 5)])
def test_codes_equal_a_search_over_all_entries(spark, length, parts):
    draw = np.random.default_rng(length)
    rows = [(i, draw.normal(0, 0.1, length).round(2).tolist(), i % 3, "x") for i in range(300)]
    rows += [rows[7], (301, [0.0] * length, None, None), (302, [0.1] * (length - 1), 1, "y"), (303, [0.5] * length, None, "z")]
    rows += [(304, None, 1, "x"), (305, [None] * length, 1, "x"), (306, [float("nan")] * length, 1, "x"), (307, [float("inf")] * length, 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    books = V.fit_codebooks(table, parts=parts, entries=20, rounds=2)
    got = V.encode_vectors(table, books)
    want, plain_books = plain_codes(rows, parts, 20, 2)
    assert books.entries.tolist() == plain_books
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in got.collect()) == want
    assert got.columns == ["vec_id", "label", "code", "error"]


def test_early_exits_keep_the_nearest_entry_and_the_lowest_on_ties():
    draw = np.random.default_rng(1)
    parts, entries = draw.integers(-4, 5, (2_000, 7)), draw.integers(-4, 5, (40, 7))
    all_of_them = ((parts[:, None] - entries) ** 2).sum(axis=2)
    found, distance = V.nearest(parts, entries)
    assert (found == all_of_them.argmin(axis=1)).all() and (distance == all_of_them.min(axis=1)).all()


def test_coefficients_are_in_order_of_sign_changes():
    assert [(np.diff(r) != 0).sum() for r in V.walsh_matrix(8)] == list(range(8))


def test_decoded_vectors_lie_at_the_stated_distance(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(0, 0.1, 8).tolist(), 0, None) for i in range(100)]
    table = spark.createDataFrame(rows, SCHEMA)
    books = V.fit_codebooks(table, parts=4, entries=16)
    decoded = V.decode_vectors(V.encode_vectors(table, books), books).join(table.select("vec_id", "embedding"), "vec_id")
    for r in decoded.collect():
        assert sum((np.floor(256 * a) - 256 * b) ** 2 for a, b in zip(r.embedding, r.vector)) == r.error


def test_empty_tables_and_oversized_components(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert V.encode_vectors(empty, V.fit_codebooks(empty)).count() == 0
    with pytest.raises(ValueError, match="too large"):
        V.fit_codebooks(spark.createDataFrame([(1, [1e12, 0.0], 0, "x")], SCHEMA), parts=2)
