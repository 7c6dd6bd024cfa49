"""Shards by a weighted hash tree: shares, movement when the tree changes, and slots."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillbook.llm import sharding as S

TREE = [S.Shard(0, "north", "a", 1.0), S.Shard(1, "north", "a", 3.0), S.Shard(2, "north", "b", 2.0), S.Shard(3, "south", "c", 2.0)]


def placed(spark, *trees, keys=40_000):
    found = [S.shard_of(F.col("id"), tree).alias(f"s{i}") for i, tree in enumerate(trees)]
    return [tuple(r) for r in spark.range(keys).select(*found).collect()]


def test_shards_take_documents_by_weight(spark):
    counts = Counter(s for (s,) in placed(spark, TREE))
    assert {s.number: round(counts[s.number] / 5_000, 1) for s in TREE} == {s.number: s.weight for s in TREE}


def test_a_heavier_shard_moves_documents_only_into_its_subtrees(spark):
    heavier = [*TREE[:2], S.Shard(2, "north", "b", 4.0), TREE[3]]
    region, rack = ({s.number: getattr(s, level) for s in TREE} for level in ("region", "rack"))
    moved = [(a, b) for a, b in placed(spark, TREE, heavier) if a != b]
    assert moved
    for a, b in moved:
        # Between regions documents only go north, between racks of the north only to b, within a rack they stay.
        assert region[b] == "north"
        assert region[a] != region[b] or rack[b] == "b" != rack[a]


def test_an_added_shard_takes_documents_only_into_itself(spark):
    tree = S.even_tree(2, 2, 2)
    once, twice = S.grown(tree), S.grown(S.grown(tree))
    rows = placed(spark, tree, once, twice)
    assert {b for a, b, _ in rows if a != b} == {8} and {c for _, b, c in rows if b != c} == {9}
    assert abs(sum(b == 8 for _, b, _ in rows) / len(rows) - 1 / 9) < 0.01


def test_slots_have_no_gaps_and_do_not_depend_on_runs_or_order(spark, monkeypatch):
    rows = [(i if i % 10 else None, "copy" if i % 3 else f"text {i}", i % 2, 7) for i in range(3_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, row int, slot int")
    tree = S.even_tree(1, 2, 2)
    whole = S.assign_shards(table, tree)
    monkeypatch.setattr(S, "RUN_ROWS", 40)
    cut = S.assign_shards(table.orderBy(F.rand(1)).repartition(5), tree)
    assert whole.columns == ["doc_id", "text", "row", "shard", "slot"]
    assert sorted(map(str, whole.collect())) == sorted(map(str, cut.collect()))
    for shard in range(4):
        slots = sorted(r.slot for r in cut.filter(F.col("shard") == shard).collect())
        assert slots == list(range(len(slots))) and slots


def test_written_shards_hold_every_row_once(spark, scratch_dir):
    rows = [(i, f"text {i}") for i in range(500)] + [(3, "text 3"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    folder = os.path.join(scratch_dir, "shards")
    back = S.write_shards(table, S.even_tree(2, 1, 2), folder, files_per_shard=3)
    assert sorted(map(str, ((r.doc_id, r.text) for r in back.collect()))) == sorted(map(str, rows))
    assert {f for f in os.listdir(folder) if f.startswith("shard=")} == {f"shard={i}" for i in range(4)}


def test_empty_tables_and_trees(spark):
    assert S.assign_shards(spark.createDataFrame([], "doc_id long"), TREE).collect() == []
    with pytest.raises(ValueError):
        S.shard_of(F.lit(1), [])
