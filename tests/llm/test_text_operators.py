"""Operators on document texts against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from tillbook.llm.contamination import PassageAutomaton, benchmark_hits, remove_benchmark
from tillbook.llm.licenses import PHRASES, license_statements
from tillbook.llm.mixing import mix_sources
from tillbook.llm.near_duplicates import near_duplicates
from tillbook.llm.personal_data import mask_personal_data, personal_data

DOCS = "doc_id long, text string, source string, n_words string"  # n_words: a column whose name the results use too


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def made_up_copies(seed=3):
    """Texts with exact copies, edited copies, NULL, empty, short and very long ones."""
    draw = random.Random(seed)
    texts = [None, "", "  \n", "one", "One", "a b c"]
    for _ in range(12):
        words = [f"w{draw.randint(0, 400)}" for _ in range(draw.randint(30, 90))]
        texts.append(" ".join(words))
        for _ in range(draw.randint(0, 5)):
            copy = list(words)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    texts.append(" ".join(f"x{i % 5000}" for i in range(60_000)))
    return [(i, t, "s", None) for i, t in enumerate(texts)]


def test_near_duplicates_match_all_pairs(spark):
    rows = made_up_copies()
    sets = {i: shingles(t, 4) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for _ in sets:  # the smallest id spreads over links until nothing changes
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, DOCS), 4).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == group[i]) for i, r in got.items())


def test_near_duplicates_do_not_need_a_centre(spark, monkeypatch):
    """Pairs of short texts, each as different as linked texts can be, that only the last step compares."""
    monkeypatch.setattr("tillbook.llm.near_duplicates.STAR_TURNS", 0)
    rows = [(i, " ".join([*(f"p{i // 2}w{k}" for k in range(8)), f"own{i}"]), "s", None) for i in range(800)]
    got = near_duplicates(spark.createDataFrame(rows, DOCS), 1).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(800)}


def test_automaton_finds_every_window():
    draw = random.Random(5)
    for _ in range(50):
        letters = "abcd"[: draw.randint(2, 4)]
        items = [(str(i), [ord(draw.choice(letters)) for _ in range(draw.randint(0, 9))]) for i in range(5)]
        text = [ord(draw.choice(letters + "z")) for _ in range(40)]
        want = set()
        for name, words in items:
            size = min(4, len(words))
            for k in range(len(words) - size + 1 if size else 0):
                want |= {(i, i + size, name) for i in range(41 - size) if text[i : i + size] == words[k : k + size]}
        found = PassageAutomaton(items, 4).occurrences(text)
        assert {(a, b, name) for a, b, names in found for name in names} == want


def test_benchmark_passages_are_counted_and_cut(spark):
    item = " ".join(f"b{i}" for i in range(20))
    clean = " ".join(f"c{i}" for i in range(600))
    rows = [(1, f"x {item.upper()} y", "s", None), (2, f"{clean} {item}. end", "s", None), (3, None, "s", None), (4, "tiny item", "s", None)]
    items = spark.createDataFrame([(7, item), (8, "Tiny item"), (None, None), (9, "")], "item_id long, text string")
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(docs, items).collect()}
    assert got == {1: (22, 20, ["7"]), 2: (621, 20, ["7"]), 3: (0, 0, []), 4: (2, 2, ["8"])}
    left = {r.doc_id: r.text for r in remove_benchmark(docs, items).collect()}
    assert left == {2: f"{clean} . end", 3: None}


def test_personal_data(spark):
    # Addresses and numbers are made up.
    rows = [(1, "é a.b@example.org, 10.0.0.1 and +1 (413) 555-2748", "s", None), (2, "ring (020) 555-0142 now", "s", None), (3, None, "s", None), (4, "plain words, 3 of them", "s", None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in personal_data(docs).collect()}
    assert got[1].spans == "email:2:17,ip:19:27,phone:32:49"
    assert (got[2].n_phone, got[2].spans) == (0, "phone:5:19")
    assert got[3].spans == got[4].spans == ""
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked == {1: "é <EMAIL>, <IP> and <PHONE>", 2: "ring <PHONE> now", 3: None, 4: "plain words, 3 of them"}


def test_license_phrases_match_a_scan(spark):
    texts = ["Apache License, MIT-License", "GNU General Public License, version 3", "mit license cc by cc by", None, "", "gnu general license", "x " * 3000 + "CC BY"]
    docs = spark.createDataFrame([(i % 6, t, "s", None) for i, t in enumerate(texts)], DOCS)
    want = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        at = [(k, label) for label, p in PHRASES for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        want.append((i % 6, len(words), len(at), min(at)[0] if at else None, max(at)[0] if at else None, ",".join(sorted({x for _, x in at}))))
    got = license_statements(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_mix_meets_each_budget(spark):
    draw = random.Random(9)
    rows = [(i, "w " * draw.randint(0, 50), draw.choice(["a", "a", "a", "b", "c", None]), None) for i in range(400)]
    got = mix_sources(spark.createDataFrame(rows + [(400, None, "empty", None)], DOCS)).collect()
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(sum(r.size for r in got))
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == int(own[0].target)
        assert own[0].target <= 3 * own[0].source_size == 3 * sum(r.size for r in own)
        assert all(0 <= r.taken <= 3 * r.size for r in own)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates(docs), benchmark_hits(docs, items), personal_data(docs), license_statements(docs), mix_sources(docs), remove_benchmark(docs, items)):
        assert result.collect() == []
