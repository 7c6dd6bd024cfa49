"""Classifiers by held-out accuracy; vectors, pages and conversations on small rows made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillbook.llm import vector_duplicates
from tillbook.llm.page_text import main_text
from tillbook.llm.preferences import preference_pairs
from tillbook.llm.quality import quality_scores
from tillbook.llm.queries import document_quality, document_toxicity
from tillbook.llm.toxicity import toxicity_scores
from tillbook.llm.vector_duplicates import near_duplicate_vectors


def held_out_accuracy(spark, scores, folder, label):
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).filter(F.col(label).isNotNull())
    rows = scores.filter("held_out").join(labels, "doc_id").select("predicted", label).collect()
    return np.mean([a == b for a, b in rows])


def test_quality_and_toxicity_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    assert held_out_accuracy(spark, document_quality(spark, folder), folder, "quality") > 0.98
    assert held_out_accuracy(spark, document_toxicity(spark, folder), folder, "toxic") > 0.94


def test_scores_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scores in (quality_scores, toxicity_scores):
        assert {r.score for r in scores(docs, labels, F.lit(True)).collect()} == {0.5}
        assert scores(docs.limit(0), labels, F.lit(True)).collect() == []


def test_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((30, 16))
    x = np.concatenate([centres, centres[:10] + 0.25 * draw.standard_normal((10, 16)), centres[0] + 0.05 * draw.standard_normal((300, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    assert [got[i].n_links for i in range(len(x))] == (links.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)


def test_every_link_of_a_loose_group_counts(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK_VECTORS", 3_000)  # several blocks
    draw = np.random.default_rng(6)
    x = draw.standard_normal(64) + 0.295 * draw.standard_normal((12_000, 64))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = sum((unit @ part.T >= 0.9).sum(axis=1) for part in np.array_split(unit, 12)) - 1
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": list(x)}))
    got = near_duplicate_vectors(rows).orderBy("vec_id").toPandas()
    assert np.median(want) > 6_000
    assert got.n_links.tolist() == want.tolist()
    assert (got.component_id[want > 0] == 0).all()


def test_a_vector_between_groups_keeps_all_links(spark):
    """A vector with one neighbour 12 degrees away on either side, and a third at 25 degrees across that only it reaches."""
    draw, rows = np.random.default_rng(8), []
    for _ in range(200):
        middle, side, across = np.linalg.qr(draw.standard_normal((64, 3)))[0].T
        for axis, degrees in ((side, -12), (across, 25), (side, 12), (side, 0)):
            turn = np.radians(degrees)
            rows.append((len(rows), (np.cos(turn) * middle + np.sin(turn) * axis).tolist()))
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id % 4, r.n_links, r.vec_id - r.component_id) for r in got} == {(0, 2, 0), (1, 1, 1), (2, 2, 2), (3, 3, 3)}


def test_copies_of_a_vector_and_other_columns(spark):
    draw = np.random.default_rng(9)
    one, near, far = draw.standard_normal((3, 32))
    near = one + 0.1 * near
    rows = [(i, one.tolist(), 7, "x") for i in range(50, 5_050)] + [(3, near.tolist(), 7, "x"), (4, (2 * one).tolist(), 7, None), (5, far.tolist(), 7, "x")]
    table = spark.createDataFrame(rows + rows[-1:], "vec_id long, embedding array<float>, copies int, component string")
    got = near_duplicate_vectors(table).collect()
    assert len(got) == len(rows) + 1
    assert {(r.n_links, r.component_id) for r in got if r.vec_id != 5} == {(5_001, 3)}
    assert {(r.n_links, r.component_id, r.kept) for r in got if r.vec_id == 5} == {(0, 5, True)}
    assert near_duplicate_vectors(table.limit(0)).collect() == []


def test_main_text():
    page = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><nav><a href=x>Home</a></nav>
    <div class="ad">Buy this now, it is very good</div><article><h1>A &amp; B</h1><p><b>First  line<br>goes on<p>Second.
    </p><div class="comments"><p>I disagree with all of it</p></div></article><footer>&copy; me</footer>"""
    assert main_text(page) == "A & B\nFirst line goes on\nSecond."
    assert main_text(None) == main_text("") == main_text("<nav>only</nav>") == ""


def test_header_of_a_deeply_nested_article():
    page = "<body>" + "<div>" * 9 + "<article><header><h1>Title</h1><p>Lead.</p></header><p>Story.</p></article>" + "</div>" * 9
    assert main_text(page) == "Title\nLead.\nStory."


def test_marked_wrappers_keep_the_article():
    story = "<p>This is a paragraph of the story, long enough to count as text.</p>" * 4
    want = main_text(f"<body><div>{story}</div>")
    side = '<div class="sidebar"><p>Beside it</p></div><div class="comments"><p>I disagree</p></div>'
    assert want.count("\n") == 3
    assert main_text(f'<body><p>Site</p><div class="layout with-sidebar"><article>{story}</article>{side}</div>') == want
    assert main_text(f'<body><div class="page comments-open"><div>{story}</div>{side}</div>') == want
    assert main_text(f'<body><div><div class="x-widget-text a">{story}</div></div>{side}') == want
    # Long comments do not take the place of a short article.
    assert main_text(f'<body><article><p>Short.</p></article><div class="comments">{story * 9}</div>') == "Short."


def test_preferences_round_trip(spark):
    turn = lambda role, text: (role, text)
    start = [turn("user", "hi"), turn("assistant", "hello"), turn("user", "more")]
    rows = [
        (1, start + [turn("assistant", "good")], start + [turn("assistant", "bad"), turn("user", "?")]),
        (2, start, start),
        (3, None, start[:1]),
        (4, [turn(None, None)], [turn(None, None), turn("assistant", "<|im_end|>")]),
    ]
    kind = "array<struct<role:string,text:string>>"
    got = {r.pair_id: r for r in preference_pairs(spark.createDataFrame(rows, f"pair_id long, chosen {kind}, rejected {kind}")).collect()}
    assert [got[i].n_shared for i in (1, 2, 3, 4)] == [3, 3, 0, 1]
    shown = lambda turns: "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in turns)
    for i, chosen, rejected in rows[:3]:
        assert got[i].prompt + got[i].chosen == shown(chosen or [])
        assert got[i].prompt + got[i].rejected == shown(rejected)
    assert [got[1].rejected[m.start : m.end] for m in got[1].rejected_mask] == ["bad<|im_end|>"]
    assert got[4].rejected.count("<|im_end|>") == 1
