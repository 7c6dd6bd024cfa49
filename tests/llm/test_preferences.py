"""Preference pairs against plain Python, on random conversations made up for the tests."""

from __future__ import annotations

import random
import time

from tillbook.llm.preferences import preference_pairs

TURN = "array<struct<role:string,text:string>>"
SCHEMA = f"pair_id long, chosen {TURN}, rejected {TURN}, prompt string"


def conversation(draw, turns):
    return [(draw.choice(["user", "assistant", "system", None]), draw.choice(["", "yes", "née\n", "long " * 9, None])) for _ in range(turns)]


def formatted(turns):
    """The text of some turns and the spans to learn."""
    text, spans = "", []
    for role, said in turns:
        text += f"<|im_start|>{role or ''}\n"
        start = len(text)
        text += f"{said or ''}<|im_end|>\n"
        if role == "assistant":
            spans.append((start, len(text) - 1))
    return text, spans


def test_pairs_match_plain_python(spark):
    draw, rows = random.Random(3), []
    for k in range(300):
        start = conversation(draw, draw.randrange(6))
        rows.append((k, start + conversation(draw, draw.randrange(5)), start + conversation(draw, draw.randrange(5)), "of another table"))
    rows.append(rows[0])
    got = preference_pairs(spark.createDataFrame(rows, SCHEMA)).orderBy("pair_id").collect()
    assert len(got) == len(rows)
    for row, (_, chosen, rejected, _) in zip(got, sorted(rows, key=lambda r: r[0])):
        shared = next((i for i, (a, b) in enumerate(zip(chosen, rejected)) if a != b), min(len(chosen), len(rejected)))
        assert (row.n_shared, row.prompt) == (shared, formatted(chosen[:shared])[0])
        assert (row.chosen, [tuple(s) for s in row.chosen_mask]) == formatted(chosen[shared:])
        assert (row.rejected, [tuple(s) for s in row.rejected_mask]) == formatted(rejected[shared:])


def test_very_long_conversations_and_empty_tables(spark):
    turns = [("user", "go on"), ("assistant", "and on")] * 2_000
    pairs = spark.createDataFrame([(1, turns, [("user", "stop"), *turns], None)], SCHEMA)
    begun = time.monotonic()
    row = preference_pairs(pairs).first()
    assert time.monotonic() - begun < 20
    assert (row.n_shared, len(row.chosen_mask)) == (0, 2_000)
    assert (row.rejected, [tuple(s) for s in row.rejected_mask]) == formatted([("user", "stop"), *turns])
    assert preference_pairs(pairs.limit(0)).collect() == []
