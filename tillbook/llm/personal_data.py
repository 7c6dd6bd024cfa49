"""Personal data in whole texts: email addresses, IP addresses, card and phone numbers.

Well-formed data is found by fixed patterns.  A conditional random field over word
shapes adds what people write in other ways, such as phone numbers without a country
code or addresses with a spelled-out "at".  It learns from a small labelled table;
digits and @ are what its kinds have in common, so only the surroundings of those
characters are decoded.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import crf

KINDS = ("email", "ip", "card", "phone")

#: Made-up lines that the model learns from; personal data stands in braces after its kind.
LABELLED = """
write to {email:anna.berg (at) mail3.example.org} before noon
Mail {email:j_smith at example dot com} or call the desk
contact {email:sales [at] shop.example.net}, we answer soon
The address {email:lee.99 @ mail.example.com} was wrong.
send it to {email:info@localhost} please
{email:Max.Muster (at) firma.example.de} ist neu
ask {email:jo.sand@post.example.org} about the plan
{email:t_moor31@post.example.org} and {email:kay.7@desk.example.net} wrote back
you can write {email:team at example dot org} any time
They were at home. At noon and at night, it rained.
not at all. We dot the line at the end.
call me at {phone:(020) 555-0142} today
phone {phone:555-772-9921} after six
Tel. {phone:030 5550 1234}, Mo bis Fr
my number is {phone:(212) 555-0118} and his is {phone:(415) 555-0190}
ring {phone:0049 30 555 01 77} for help
appelez le {phone:01 55 50 12 34} demain
llame al {phone:915 550 123} por favor
the {phone:+1 (413) 555-2748} line is busy
on {phone:+44 20 5550 1234}, ask for Jo
fax {phone:555.772.9921} or letter
from host {ip:10.0.0.7} at night
the server {ip:192.168.14.201} is down
login from {ip:198.51.100.24} and {ip:203.0.113.177}
ping {ip:172 . 16 . 4 . 20} first
block {ip:203.0.113.9}:8080 now
card {card:4111 1111 1111 1112} was charged
paid with {card:5500-0000-0000-0005} on Monday
{card:4000123412341234} is the card
use {card:3782.822463.10006} for the order
the old card {card:4222 2222 2222 3} has ended
This is a line without any such data.
Version 3 of the License, or later
Released under CC BY-SA 3.0 in May
version 2.0 came out in 2004
the total was 1,250.75 in 2023
chapter 12, page 340, line 7
on 12.05.2021 at 10:30 we met
from 2019-03-04 to 2020-11-30
about 100 000 people and 3.5 million trees
room 14, 3rd floor, building 7
token = "4e1f7ab02c9d4835fb60e2d7719ac5043be8f612" in the file
key = "90ba3c5517ed42f8a6d10b7e2f4498c3d5a1e706" and more
TOKEN = "AB7C5B09FE5949719B6B82BC439E93AB" IN CAPITALS
see section 4.1.2 and table 17
the score was 3-1 after 90 minutes
order 889123 has 4 items at 12.99 each
a @ b means nothing here
12 | 15 | 18 | 21 | 24
ISBN 978-3-16-148410-0 is out of print
we sold 20 at 5 each and 30 at 4 each
THE TOTAL!! WAS!! 14!! AND!! 15!!
in 1998, 1999 and 2000 it rained
0.25 + 0.5 = 0.75
""".strip()

_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\s]")
_MARKS = "@.-+():/[]=,\"|#_!"
_SHAPES = 2 * (6 + 8 + len(_MARKS) + 1)
_SPELLED = {"at": 4, "dot": 5}


def _shape(token: str, apart: bool) -> int:
    """A number for the token's kind and whether white space stands before it."""
    if token[0].isdecimal() and token.isascii():
        kind = 6 + (min(len(token), 5) - 1 if len(token) < 12 else 5) + (len(token) == 3 and token > "255") * 6
        kind = min(kind, 13)
    elif token[0].isalpha():
        kind = _SPELLED.get(token, 0 if token.islower() else 1 if token.istitle() else 2 if token.isupper() else 3)
    else:
        kind = 14 + (_MARKS.find(token) if token in _MARKS else len(_MARKS))
    return 2 * kind + apart


def _tokens(text: str, start: int = 0, end: int | None = None) -> tuple[list[tuple[int, int]], np.ndarray]:
    found, shapes, last = [], [], -1
    for m in _TOKEN.finditer(text, start, len(text) if end is None else end):
        found.append(m.span())
        shapes.append(_shape(m[0], m.start() != last))
        last = m.end()
    return found, np.array(shapes, np.int64)


def learn_shapes(labelled: str = LABELLED) -> crf.ChainModel:
    """Train the model on lines of text in which ``{kind:...}`` marks personal data."""
    lines, answers = [], []
    for line in labelled.splitlines():
        text, spans = "", []
        for plain, kind, inner in re.findall(r"([^{]*)(?:\{(\w+):([^}]*)\})?", line):
            text += plain
            if kind:
                spans.append((len(text), len(text) + len(inner), KINDS.index(kind)))
                text += inner
        found, shapes = _tokens(text)
        own = np.zeros(len(found), np.int64)
        for start, end, kind in spans:
            inside = [i for i, (a, b) in enumerate(found) if a >= start and b <= end]
            own[inside] = 2 + 2 * kind
            own[inside[0]] = 1 + 2 * kind
        lines.append(shapes)
        answers.append(own)
    return crf.train(lines, answers, _SHAPES, 1 + 2 * len(KINDS))


_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match of these starts where a run of digits starts, so later starts in the run need not be tried.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def well_formed(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of data that fits a fixed pattern, leftmost first and without overlaps within a kind."""
    found = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, free := domain.end(), 0))
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        if all(len(part) < 4 or not part[:-3].strip("0") for part in m[0].split(".")) and all(int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((*m.span(), 2))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdecimal() for c in m[0]) <= 15:
            found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


_CUE = re.compile(r"[0-9@]+|[(\[] ?at ?[)\]]| dot ")
#: Characters around a cue that are decoded with it.
_AROUND = 48
#: Characters of a long stretch that are decoded at a time, apart from what stands around them.
_STRETCH = 2_000
#: Tokens, padding included, that one decoding step holds.
_BATCH_TOKENS = 200_000
#: Pieces that are sorted by length together, so that little padding is needed.
_BATCH_PIECES = 2_000


def _surroundings(text: str) -> Iterator[tuple[int, int]]:
    """The places worth decoding: digits, @ and spelled-out forms of it, with what stands around them."""
    start = end = -1
    for m in _CUE.finditer(text):
        if m.start() - _AROUND > end:
            if end >= 0:
                yield start, end
            start = max(0, m.start() - _AROUND)
        end = min(len(text), m.end() + _AROUND)
    if end >= 0:
        yield start, end


def _plausible(around: str, start: int, end: int, kind: int) -> bool:
    """Whether the marked part has what its kind cannot do without, and numbers do not belong to a longer code."""
    text = around[start:end]
    if kind and (around[max(0, start - 1) : start].isalnum() or around[end : end + 1].isalnum()):
        return False
    digits = sum(c.isdecimal() for c in text)
    if kind == 0:
        return bool(re.search(r"\w ?(?:@|[(\[] ?at ?[)\]]) ?\w.*(?:\.| dot )\w|\w at \w+ dot \w", text))
    if kind == 1:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return 12 <= digits <= 19 if kind == 2 else 7 <= digits <= 15


def _pieces(texts: list[str]) -> Iterator[tuple]:
    """(text number, start, end, tokens, shapes): long stretches come in pieces that see what stands around them."""
    for i, text in enumerate(texts):
        for a, b in _surroundings(text):
            for start in range(a, b, _STRETCH):
                end = min(start + _STRETCH, b)
                yield i, start, end, *_tokens(text, max(a, start - 2 * _AROUND), min(b, end + 2 * _AROUND))


def _decoded(model: crf.ChainModel, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
    """(text number, start, end, kind) of what the model finds."""
    pieces = _pieces(texts)
    while batch := list(islice(pieces, _BATCH_PIECES)):
        batch.sort(key=lambda p: len(p[3]))
        while batch:
            count = max(1, _BATCH_TOKENS // max(1, len(batch[-1][3])))
            part, batch = [p for p in batch[-count:] if p[3]], batch[:-count]
            if part:
                yield from _marked(texts, part, model.decode([shapes for *_, shapes in part]))


def _marked(texts: list[str], pieces: list[tuple], decoded: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
    """The plausible spans that start in a piece itself, not in what stands around it."""
    for (i, start, end, spans, _), labels in zip(pieces, decoded):
        at = 0
        while at < len(labels):
            label, first = labels[at], at
            at += 1
            if label:
                kind = (int(label) - 1) // 2
                while at < len(labels) and labels[at] == 2 + 2 * kind:
                    at += 1
                own = start <= spans[first][0] < end
                if own and _plausible(texts[i], spans[first][0], spans[at - 1][1], kind):
                    yield i, spans[first][0], spans[at - 1][1], kind


def find_spans(model: crf.ChainModel, texts: list[str]) -> list[tuple[list, list]]:
    """Well-formed and all (start, end, kind) spans of each text; what the model adds overlaps no well-formed span."""
    base = [well_formed(text) if _CUE.search(text) else [] for text in texts]
    more: list[list] = [[] for _ in texts]
    starts = [[a for a, _, _ in own] for own in base]
    # How far the spans up to each one reach.
    reach = [list(accumulate((b for _, b, _ in own), max)) for own in base]
    for i, start, end, kind in _decoded(model, texts):
        before = bisect_left(starts[i], end)
        if not before or reach[i][before - 1] <= start:
            more[i].append((start, end, kind))
    return [(own, sorted(own + extra, key=lambda s: (s[0], s[2])) if extra else own) for own, extra in zip(base, more)]


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans are replaced as one."""
    out, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


#: Texts that are searched together.
_ROWS = 500


def _finder(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.slice(first, _ROWS)
                found = find_spans(shared.value, [t or "" for t in part.column(1).to_pylist()])
                counts = [pa.array([sum(s[2] == k for s in base) for base, _ in found], pa.int64()) for k in range(len(KINDS))]
                base = [_written(base) for base, _ in found]
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in base]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *counts, pa.array(digests, pa.string()), pa.array([_written(x) for _, x in found], pa.string())],
                    ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"],
                )

    return run


def personal_data(docs: DataFrame, labelled: str = LABELLED) -> DataFrame:
    """Where each row of ``docs`` (doc_id, text) holds personal data.

    Returns ``doc_id``, the number of well-formed spans per kind (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``), ``base_sha256``, the digest of the list of well-formed
    spans, and ``spans``, all spans as ``kind:start:end`` in characters, comma-joined.
    NULL and empty texts have none.  Rows are handled one by one, so repeated rows get
    equal results; an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_shapes(labelled))
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _finder(shared), f"doc_id long, {counts}, base_sha256 string, spans string"
    )


def _masker(shared, text_at: int, length_at: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.slice(first, _ROWS)
                texts = part.column(text_at).to_pylist()
                found = find_spans(shared.value, [t or "" for t in texts])
                texts = [t and mask(t, spans) for t, (_, spans) in zip(texts, found)]
                columns = part.columns
                columns[text_at] = pa.array(texts, part.schema.field(text_at).type)
                if length_at is not None:
                    kept = part.column(length_at).to_pylist()
                    lengths = [len(t) if t is not None and n is not None else n for t, n in zip(texts, kept)]
                    columns[length_at] = pa.array(lengths, part.schema.field(length_at).type)
                yield pa.RecordBatch.from_arrays(columns, part.schema.names)

    return run


def mask_personal_data(docs: DataFrame, labelled: str = LABELLED) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by its kind, and ``n_chars``, if there, brought up to date.

    NULL texts stay NULL; all other columns are passed on as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_shapes(labelled))
    length_at = docs.columns.index("n_chars") if "n_chars" in docs.columns else None
    return docs.mapInArrow(_masker(shared, docs.columns.index("text"), length_at), docs.schema)
