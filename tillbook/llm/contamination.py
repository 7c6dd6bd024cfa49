"""Benchmark passages in training texts, found with a generalised suffix automaton.

The automaton holds every word sequence of the benchmark items.  A text is streamed
through it while the length of the longest sequence ending at each word is tracked.
A window is ``window`` consecutive words of an item, or a whole shorter item; words
inside any occurrence of a window are hit.

Most text never gets that far: a hash table of the items' word pairs rules out all
words at which no sequence of two or more words can end, a whole slice of texts at
a time, and only the stretches left over are streamed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bytewords import ALPHANUMERIC, mix, text_slices

#: Words of benchmark text that one automaton holds; a larger benchmark takes several, one after the other.
AUTOMATON_WORDS = 1_000_000
_FILTER_BITS = np.uint64(20)
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)


def _slots(words: np.ndarray) -> np.ndarray:
    """Filter slot of each word pair (word i, word i + 1)."""
    return mix(words[:-1] * _SECOND + words[1:]) >> (np.uint64(64) - _FILTER_BITS)


class PassageAutomaton:
    """Suffix automaton over the word hashes of several items; sequences never run across items."""

    def __init__(self, items: Iterable[tuple[str, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.pairs = np.zeros(1 << int(_FILTER_BITS), bool)
        self.single: set[int] = set()
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            self._add(words)
            self.pairs[_slots(np.array(words, np.uint64))] = True
        # The items behind each window, kept at the state that the window ends in.
        windows: dict[tuple[int, int], set[str]] = defaultdict(set)
        for name, words in items:
            size = min(window, len(words))
            if size == 1:
                self.single.add(words[0])
            for end, (state, length) in enumerate(self.stream(words), 1):
                if end >= size:
                    windows[self._suffix_state(state, size), size].add(name)
        self.windows: dict[int, list[tuple[int, frozenset[str]]]] = defaultdict(list)
        for (state, size), names in windows.items():
            self.windows[state].append((size, frozenset(names)))
        # The nearest state with windows on the way up over suffix links, itself included.
        self.above = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.above[state] = state if state in self.windows else self.above[self.link[state]]

    def _new(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for the longest sequence of ``state`` followed by ``word``, cut off from a longer one if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            state, last = last, self._new(self.length[last] + 1, 0, {})
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = last
                state = self.link[state]
            if state >= 0:
                self.link[last] = self._split(state, word)

    def _suffix_state(self, state: int, size: int) -> int:
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def stream(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """State and length of the longest known sequence that ends at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def occurrences(self, words: list[int]) -> Iterator[tuple[int, int, frozenset[str]]]:
        """Windows in ``words`` as (start, end, items)."""
        for end, (state, length) in enumerate(self.stream(words), 1):
            state = self.above[state]
            while state:
                for size, names in self.windows[state]:
                    if size <= length:
                        yield end - size, end, names
                state = self.above[self.link[state]]

    def stretches(self, words: np.ndarray) -> np.ndarray:
        """(start, end) of all runs in which every two neighbours are a known pair, and of known one-word items."""
        live = np.zeros(len(words) + 1, np.int8)
        if len(words) > 1:
            live[1:-1] = self.pairs[_slots(words)]
        edges = np.flatnonzero(np.diff(live))
        runs = np.stack([edges[::2], edges[1::2] + 1], axis=1)
        if self.single:
            alone = np.flatnonzero(np.isin(words, np.array(list(self.single), np.uint64)))
            alone = alone[(live[alone] == 0) & (live[alone + 1] == 0)]
            runs = np.concatenate([runs, np.stack([alone, alone + 1], axis=1)])
        return runs


def _automata(items: DataFrame, window: int) -> Iterator[PassageAutomaton]:
    """Automata over the benchmark, read piece by piece; each holds a bounded number of words."""
    block, held = [], 0
    for name, text in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        (part,) = text_slices(pa.array([text], pa.string()))
        words = part.words(ALPHANUMERIC).hashes().tolist()
        if block and held + len(words) > AUTOMATON_WORDS:
            yield PassageAutomaton(block, window)
            block, held = [], 0
        block.append((name, words))
        held += len(words)
    yield PassageAutomaton(block, window)


def _matcher(shared):
    """Adds the hit spans and item names of one automaton to those that earlier ones have found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        shortest = min((size for found in automaton.windows.values() for size, _ in found), default=1)
        for batch in batches:
            n_words = np.zeros(len(batch), np.int64)
            spans = batch.column(3).to_pylist()
            names = batch.column(4).to_pylist()
            for part in text_slices(batch.column(1)):
                words = part.words(ALPHANUMERIC)
                hashes = words.hashes()
                rows = slice(part.first_row, part.first_row + len(part.offsets) - 1)
                n_words[rows] = np.diff(words.rows)
                runs = automaton.stretches(hashes)
                # A run may cross from one text into the next; it is cut there.
                for start, end in runs[runs[:, 1] - runs[:, 0] >= shortest].tolist():
                    row = int(np.searchsorted(words.rows, start, side="right")) - 1
                    while start < end:
                        stop = min(end, int(words.rows[row + 1]))
                        first, base = part.first_row + row, start - int(words.rows[row])
                        for a, b, items in automaton.occurrences(hashes[start:stop].tolist()):
                            own = spans[first]
                            if own and base + a <= own[-1] and own[-2] <= base + a:
                                own[-1] = max(own[-1], base + b)
                            else:
                                own += [base + a, base + b]
                            names[first] = items.union(names[first])
                        start, row = stop, row + 1
            columns = batch.columns[:2] + [
                pa.array(n_words),
                pa.array(spans, pa.list_(pa.int64())),
                pa.array([sorted(x) for x in names], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return run


def _disjoint(spans: list[int]) -> list[int]:
    """Starts and ends of the same places, in order and without overlaps."""
    out: list[int] = []
    for a, b in sorted(zip(spans[::2], spans[1::2])):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


def _count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the spans of all automata and add the number of words they cover."""
    for batch in batches:
        merged = [_disjoint(spans) for spans in batch.column("spans").to_pylist()]
        hits = [sum(x[1::2]) - sum(x[::2]) for x in merged]
        columns = dict(zip(batch.schema.names, batch.columns))
        columns |= {"spans": pa.array(merged, pa.list_(pa.int64())), "n_hit": pa.array(hits, pa.int64())}
        yield pa.RecordBatch.from_pydict(columns)


def _matched(docs: DataFrame, items: DataFrame, window: int, key, key_type: str) -> DataFrame:
    """``key, text, n_words, spans, items`` of each document, streamed through one automaton after the other."""
    schema = f"key {key_type}, text string, n_words long, spans array<long>, items array<string>"
    start = docs.select(
        key.alias("key"),
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    context = docs.sparkSession.sparkContext
    return reduce(lambda df, automaton: df.mapInArrow(_matcher(context.broadcast(automaton)), schema), _automata(items, window), start)


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, n_words, n_hit, spans, items`` for every row of ``docs`` (doc_id, text).

    ``items`` holds the benchmark (item_id, text).  Words are runs of ASCII letters,
    digits and non-ASCII characters with A-Z lower-cased.  ``spans`` lists start and
    end (exclusive) of each disjoint stretch of hit words, ``items`` the distinct ids,
    as sorted strings, of the items whose windows occur.  NULL or empty texts have no
    words; items without words match nothing; a NULL item_id is named ''.  Rows are
    handled one by one, so repeated rows get the same values each, and an empty table
    gives an empty result.
    """
    found = _matched(docs, items, window, F.col("doc_id").cast("long"), "long").drop("text")
    counted = found.mapInArrow(_count_hits, "key long, n_words long, spans array<long>, items array<string>, n_hit long")
    return counted.select(F.col("key").alias("doc_id"), "n_words", "n_hit", "spans", "items")


_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def cut_words(text: str, spans: list[int]) -> str:
    """``text`` without the words from each start to each end, and without what stands between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    out, done = [], 0
    for a, b in zip(spans[::2], spans[1::2]):
        out.append(text[done : places[a][0]])
        done = places[b - 1][1]
    return "".join([*out, text[done:]])


def _cutter(one_in: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = batch.column("text").to_pylist(), []
            for i, (spans, n_words) in enumerate(zip(batch.column("spans").to_pylist(), batch.column("n_words").to_pylist())):
                if spans:
                    spans = _disjoint(spans)
                    keep.append((sum(spans[1::2]) - sum(spans[::2])) * one_in < n_words)
                    texts[i] = cut_words(texts[i], spans) if keep[-1] else None
                else:
                    keep.append(True)
            out = pa.RecordBatch.from_arrays([batch.column("key"), pa.array(texts, pa.string())], ["key", "text"])
            yield out.filter(pa.array(keep, pa.bool_()))

    return run


def remove_benchmark(docs: DataFrame, items: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """``docs`` (text and any other columns) without benchmark passages.

    A document of which at least one in ``one_in`` words is hit goes as a whole; from
    the others the hit words are cut out, and ``n_chars``, if there, is brought up to
    date where that happens.  Everything else is passed on as it is, NULL texts too.
    """
    others = [c for c in docs.columns if c != "text"]
    rest = F.struct(*[F.col(f"`{c}`") for c in others], F.length("text").alias("_length"))
    kind = docs.select(rest.alias("r")).schema[0].dataType.simpleString()
    left = _matched(docs, items, window, rest, kind).mapInArrow(_cutter(one_in), f"key {kind}, text string")
    columns = {c: F.col(f"key.`{c}`") for c in others} | {"text": F.col("text")}
    if "n_chars" in columns:
        length = F.length("text")
        columns["n_chars"] = F.when(length != F.col("key._length"), length.cast(docs.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    return left.select(*[columns[c].alias(c) for c in docs.columns])


def is_contaminated(n_hit="n_hit", n_words="n_words", one_in: int = 20):
    """Whether hit words are at least one in ``one_in`` of a document's words."""
    return (F.col(n_hit) > 0) & (F.col(n_hit) * one_in >= F.col(n_words))
