"""Quality scores of documents: boosted trees over statistics of the whole text.

The statistics describe form, not content: kinds of characters, lengths of words and
lines, and how much of the text repeats itself.  They are computed once per document
and stored; the trees learn from a bounded sample of the labelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.boosting import train
from tillbook.llm.bytewords import LOWER, NON_SPACE, TextSlice, mix, text_slices
from tillbook.llm.labelled import training_sample
from tillbook.sources.store import checkpoint_root

#: Labelled documents that the trees learn from at most.
TRAINING_ROWS = 30_000

#: Classes of bytes whose shares are statistics.
_CLASSES = ["[A-Z]", "[a-z]", "[0-9]", "spaces", "line ends", ". , ; : ' \" - ( )", "other ASCII", "non-ASCII"]
_CLASS = np.full(256, 6, np.uint8)
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 7
_CLASS[[32, 9]], _CLASS[[10, 13]], _CLASS[list(b".,;:'\"-()")] = 3, 4, 5
N_STATISTICS = len(_CLASSES) + 11


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def statistics(part: TextSlice) -> np.ndarray:
    """One row of numbers for each text of a slice; texts without words get zeros where a share has no base."""
    n, size = len(part.offsets) - 1, np.diff(part.offsets)
    kinds = _CLASS[part.data]
    counts = np.bincount(np.repeat(np.arange(n) * 8, size) + kinds, minlength=8 * n).reshape(n, 8)
    words = part.words(NON_SPACE)
    hashes, rows = words.hashes(), words.rows
    n_words = np.diff(rows)
    per_word, per_byte = np.maximum(n_words, 1), np.maximum(size, 1)
    lengths = words.ends - words.starts
    last = kinds[np.maximum(words.ends - 1, 0)] if len(hashes) else kinds[:0]
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    distinct, distinct_pairs, most, busy = (np.zeros(n) for _ in range(4))
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    symbols = np.concatenate(([0], np.cumsum((last == 6) | (lengths == 1) & (last == 6))))
    for i in np.flatnonzero(n_words):
        a, b = rows[i], rows[i + 1]
        _, each = np.unique(hashes[a:b], return_counts=True)
        distinct[i], most[i] = len(each), each.max()
        distinct_pairs[i] = len(np.unique(pairs[a : b - 1])) + 1
        # The largest share of words that end in a symbol within any 32 words.
        width = min(32, b - a)
        busy[i] = (symbols[a + width : b + 1] - symbols[a : b + 1 - width]).max() / width
    columns = [
        *(counts / per_byte[:, None]).T,
        np.log1p(n_words),
        np.log1p(size),
        _sums(lengths, rows) / per_word,
        _sums(lengths > 20, rows) / per_word,
        _sums(last == 6, rows) / per_word,
        _sums(again, rows) / per_word,
        distinct / per_word,
        distinct_pairs / per_word,
        most / per_word,
        busy,
        n_words / (counts[:, 4] + 1),
    ]
    return np.stack(columns, axis=1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(1)):
            found = statistics(part)
            bounds = np.arange(0, found.size + 1, N_STATISTICS, dtype=np.int32)
            lists = pa.ListArray.from_arrays(bounds, found.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first_row, len(found)), lists], ["doc_id", "statistics"])


def _scorer(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), N_STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(x))], ["doc_id", "score"])

    return run


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (doc_id, text); higher means better.

    ``labels`` holds 0/1 marks (doc_id, quality) of some documents; only rows for
    which ``learn``, a condition on doc_id, holds are learnt from, and of those at
    most TRAINING_ROWS.  Labels other than 0 and 1 are ignored; without usable
    labels every score is 0.5.  A NULL text counts as empty, and empty texts are
    scored like any other.  Repeated rows get equal scores; an empty table gives an
    empty result.
    """
    checkpoint_root(docs.sparkSession)
    measured = docs.select("doc_id", "text").mapInArrow(_measure, "doc_id long, statistics array<double>").checkpoint()
    sample = training_sample(measured, labels, "quality", learn, TRAINING_ROWS).select("statistics", "label").toArrow()
    x = sample.column("statistics").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)
    model = train(x, sample.column("label").to_numpy())
    return measured.mapInArrow(_scorer(docs.sparkSession.sparkContext.broadcast(model)), "doc_id long, score double")
