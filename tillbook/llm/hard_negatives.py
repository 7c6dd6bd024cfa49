"""Hard negatives: for each anchor and positive, the most similar vectors of other labels within a window of scores.

Scores are inner products of vectors in whole numbers.  A search looks for all pairs at or
above a threshold, which starts high and is lowered until every window of an anchor is full or
searched to its end.  For one threshold, rows are listed by bands of components, but only up
to the band from which their remaining norm can't reach the threshold alone.  Partial scores
grow band by band, and a row is dropped once the remaining norms can't lift any anchor's
score over its threshold.  What is left is scored in full, so results are exact.

Anchors are compared with all rows in blocks of bounded size, each pair of blocks in a task of
its own.  The work therefore grows with the number of anchors times the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.vector_codes import usable_vectors, whole_numbers
from tillbook.sources.store import checkpoint_root

#: Rows, and anchors, that a pair of blocks holds at most on average.
BLOCK_ROWS = 65_536
#: Partial scores that a task holds at a time.
SCORES = 2_000_000
#: Components in a band.
BAND = 16


def _remaining_norms(vectors: np.ndarray) -> np.ndarray:
    """Per row, the norm of what follows before each band, and 0 at the end."""
    squares = np.add.reduceat(vectors * vectors, np.arange(0, vectors.shape[1], BAND), axis=1)
    rest = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])
    return np.hstack([rest, np.zeros((len(vectors), 1))])


def pairs_above(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in ``anchors`` and ``rows`` of all pairs whose product is at least the anchor's ``least``, and the product."""
    anchor_rest, rest = _remaining_norms(anchors), _remaining_norms(rows)
    # What follows a row's last listed band can't reach any threshold without a share from the listed ones.
    reach = (least / np.maximum(anchor_rest[:, 0], 1)).min() * (1 - 1e-9)
    listed = (rest[:, :-1] >= reach).sum(axis=1)
    place = np.flatnonzero(listed)
    sums, found = np.zeros((len(anchors), len(place))), []
    for band in range(rest.shape[1] - 1):
        part, after = slice(band * BAND, (band + 1) * BAND), slice((band + 1) * BAND, None)
        sums += anchors[:, part] @ rows[place, part].T
        # Half a unit covers the rounding of norms; scores are whole numbers.
        near = (sums + anchor_rest[:, band + 1, None] * rest[place, band + 1] + 0.5 >= least[:, None]).any(axis=0)
        last = near & (listed[place] == band + 1)
        whole = sums[:, last] + anchors[:, after] @ rows[place[last], after].T
        i, j = np.nonzero(whole >= least[:, None])
        found.append((i, place[last][j], whole[i, j]))
        going_on = near & ~last
        sums, place = sums[:, going_on], place[going_on]
    return tuple(np.concatenate(f) for f in zip(*found))


def fill_windows(
    anchors: np.ndarray, rows: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, want: int, fits: Callable
) -> list[tuple[np.ndarray, ...]]:
    """For each anchor and window the first ``want`` rows with a score from ``low`` to ``high``, by score, then by id.

    ``low`` and ``high`` have a row for each anchor and a column for each window.  Only pairs
    count for which ``fits(i, j)`` holds.  Returns lists of anchors, windows, rows and scores.
    """
    longest = np.sqrt((rows * rows).sum(axis=1).max())
    lowest = low.min(axis=1)
    best = np.minimum(high.max(axis=1), np.sqrt((anchors * anchors).sum(axis=1)) * longest)
    least = np.maximum(lowest, 0.75 * best)
    found, left = [], np.arange(len(anchors))
    while len(left):
        i, j, score = pairs_above(anchors[left], rows, least[left])
        i = left[i]
        fit = fits(i, j)
        i, j, score = i[fit], j[fit], score[fit]
        order = np.lexsort((ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        full, taken = np.ones(len(anchors), bool), []
        for w in range(low.shape[1]):
            inside = np.flatnonzero((score >= low[i, w]) & (score <= high[i, w]))
            owner = i[inside]
            first = inside[np.arange(len(owner)) - np.searchsorted(owner, owner) < want]
            full &= (np.bincount(i[first], minlength=len(anchors)) == want) | (least <= low[:, w])
            taken.append((first, np.full(len(first), w)))
        at, window = (np.concatenate(t) for t in zip(*taken))
        done = full[i[at]]
        at, window = at[done], window[done]
        found.append((i[at], window, j[at], score[at]))
        left = left[~full[left]]
        least[left] = np.where(least[left] / 2 > lowest[left], least[left] / 2, lowest[left])
    return found


def _block(table: pa.Table, length: int, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = whole_numbers(pa.concat_arrays(table["vector"].chunks), length, scale).astype(np.float64)
    return table["id"].to_numpy(), table["label"].to_numpy(), vectors


def _same_label(length: int, scale: int, want: int):
    """The best rows of an anchor's own label, with scores from 0."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(anchors):
            (ids, labels, x), (names, own, a) = _block(rows, length, scale), _block(anchors, length, scale)
            for label in np.unique(own):
                mine, theirs = np.flatnonzero(labels == label), np.flatnonzero(own == label)
                step = max(1, SCORES // max(1, len(mine)))
                for part in (theirs[s : s + step] for s in range(0, len(theirs) if len(mine) else 0, step)):
                    low, high = np.zeros((len(part), 1)), np.full((len(part), 1), np.inf)
                    other = lambda i, j: names[part[i]] != ids[mine[j]]
                    for i, _, j, score in fill_windows(a[part], x[mine], ids[mine], low, high, want, other):
                        found.append((names[part[i]], ids[mine[j]], score.astype(np.int64)))
        columns = [np.concatenate(f) for f in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c) for c in columns], ["anchor_id", "positive_id", "positive_score"])

    return run


def _other_labels(length: int, scale: int, want: int, percent: tuple[int, int]):
    """The best rows of other labels in the window below each positive's score."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(anchors):
            (ids, labels, x), (names, own, a) = _block(rows, length, scale), _block(anchors, length, scale)
            lists = pa.concat_arrays(anchors["positives"].chunks)
            counts = np.diff(lists.offsets.to_numpy())
            there = np.arange(counts.max()) < counts[:, None]
            positives, scores = np.zeros(there.shape, np.int64), np.zeros(there.shape, np.int64)
            positives[there], scores[there] = (lists.flatten().field(f).to_numpy() for f in (0, 1))
            low = np.where(there, -(-scores * percent[0] // 100), np.inf)
            high = np.where(there, scores * percent[1] // 100, -np.inf)
            step = max(1, SCORES // len(x))
            for s in range(0, len(a), step):
                part = slice(s, s + step)
                other = lambda i, j: own[s + i] != labels[j]
                for i, w, j, score in fill_windows(a[part], x, ids, low[part], high[part], want, other):
                    found.append((names[s + i], positives[s + i, w], scores[s + i, w], ids[j], score.astype(np.int64)))
        columns = [np.concatenate(f) for f in zip(*found)] or [np.zeros(0, np.int64)] * 5
        return pa.table([pa.array(c) for c in columns], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return run


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for a table (vec_id, embedding, label).

    Anchors are the rows for which ``is_anchor`` holds, an expression over ``vec_id``.  An
    anchor's positives are the ``positives`` best rows of its label.  For each of them, the
    ``negatives`` best rows of other labels are returned whose score lies between the two
    ``percent`` of the positive's score, ends included; there may be fewer.  Better means a higher
    score, then a smaller vec_id.  Positives with a score below 0 have no such window and
    give no rows.

    Components are multiplied by ``scale`` and rounded down before anything is compared.  Rows
    with a NULL id or label, or a vector that is NULL or has a NULL or non-finite component,
    take no part.  Rows that repeat a vec_id count as one, the smallest by label and vector.  A
    shorter vector is treated as if it ended in zeros.  Other columns are ignored, and an empty
    table gives an empty result.  Components so large that scores are no longer exact in a
    double are refused.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = (
        usable_vectors(vectors)
        .filter(F.col("label").isNotNull() & F.col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))).alias("row"))
        .select(F.col("vec_id").cast("long").alias("vec_id"), "row.*")
        .checkpoint()
    )
    largest = F.max(F.array_max(F.transform("vector", F.abs)).cast("double"))
    count, asked, length, peak = rows.agg(F.count(F.lit(1)), F.count_if(is_anchor), F.max(F.size("vector")), largest).first()
    if (length or 0) * (scale * (peak or 0) + 1) ** 2 >= 2**50:
        raise ValueError(f"components up to {peak} are too large to be compared exactly at scale {scale}")
    length = max(length or 0, 1)
    row_blocks = max(-(-count // BLOCK_ROWS), spark.sparkContext.defaultParallelism)
    anchor_blocks = max(1, -(-asked // BLOCK_ROWS))
    anchors = rows.filter(is_anchor).withColumnRenamed("vec_id", "id")
    rows = rows.withColumnRenamed("vec_id", "id")

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def compared(anchors: DataFrame, run: Callable, schema: str) -> DataFrame:
        left = rows.withColumn("i", block(row_blocks)).withColumn("j", every(anchor_blocks))
        right = anchors.withColumn("j", block(anchor_blocks)).withColumn("i", every(row_blocks))
        return left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(run, schema)

    def best(found: DataFrame, count: int, per: list[str], kind: str) -> DataFrame:
        order = Window.partitionBy(*per).orderBy(F.col(f"{kind}_score").desc(), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    same = compared(anchors, _same_label(length, scale, positives), "anchor_id long, positive_id long, positive_score long")
    pairs = F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    known = best(same, positives, ["anchor_id"], "positive").groupBy("anchor_id").agg(pairs)
    anchors = anchors.join(known, F.col("id") == F.col("anchor_id")).drop("anchor_id").checkpoint()
    other = compared(
        anchors,
        _other_labels(length, scale, negatives, percent),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    return best(other, negatives, ["anchor_id", "positive_id"], "negative").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
