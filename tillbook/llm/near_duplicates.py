"""Near-duplicate documents: one-permutation MinHash, banded buckets and verified links.

A document is the set of its distinct word shingles.  One hash function deals the
shingles into bins and keeps the smallest per bin; an empty bin borrows the value
of another bin chosen by a second hash (optimal densification), so short texts get
whole signatures too.  Documents that agree in all bins of a band share a bucket.

Equal sets are merged first, so a text that occurs a million times is one node.
Each bucket then yields a star: one document against those not yet grouped with it.
Links are confirmed on the full sets.  After a few turns with other centres, buckets
hold few documents that are still apart; those are compared with all others around
them on the full sets, so no link depends on the centres drawn.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bytewords import NON_SPACE, Words, mix, text_slices
from tillbook.llm.components import connected_components
from tillbook.llm.vector_duplicates import united
from tillbook.sources.store import checkpoint_root

BINS = 256
BAND_ROWS = 6
#: Times that each unsettled bucket is compared with a centre before its remaining pairs are looked at.
STAR_TURNS = 1
#: Shingles, of eight bytes each, that may be broadcast.
BROADCAST_SHINGLES = 2_000_000
#: Documents and shingles in a block of those that the stars left apart, on average.
BLOCK_DOCUMENTS = 1_000
BLOCK_SHINGLES = 1_000_000
#: Cells of the table by which a task counts shared shingles.
TABLE_CELLS = 4_000_000
_ODD = np.random.default_rng(7).integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(words: Words, hashes: np.ndarray, row: int, size: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles of one text; a shorter text is one shingle."""
    own = hashes[words.rows[row] : words.rows[row + 1]]
    width = min(size, len(own))
    if not width:
        return own
    count = len(own) - width + 1
    joined = np.full(count, width, np.uint64)
    for k in range(width):
        joined += own[k : k + count] * _ODD[k]
    return np.unique(mix(joined))


@lru_cache(maxsize=1)
def _donors(bins: int) -> np.ndarray:
    """Row k holds the bin that each bin asks for a value at its k-th attempt."""
    return np.random.default_rng(11).integers(0, bins, (16 * bins, bins))


def bin_minima(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The densified one-permutation signature of a sorted, non-empty array of hashes."""
    width = (1 << 64) // bins
    edges = np.arange(bins, dtype=np.uint64) * np.uint64(width)
    at = np.searchsorted(shingles, edges)
    values = shingles[np.minimum(at, len(shingles) - 1)]
    filled = (at < len(shingles)) & (values // np.uint64(width) == np.arange(bins, dtype=np.uint64))
    empty = np.flatnonzero(~filled)
    for asked in _donors(bins):
        if not len(empty):
            break
        found = filled[asked[empty]]
        values[empty[found]] = values[asked[empty[found]]]
        empty = empty[~found]
    values[empty] = shingles[0]
    return values


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def _lists(rows: np.ndarray) -> pa.ListArray:
    bounds = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(bounds.astype(np.int32), rows.ravel())


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = BINS // BAND_ROWS
        for batch in batches:
            for part in text_slices(batch.column(1)):
                n = len(part.offsets) - 1
                counts, keys, minima = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64), np.zeros((n, BINS), np.uint64)
                words = part.words(NON_SPACE)
                hashes = words.hashes()
                for i in np.flatnonzero(np.diff(words.rows)):
                    own = shingle_hashes(words, hashes, i, size)
                    counts[i] = len(own)
                    keys[i] = mix(own).sum(), mix(own ^ _ODD[0]).sum()
                    minima[i] = bin_minima(own)
                banded = minima[:, : bands * BAND_ROWS].reshape(n, bands, BAND_ROWS)
                joined = (banded * _ODD[:BAND_ROWS]).sum(axis=2, dtype=np.uint64)
                joined = _signed(mix(joined + np.arange(bands, dtype=np.uint64) * _ODD[9]))
                columns = [pa.array(counts), *(pa.array(_signed(k)) for k in keys.T), _lists(joined)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first_row, n), *columns],
                    ["doc_id", "n_shingles", "k1", "k2", "bands"],
                )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                words = part.words(NON_SPACE)
                hashes = words.hashes()
                own = [shingle_hashes(words, hashes, i, size) for i in range(len(part.offsets) - 1)]
                bounds = np.concatenate(([0], np.cumsum([len(x) for x in own]))).astype(np.int32)
                lists = pa.ListArray.from_arrays(bounds, _signed(np.concatenate(own)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first_row, len(own)), lists], ["id", "shingles"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` per cent of their union.

    Many pairs of few documents are common in large groups of copies.  Their sets are
    sent to the pairs if they take at most BROADCAST_SHINGLES, else both are shuffled.
    """
    pairs = pairs.checkpoint()
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    own = sets.join(ids, "id", "left_semi")
    if (own.agg(F.sum(F.size("shingles"))).first()[0] or 0) <= BROADCAST_SHINGLES:
        own = F.broadcast(own)
    both = pairs.join(own.toDF("b", "sb"), "b").join(own.toDF("a", "sa"), "a")
    shared = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - shared
    return both.filter(shared * 100 >= union * percent).select("a", "b")


def _alike(n, m, percent: int):
    """Sets that share ``percent`` per cent of their union cannot differ more in size."""
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def _placed(members: DataFrame, found: DataFrame, draw) -> DataFrame:
    """The buckets that hold several components, each row with its component and the bucket's centre, drawn by ``draw``."""
    own = members.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", "n", F.coalesce("component", "id").alias("component")
    )
    centres = own.groupBy("band").agg(
        F.min_by(F.struct("id", "component", "n"), draw).alias("hub"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    return own.join(centres.filter("low != high").select("band", "hub"), "band")


def shared_counts(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``x`` shares with each set of ``y``."""
    sizes = np.array([len(own) for own in (*x, *y)])
    _, values, times = np.unique(np.concatenate((*x, *y)), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    several = times[values] > 1
    values, owners = np.unique(values[several], return_inverse=True)[1], owners[several]
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    counts, width = np.zeros((len(x), len(y)), np.float32), max(1, TABLE_CELLS // len(sizes))
    for start in range(0, int(values[-1]) + 1 if len(values) else 0, width):
        part = slice(*np.searchsorted(values, (start, start + width)))
        held = np.zeros((len(sizes), width), np.float32)
        held[owners[part], values[part] - start] = 1
        counts += held[: len(x)] @ held[len(x) :].T
    return counts


def _connecting(percent: int):
    """Of two blocks of a neighbourhood, as many links as are needed to connect what belongs together."""

    def run(table: pa.Table) -> pa.Table:
        first = table["block"].to_numpy() == table["i"].to_numpy()
        second = table["block"].to_numpy() == table["j"].to_numpy()
        ids, place = table["id"].to_numpy(), np.arange(len(table))
        shingles = pa.concat_arrays(table["shingles"].chunks)
        sets = np.split(shingles.flatten().to_numpy(), np.cumsum(np.diff(shingles.offsets.to_numpy()))[:-1])
        x, y = place[first], place[second]
        _, heads, component = np.unique(table["component"].to_numpy(), return_index=True, return_inverse=True)
        groups = before = heads[component]
        if len(x) and len(y):
            counts, sizes = shared_counts([sets[k] for k in x], [sets[k] for k in y]), np.array([len(s) for s in sets])
            union = sizes[x][:, None] + sizes[y] - counts
            i, j = np.nonzero((counts * 100 >= union * percent) & (groups[x][:, None] != groups[y]))
            groups = united(groups, x[i], y[j])
        joined = np.flatnonzero(groups != before)
        return pa.table([pa.array(ids[joined]), pa.array(ids[groups[joined]])], ["a", "b"])

    return run


def _missed(left: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents among those that share a bucket but are still apart.

    Components that meet in a bucket, directly or over others, form a neighbourhood.  All its
    documents are compared with each other on their full sets, in blocks of bounded size, each
    pair of blocks in a group of its own.  So a set is sent once for each block of its
    neighbourhood, not once for each bucket or pair.
    """
    left = left.checkpoint()
    near = connected_components(left.select("component", "hub.component").toDF("component", "other"))
    near = near.toDF("component", "_near")
    docs = left.select("id", "component", "n").distinct().join(near, "component", "left")
    docs = docs.withColumn("_near", F.coalesce("_near", "component")).checkpoint()
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    docs = docs.join(docs.groupBy("_near").agg(blocks.alias("_blocks")), "_near")
    docs = docs.withColumn("block", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
    met = docs.withColumn("_other", F.explode(F.expr("sequence(0, _blocks - 1)"))).select(
        "_near", F.least("block", "_other").alias("i"), F.greatest("block", "_other").alias("j"), "block", "id", "component"
    )
    return met.join(sets, "id").groupBy("_near", "i", "j").applyInArrow(_connecting(percent), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (doc_id, text).

    Documents are linked when their shingle sets have a Jaccard similarity of at
    least ``percent`` / 100; ``component_id`` is the smallest doc_id reachable over
    links and ``kept`` marks that document.  Words are separated by white space and
    compared with A-Z lower-cased.  A NULL or blank text has an empty set and links
    with nothing.  Rows that repeat a doc_id count as one document.  An empty table
    gives an empty result; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, k1 long, k2 long, bands array<long>"
    sketches = texts.mapInArrow(_sketches(shingle_words), schema).checkpoint()
    distinct = (
        sketches.filter("n_shingles > 0")
        .groupBy("k1", "k2")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    )
    buckets = distinct.select("id", "n", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1").select("band")
    members = buckets.join(shared, "band").checkpoint()

    needed = members.select(F.col("id").alias("doc_id")).distinct()
    sets = (
        texts.join(needed, "doc_id", "left_semi")
        .mapInArrow(_sets(shingle_words), "id long, shingles array<long>")
        .checkpoint()
    )
    found = docs.sparkSession.createDataFrame([], "node long, component long")
    for turn in range(STAR_TURNS):
        # The first turn takes the same document as the centre of all its buckets, which settles
        # most groups with few comparisons; later ones try other centres for what is left.
        draw = F.xxhash64("id") if turn == 0 else F.xxhash64("id", "band", F.lit(turn))
        placed = _placed(members, found, draw)
        if turn:
            # Components only grow, so a bucket that is settled stays so and is not looked at again.
            placed = placed.checkpoint()
            members = placed.select("band", "id", "n")
        apart = F.col("component") != F.col("hub.component")
        pairs = placed.filter(apart & _alike(F.col("n"), F.col("hub.n"), percent)).select(
            F.col("hub.id").alias("a"), F.col("id").alias("b")
        )
        found = connected_components(_confirmed(pairs.distinct(), sets, percent).union(found))

    found = connected_components(_missed(_placed(members, found, F.xxhash64("id")), sets, percent).union(found))

    groups = distinct.select("k1", "k2", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
    groups = groups.select("k1", "k2", F.coalesce("component", "id").alias("component_id"))
    return (
        sketches.drop("bands")
        .join(groups, ["k1", "k2"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
