"""Near-duplicate vectors by sorted projection passes.

In each pass the vectors are put in the order of random hashes, strung together: every
hash says on which side of a random plane a vector lies.  Similar vectors agree in most
hashes, so in some pass they stand close to each other, and each vector is compared with
those in a bounded window around it.  The pairs found in all passes are united into
neighbourhoods.

Windows see only a part of a large group, so the vectors of a neighbourhood are then
compared with each other in blocks of bounded size.  Only there does the work grow with
the square of a number of vectors.  Equal vectors are merged first: a vector that occurs a
million times is compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.components import connected_components
from tillbook.sources.store import checkpoint_root

#: Hashes by which each pass sorts.
PASS_HASHES = 32
#: Vectors in a block of a neighbourhood, on average.
BLOCK_VECTORS = 2_000
#: Numbers of vectors, of eight bytes each, that a task holds at a time.
HELD_VALUES = 4_000_000
#: Rows of a block that are compared with the other block at a time.
ROWS_AT_ONCE = 250


def _units(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A list column as rows of ``size`` numbers and length one; shorter vectors end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    # Dividing by the largest part first keeps very large and very small vectors exact.
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def _parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts that fit into memory, however long the vectors are."""
    rows = max(1, HELD_VALUES // size)
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def united(groups: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``groups``, the lowest position in the group of each position, after those of each ``i`` and ``j`` became one."""
    while True:
        a, b = groups[i], groups[j]
        apart = a != b
        if not apart.any():
            return groups
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        lowest = np.arange(len(groups))
        np.minimum.at(lowest, np.maximum(a, b), np.minimum(a, b))
        while (lowest != lowest[lowest]).any():
            lowest = lowest[lowest]
        groups = lowest[groups]


def _hashed(size: int, passes: int):
    """Each vector, in steps of a 127th of its largest part, with its place in the order of every pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(13).standard_normal((size, passes * PASS_HASHES))
        bits = 1 << np.arange(PASS_HASHES - 1, -1, -1, dtype=np.int64)
        for batch in _parts(batches, max(size, planes.shape[1])):
            unit = _units(batch.column("v"), size)
            sides = unit @ planes > 0
            steps = np.rint(unit * (127 / np.abs(unit).max(axis=1, keepdims=True))).astype(np.int8)
            places = sides.reshape(len(batch), passes, PASS_HASHES) @ bits
            bounds = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * passes)
            places = pa.ListArray.from_arrays(bounds, pa.array(places.ravel()))
            steps = pa.array([row.tobytes() for row in steps], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), steps, places], ["id", "steps", "places"])

    return run


def _neighbours(size: int, window: int, cosine: float):
    """Of sorted vectors, as many similar pairs as are needed to connect what the windows show to be similar.

    Rounded vectors do for that: links are confirmed later on the vectors themselves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, unit = np.zeros(0, np.int64), np.zeros((0, size))
        for batch in _parts(batches, size):
            # The last vectors of the part before stay in view.
            ids = np.concatenate((ids[-window:], batch.column("id").to_numpy()))
            steps = np.frombuffer(b"".join(batch.column("steps").to_pylist()), np.int8).reshape(-1, size).astype(float)
            unit = np.concatenate((unit[-window:], steps / np.sqrt((steps * steps).sum(axis=1, keepdims=True))))
            groups = np.arange(len(ids))
            for start in range(0, len(ids), window):
                i, j = np.nonzero(unit[start : start + window] @ unit[start : start + 2 * window].T >= cosine)
                groups = united(groups, start + i, start + j)
            joined = np.flatnonzero(groups != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[groups[joined]])], ["a", "b"])

    return run


def _compared(size: int, cosine: float):
    """Of two blocks, each vector with its number of links into the other and one it is connected with."""

    def run(table: pa.Table) -> pa.Table:
        block, ids, copies = (table[c].to_numpy() for c in ("block", "id", "copies"))
        x, y = np.flatnonzero(block == table["i"].to_numpy()), np.flatnonzero(block == table["j"].to_numpy())
        within = table["i"][0] == table["j"][0]
        unit, copies = _units(table["v"], size), copies.astype(float)
        links, groups, other = np.zeros(len(ids)), np.arange(len(ids)), unit[y].T
        for start in range(0, len(x), ROWS_AT_ONCE):
            part = x[start : start + ROWS_AT_ONCE]
            linked = unit[part] @ other >= cosine
            if within:
                linked[np.arange(len(part)), start + np.arange(len(part))] = False
            else:
                links[y] += copies[part] @ linked
            links[part] += linked @ copies[y]
            i, j = np.nonzero(linked & (groups[part][:, None] != groups[y]))
            groups = united(groups, part[i], y[j])
        return pa.table([pa.array(ids), pa.array(ids[groups]), pa.array(links.astype(np.int64))], ["id", "to", "links"])

    return run


def _blocks(distinct: DataFrame, near: DataFrame, tasks: int) -> DataFrame:
    """The vectors of each neighbourhood, once for each pair of blocks (i, j) that they take part in.

    ``home`` names a neighbourhood of several blocks; small ones share a ``pack`` of about a block.
    """
    sizes = near.groupBy("component").agg(F.ceil((F.count(F.lit(1)) + 1) / BLOCK_VECTORS).cast("int").alias("blocks"))
    placed = (
        distinct.join(near.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .join(sizes, "component")
        .checkpoint()
    )
    packs = placed.filter("blocks = 1").count() // BLOCK_VECTORS + 1
    small = F.col("blocks") == 1
    return (
        placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select(
            F.when(~small, F.col("component")).alias("home"),
            F.when(small, F.pmod(F.xxhash64("component"), F.lit(packs))).alias("pack"),
            F.least("block", "other").alias("i"),
            F.greatest("block", "other").alias("j"),
            "block",
            "id",
            "v",
            "copies",
        )
        # A fixed number of partitions: few bytes are much work here.
        .repartition(tasks, "home", "pack", "i", "j")
    )


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.9, passes: int = 12, window: int = 128, margin: float = 0.05
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (vec_id, embedding).

    Vectors are linked at a cosine of at least ``cosine``.  ``n_links`` counts the other
    vectors that one is linked with, ``component_id`` is the smallest vec_id reachable over
    links, ``kept`` marks that vector.  Every link inside a neighbourhood is seen;
    neighbourhoods are what the windows connect at ``cosine`` less ``margin``, so that
    a vector at the edge of a group is led there by any of its members.  A link is missed only
    if no pass brings its ends, or vectors between them, into one window; more ``passes`` and
    a wider ``window`` make that rarer.

    NULL and zero vectors and those with NULL or non-finite parts link with nothing; a
    shorter vector is compared as if it ended in zeros.  Rows that repeat a vec_id count as
    one vector, the smallest of them.  An empty table gives an empty result; other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    number = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    broken = F.exists("v", lambda p: p.isNull() | F.isnan(p) | (F.abs(p) == float("inf")))
    usable = (
        vectors.groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.min("embedding").cast(f"array<{number}>").alias("v"))
        .filter(F.col("id").isNotNull() & F.col("v").isNotNull() & ~broken & F.exists("v", lambda p: p != 0))
        .checkpoint()
    )
    distinct = usable.groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    size = distinct.agg(F.max(F.size("v"))).first()[0] or 1

    hashed = distinct.select("id", "v").repartition(tasks).mapInArrow(_hashed(size, passes), "id long, steps binary, places array<long>")
    order = ["pass", "place", "id"]
    pairs = (
        hashed.select("id", "steps", F.posexplode("places").alias("pass", "place"))
        .repartitionByRange(tasks, *order)
        .sortWithinPartitions(*order)
        .select("id", "steps")
        .mapInArrow(_neighbours(size, window, cosine - margin), "a long, b long")
    )
    met = _blocks(distinct, connected_components(pairs), tasks)
    seen = met.groupBy("home", "pack", "i", "j").applyInArrow(_compared(size, cosine), "id long, to long, links long").checkpoint()

    linked = connected_components(seen.select("id", "to")).withColumnRenamed("node", "id")
    groups = distinct.join(seen.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(linked, "id", "left")
    groups = groups.select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    found = usable.join(groups, "v").select(F.col("id").alias("vec_id"), "n_links", "component_id")
    return (
        vectors.select("vec_id")
        .join(found, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
