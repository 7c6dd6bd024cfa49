"""Short codes for vectors: product quantization in whole numbers.

Components are scaled and rounded down to integers, and a vector is cut into equal parts.
Each part position has a codebook of entries, and the code of a vector names the nearest
entry to each of its parts.  Everything is exact: no result depends on the order of additions
or on the machine.

Nearest entries are found on Walsh-Hadamard transforms of parts and entries, padded with zeros
to a power of two ``n``.  The transform keeps squared distances but for the factor ``n``, and
gathers most of a smooth difference in the coefficients with few sign changes.  So squared
differences are added up in that order, and an entry is out as soon as its sum exceeds the
whole distance of another one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows that a task compares at a time.
STEP = 8_192


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, entry and position in the part, and the number by which components were multiplied."""

    entries: np.ndarray
    scale: int

    def text(self) -> str:
        """All components in order, as decimal numbers joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def walsh_matrix(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix for parts of ``size`` components: a row for each coefficient, fewest sign changes first."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < size:
        rows = np.block([[rows, rows], [rows, -rows]])
    changes = (np.diff(rows, axis=1) != 0).sum(axis=1)
    return rows[np.argsort(changes)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the index of its nearest row of ``entries``, the lowest on a tie, and their squared distance."""
    walsh = walsh_matrix(parts.shape[1])[:, : parts.shape[1]]
    x, y = parts @ walsh.T, entries @ walsh.T
    sums = (x[:, :1] - y[:, 0]) ** 2
    # The whole distance of the entry that leads after one coefficient limits all others.
    limit = ((x - y[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= limit[:, None])
    left = sums[row, entry]
    for k in range(1, len(walsh)):
        left = left + (x[row, k] - y[entry, k]) ** 2
        near = left <= limit[row]
        row, entry, left = row[near], entry[near], left[near]
    # Rows are in order, and each has its leading entry at least.
    starts = np.searchsorted(row, np.arange(len(parts)))
    least = np.minimum.reduceat(left, starts)
    row, entry = row[left == least[row]], entry[left == least[row]]
    return entry[np.searchsorted(row, np.arange(len(parts)))], least // len(walsh)


def whole_numbers(column: pa.Array, length: int, scale: int) -> np.ndarray:
    """A list column times ``scale``, rounded down, as rows of ``length`` integers; shorter vectors end in zeros."""
    out = np.zeros((len(column), length), np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(length) < np.diff(column.offsets.to_numpy())[:, None]] = np.floor(values * scale).astype(np.int64)
    return out


def _coded(batch: pa.RecordBatch, books: Codebooks) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a batch with their parts, their nearest entries and the squared distances."""
    count, _, size = books.entries.shape
    for start in range(0, len(batch), STEP):
        rows = batch.slice(start, STEP)
        parts = whole_numbers(rows.column("vector"), count * size, books.scale).reshape(-1, count, size)
        found = [nearest(parts[:, p], books.entries[p]) for p in range(count)]
        yield slice(start, start + len(rows)), parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _part_sums(books: Codebooks):
    """Per task and entry, how many parts it is nearest to and their sums by position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, entries, size = books.entries.shape
        sums, used = np.zeros((count, entries, size), np.int64), np.zeros((count, entries), np.int64)
        for batch in batches:
            for _, parts, codes, _ in _coded(batch, books):
                at = np.broadcast_to(np.arange(count), codes.shape)
                np.add.at(sums, (at, codes), parts)
                np.add.at(used, (at, codes), 1)
        part, entry = np.nonzero(used)
        place = (part * entries + entry)[:, None] * size + np.arange(size)
        number = np.repeat(used[part, entry], size)
        yield pa.RecordBatch.from_arrays([pa.array(place.ravel()), pa.array(sums[part, entry].ravel()), pa.array(number)], ["place", "total", "n"])

    return run


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is there, with no NULL and no infinite or undefined component."""
    broken = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.filter(F.col(vector).isNotNull() & ~broken)


def fit_codebooks(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, key: str = "vec_id", vector: str = "embedding"
) -> Codebooks:
    """Codebooks for the vectors of a table, from all its usable rows.

    Codebooks start with the parts of the first ``entries`` vectors by ``key``.  Each round
    assigns all parts and replaces every entry by the mean of its parts, rounded down; an entry
    without parts stays.  Only sums per entry leave the tasks, so neither the driver nor a task
    holds more than the codebooks and one batch.  Vectors whose length ``parts`` doesn't
    divide, or shorter than the longest, are treated as if they ended in zeros.  Rows that
    repeat a key count each.  An empty table gives codebooks without entries.  Components so
    large that squared distances exceed 64 bits are refused.
    """
    rows = usable_vectors(vectors, vector).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    largest = F.array_max(F.transform("vector", F.abs)).cast("double")
    length, peak = rows.agg(F.max(F.size("vector")), F.max(largest)).first()
    size = max(1, -(-(length or 0) // parts))
    if (2 * scale * (peak or 0) + 2) ** 2 * 2 * size * size * parts >= 2**63:
        raise ValueError(f"components up to {peak} are too large to be compared exactly at scale {scale}")
    # Equal keys are told apart by their vectors, so reruns start alike.
    first = rows.orderBy("key", "vector").limit(entries).toArrow()
    start = whole_numbers(pa.concat_arrays(first["vector"].chunks), parts * size, scale) if len(first) else np.zeros((0, parts * size), np.int64)
    books = Codebooks(start.reshape(-1, parts, size).transpose(1, 0, 2).copy(), scale)
    for _ in range(rounds if len(first) else 0):
        sums = rows.select("vector").mapInArrow(_part_sums(books), "place long, total long, n long")
        sums = sums.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
        updated = books.entries.copy()
        updated.reshape(-1)[sums["place"]] = sums["total"] // sums["n"]
        books = Codebooks(updated, scale)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """Usable rows with their ``code``, one byte for each part, and its squared ``error`` instead of the vector.

    Other columns stay as they are, but for earlier ones called ``code`` or ``error``.
    """
    kept = [c for c in vectors.columns if c.lower() not in ("code", "error", vector.lower())]
    rows = usable_vectors(vectors, vector).select(F.struct(*kept).alias("row"), F.col(vector).alias("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, codes, errors in _coded(batch, books):
                names = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row")[part], names, pa.array(errors.sum(axis=1))], ["row", "code", "error"]
                )

    schema = T.StructType([rows.schema["row"], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return rows.mapInArrow(run, schema).select("row.*", "code", "error")


def decode_vectors(coded: DataFrame, books: Codebooks) -> DataFrame:
    """Rows of :func:`encode_vectors` with the ``vector`` that their code stands for; a NULL code gives NULL."""
    kept = [c for c in coded.columns if c.lower() != "vector"]
    rows = coded.select(F.struct(*kept).alias("row"), "code")
    values = books.entries / books.scale

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [None if c is None else np.frombuffer(c, np.uint8) for c in batch.column("code").to_pylist()]
            vectors = [None if c is None else values[np.arange(len(c)), c].ravel() for c in codes]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(vectors, pa.list_(pa.float64()))], ["row", "vector"])

    schema = T.StructType([rows.schema["row"], T.StructField("vector", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(run, schema).select("row.*", "vector")
