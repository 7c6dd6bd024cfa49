"""Words and word hashes of whole Arrow text columns, computed on their UTF-8 bytes with numpy.

All separators used here are ASCII bytes, which never occur inside a multi-byte
UTF-8 character, so splitting bytes gives the same words as splitting characters.
Texts are handled in slices of bounded size, so memory does not depend on how
many rows an Arrow batch holds; a text longer than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 400_000

#: True for bytes that belong to a word.
NON_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_NOTHING, _LINE_FEED = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@dataclass
class TextSlice:
    """Some consecutive texts as one byte array; text i is ``data[offsets[i]:offsets[i + 1] - 1]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def words(self, word_bytes: np.ndarray) -> "Words":
        inside = np.zeros(len(self.data) + 2, np.int8)
        inside[1:-1] = word_bytes[self.data]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """Word boundaries in a slice; the words of text i are ``rows[i]`` to ``rows[i + 1]``."""

    of: TextSlice
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word with A-Z lower-cased, the same wherever the word stands."""
        size = 1 << max(12, int(len(self.of.data)).bit_length())
        up, down = _powers(size)
        total = np.zeros(len(self.of.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.of.data] * up[: len(self.of.data)], out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * down[self.starts])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column (NULL counts as empty) into slices; every text ends with a line feed of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    ends = np.cumsum(lengths)
    first = 0
    while first < len(column):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
        part = pc.fill_null(column.slice(first, last - first), "").cast(pa.large_string())
        part = pc.binary_join_element_wise(part, _NOTHING, _LINE_FEED)
        _, bounds, data = part.buffers()
        offsets = np.frombuffer(bounds, np.int64)[part.offset : part.offset + len(part) + 1]
        yield TextSlice(first, np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0])
        first = last
