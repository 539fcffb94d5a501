"""Vectorised views of text columns: bytes, words, lines and rolling hashes.

Arrow hands a task its texts as one byte buffer.  The functions here work on
that buffer with numpy, so that word splitting and hashing cost a few
nanoseconds a byte and no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_rng = np.random.Generator(np.random.PCG64(20240229))
#: One random 64-bit value for each byte value.
BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)

#: Space and the control characters tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i in 0..n; the longest table is kept."""
    table = _powers.get(base)
    if table is None or len(table) <= n:
        table = np.full(max(n + 1, 1 << 16), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[: n + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


class Prefix:
    """Hashes of any stretch of a sequence, from one pass over it."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _power_table(BASE, n)[:n], out=self.sums[1:])
        self.back = _power_table(_INVERSE, n)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` values from each start, while they last."""
        n = len(self.sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[size:] - self.sums[:n]) * self.back[:n])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = 1 << 17) -> np.ndarray:
    """The hashes of short stretches of bytes, given in order, such as words.

    They equal those of a Prefix over all bytes, but its eight bytes for each
    byte of text are only held for one block at a time."""
    out = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(starts, at + block)))
        part = slice(first, last)
        out[part] = Prefix(BYTE_VALUES[data[at:ends[last - 1]]]).spans(starts[part] - at, ends[part] - at)
        first = last
    return out


class TextBytes:
    """The texts of one Arrow array as bytes; a null is an empty text."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        n = len(texts)
        _, ends, data = texts.buffers()
        self.offsets = np.zeros(n + 1, np.int64)
        if n:
            at = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + n + 1]
            self.offsets = at - at[0]
        self.data = (np.frombuffer(data, np.uint8)[at[0]:at[-1]] if n and self.offsets[-1]
                     else np.zeros(0, np.uint8))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and where each text's words begin."""
        n = len(self.data)
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        inside = ~breaks[self.data]
        before = np.concatenate([[False], inside[:-1]]) if n else inside
        after = np.concatenate([inside[1:], [False]]) if n else inside
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """The row that each element belongs to, for rows given by offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def release_memory() -> None:
    """Give free memory back to the system.  Python workers outlive their tasks,
    and the C library would keep what the arrays of the last slice took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, by the
    length of ``column`` or, if it holds numbers, by their sum.

    A longer text comes alone, and whole.  Memory follows the slice, not the
    batch that Spark happened to make.
    """
    for batch in batches:
        size = batch.column(column)
        if not pa.types.is_integer(size.type):
            size = pc.binary_length(size)
        size = pc.fill_null(size, 0).to_numpy(zero_copy_only=False)
        if not len(size):
            continue
        total = np.cumsum(size, dtype=np.int64)
        start = 0
        while start < len(size):
            done = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + limit, "right")))
            yield batch.slice(start, end - start)
            release_memory()
            start = end
