"""Words and word windows of whole batches of texts, found and hashed with numpy.

A batch's texts lie end to end in one UTF-8 buffer, as Arrow stores them, so every
step is a few array operations over the buffer instead of a Python loop over words.
Words are maximal runs of bytes other than space and 0x09-0x0D. Hashes are 64 bits
wide and the same in every process; different words or windows are taken to differ
in their hash (the chance that any two of a billion collide is about 3 %).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below size."""
    up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """One hash for every span [start, end) of a sequence of codes."""
    size = max(1 << 16, 1 << int(len(codes)).bit_length())
    up, down = _powers(base, size)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def slices(batch: pa.RecordBatch, column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``limit`` bytes of text (one row at least), their UTF-8
    buffer and the rows' offsets in it. Null texts are empty."""
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield (batch.slice(row, stop - row), data[offsets[row]: offsets[stop]],
               offsets[row: stop + 1] - offsets[row])
        row = stop


class Words:
    """The words of several texts: byte spans, and where each text's words begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        inside = ~_SPACE[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = offsets[:-1] < offsets[1:]
        heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
        first[heads], last[tails] = inside[heads], inside[tails]
        self.data = data
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.start, offsets)

    @property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A hash of every word's bytes."""
        return _span_hashes(_BYTE_CODE[self.data], self.start, self.end, _BASE)

    def window_hashes(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """For every word, the hash of the ``size`` words from it on. Windows that run
        past the end of their text are meaningless; see window_fits."""
        at = np.arange(len(hashes))
        return _span_hashes(hashes, at, np.minimum(at + size, len(hashes)), _WORD_BASE)

    def window_fits(self, size: int) -> np.ndarray:
        """Whether ``size`` words from each word on lie in its text."""
        left = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.start))
        return left >= size
