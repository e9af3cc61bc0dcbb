"""Text columns as flat byte arrays, and rolling hashes over them.

Arrow hands a task its texts as one byte buffer with offsets.  The numpy
kernels work on blocks of that buffer: large enough to amortise call overhead,
small enough that every temporary array stays in cache whatever the batch or
text size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text or binary column and the row boundaries in them; NULL counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def small_batches(batches: Iterable[pa.RecordBatch], *texts: str | int, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their text columns hold about ``size`` bytes; a longer row comes alone."""
    for batch in batches:
        ends = np.cumsum(sum(np.diff(flat_bytes(batch.column(name))[1]) for name in texts))
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(row, end - row)
            row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


def row_blocks(bounds: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows holding about ``block_bytes`` each; a longer row is a range of its own."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + block_bytes, side="right")) - 1)
        yield row, end
        row = end


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


@cache
def _byte_codes() -> np.ndarray:
    """A random-looking 64-bit code per byte value, so that similar bytes give unrelated hashes."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class RollingHash:
    """Hashes of any substrings of one block, from one pass of prefix sums.

    A block holds bytes, or 64-bit codes of anything else that comes in a row, such as words.
    """

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, int(len(data)).bit_length())
        powers, self._inverse = _powers(size)
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        codes = _byte_codes()[data] if data.dtype == np.uint8 else data
        np.cumsum(codes * powers[: len(data)], out=self._prefix[1:])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every substring of ``width`` bytes."""
        sums = self._prefix[width:] - self._prefix[:-width]
        return mix(sums * self._inverse[: len(sums)])

    def spans(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each substring ``[first, end)``."""
        return mix((self._prefix[end] - self._prefix[first]) * self._inverse[first] + (end - first).astype(np.uint64))
