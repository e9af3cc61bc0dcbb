"""One-bit codes of rotated vectors, which enclose inner products in intervals that never fail.

A vector is turned by a fixed rotation and coded by the signs of its components.
The code stands for a direction; the vector's length along it (its alignment)
and off it are stored.  A query is turned the same way and rounded to a few bit
planes, so its product with every code is a sum of bit counts.  What the codes
leave out is bounded by the Cauchy-Schwarz inequality.
"""

from __future__ import annotations

from functools import cache

import numpy as np

#: Bits that a query component is rounded to.
PLANES = 6
#: Rounding errors stay far below this share of the product of two lengths.
SLACK = 1e-9


@cache
def rotation(size: int) -> np.ndarray:
    """A fixed orthogonal matrix that mixes all components."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as 64-bit words."""
    padded = np.zeros((len(flags), -(-flags.shape[1] // 64) * 64), bool)
    padded[:, : flags.shape[1]] = flags
    return np.packbits(padded, axis=1).view(np.uint64)


class OneBitCodes:
    """Codes of whole-number vectors of one length, given as the rows of a matrix."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        turned = vectors.astype(np.float64) @ rotation(vectors.shape[1])
        self._root = max(1.0, vectors.shape[1] ** 0.5)
        self._codes = _bits(turned >= 0)
        self._ones = np.bitwise_count(self._codes).sum(axis=1, dtype=np.int64)
        self._length = np.sqrt((turned**2).sum(axis=1))
        self._along = np.abs(turned).sum(axis=1) / self._root
        self._off = np.sqrt(np.maximum(self._length**2 - self._along**2, 0))

    def intervals(self, query: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds between which the products of the query with the given rows lie."""
        turned = query.astype(np.float64) @ rotation(len(query))
        low = turned.min(initial=0.0)
        step = (turned.max(initial=0.0) - low) / (2**PLANES - 1) or 1.0
        level = np.rint((turned - low) / step).astype(np.int64)
        rounded = low + step * level
        codes, counts = self._codes[rows], np.zeros(len(rows), np.int64)
        for plane in range(PLANES):
            mask = _bits(level[None] >> plane & 1 == 1)
            counts += np.bitwise_count(codes & mask).sum(axis=1, dtype=np.int64) << plane
        # The rounded query's length along each code; a code's zero bits stand for negative components.
        along = (2 * (low * self._ones[rows] + step * counts) - rounded.sum()) / self._root
        beside = np.sqrt(np.maximum((rounded**2).sum() - along**2, 0)) * self._off[rows]
        missed = np.sqrt(((turned - rounded) ** 2).sum()) + SLACK * np.sqrt((turned**2).sum())
        centre, spread = self._along[rows] * along, beside + missed * self._length[rows]
        return centre - spread, centre + spread

    def products(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The exact products of the query with the given rows."""
        return self.vectors[rows] @ query
