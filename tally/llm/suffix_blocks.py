"""Suffix sorting of one text block with a difference cover.

The block's suffixes are sorted one bucket at a time, so the arrays that hold
sort keys are bounded by the bucket and not by the block.  A bucket is first
sorted by the leading ``HEAD`` bytes.  Suffixes that still tie are compared
through a difference cover: a set of residues modulo ``PERIOD`` in which any
two positions find a common shift to a sampled position.  The sampled suffixes
were ranked beforehand, so a tie of any length costs one comparison of ranks.
"""

from __future__ import annotations

from functools import cache

import numpy as np

PERIOD = 31
HEAD = 32
BUCKET_SUFFIXES = 1 << 18


@cache
def difference_cover(period: int = PERIOD) -> tuple[np.ndarray, np.ndarray]:
    """Residues whose pairwise differences cover every value below ``period``, and the shift table for two residues."""
    cover, missing = [0], set(range(1, period))
    while missing:
        gain = {x: {(x - y) % period for y in cover} | {(y - x) % period for y in cover} for x in range(period)}
        best = max(gain, key=lambda x: len(gain[x] & missing))
        missing -= gain[best]
        cover.append(best)
    inside = np.zeros(period, bool)
    inside[cover] = True
    shift = np.zeros((period, period), np.int64)
    for a in range(period):
        for b in range(period):
            shift[a, b] = next(s for s in range(period) if inside[(a + s) % period] and inside[(b + s) % period])
    return inside, shift


class SuffixBlock:
    """One block of bytes, its eight-byte words and the ranks of its cover sample down to ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int):
        self.depth = depth
        padded = np.zeros(len(data) + 2 * depth + 4 * PERIOD + HEAD + 16, np.uint8)
        padded[: len(data)] = data
        self.words = np.ndarray((len(padded) - 7,), ">u8", padded.data, strides=(1,)).astype(np.uint64)
        inside, self._shift = difference_cover()
        sample = np.flatnonzero(inside[np.arange(len(data) + PERIOD) % PERIOD])
        self.rank = np.zeros(len(padded) + 2 * depth, np.int64)
        order, fresh = self._by_head(sample)
        self.rank[order] = np.cumsum(fresh) + 1
        covered, step = HEAD, PERIOD
        while covered < depth and not fresh.all():
            key = (self.rank[sample] << 32) | self.rank[sample + step]
            by_key = np.argsort(key, kind="stable")
            fresh = np.append(True, np.diff(key[by_key]) != 0)
            self.rank[sample[by_key]] = np.cumsum(fresh) + 1
            covered, step = covered + step, step * 2

    def _by_head(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes sorted by their first ``HEAD`` bytes, and whether each differs from the one before."""
        keys = [self.words[suffixes + k] for k in range(0, HEAD, 8)]
        order = np.lexsort(keys[::-1])
        fresh = np.zeros(len(order), bool)
        fresh[:1] = True
        for key in keys:
            key = key[order]
            fresh[1:] |= key[1:] != key[:-1]
        return suffixes[order], fresh

    def _buckets(self, suffixes: np.ndarray):
        """Groups of suffixes in byte order, split by their first word into about ``BUCKET_SUFFIXES`` each."""
        count = -(-len(suffixes) // BUCKET_SUFFIXES)
        if count < 2:
            yield suffixes
            return
        first = self.words[suffixes]
        cuts = np.unique(np.partition(first, [len(first) * k // count for k in range(1, count)])[[len(first) * k // count for k in range(1, count)]])
        place = np.searchsorted(cuts, first, side="right")
        for k in range(len(cuts) + 1):
            yield suffixes[place == k]

    def sort(self, suffixes: np.ndarray):
        """Yield the sorted suffixes bucket by bucket; equal first ``depth`` bytes stand together."""
        for bucket in self._buckets(suffixes):
            if len(bucket):
                order, fresh = self._by_head(bucket)
                self._settle_ties(order, fresh)
                yield order

    def _settle_ties(self, order: np.ndarray, fresh: np.ndarray) -> None:
        """Sort every run of equal heads in place by three-way quicksort; all runs advance together."""
        group = np.cumsum(fresh) - 1
        slots = np.flatnonzero(np.bincount(group)[group] > 1)
        group = group[slots]
        while len(slots):
            member = order[slots]
            starts = np.flatnonzero(np.append(True, np.diff(group) != 0))
            sizes = np.diff(np.append(starts, len(group)))
            pivot = np.repeat(member[starts + sizes // 2], sizes)
            shift = self._shift[member % PERIOD, pivot % PERIOD]
            side = np.sign(self.rank[member + shift] - self.rank[pivot + shift])
            key = np.repeat(np.arange(len(starts)) * 3, sizes) + side + 1
            by_key = np.argsort(key, kind="stable")
            order[slots] = member[by_key]
            key = key[by_key]
            open_ = (np.bincount(key)[key] > 1) & (key % 3 != 1)
            slots, group = slots[open_], key[open_]

    def repeated(self, suffixes: np.ndarray) -> np.ndarray:
        """The suffixes whose first ``depth`` bytes also start another of the suffixes."""
        found = []
        for order in self.sort(suffixes):
            pair = np.arange(len(order) - 1)
            for k in [*range(0, self.depth - 7, 8), self.depth - 8]:
                pair = pair[self.words[order[pair] + k] == self.words[order[pair + 1] + k]]
            found.append(order[np.unique(np.concatenate([pair, pair + 1]))])
        return np.concatenate(found) if found else suffixes[:0]
