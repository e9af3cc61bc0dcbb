"""Word shingles of many texts at once, and their DartMinHash signatures.

Every element of a set owns a strip of the plane, as wide as its weight; the
other axis is the rank.  Hashed darts are spread evenly over the plane, each
aimed at one coordinate of the signature.  A coordinate keeps the darts of
lowest rank among those that hit the set's strips, so two sets agree on a
coordinate with a probability equal to their weighted Jaccard similarity.
Only low ranks are searched: so far that about ``k ln k + 2k`` darts hit the set.
"""

from __future__ import annotations

import math

import numpy as np

from tally.llm.byte_blocks import RollingHash, mix, row_blocks

WORDS = 5
COORDINATES = 128

_EMPTY = np.uint64(np.iinfo(np.uint64).max)
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]
#: Chances that a unit of area holds at most 0, 1, 2, ... darts, one expected.
_DARTS = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(20)])


def _is_space() -> np.ndarray:
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    return space


_SPACE = _is_space()


def shingles(data: np.ndarray, bounds: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``words`` neighbouring words; a shorter text is one shingle, a text without words none.

    Words are what white space separates.
    """
    rows, hashes = [], []
    for row, end in row_blocks(bounds):
        first, last = int(bounds[row]), int(bounds[end])
        if first == last:
            continue
        block = data[first:last]
        gap = _SPACE[block]
        edge = np.zeros(len(block) + 1, bool)
        edge[bounds[row : end + 1] - first] = True
        opens = np.flatnonzero(~gap & (np.append(True, gap[:-1]) | edge[:-1]))
        closes = np.flatnonzero(~gap & (np.append(gap[1:], True) | edge[1:])) + 1
        if not len(opens):
            continue
        word = RollingHash(block).spans(opens, closes)
        owner = np.searchsorted(bounds[row : end + 1] - first, opens, side="right") - 1
        padded = np.append(word, np.zeros(words - 1, np.uint64))
        owners = np.append(owner, np.full(words - 1, -1))
        h = np.zeros(len(word), np.uint64)
        for k in range(words):
            follows = owners[k : k + len(word)] == owner
            h += np.where(follows, padded[k : k + len(word)], np.uint64(k)) * _ODD[k % len(_ODD)]
            h ^= h >> np.uint64(29)
        short = np.bincount(owner, minlength=end - row)[owner] < words
        whole = np.where(short, np.append(True, owner[1:] != owner[:-1]), follows)
        rows.append(owner[whole] + row)
        hashes.append(mix(h[whole]))
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(rows), np.concatenate(hashes)


def occurrences(row: np.ndarray, element: np.ndarray) -> np.ndarray:
    """How often each element came before in its row: 0 for the first time."""
    order = np.lexsort((element, row))
    same = np.append(False, (np.diff(row[order]) == 0) & (np.diff(element[order]) == 0))
    place = np.arange(len(order))
    out = np.empty(len(order), np.int64)
    out[order] = place - np.maximum.accumulate(np.where(same, 0, place))
    return out


def number_repeats(row: np.ndarray, element: np.ndarray) -> np.ndarray:
    """Elements made distinct by their occurrence, so that a counted set becomes a plain one."""
    return mix(element + occurrences(row, element).astype(np.uint64) * _ODD[1])


def signatures(row: np.ndarray, element: np.ndarray, rows: int, counted: bool = False, coordinates: int = COORDINATES) -> np.ndarray:
    """One signature per row; a row without elements has the largest value everywhere.

    ``row`` is sorted.  An element weighs 1, or with ``counted`` as much as its number of occurrences.
    """
    if counted:
        element = number_repeats(row, element)
    out = np.full((rows, coordinates), _EMPTY)
    size = np.bincount(row, minlength=rows)
    reach = (coordinates * math.log(coordinates) + 2 * coordinates) / np.maximum(size, 1)
    todo = size > 0
    while todo.any():
        pick = todo[row]
        _throw(row[pick], element[pick], reach, out)
        todo &= (out == _EMPTY).any(axis=1)
        reach = reach * 2
    return out


def _throw(row: np.ndarray, element: np.ndarray, reach: np.ndarray, out: np.ndarray, block: int = 1 << 15) -> None:
    """Lower each coordinate of ``out`` to the best rank among the darts below the row's ``reach``."""
    coordinates = out.shape[1]
    flat = out.reshape(-1)
    levels = np.ceil(reach).astype(np.int64)[row]
    bounds = np.append(0, np.cumsum(levels))
    for start, end in row_blocks(bounds, block):
        each = levels[start:end]
        at = np.repeat(np.arange(start, end), each)
        level = np.arange(len(at)) - np.repeat(np.cumsum(each) - each, each)
        cell = mix(element[at] + level.astype(np.uint64) * _ODD[2])
        darts = np.searchsorted(_DARTS, (cell >> np.uint64(11)) * 2.0**-53, side="right")
        at, level, cell = np.repeat(at, darts), np.repeat(level, darts), np.repeat(cell, darts)
        number = np.arange(len(at)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(cell + (number + 1).astype(np.uint64) * _ODD[3])
        inside = (dart >> np.uint64(11)) * 2.0**-53 + level < reach[row[at]]
        at, level, dart = at[inside], level[inside], dart[inside]
        rank = (level.astype(np.uint64) << np.uint64(40)) | (dart >> np.uint64(24))
        aim = mix(dart) % np.uint64(coordinates)
        np.minimum.at(flat, row[at] * coordinates + aim.astype(np.int64), rank)


def bands(signature: np.ndarray, count: int, width: int) -> np.ndarray:
    """A hash for each band of ``width`` coordinates; equal values in one band give equal hashes."""
    part = signature[:, : count * width].reshape(len(signature), count, width)
    h = np.broadcast_to(np.arange(count, dtype=np.uint64) * _ODD[0], part.shape[:2]).copy()
    for k in range(width):
        h = mix(h + part[:, :, k] * _ODD[4])
    return h
