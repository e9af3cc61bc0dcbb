"""A directed graph over the vectors of one shard, for approximate nearest neighbours.

Each vector in turn searches the graph built so far; what it meets on the way
are its candidate neighbours.  Pruning keeps the nearest one and drops all
candidates that are much closer to it than to the vector itself, then goes on
with the nearest one left.  ``SLACK`` relaxes that rule, so that some longer
edges remain and a search crosses the shard in few steps.

Searches and prunings run for many vectors at once, one step of each at a time.
"""

from __future__ import annotations

import numpy as np

DEGREE = 24
BEAM = 64
SLACK = 1.2
#: Vectors that are inserted together, and entries of a beam that are followed together.
TOGETHER = 256
FOLLOWED = 4


class PrunedGraph:
    """``vectors`` have length 1; distances are squared, which order like the angle."""

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, slack: float = SLACK, seed: int = 0):
        self.vectors = np.vstack([vectors, np.full((1, vectors.shape[1]), 0, vectors.dtype)])
        size = self.size = len(vectors)
        self.beam, self.degree, self.slack = beam, degree, slack
        self.edges = np.full((size + 1, degree), size)  # ``size`` stands for "no neighbour"
        order = np.random.default_rng(seed).permutation(size)
        centre = vectors.mean(axis=0)
        self.entry = int(np.argmax(vectors @ centre)) if size else 0
        order = np.append(self.entry, order[order != self.entry])[:size]
        start, step = 1, 1
        while start < size:
            self._insert(order[start : start + step])
            start, step = start + step, min(TOGETHER, start + step)
        for start in range(0, size, TOGETHER):  # once more, now that each can find all others
            self._insert(order[start : start + TOGETHER])

    def search(self, queries: np.ndarray, beam: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The positions and distances of the ``beam`` nearest vectors found for each query, nearest first."""
        beam, rows = beam or self.beam, np.arange(len(queries))[:, None]
        met = np.zeros((len(queries), self.size + 1), bool)
        met[:, [self.entry, self.size]] = True
        found = np.full((len(queries), beam), self.size)
        far = np.full((len(queries), beam), np.inf, np.float32)
        found[:, 0] = self.entry
        far[:, 0] = ((queries - self.vectors[self.entry]) ** 2).sum(axis=1)
        done = np.isinf(far)
        active = np.arange(len(queries))
        while len(active):
            next_ = np.argsort(done[active], axis=1, kind="stable")[:, :FOLLOWED]
            row = active[:, None]
            nodes = np.where(done[row, next_], self.size, found[row, next_])
            done[row, next_] = True
            near = np.sort(self.edges[nodes].reshape(len(active), -1), axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = self.size
            near[met[row, near]] = self.size
            met[row, near] = True
            distance = 2 - 2 * np.matmul(self.vectors[near], queries[active][:, :, None])[:, :, 0]
            distance[near == self.size] = np.inf
            every = np.concatenate([far[active], distance], axis=1)
            best = np.argpartition(every, beam - 1, axis=1)[:, :beam]
            best = np.take_along_axis(best, np.argsort(np.take_along_axis(every, best, axis=1), axis=1), axis=1)
            far[active] = np.take_along_axis(every, best, axis=1)
            found[active] = np.take_along_axis(np.concatenate([found[active], near], axis=1), best, axis=1)
            done[active] = np.take_along_axis(np.concatenate([done[active], np.isinf(distance)], axis=1), best, axis=1)
            active = active[~done[active].all(axis=1)]
        return found[rows, np.arange(beam)], far

    def _insert(self, nodes: np.ndarray) -> None:
        found, _ = self.search(self.vectors[nodes])
        self._prune(nodes, np.concatenate([found, self.edges[nodes]], axis=1))
        source = np.repeat(nodes, self.degree)
        target = self.edges[nodes].reshape(-1)
        source, target = source[target < self.size], target[target < self.size]
        if not len(target):
            return
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        starts = np.flatnonzero(np.append(True, np.diff(target) != 0))
        place = np.arange(len(target)) - np.repeat(starts, np.diff(np.append(starts, len(target))))
        back = np.full((len(starts), place.max() + 1), self.size)
        back[np.cumsum(np.append(False, np.diff(target) != 0)), place] = source
        for part in range(0, len(starts), TOGETHER):
            ends = target[starts[part : part + TOGETHER]]
            self._prune(ends, np.concatenate([self.edges[ends], back[part : part + TOGETHER]], axis=1))

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        """Set the edges of ``nodes`` to a diverse choice of their candidates."""
        candidates = np.sort(candidates, axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = self.size
        candidates[candidates == nodes[:, None]] = self.size
        vectors = self.vectors[candidates]
        distance = 2 - 2 * np.matmul(vectors, self.vectors[nodes][:, :, None])[:, :, 0]
        distance[candidates == self.size] = np.inf
        order = np.argsort(distance, axis=1)[:, : 2 * self.beam]
        candidates, distance = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(distance, order, axis=1)
        vectors = np.take_along_axis(vectors, order[:, :, None], axis=1)
        between = 2 - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
        covered = self.slack * between <= distance[:, None, :]
        alive, rows = np.isfinite(distance), np.arange(len(nodes))
        edges = np.full((len(nodes), self.degree), self.size)
        for k in range(self.degree):
            best = alive.argmax(axis=1)
            some = alive[rows, best]
            if not some.any():
                break
            edges[some, k] = candidates[rows, best][some]
            alive &= ~covered[rows, best]
            alive[rows, best] = False
        self.edges[nodes] = edges
