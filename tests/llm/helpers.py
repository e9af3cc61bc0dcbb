"""Plain versions that several tests compare with."""

from __future__ import annotations


def one_component_each(size: int, links: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest node that each of ``size`` nodes is connected to."""
    root = list(range(size))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in range(size)}
