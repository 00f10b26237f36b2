"""Brute-force helpers shared by the tests."""

from __future__ import annotations


def components(nodes, links) -> dict:
    """The smallest node that links reach, for each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}
