"""Sweep-line detection of crossing polygon edges, in exact integer arithmetic (Shamos and Hoey 1976)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from functools import cmp_to_key

from gableworks.kernels.rings import Edge, Vertex


def _turn(p: Vertex, q: Vertex, r: Vertex) -> int:
    return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])


def _edges_cross(one: Edge, other: Edge) -> bool:
    (a, b), (c, d) = one, other
    return _turn(a, b, c) * _turn(a, b, d) < 0 and _turn(c, d, a) * _turn(c, d, b) < 0


def _compare_slopes(one: Edge, other: Edge) -> int:
    """Compare two edges through a common point. The result is positive if ``one`` continues above ``other``."""
    return _turn(*other, one[1])


def any_crossing(edges: Iterable[Edge]) -> bool:
    """Return whether any two edges cross at a single point interior to both. Touching and overlapping do not count.

    The sweep visits vertices in (x, y) order and keeps the active edges sorted from bottom to top.
    Two crossing edges are adjacent just before they intersect, so only newly adjacent edges are
    compared. This takes O(n log n) comparisons, regardless of edge length.
    """
    edges_by_start: dict[Vertex, set[Edge]] = {}
    for p, q in edges:
        if p != q:
            start, end = edge = (p, q) if p < q else (q, p)
            edges_by_start.setdefault(start, set()).add(edge)
            edges_by_start.setdefault(end, set())
    active: list[Edge] = []
    for vertex in sorted(edges_by_start):
        low = high = bisect_left(
            active, True, key=lambda edge, point=vertex: _turn(*edge, point) <= 0
        )
        while high < len(active) and _turn(*active[high], vertex) == 0:
            high += 1
        continuing = [edge for edge in active[low:high] if edge[1] != vertex]
        if continuing and _edges_cross(continuing[0], continuing[-1]):
            return True
        active[low:high] = outgoing = sorted(
            [*continuing, *edges_by_start[vertex]], key=cmp_to_key(_compare_slopes)
        )
        for i in {low, low + len(outgoing)}:
            if 0 < i < len(active) and _edges_cross(active[i - 1], active[i]):
                return True
    return False
