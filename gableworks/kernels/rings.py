"""Polygon assembly from unordered directed edges that have the interior on their left."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

Vertex = tuple[int, ...]
Edge = tuple[Vertex, Vertex]
Ring = list[Vertex]


def ring_edges(rings: Iterable[Ring]) -> list[Edge]:
    """Return the directed edges of implicitly closed rings."""
    return [edge for ring in rings for edge in zip(ring, ring[1:] + ring[:1])]


def twice_signed_area(ring: Ring) -> int:
    """Return twice the ring's signed area in the XY plane."""
    return sum((p[0] + q[0]) * (q[1] - p[1]) for p, q in ring_edges([ring]))


def contains_edge_midpoint(boundary: list[Edge], edge: Edge) -> bool:
    """Return whether the midpoint of ``edge`` lies inside ``boundary``, using ray casting."""
    x = (edge[0][0] + edge[1][0]) / 2
    y = (edge[0][1] + edge[1][1]) / 2
    spanning_edges = ((p, q) for p, q in boundary if (p[1] <= y) != (q[1] <= y))
    return (
        sum(
            x < p[0] + (q[0] - p[0]) * (y - p[1]) / (q[1] - p[1])
            for p, q in spanning_edges
        )
        % 2
        == 1
    )


def interior_angle(prev_vertex: Vertex, vertex: Vertex, next_vertex: Vertex) -> float:
    """Return the angle on the left of a path at ``vertex``, in radians. A U-turn gives 2 * pi."""
    backward, forward = (
        math.atan2(end[1] - vertex[1], end[0] - vertex[0])
        for end in (prev_vertex, next_vertex)
    )
    return (backward - forward) % math.tau or math.tau


def _trace_simple_rings(edges: Iterable[Edge]) -> Iterator[Ring]:
    """Traverse the edges, always taking the leftmost turn, and yield a ring whenever a vertex is revisited."""
    successors = defaultdict(list)
    for start, end in sorted(edges):
        successors[start].append(end)
    for origin in list(successors):
        while successors[origin]:
            path, path_index, previous, current = (
                [origin],
                {origin: 0},
                origin,
                successors[origin].pop(),
            )
            while True:
                if current in path_index:
                    ring = path[path_index[current] :]
                    path = path[: path_index[current]]
                    for vertex in ring:
                        del path_index[vertex]
                    yield ring
                if not path or not successors[current]:
                    break
                path_index[current] = len(path)
                path.append(current)
                if len(candidates := successors[current]) > 1:
                    candidates.sort(
                        key=lambda candidate: -interior_angle(
                            previous, current, candidate
                        )
                    )
                previous, current = current, candidates.pop()


def trace_polygons(edges: Iterable[Edge]) -> list[list[Ring]]:
    """Return the polygons bounded by the edges, each with its exterior ring first."""
    rings_by_area = sorted(
        (twice_signed_area(ring), ring) for ring in _trace_simple_rings(edges)
    )
    polygons = [
        (area, [ring]) for area, ring in rings_by_area if area >= 0 and len(ring) > 2
    ]
    for hole_area, hole in rings_by_area:
        if hole_area < 0:
            larger = (rings for area, rings in polygons if area > -hole_area)
            enclosing = (
                r
                for r in larger
                if contains_edge_midpoint(ring_edges(r[:1]), (hole[0], hole[1]))
            )
            next(enclosing, []).append(hole)
    return [rings for _, rings in reversed(polygons)]
