"""Face triangulation: vectorised fan triangulation per batch, with ear clipping as a fallback."""

from __future__ import annotations

import numpy as np

Point = tuple[int, int]


def _turn(a: Point, b: Point, c: Point) -> int:
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _in_interior_angle(
    prev_vertex: Point, vertex: Point, next_vertex: Point, target: Point
) -> bool:
    """Return whether ``target`` lies in the interior angle at ``vertex``."""
    is_left = (
        _turn(prev_vertex, vertex, target) > 0,
        _turn(vertex, next_vertex, target) > 0,
    )
    return all(is_left) if _turn(prev_vertex, vertex, next_vertex) > 0 else any(is_left)


def _intersects_segment(p: Point, q: Point, a: Point, b: Point) -> bool:
    """Return whether edge ``pq`` intersects segment ``ab``, ignoring shared endpoints."""
    if p in (a, b) or q in (a, b):
        return False
    sides = _turn(a, b, p), _turn(a, b, q)
    return (
        any(sides) and sides[0] * sides[1] <= 0 and _turn(p, q, a) * _turn(p, q, b) <= 0
    )


def _bridge_holes(
    projected: list[Point], exterior: list[int], holes: list[list[int]]
) -> list[int]:
    """Splice each hole into the exterior ring along the shortest unobstructed bridge from its rightmost vertex."""
    holes = sorted(holes, key=lambda hole: max(projected[idx] for idx in hole))
    while holes:
        edges = [
            (projected[r[i - 1]], projected[r[i]])
            for r in (exterior, *holes)
            for i in range(len(r))
        ]
        hole = holes.pop()
        start = max(range(len(hole)), key=lambda idx: projected[hole[idx]])
        rightmost, points = projected[hole[start]], [projected[idx] for idx in exterior]
        nearest = np.argsort(
            np.hypot(*(np.array(points, float) - rightmost).T), kind="stable"
        ).tolist()
        visible = (
            idx
            for idx in nearest
            if _in_interior_angle(
                points[idx - 1], points[idx], points[(idx + 1) % len(points)], rightmost
            )
            and not any(
                _intersects_segment(p, q, rightmost, points[idx]) for p, q in edges
            )
        )
        idx = next(visible, nearest[0])
        exterior = (
            exterior[: idx + 1] + hole[start:] + hole[: start + 1] + exterior[idx:]
        )
    return exterior


def _is_ear(a: Point, b: Point, c: Point, points: list[Point]) -> bool:
    return _turn(a, b, c) > 0 and not any(
        _turn(c, a, p) >= 0
        and _turn(a, b, p) >= 0
        and _turn(b, c, p) >= 0
        and p not in (a, b, c)
        for p in points
    )


def clip_ears(rings: list[np.ndarray], normal: np.ndarray) -> np.ndarray:
    """Triangulate a face with ``n`` vertices and ``h`` holes into ``n + 2h - 2`` triangles by ear clipping.

    If a self-touching or self-intersecting face has no ears left, the vertex forming the smallest
    triangle is clipped instead, so the count holds for any input.
    """
    vertices = np.concatenate(rings)
    u_axis = np.cross(np.eye(3)[np.argmin(np.abs(normal))], normal)
    basis = np.array([u_axis, np.cross(normal, u_axis)])
    basis /= np.linalg.norm(basis, axis=1, keepdims=True)
    # Quantise to integer units of 1/16 mm so that every orientation test is exact.
    projected = [
        (round(u), round(v))
        for u, v in ((vertices - vertices[0]) @ basis.T * 16).tolist()
    ]

    ring_ends = np.cumsum([len(ring) for ring in rings])
    exterior, *holes = (
        part.tolist() for part in np.split(np.arange(ring_ends[-1]), ring_ends[:-1])
    )
    for hole in holes:
        if (
            sum(
                _turn((0, 0), projected[hole[idx - 1]], projected[hole[idx]])
                for idx in range(len(hole))
            )
            > 0
        ):
            hole.reverse()
    exterior, triangles = _bridge_holes(projected, exterior, holes), []
    while len(exterior) > 2:
        points = [projected[idx] for idx in exterior]
        candidates = list(zip(points[-2:] + points, points[-1:] + points, points))
        idx = next(
            (
                idx
                for idx, candidate in enumerate(candidates)
                if _is_ear(*candidate, points)
            ),
            None,
        )
        if idx is None:
            idx = min(
                range(len(candidates)), key=lambda idx: abs(_turn(*candidates[idx]))
            )
        exterior = exterior[idx:] + exterior[:idx]
        triangles.append((exterior[-2], exterior.pop(), exterior[0]))
    return vertices[np.array(triangles)]


def _successor_indices(ring_ids: np.ndarray) -> np.ndarray:
    """Return the index of each vertex's cyclic successor in its ring. Vertices must be sorted by ring."""
    is_last = np.r_[np.diff(ring_ids) != 0, True][: len(ring_ids)]
    return np.where(
        is_last, np.searchsorted(ring_ids, ring_ids), np.arange(len(ring_ids)) + 1
    )


def triangulate(
    vertices: np.ndarray, ring_ids: np.ndarray, face_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Triangulate a batch of faces, returning an ``(n, 3, 3)`` array and each triangle's face id.

    ``ring_ids`` maps vertices to rings and ``face_ids`` maps rings to faces. Consecutive duplicate vertices
    and zero-area holes are ignored. A face whose exterior ring has zero area produces no triangles.
    """
    is_distinct = (vertices != vertices[_successor_indices(ring_ids)]).any(axis=1)
    vertices, ring_ids = vertices[is_distinct], ring_ids[is_distinct]
    first_idx = np.searchsorted(ring_ids, ring_ids)
    next_idx = _successor_indices(ring_ids)
    fan_edges = (vertices - vertices[first_idx]).astype(float)
    fan_normals = np.cross(fan_edges, fan_edges[next_idx])
    ring_normals = np.zeros((len(face_ids), 3))
    np.add.at(ring_normals, ring_ids, fan_normals)

    exterior_idx = np.searchsorted(face_ids, face_ids)
    is_valid = ring_normals.any(axis=1) & ring_normals[exterior_idx].any(axis=1)
    is_fan_triangle = (
        is_valid[ring_ids]
        & (np.arange(len(ring_ids)) != first_idx)
        & (next_idx != first_idx)
    )
    # A fan from the first vertex covers a ring exactly if all its triangles match the ring's winding order.
    is_inverted = is_fan_triangle & (
        (fan_normals * ring_normals[ring_ids]).sum(axis=1) <= 0
    )
    is_hole = is_valid & (exterior_idx != np.arange(len(face_ids)))
    ear_clip_faces = np.union1d(face_ids[ring_ids[is_inverted]], face_ids[is_hole])

    fan_idx = np.flatnonzero(
        is_fan_triangle & ~np.isin(face_ids[ring_ids], ear_clip_faces)
    )
    triangles = [
        vertices[np.column_stack([first_idx[fan_idx], fan_idx, next_idx[fan_idx]])]
    ]
    face_id_chunks = [face_ids[ring_ids[fan_idx]]]
    ring_offsets = np.searchsorted(ring_ids, np.arange(len(face_ids) + 1))
    for face in ear_clip_faces:
        face_rings = [
            ring
            for ring in range(*np.searchsorted(face_ids, [face, face + 1]))
            if is_valid[ring]
        ]
        rings = [
            vertices[ring_offsets[ring] : ring_offsets[ring + 1]] for ring in face_rings
        ]
        triangles.append(clip_ears(rings, ring_normals[face_rings[0]]))
        face_id_chunks.append(np.full(len(triangles[-1]), face))
    triangle_face_ids = np.concatenate(face_id_chunks)
    order = np.argsort(triangle_face_ids, kind="stable")
    return np.concatenate(triangles)[order], triangle_face_ids[order]
