"""Geometry expressions for faces and solids.

A vertex is ``struct<x, y, z>`` in integer millimetres. A *face* is ``struct<shell_no, sem, rings>``
and a *solid* is an array of faces. Products are computed relative to a local origin to avoid losing
precision on large national grid coordinates.
"""

from __future__ import annotations

from gableworks.functions.basics import let, rotate_ring, total
from gableworks.functions.planar import orient_polygon

FLOOR, ROOF, OUTER_WALL, INNER_WALL = 0, 1, 2, 3
LODS = ("1.2", "1.3", "2.2")
PLANARITY_MM = 50


def lod_suffix(lod: str) -> str:
    """Format a level of detail for column and layer names: ``1.2`` becomes ``lod12``."""
    return "lod" + lod.replace(".", "")


def surface_class(semantic_value: str) -> str:
    """Map a semantic value to ``floor``, ``roof`` or ``wall``; null if it is unrecognised."""
    return f"""CASE WHEN {semantic_value} = {FLOOR} THEN 'floor' WHEN {semantic_value} = {ROOF} THEN 'roof'
        WHEN {semantic_value} IN ({OUTER_WALL}, {INNER_WALL}) THEN 'wall' END"""


def make_face(semantic_value: str | int, rings: str) -> str:
    """Build a face of a solid's outer shell."""
    return f"struct(0 AS shell_no, {semantic_value} AS sem, {rings} AS rings)"


def make_vertex(point: str, z: str) -> str:
    """Build a 3D vertex from a 2D point and a height."""
    return f"struct({point}.x AS x, {point}.y AS y, {z} AS z)"


def length(vector: str) -> str:
    """Return the length of a vector."""
    return f"sqrt({dot(vector, vector)})"


def dot(first: str, second: str) -> str:
    """Return the dot product of two vectors."""
    return "(" + " + ".join(f"{first}.{axis} * {second}.{axis}" for axis in "xyz") + ")"


def offset_along(direction: str, point: str, origin: str) -> str:
    """Return the dot product of ``direction`` and the vector from ``origin`` to ``point``."""
    terms = (
        f"{direction}.{axis} * ({point}.{axis} - {origin}.{axis})" for axis in "xyz"
    )
    return f"({' + '.join(terms)})"


def cross_product_components(origin: str, first: str, second: str) -> dict[str, str]:
    """Return the cross product of the vectors from ``origin`` to two points, keyed by axis."""

    def product(u: str, v: str) -> str:
        return f"double({first}.{u} - {origin}.{u}) * ({second}.{v} - {origin}.{v})"

    return {
        axis: f"({product(u, v)} - {product(v, u)})"
        for axis, u, v in ("xyz", "yzx", "zxy")
    }


def ring_normal(ring: str) -> str:
    """Return a ring's normal vector, whose length is twice the ring's area in square millimetres."""
    terms = cross_product_components(f"{ring}[0]", "fan.p", "fan.q")
    running_sums = ", ".join(
        f"swept.{axis} + {term} AS {axis}" for axis, term in terms.items()
    )
    n_triangles = f"greatest(size({ring}) - 2, 0)"
    return f"""aggregate(
        zip_with(slice({ring}, 2, {n_triangles}), slice({ring}, 3, {n_triangles}), (p, q) -> struct(p, q)),
        struct(0D AS x, 0D AS y, 0D AS z), (swept, fan) -> struct({running_sums}))"""


def ring_centre(ring: str) -> str:
    """Return the mean of a ring's vertices."""
    means = (f"{total(f'{ring}.{axis}')} / size({ring}) AS {axis}" for axis in "xyz")
    return f"struct({', '.join(means)})"


def with_normals(solid: str) -> str:
    """Add ``normals``, one per ring, to each face for reuse by the area, volume and validation helpers."""
    return f"""transform({solid}, side -> struct(side.shell_no AS shell_no, side.sem AS sem,
        side.rings AS rings, transform(side.rings, ring -> {ring_normal("ring")}) AS normals))"""


def face_area(normals: str) -> str:
    """Return a face's area in square metres, excluding holes."""
    areas = (
        f"transform({normals}, (normal, at) -> IF(at = 0, 1, -1) * {length('normal')})"
    )
    return f"{total(areas)} / 2e6"


def solid_volume(solid: str) -> str:
    """Return the signed volume in cubic metres of a solid with normals, using its minimum corner as origin."""
    min_coords = ", ".join(f"array_min(corners.{axis}) AS {axis}" for axis in "xyz")
    origin = let("corners", f"flatten(flatten({solid}.rings))", f"struct({min_coords})")
    volume_terms = f"""zip_with(flatten({solid}.rings), flatten({solid}.normals),
        (ring, normal) -> {offset_along("normal", "ring[0]", "apex")})"""
    return let("apex", origin, f"{total(volume_terms)} / 6e9")


def is_non_planar(rings: str, normal: str) -> str:
    """Check whether any vertex is more than ``PLANARITY_MM`` from the plane through the exterior ring's mean."""
    exterior_ring = f"{rings}[0]"
    offsets = let(
        "normal",
        normal,
        let(
            "base",
            f"{exterior_ring}[0]",
            f"transform(flatten({rings}), p -> {offset_along('normal', 'p', 'base')})",
        ),
    )
    mean_offset = (
        f"{total(f'slice(heights, 1, size({exterior_ring}))')} / size({exterior_ring})"
    )
    max_deviation = let(
        "mean",
        mean_offset,
        "greatest(array_max(heights) - mean, mean - array_min(heights))",
    )
    return (
        f"{let('heights', offsets, max_deviation)} > {PLANARITY_MM} * {length(normal)}"
    )


def _edge_errors(solid: str) -> str:
    """Find topology errors by sorting half-edges into groups per edge; the first of each group reports the error."""
    half_edges = f"""sort_array(flatten(transform({solid}, side -> flatten(transform(
        filter(side.rings, ring -> size(array_distinct(ring)) >= 3),
        ring -> filter(
            zip_with(ring, {rotate_ring("ring")}, (p, q) -> CASE
                WHEN p < q THEN struct(array(side.shell_no, p.x, p.y, p.z, q.x, q.y, q.z) AS edge,
                                       true AS forward)
                WHEN q < p THEN struct(array(side.shell_no, q.x, q.y, q.z, p.x, p.y, p.z) AS edge,
                                       false AS forward) END),
            use -> use IS NOT NULL))))))"""
    error_codes = """transform(uses, (use, at) -> CASE
        WHEN use.edge = get(uses, at - 1).edge THEN NULL
        WHEN NOT use.edge <=> get(uses, at + 1).edge THEN 'open_shell'
        WHEN use.edge = get(uses, at + 2).edge THEN 'non_manifold'
        WHEN use.forward = uses[at + 1].forward THEN 'bad_orientation' END)"""
    return let("uses", half_edges, error_codes)


def solid_errors(solid: str, volume: str) -> str:
    """Return the sorted validation error codes for a solid with normals; empty if it is valid.

    Detecting self-intersection requires a join and is handled by ``operators.intersections``.
    """
    rings = f"flatten({solid}.rings)"
    has_repeated_point = (
        f"array_contains(zip_with(ring, {rotate_ring('ring')}, (p, q) -> p = q), true)"
    )
    error_codes = f"""filter(concat({_edge_errors(solid)}, array(
        IF(exists({rings}, ring -> size(array_distinct(ring)) < 3), 'too_few_points', NULL),
        IF(exists({rings}, ring -> {has_repeated_point}), 'repeated_point', NULL),
        IF(exists({solid}, side -> {is_non_planar("side.rings", "side.normals[0]")}), 'non_planar', NULL))),
        error -> error IS NOT NULL)"""
    return let(
        "found",
        error_codes,
        f"""IF(size(found) = 0 AND {volume} < 0,
            array('bad_orientation'), sort_array(array_distinct(found)))""",
    )


def extrude_polygon(polygon: str, bottom: str, top: str) -> str:
    """Extrude a polygon into a prism with outward-facing faces: a floor, a roof and one wall per edge."""
    corners = (
        make_vertex("p", bottom),
        make_vertex("q", bottom),
        make_vertex("q", top),
        make_vertex("p", top),
    )
    wall = make_face(OUTER_WALL, f"array(array({', '.join(corners)}))")
    floor = f"transform(plan, ring -> transform(reverse(ring), p -> {make_vertex('p', bottom)}))"
    roof = f"transform(plan, ring -> transform(ring, p -> {make_vertex('p', top)}))"
    walls = f"flatten(transform(plan, ring -> zip_with(ring, {rotate_ring('ring')}, (p, q) -> {wall})))"
    faces = (
        f"concat(array({make_face(FLOOR, floor)}, {make_face(ROOF, roof)}), {walls})"
    )
    return let("plan", orient_polygon(polygon), faces)


def plane_height(plane: str, x_mm: str, y_mm: str) -> str:
    """Return the height in metres of the plane ``ax + by + cz + d = 0`` at a position given in millimetres."""
    return (
        f"(-({plane}.a * (({x_mm}) / 1000) + {plane}.b * (({y_mm}) / 1000) + {plane}.d)"
        f" / {plane}.c)"
    )
