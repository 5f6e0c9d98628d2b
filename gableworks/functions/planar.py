"""Exact 2D geometry on integer millimetre coordinates.

A *polygon* is an array of rings, exterior ring first; a ring is an implicitly closed array of
``struct<x, y>``. An *edge* is ``struct<x, y, dx, dy>``: its start point and displacement vector.
"""

from __future__ import annotations

from gableworks.functions.basics import let, rotate_ring, total

CELL_MM = 500
EDGE_TOLERANCE_MM = 5
MIN_OVERLAP_MM = 10

_EDGES_PER_CHUNK = 8


def cell_index(coord_mm: str, cell_size: int = CELL_MM) -> str:
    """Return the index of the global grid cell that contains a coordinate."""
    return f"floor(({coord_mm}) / {cell_size})"


def cell_centre(index: str) -> str:
    """Return the centre coordinate of a half-metre cell."""
    return f"({index} * {CELL_MM} + {CELL_MM // 2})"


def polygon_edges(polygon: str) -> str:
    """Return the edges of all rings of a polygon."""
    return f"""flatten(transform({polygon}, ring -> zip_with(ring, {rotate_ring("ring")},
        (p, q) -> struct(p.x AS x, p.y AS y, q.x - p.x AS dx, q.y - p.y AS dy))))"""


def upward_edges(polygon: str) -> str:
    """Return the non-horizontal edges, each oriented so that ``dy > 0``."""
    return f"""transform(filter({polygon_edges(polygon)}, edge -> edge.dy != 0),
        edge -> IF(edge.dy > 0, edge, struct(
            edge.x + edge.dx AS x, edge.y + edge.dy AS y, -edge.dx AS dx, -edge.dy AS dy)))"""


def twice_signed_area(ring: str) -> str:
    """Return twice a ring's shoelace area in square millimetres, positive if it is counter-clockwise."""
    shoelace_terms = f"""zip_with({ring}, {rotate_ring(ring)},
        (p, q) -> (p.x + q.x - 2 * {ring}[0].x) * (q.y - p.y))"""
    return total(shoelace_terms, "bigint")


def orient_polygon(polygon: str) -> str:
    """Orient a polygon's rings so that its interior is to the left of every edge."""
    return f"""transform({polygon}, (ring, ring_no) ->
        IF(({twice_signed_area("ring")} > 0) = (ring_no = 0), ring, reverse(ring)))"""


def edge_cross_product(edge: str, x: str, y: str) -> str:
    """Return a point's signed distance from an edge's line (positive on the left), times the edge length."""
    return f"({edge}.dx * ({y} - {edge}.y) - {edge}.dy * ({x} - {edge}.x))"


def edge_dot_product(edge: str, x: str, y: str) -> str:
    """Return a point's projected distance along an edge, times the edge length."""
    return f"({edge}.dx * ({x} - {edge}.x) + {edge}.dy * ({y} - {edge}.y))"


def squared_length(edge: str) -> str:
    """Return the squared length of an edge."""
    return f"({edge}.dx * {edge}.dx + {edge}.dy * {edge}.dy)"


def edge_endpoints(edge: str) -> tuple[tuple[str, str], tuple[str, str]]:
    """Return the ``(x, y)`` expressions for an edge's start and end points."""
    return (f"{edge}.x", f"{edge}.y"), (
        f"({edge}.x + {edge}.dx)",
        f"({edge}.y + {edge}.dy)",
    )


def edge_bounds(edge: str) -> dict[str, str]:
    """Return bounding box expressions for an edge, keyed by column name."""
    (x1, y1), (x2, y2) = edge_endpoints(edge)
    return {
        "min_x_mm": f"least({x1}, {x2})",
        "min_y_mm": f"least({y1}, {y2})",
        "max_x_mm": f"greatest({x1}, {x2})",
        "max_y_mm": f"greatest({y1}, {y2})",
    }


def edges_cross(first: str, second: str) -> str:
    """Check whether two edges intersect at a single point interior to both."""

    def separates_endpoints(edge: str, other: str) -> str:
        start, end = edge_endpoints(other)
        return f"signum({edge_cross_product(edge, *start)}) * signum({edge_cross_product(edge, *end)}) < 0"

    return f"({separates_endpoints(first, second)} AND {separates_endpoints(second, first)})"


def _chunk_envelopes(edges: str) -> str:
    """Return the bounding box of each chunk of ``span`` consecutive edges. The caller binds ``span`` in SQL."""
    endpoint_coords = {
        axis: f"concat(run.{axis}, zip_with(run.{axis}, run.d{axis}, (origin, step) -> origin + step))"
        for axis in "xy"
    }
    bbox = "struct(array_min(xs) AS west, array_max(xs) AS east, array_min(ys) AS south, array_max(ys) AS north)"
    chunk_bbox = let(
        "run",
        f"slice({edges}, start, span)",
        let("xs", endpoint_coords["x"], let("ys", endpoint_coords["y"], bbox)),
    )
    return f"transform(sequence(1, greatest(size({edges}), 1), span), start -> {chunk_bbox})"


def map_nearby_edge_pairs(
    left_edges: str, right_edges: str, max_gap_mm: int, pair_expr: str
) -> str:
    """Return an array of ``pair_expr`` for candidate pairs of ``e`` in ``left_edges`` and ``f`` in ``right_edges``.

    Every pair at most ``max_gap_mm`` apart is included exactly once. Both arrays are repeatedly bisected,
    and chunk pairs are pruned when their bounding boxes are further apart than that, so the cost scales
    with the number of nearby edges.
    """
    depth = f"length(bin((greatest(size({left_edges}), size({right_edges}), 1) - 1) DIV {_EDGES_PER_CHUNK}))"
    child_pairs = ", ".join(
        f"struct(2 * two.i + {i} AS i, 2 * two.j + {j} AS j)"
        for i in (0, 1)
        for j in (0, 1)
    )
    left_bbox = "get(our_boxes, two.i)"
    right_bbox = "get(their_boxes, two.j)"
    within_gap = " AND ".join(
        f"{bbox}.{low} <= {other_bbox}.{high} + {max_gap_mm}"
        for low, high in (("west", "east"), ("south", "north"))
        for bbox, other_bbox in ((left_bbox, right_bbox), (right_bbox, left_bbox))
    )
    refined_pairs = f"filter(flatten(transform(runs, two -> array({child_pairs}))), two -> {within_gap})"
    refined_pairs = let(
        "our_boxes",
        _chunk_envelopes(left_edges),
        let("their_boxes", _chunk_envelopes(right_edges), refined_pairs),
    )
    chunk_pairs = f"""aggregate(sequence({depth} - 1, 0, -1), array(struct(0 AS i, 0 AS j)),
        (runs, depth) -> {let("span", f"shiftleft({_EDGES_PER_CHUNK}, depth)", refined_pairs)})"""
    left_chunk, right_chunk = (
        f"slice({edges}, two.{index_field} * {_EDGES_PER_CHUNK} + 1, {_EDGES_PER_CHUNK})"
        for edges, index_field in ((left_edges, "i"), (right_edges, "j"))
    )
    values = f"flatten(transform({left_chunk}, e -> transform({right_chunk}, f -> {pair_expr})))"
    return f"flatten(transform({chunk_pairs}, two -> {values}))"


def is_near_line(edge: str, x: str, y: str, tolerance_mm: int) -> str:
    """Check whether a point is within ``tolerance_mm`` of the infinite line through an edge."""
    return f"pow({edge_cross_product(edge, x, y)}, 2) <= {tolerance_mm * tolerance_mm}D * {squared_length(edge)}"


def is_near_edge(edge: str, x: str, y: str, tolerance_mm: int) -> str:
    """Check whether a point is within ``tolerance_mm`` of an edge's start or of its projection inside the edge."""
    return f"""(pow({x} - {edge}.x, 2) + pow({y} - {edge}.y, 2) <= {tolerance_mm * tolerance_mm}
        OR ({is_near_line(edge, x, y, tolerance_mm)} AND {edge_dot_product(edge, x, y)} >= 0
            AND {edge_dot_product(edge, x, y)} <= {squared_length(edge)}))"""


def collinear_overlap(longer: str, shorter: str) -> str:
    """Return the overlap of two collinear edges, as ``struct<start, stop>`` in mm along ``longer``.

    The result is null unless both endpoints of ``shorter`` are within ``EDGE_TOLERANCE_MM`` of the
    line through ``longer`` and the overlap exceeds ``MIN_OVERLAP_MM``.
    """
    endpoints = edge_endpoints(shorter)
    projections = ", ".join(edge_dot_product(longer, *point) for point in endpoints)
    start = f"greatest(0, least({projections}))"
    stop = f"least({squared_length(longer)}, greatest({projections}))"
    length = f"sqrt({squared_length(longer)})"
    is_collinear = " AND ".join(
        is_near_line(longer, *point, EDGE_TOLERANCE_MM) for point in endpoints
    )
    return f"""IF({is_collinear} AND {stop} - {start} > {MIN_OVERLAP_MM} * {length},
        struct({start} / {length} AS start, {stop} / {length} AS stop), NULL)"""


def _crosses_scanline(edge: str, y: str) -> str:
    return f"{edge}.y <= {y} AND {y} < {edge}.y + {edge}.dy"


def contains(edges: str, x: str, y: str) -> str:
    """Test point-in-polygon by ray casting: true if an odd number of upward ``edges`` pass strictly east.

    Edges include only their lower endpoint, so a point on a boundary shared by two polygons belongs
    to exactly one.
    """
    return f"(size(filter({edges}, wall -> {_crosses_scanline('wall', y)} AND {edge_cross_product('wall', x, y)} > 0)) % 2 = 1)"


def scanline_crossings(edges: str, cy: str) -> str:
    """Return the sorted column indices at which a grid row enters and leaves a polygon.

    The centres of cells ``crossings[0] <= cx < crossings[1]``, ``crossings[2] <= cx < crossings[3]``
    and so on are inside, as defined by :func:`contains`.
    """
    y = cell_centre(cy)
    crossing_x = f"wall.x + ceil(wall.dx * ({y} - wall.y) / wall.dy)"
    return f"""sort_array(transform(filter({edges}, wall -> {_crosses_scanline("wall", y)}),
        wall -> ceil(({crossing_x} - {CELL_MM // 2}) / {CELL_MM})))"""


def grid_rows(min_y: str = "min_y_mm", max_y: str = "max_y_mm") -> str:
    """Return the indices of the half-metre grid rows that intersect a y range."""
    return f"sequence({cell_index(min_y)}, {cell_index(max_y)})"


def cell_count(edges: str, rows: str) -> str:
    """Count the cell centres in the given grid rows that lie inside a polygon, given its upward ``edges``."""
    signed_crossings = f"transform({scanline_crossings(edges, 'grid_row')}, (cut, at) -> IF(at % 2 = 0, -cut, cut))"
    return total(
        f"transform({rows}, grid_row -> {total(signed_crossings, 'bigint')})", "bigint"
    )


def interior_cell_runs(edges: str, rows: str) -> str:
    """Return the runs of cells whose centres lie inside a polygon, as ``struct<cy, cx_from, cx_to>``."""
    runs = """filter(transform(cuts, (cut, at) ->
        struct(grid_row AS cy, cut AS cx_from, get(cuts, at + 1) - 1 AS cx_to)),
        (run, at) -> at % 2 = 0 AND run.cx_from <= run.cx_to)"""
    return f"flatten(transform({rows}, grid_row -> {let('cuts', scanline_crossings(edges, 'grid_row'), runs)}))"


def is_within_crossings(crossings: str, cx: str) -> str:
    """Check whether a cell lies in one of the interior runs delimited by :func:`scanline_crossings`."""
    return f"""IF(size({crossings}) = 2, get({crossings}, 0) <= {cx} AND {cx} < get({crossings}, 1),
        size(filter({crossings}, cut -> cut <= {cx})) % 2 = 1)"""
