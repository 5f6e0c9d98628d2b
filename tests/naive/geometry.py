"""Reference geometry algorithms for coordinate tuples in millimetres."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations, product

import numpy as np

SURFACE_TYPES = {0: "floor", 1: "roof", 2: "wall", 3: "wall"}


def to_mm(metres):
    return int((Decimal(repr(float(metres))) * 1000).to_integral_value(ROUND_HALF_UP))


def percentile(values, percent):
    return sorted(values)[max(-(-len(values) * percent // 100), 1) - 1]


def edges(rings):
    return [
        (ring[i], ring[(i + 1) % len(ring)]) for ring in rings for i in range(len(ring))
    ]


def orientation(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def ring_area(ring):
    return sum(orientation((0, 0), a, b) for a, b in edges([ring])) / 2e6


def area(rings):
    return abs(ring_area(rings[0])) - sum(abs(ring_area(hole)) for hole in rings[1:])


def segments_cross(first, second):
    (a, b), (c, d) = first, second
    return (
        orientation(a, b, c) * orientation(a, b, d) < 0
        and orientation(c, d, a) * orientation(c, d, b) < 0
    )


def bounds(vertices, dimensions=3):
    return tuple(
        agg((v[axis] for v in vertices), default=None)
        for agg in (min, max)
        for axis in range(dimensions)
    )


def parse_valid_rings(geom):
    """Return the polygon's rings in millimetres, or None if it is invalid."""
    if not geom or not all(geom):
        return None
    if any(
        p is None or v is None or not math.isfinite(v)
        for r in geom
        for p in r
        for v in (p or {0: 0}).values()
    ):
        return None
    rings = [[(to_mm(p["x"]), to_mm(p["y"])) for p in ring] for ring in geom]
    west, south, east, north = bounds(sum(rings, []), 2)
    is_degenerate = any(ring_area(ring) == 0 for ring in rings) or area(rings) <= 0
    self_intersects = any(
        segments_cross(*pair) for pair in combinations(edges(rings), 2)
    )
    return (
        None
        if is_degenerate
        or self_intersects
        or max(east - west, north - south) > 2_000_000
        else rings
    )


def inside(rings, x, y):
    """Run a vectorised point-in-polygon test using the even-odd rule."""
    is_inside = np.zeros(np.shape(x), bool)
    for a, b in edges(rings):
        low, high = sorted((a, b), key=lambda p: p[1])
        is_inside ^= (
            (low[1] <= y) & (y < high[1]) & (orientation(low, high, (x, y)) > 0)
        )
    return is_inside


def cells(rings):
    west, south, east, north = (value // 500 for value in bounds(sum(rings, []), 2))
    cx, cy = (axis.ravel() for axis in np.mgrid[west : east + 1, south : north + 1])
    is_inside = inside(rings, cx * 500 + 250, cy * 500 + 250)
    return set(zip(cx[is_inside].tolist(), cy[is_inside].tolist()))


def is_within_distance(point, edge, max_distance):
    (ax, ay), (bx, by) = edge
    t = Fraction(
        (point[0] - ax) * (bx - ax) + (point[1] - ay) * (by - ay),
        (bx - ax) ** 2 + (by - ay) ** 2 or 1,
    )
    t = min(max(t, 0), 1)
    return (ax + t * (bx - ax) - point[0]) ** 2 + (
        ay + t * (by - ay) - point[1]
    ) ** 2 <= max_distance**2


def shared_segments(first, second):
    """Yield the endpoints of each boundary segment shared by two polygons."""
    for pair in product(edges(first), edges(second)):
        longer, shorter = sorted(pair, key=lambda edge: -math.dist(*edge))
        length = math.dist(*longer)
        if length and all(
            abs(orientation(*longer, endpoint)) / length <= 5 for endpoint in shorter
        ):
            direction = np.subtract(longer[1], longer[0]) / length
            low, high = sorted(np.subtract(shorter, longer[0]) @ direction)
            if min(high, length) - max(low, 0) > 10:
                yield longer[0] + direction * max(low, 0), longer[0] + direction * min(
                    high, length
                )


def connected_components(nodes, graph_edges):
    adjacency, visited = defaultdict(list), set()
    for a, b in graph_edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    for node in nodes:
        if node not in visited:
            component = [node]
            visited.add(node)
            for member in component:
                unvisited = set(adjacency[member]) - visited
                visited |= unvisited
                component += unvisited
            yield component


def connected_cell_groups(occupied, offsets):
    graph_edges = (
        ((x, y), (x + dx, y + dy)) for x, y in occupied for dx, dy in offsets
    )
    return connected_components(
        occupied, (edge for edge in graph_edges if edge[1] in occupied)
    )


def cross_product(p, q):
    return (
        p[1] * q[2] - p[2] * q[1],
        p[2] * q[0] - p[0] * q[2],
        p[0] * q[1] - p[1] * q[0],
    )


def area_vector(ring):
    return np.array(
        [
            sum(axis) / 2
            for axis in zip(*(cross_product(p, q) for p, q in edges([ring])))
        ]
    )


def face_area(rings):
    areas = [math.hypot(*area_vector(ring)) / 1e6 for ring in rings]
    return areas[0] - sum(areas[1:])


def volume(shells):
    rings = [ring for shell in shells for face in shell for ring in face]
    origin = bounds(sum(rings, []))[:3]
    triple_product_sum = 0
    for ring in rings:
        first, *rest = [[a - b for a, b in zip(p, origin)] for p in ring]
        for p, q in zip(rest, rest[1:]):
            triple_product_sum += sum(a * b for a, b in zip(first, cross_product(p, q)))
    return triple_product_sum / 6e9


def errors(shells):
    error_codes = set()
    for shell in shells:
        edge_counts = Counter()
        for face in shell:
            for ring in face:
                error_codes |= {"repeated_point" for a, b in edges([ring]) if a == b}
                if len(set(ring)) < 3:
                    error_codes.add("too_few_points")
                else:
                    edge_counts.update((a, b) for a, b in edges([ring]) if a != b)
            normal = area_vector(face[0])
            if abs(
                (sum(face, []) - np.mean(face[0], axis=0)) @ normal
            ).max() > 50 * math.hypot(*normal):
                error_codes.add("non_planar")
        for (a, b), count in edge_counts.items():
            undirected_count = count + edge_counts.get((b, a), 0)
            if (count, undirected_count) != (1, 2):
                error_codes.add(
                    {1: "open_shell", 2: "bad_orientation"}.get(
                        undirected_count, "non_manifold"
                    )
                )
    return error_codes or ({"bad_orientation"} if volume(shells) < 0 else set())


def wkt_rings(rings, dimensions=3):
    def format_ring(ring):
        return ",".join(
            " ".join(f"{value / 1000:.3f}" for value in p[:dimensions])
            for p in ring + ring[:1]
        )

    return "(" + ",".join(f"({format_ring(ring)})" for ring in rings) + ")"


def multipolygon_wkt(polygons, dimensions=3):
    members = ",".join(wkt_rings(rings, dimensions) for rings in polygons)
    return f"MULTIPOLYGON {'Z ' * (dimensions - 2)}({members})" if polygons else None


def triangle_count(rings):
    vertex_counts = [
        sum(a != b for a, b in edges([ring]))
        for ring in rings
        if area_vector(ring).any()
    ]
    return (
        sum(vertex_counts) + 2 * (len(vertex_counts) - 1) - 2
        if area_vector(rings[0]).any()
        else 0
    )


def tile_tree(items, capacity=100, level=0):
    """Yield ``(level, tx, ty), is_leaf, items`` per quadtree node. Each item's first field is its 3D bounding box."""
    tile_size = 2 ** (23 - level) * 1000
    items_by_node = defaultdict(list)
    for item in items:
        bbox = item[0]
        items_by_node[
            level,
            (bbox[0] + bbox[3]) // (2 * tile_size),
            (bbox[1] + bbox[4]) // (2 * tile_size),
        ].append(item)
    for node, node_items in items_by_node.items():
        is_leaf = len(node_items) <= capacity or level == 20
        yield node, is_leaf, node_items
        if not is_leaf:
            yield from tile_tree(node_items, capacity, level + 1)


def span(items):
    return bounds([corner for bbox, *_ in items for corner in (bbox[:3], bbox[3:])])


def to_lon_lat(x, y):
    """Convert EPSG:2154 coordinates to longitude and latitude in degrees, solving for latitude iteratively."""
    e = math.sqrt(1 - (1 - 1 / 298.257222101) ** 2)

    def eccentricity_factor(phi):
        return ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi):
        return math.tan(math.pi / 4 - phi / 2) / eccentricity_factor(phi)

    south_parallel, north_parallel, phi = map(math.radians, (44, 49, 46.5))
    n = math.log(m(south_parallel) / m(north_parallel)) / math.log(
        t(south_parallel) / t(north_parallel)
    )
    scale = 6378137 * m(south_parallel) / (n * t(south_parallel) ** n)
    dx = x - 700000
    dy = scale * t(phi) ** n - (y - 6600000)
    for _ in range(8):
        phi = math.pi / 2 - 2 * math.atan(
            (math.hypot(dx, dy) / scale) ** (1 / n) * eccentricity_factor(phi)
        )
    return 3 + math.degrees(math.atan2(dx, dy) / n), math.degrees(phi)


def geocentric_bounds(vertices):
    """Return the EPSG:4978 bounding box of vertices given in millimetres with ellipsoidal heights."""
    axis_ratio_sq = (1 - 1 / 298.257222101) ** 2
    ecef_points = []
    for x, y, z in vertices:
        lon, lat = map(math.radians, to_lon_lat(x / 1000, y / 1000))
        radius = 6378137 / math.sqrt(1 - (1 - axis_ratio_sq) * math.sin(lat) ** 2)
        xy_radius = (radius + z / 1000) * math.cos(lat)
        ecef_points.append(
            (
                xy_radius * math.cos(lon),
                xy_radius * math.sin(lon),
                (radius * axis_ratio_sq + z / 1000) * math.sin(lat),
            )
        )
    return bounds(ecef_points)
