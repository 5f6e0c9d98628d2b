"""Spatial relationships between buildings, and between buildings and nearby points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gableworks.functions.basics import (
    XY_BOUNDS,
    let,
    merged_bounds,
    point_bounds,
    total,
)
from gableworks.functions.lidar import BUILDING
from gableworks.functions.planar import (
    EDGE_TOLERANCE_MM,
    cell_count,
    cell_index,
    contains,
    edges_cross,
    grid_rows,
    is_near_edge,
    map_nearby_edge_pairs,
    polygon_edges,
    upward_edges,
    collinear_overlap,
    squared_length,
)
from gableworks.operators.components import (
    cell_clusters,
    deduplicate_with_links,
    with_component,
)
from gableworks.operators.frames import (
    derive,
    derive_once,
    top_n_per_key,
    rebalance,
    union_by_name,
    summarise,
)
from gableworks.operators.polygons import (
    JOIN_CELL_MM,
    join_nearby_boxes,
    points_outside,
    build_polygon_index,
)
from gableworks.operators.surveys import is_configured
from gableworks.settings import Survey
from gableworks.sources.workspace import materialise

TOUCH_TOLERANCE_MM = 50

_HULL_WALLS = 8


def _materialise_outlines(buildings: DataFrame) -> DataFrame:
    outlines = derive_once(
        buildings,
        edges=polygon_edges("rings"),
        rising=upward_edges("rings"),
        starts="transform(rings, ring -> ring[0])",
    )
    return materialise(
        outlines.select("bid", "edges", "rising", "starts", *XY_BOUNDS), "outlines"
    )


def _touching(candidates: DataFrame, gap_mm: int) -> DataFrame:
    """Filter to outline pairs ``a``, ``b`` whose regions are at most ``gap_mm`` apart."""
    edges_touch = f"""{is_near_edge("e", "f.x", "f.y", gap_mm)} OR {is_near_edge("f", "e.x", "e.y", gap_mm)}
        OR {edges_cross("e", "f")}"""
    outlines_touch = f"array_contains({map_nearby_edge_pairs('a.edges', 'b.edges', gap_mm, edges_touch)}, true)"
    # A ring that touches no edge of the other building is fully inside or outside it, so one vertex is enough.
    is_contained = " OR ".join(
        f"exists({inner}.starts, p -> {contains(f'{outer}.rising', 'p.x', 'p.y')})"
        for inner, outer in ("ab", "ba")
    )
    return derive_once(
        rebalance(candidates), meet=f"{outlines_touch} OR {is_contained}"
    ).filter("meet")


def neighbouring_footprints(
    buildings: DataFrame, gap_mm: int = TOUCH_TOLERANCE_MM
) -> DataFrame:
    """Return touching or overlapping footprint pairs with their party wall length and shared cell count."""
    edge_overlap = f"""IF({squared_length("e")} >= {squared_length("f")},
        {collinear_overlap("e", "f")}, {collinear_overlap("f", "e")})"""
    edge_overlaps = map_nearby_edge_pairs(
        "a.edges", "b.edges", EDGE_TOLERANCE_MM, edge_overlap
    )
    lengths = f"transform({edge_overlaps}, stretch -> coalesce(stretch.stop - stretch.start, 0D))"
    # Under the even-odd rule, the combined edges enclose the symmetric difference (XOR) of the two outlines.
    rows = grid_rows(
        "greatest(a.min_y_mm, b.min_y_mm)", "least(a.max_y_mm, b.max_y_mm)"
    )
    n_cells_a, n_cells_b, n_cells_xor = (
        cell_count(edges, rows)
        for edges in ("a.rising", "b.rising", "concat(a.rising, b.rising)")
    )
    outlines = _materialise_outlines(buildings)
    pairs = derive_once(
        _touching(
            join_nearby_boxes(outlines, outlines, gap_mm).filter("a.bid < b.bid"),
            gap_mm,
        ),
        shared_length=f"{total(lengths)} / 1000",
        n_shared_cells=f"({n_cells_a} + {n_cells_b} - {n_cells_xor}) DIV 2",
    )
    return pairs.selectExpr(
        "a.bid AS bid_a",
        "b.bid AS bid_b",
        "shared_length",
        "n_shared_cells",
        "n_shared_cells > 0 AS overlapping",
    )


def _with_overlap_group(outlines: DataFrame) -> DataFrame:
    """Add ``pile``, a group ID for outlines known to overlap because they contain a common sample point.

    Each outline is sampled at up to 25 points on a grid with power-of-two spacing, so similarly sized outlines
    use the same points. Outlines containing a point are linked to the one with the lowest ID, not pairwise.
    """
    points = outlines
    for axis in "xy":
        low, high = f"min_{axis}_mm", f"max_{axis}_mm"
        step = f"shiftleft(1L, int(log2(greatest({high} - {low}, 2))) - 1)"
        points = points.selectExpr(
            "*",
            f"explode(sequence(ceil({low} / {step}) * {step}, {high}, {step})) AS {axis}",
        )
    interior = materialise(
        points.filter(contains("rising", "x", "y")).selectExpr("bid AS a", "x", "y"),
        "held-points",
    )
    shared_points = summarise(
        interior, ["x", "y"], b="min(a)", n_holders="count(*)"
    ).filter("n_holders > 1")
    grouped = with_component(outlines, "bid", interior.join(shared_points, ["x", "y"]))
    return materialise(grouped.withColumnRenamed("component", "pile"), "piles")


def _projected_extents(edges: str, axes: str) -> str:
    """Return SQL for an outline's projection interval along each unit vector in ``axes``."""
    interval = "struct(array_min(places) AS low, array_max(places) AS high)"
    return f"transform({axes}, u -> {let('places', f'transform({edges}, e -> e.x * u.x + e.y * u.y)', interval)})"


def _overlap_group_hulls(outlines: DataFrame) -> DataFrame:
    """Compute the bounding box and projected ``extents`` per overlap group and grid cell.

    The projection axes are the normals of the longest walls of the outline with the lowest ID.
    """
    cell_exprs = {
        f"g{axis}": cell_index(f"min_{axis}_mm", JOIN_CELL_MM) for axis in "xy"
    }
    gridded = derive(outlines, **cell_exprs)
    group_keys = ["pile", *cell_exprs]
    walls = "sort_array(transform(min_by(edges, bid), e -> struct(hypot(e.dx, e.dy) AS length, e AS edge)), false)"
    wall_normal = (
        "struct(wall.edge.dy / wall.length AS x, -wall.edge.dx / wall.length AS y)"
    )
    axes = summarise(
        gridded,
        group_keys,
        axes=f"transform(slice({walls}, 1, {_HULL_WALLS}), wall -> {wall_normal})",
    )
    intervals = (
        f"min(get(extents, {i}).low) AS low, max(get(extents, {i}).high) AS high"
        for i in range(_HULL_WALLS)
    )
    hulls = summarise(
        derive_once(
            gridded.join(axes, group_keys), extents=_projected_extents("edges", "axes")
        ),
        group_keys,
        axes="first(axes)",
        extents=f"array({', '.join(f'struct({interval})' for interval in intervals)})",
        **merged_bounds(XY_BOUNDS),
    )
    return materialise(hulls.drop(*cell_exprs), "pile-hulls")


def _find_candidate_groups(outlines: DataFrame, gap_mm: int) -> DataFrame:
    """Pair each outline with every overlap group with a higher ID that it may touch.

    ``own`` is the outline's group, ``pile`` is the candidate group and ``gap`` is a lower bound on the distance.
    """
    pairs = join_nearby_boxes(
        outlines.select("bid", "pile", "edges", *XY_BOUNDS),
        _overlap_group_hulls(outlines),
        gap_mm,
    )
    gaps = f"zip_with({_projected_extents('a.edges', 'b.axes')}, b.extents, (v, h) -> greatest(v.low - h.high, h.low - v.high))"
    pairs = pairs.filter("a.pile < b.pile").selectExpr(
        "a.bid", "a.pile AS own", "b.pile", f"array_max({gaps}) AS gap"
    )
    return summarise(
        pairs.filter(f"gap < {gap_mm + 1}"), ["bid", "own", "pile"], gap="min(gap)"
    )


def _link_overlap_groups(outlines: DataFrame, gap_mm: int) -> DataFrame:
    """Return one link ``(a, b)`` per pair of overlap groups that touch.

    Candidate outlines are compared with the other group's members in growing batches, smallest gap first.
    Later batches only cover group pairs that are still unlinked.
    """
    pending = materialise(_find_candidate_groups(outlines, gap_mm), "visitors")
    keys = ["own", "pile"]
    batch_size = 2
    links = []
    while not links or not pending.isEmpty():
        batch = top_n_per_key(pending, keys, "gap, bid", batch_size)
        candidates = materialise(outlines.drop("pile").join(batch, "bid"), "visitors")
        touching = _touching(
            join_nearby_boxes(candidates, outlines, gap_mm, on=["pile"]), gap_mm
        )
        links.append(
            materialise(touching.select("a.own", "pile").distinct(), "pile-links")
        )
        pending = pending.join(links[-1], keys, "left_anti").join(
            candidates, ["bid", "pile"], "left_anti"
        )
        pending = materialise(pending, "visitors")
        batch_size = 16 * batch_size
    return union_by_name(*links).toDF("a", "b")


def group_into_blocks(
    buildings: DataFrame, gap_mm: int = TOUCH_TOLERANCE_MM
) -> DataFrame:
    """Assign each building to a block, a connected component of touching buildings.

    Only connectivity matters, so duplicate outlines and members of the same overlap group are not compared
    pairwise, and two groups are compared only until they are known to touch.
    """
    deduplicated, duplicate_links = deduplicate_with_links(
        buildings.select("bid", "rings", *XY_BOUNDS), "bid", ["rings"]
    )
    outlines = _with_overlap_group(_materialise_outlines(deduplicated))
    links = union_by_name(
        duplicate_links.select("a", "b"),
        outlines.filter("bid != pile").selectExpr("bid AS a", "pile AS b"),
        _link_overlap_groups(outlines, gap_mm),
    ).hint("rebalance", "a")
    members = with_component(
        buildings.select("bid", "area", "tile_x", "tile_y"), "bid", links
    )
    blocks = summarise(
        members,
        ["component"],
        block_id="min(bid)",
        n_buildings="count(*)",
        block_area="sum(area)",
        n_tiles="int(count(DISTINCT tile_x, tile_y))",
    )
    return (
        members.select("bid", "component").join(blocks, "component").drop("component")
    )


def unregistered_clusters(
    points: DataFrame,
    buildings: DataFrame,
    surveys: Sequence[Survey],
    cell_mm: int = 1000,
    min_cells: int = 5,
) -> DataFrame:
    """Find connected clusters of building-class points outside all footprints, per survey."""
    building_points = points.filter(
        is_configured(surveys) & (F.col("classification") == BUILDING)
    )
    outlines = top_n_per_key(buildings, ["rings"], "bid")
    unmatched_points = points_outside(
        building_points, build_polygon_index(outlines, [])
    )
    cells = summarise(
        derive(
            unmatched_points,
            cx=cell_index("x_mm", cell_mm),
            cy=cell_index("y_mm", cell_mm),
        ),
        ["source_name", "cx", "cy"],
        n_points="count(*)",
        **point_bounds(),
    )
    aggregations = {"n_points": "sum(n_points)", **merged_bounds()}
    clusters = cell_clusters(cells, ["source_name"], aggregations, diagonal=True)
    return clusters.filter(f"n_cells >= {min_cells}")
