"""Polygon validation, scanline sampling and grid-based spatial joins."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gableworks.functions.basics import (
    XY_BOUNDS,
    merged_bounds,
    to_mm,
    total,
    vertex_bounds,
    drop_consecutive_duplicates,
)
from gableworks.functions.planar import (
    CELL_MM,
    cell_centre,
    cell_index,
    interior_cell_runs,
    contains,
    grid_rows,
    upward_edges,
    twice_signed_area,
)
from gableworks.kernels.batches import polygons_to_lists
from gableworks.kernels.rings import ring_edges
from gableworks.kernels.sweep import any_crossing
from gableworks.operators.frames import derive, derive_once, union_by_name, summarise
from gableworks.sources.workspace import materialise

MAX_SIDE_MM = 2_000_000
JOIN_CELL_MM = 32_000
# Bands are wide and short, so cells of the same shape keep the number of candidate bands per point low.
BAND_CELL_MM = (16_000, 4_000)

# A box takes about 300 bytes in memory, ten times the on-disk size Spark uses to decide whether to broadcast.
_MAX_BROADCAST_BOXES = 100_000
_BOXES_PER_TASK = 500_000
_UNROLLED_EDGE_COLUMNS = ("edge1", "edge2", "edge3", "edge4")
_EDGE_FIELDS = ("x", "y", "dx", "dy")
_IN_BOX = (
    "y_mm >= min_y_mm AND y_mm < max_y_mm AND x_mm >= min_x_mm AND x_mm < max_x_mm"
)


def _detect_edge_crossings(polygons: pa.Array) -> pa.Array:
    return pa.array(
        [
            any_crossing(ring_edges(rings))
            for rings in polygons_to_lists(polygons, "xy")
        ],
        pa.bool_(),
    )


def measure_polygons(df: DataFrame, geom_col: str = "geom") -> DataFrame:
    """Add ``rings`` in integer millimetres, their bounding box, and ``area`` in square metres excluding holes.

    The area is null for an invalid polygon: one with no rings, a missing or non-finite
    coordinate, a zero-area ring, crossing edges or a bounding box side over 2 km. That limit
    bounds the size of downstream groups keyed by building and grid row.
    """
    rounded = f"""transform({geom_col}, ring -> transform(ring,
        p -> struct({to_mm("p.x")} AS x, {to_mm("p.y")} AS y)))"""
    df = derive_once(df, _rounded=rounded)
    df = derive_once(
        df,
        rings=f"transform(_rounded, ring -> {drop_consecutive_duplicates('ring')})",
        _whole="forall(flatten(_rounded), p -> p.x IS NOT NULL AND p.y IS NOT NULL)",
        **vertex_bounds("flatten(_rounded)", "xy"),
    )
    has_valid_coords = f"_whole AND greatest(max_x_mm - min_x_mm, max_y_mm - min_y_mm) <= {MAX_SIDE_MM}"
    has_crossing = F.arrow_udf(_detect_edge_crossings, "boolean")(
        F.expr(f"IF({has_valid_coords}, rings, NULL)")
    )
    df = derive_once(
        df.withColumn("_crossed", has_crossing),
        _areas=f"IF({has_valid_coords} AND NOT _crossed, transform(rings, ring -> abs({twice_signed_area('ring')})), NULL)",
    )
    twice_net_area = f"(2 * get(_areas, 0) - {total('_areas', 'bigint')})"
    df = derive_once(
        df,
        area=f"IF(array_min(_areas) > 0 AND {twice_net_area} > 0, {twice_net_area} / 2e6, NULL)",
    )
    return df.drop("_rounded", "_whole", "_areas", "_crossed")


def height_samples(roofs: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Sample heights in metres at the half-metre cell centres inside each roof, as ``value`` and ``weight``.

    Each roof needs ``rings`` and their bounding box, a point ``centre`` on its plane, and the plane's
    gradient ``rise_x``, ``rise_y``. A constant-height run of cells becomes one weighted row. A roof with
    no gradient or no interior cell centre falls back to its ``corner_heights``.
    """
    runs = derive_once(roofs, edges=upward_edges("rings")).selectExpr(
        "*",
        f"inline_outer(IF(rise_x IS NULL, NULL, {interior_cell_runs('edges', grid_rows())}))",
    )
    n_samples = "CASE WHEN cy IS NULL THEN size(corner_heights) WHEN rise_x = 0 THEN 1 ELSE length END"
    cells = derive(runs, length="cx_to - cx_from + 1")
    cells = cells.selectExpr("*", f"explode(sequence(0, int({n_samples}) - 1)) AS at")
    height = f"""(centre.z + rise_x * ({cell_centre("(cx_from + at)")} - centre.x)
        + rise_y * ({cell_centre("cy")} - centre.y)) / 1000"""
    return cells.selectExpr(
        *keep_cols,
        f"coalesce({height}, get(corner_heights, at)) AS value",
        "IF(rise_x = 0 AND cy IS NOT NULL, length, 1) AS weight",
    )


def bbox_pushdown_filter(boxes: DataFrame, margin_mm: int, divisions: int = 8) -> str:
    """Build a file-skipping SQL predicate that matches every point within ``margin_mm`` of a box.

    The boxes are merged into at most ``divisions ** 2`` larger ones, whose bounds are inlined as literals.
    """
    extent = summarise(boxes, [], **merged_bounds(XY_BOUNDS)).first()
    if extent.min_x_mm is None:
        return "false"
    bin_exprs = {
        f"d{axis}": f"(min_{axis}_mm - {low}) * {divisions} DIV {high - low + 1}"
        for axis, low, high in zip("xy", extent[:2], extent[2:])
    }
    merged_boxes = summarise(
        derive(boxes, **bin_exprs), list(bin_exprs), **merged_bounds(XY_BOUNDS)
    )
    return " OR ".join(
        f"(x_mm BETWEEN {west - margin_mm} AND {east + margin_mm}"
        f" AND y_mm BETWEEN {south - margin_mm} AND {north + margin_mm})"
        for west, south, east, north in merged_boxes.select(*XY_BOUNDS).collect()
    )


def explode_to_grid_cells(
    boxes: DataFrame, cell_size_mm: tuple[int, int], margin_mm: int = 0
) -> DataFrame:
    """Explode each box, buffered by ``margin_mm``, into one row per join cell ``(gx, gy)`` it intersects."""
    for axis, cell_mm in zip("xy", cell_size_mm):
        first = cell_index(f"min_{axis}_mm - {margin_mm}", cell_mm)
        last = cell_index(f"max_{axis}_mm + {margin_mm}", cell_mm)
        boxes = boxes.selectExpr("*", f"explode(sequence({first}, {last})) AS g{axis}")
    return boxes


def _plan_skewed_cell_splits(
    boxes: DataFrame,
    cell_keys: Sequence[str],
    cell_mm: int,
    gap_mm: int,
    skew_threshold: int,
) -> DataFrame:
    """Compute a split plan for each cell with more than ``skew_threshold`` boxes.

    The cell is split into subcells of side ``step``, no smaller than its average box. Keys that remain
    skewed, for example because many boxes overlap, are salted into ``shares`` buckets.
    """
    side = f"least(greatest(max_x_mm - min_x_mm, max_y_mm - min_y_mm) + {gap_mm + 1}, {cell_mm})"
    skewed = summarise(
        boxes, cell_keys, n="count(*)", side=f"sqrt(avg(pow({side}, 2)))"
    ).filter(f"n > {skew_threshold}")
    step = f"ceil(greatest({cell_mm} / sqrt(n / {skew_threshold}), side)) AS step"
    return skewed.selectExpr(
        *cell_keys,
        step,
        f"int(ceil(n * pow(step / {cell_mm}, 2) / {8 * skew_threshold})) AS shares",
    )


def join_nearby_boxes(
    left: DataFrame,
    right: DataFrame,
    gap_mm: int,
    on: Sequence[str] = (),
    cell_mm: int = JOIN_CELL_MM,
    skew_threshold: int = 256,
) -> DataFrame:
    """Return row pairs, as structs ``a`` and ``b``, whose bounding boxes are at most ``gap_mm`` apart.

    Uses an equi-join on grid cells, with skewed cells subdivided. Each pair is emitted only by the
    subcell containing the lower left corner of the overlap, so no deduplication is needed.
    """
    cell_keys = [*on, "gx", "gy"]
    join_sides = explode_to_grid_cells(
        left, (cell_mm, cell_mm), gap_mm
    ), explode_to_grid_cells(right, (cell_mm, cell_mm))
    all_boxes = union_by_name(
        *(side.select(*cell_keys, *XY_BOUNDS) for side in join_sides)
    )
    split_plan = materialise(
        _plan_skewed_cell_splits(all_boxes, cell_keys, cell_mm, gap_mm, skew_threshold),
        "crowded-cells",
    )

    def subcell_index(coord_mm: str, axis: str) -> str:
        return f"least(greatest({coord_mm} - g{axis} * {cell_mm}, 0), {cell_mm - 1}) DIV step"

    def explode_to_subcells(
        boxes: DataFrame, alias: str, margin_mm: int, salt: str
    ) -> DataFrame:
        fields = ", ".join(
            column for column in boxes.columns if column not in cell_keys
        )
        boxes = boxes.join(split_plan, cell_keys, "left").fillna(
            {"step": cell_mm, "shares": 1}
        )
        for axis in "xy":
            bounds = subcell_index(f"min_{axis}_mm - {margin_mm}", axis), subcell_index(
                f"max_{axis}_mm + {margin_mm}", axis
            )
            boxes = boxes.selectExpr(
                "*", f"explode(sequence({', '.join(bounds)})) AS s{axis}"
            )
        return boxes.selectExpr(
            *cell_keys,
            "step",
            "sx",
            "sy",
            f"{salt} AS share",
            f"struct({fields}) AS {alias}",
        )

    pairs = explode_to_subcells(
        join_sides[0], "a", gap_mm, f"pmod(hash({', '.join(left.columns)}), shares)"
    ).join(
        explode_to_subcells(join_sides[1], "b", 0, "explode(sequence(0, shares - 1))"),
        [*cell_keys, "step", "sx", "sy", "share"],
    )
    for axis in "xy":
        low = f"greatest(a.min_{axis}_mm - {gap_mm}, b.min_{axis}_mm)"
        high = f"least(a.max_{axis}_mm + {gap_mm}, b.max_{axis}_mm)"
        pairs = pairs.filter(
            f"{low} <= {high} AND {cell_index(low, cell_mm)} = g{axis}"
        )
        pairs = pairs.filter(f"{subcell_index(low, axis)} = s{axis}")
    return pairs.select(*on, "a", "b")


def build_polygon_index(
    polygons: DataFrame, keep_cols: Sequence[str], margin_mm: int = 0
) -> DataFrame:
    """Build a spatial index of polygons for :func:`locate_points`, retaining ``keep_cols``.

    Each buffered bounding box is split into horizontal bands at the grid rows containing a vertex. A band
    stores only the edges that intersect it, so a point is tested against about three edges
    regardless of polygon complexity. Bands are then replicated to the join cells they intersect, which
    spreads a very large polygon across many join keys.
    """
    south = f"min_y_mm - {margin_mm}"
    north = f"max_y_mm + {margin_mm}"
    breaks = f"""transform(sort_array(array_distinct(concat(
        array({cell_index(south)}, {cell_index(north)} + 1),
        transform(flatten(rings), p -> {cell_index("p.y")})))), cy -> cy * {CELL_MM})"""
    bands = derive_once(polygons, rising=upward_edges("rings"), breaks=breaks)
    bands = bands.selectExpr(
        "*", "posexplode(slice(breaks, 2, size(breaks))) AS (band_no, top)"
    )
    bands = derive_once(
        bands, edges="filter(rising, e -> e.y < top AND e.y + e.dy > breaks[band_no])"
    )
    bands = bands.selectExpr(
        *keep_cols,
        f"min_x_mm - {margin_mm} AS min_x_mm",
        f"max_x_mm + {margin_mm} AS max_x_mm",
        f"greatest(breaks[band_no], {south}) AS min_y_mm",
        f"least(top, {north}) AS max_y_mm",
        "edges",
    )
    unrolled_edges = {
        f"{name}_{field}": f"double(coalesce(get(edges, {i}).{field}, 0))"
        for i, name in enumerate(_UNROLLED_EDGE_COLUMNS)
        for field in _EDGE_FIELDS
    }
    overflow_edges = (
        f"nullif(slice(edges, {len(_UNROLLED_EDGE_COLUMNS) + 1}, size(edges)), array())"
    )
    return explode_to_grid_cells(
        derive(bands, **unrolled_edges, more_edges=overflow_edges).drop("edges"),
        BAND_CELL_MM,
    )


def band_contains(x: str, y: str) -> str:
    """Return a point-in-polygon SQL predicate for a position within an index row's band.

    Spark interprets SQL lambdas, which is too slow to do per point, so a band's first edges are unrolled
    into plain columns. Their products are integers below ``2 ** 53`` and therefore exact as doubles.
    """
    crossing_checks = [
        f"({y} >= {e}_y AND {y} < {e}_y + {e}_dy AND {e}_dx * ({y} - {e}_y) > {e}_dy * ({x} - {e}_x))"
        for e in _UNROLLED_EDGE_COLUMNS
    ]
    return " != ".join(
        [
            *crossing_checks,
            f"(more_edges IS NOT NULL AND {contains('more_edges', x, y)})",
        ]
    )


def _materialise_for_join(boxes: DataFrame) -> DataFrame:
    """Materialise the boxes and hint a shuffle hash join if there are too many to broadcast.

    A hash join avoids sorting the points, but its hash table cannot spill. The hint is therefore omitted
    when there are too many boxes per task, leaving Spark to use a sort-merge join.
    """
    boxes = materialise(boxes, "box-index")
    n_partitions = int(boxes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        boxes.hint("shuffle_hash")
        if _MAX_BROADCAST_BOXES < boxes.count() <= n_partitions * _BOXES_PER_TASK
        else boxes
    )


def _join_boxes(
    points: DataFrame,
    boxes: DataFrame,
    on: Sequence[str] = (),
    cell_size_mm: tuple[int, int] = BAND_CELL_MM,
    also: str = "true",
    how: str = "inner",
) -> DataFrame:
    """Join points to the gridded boxes that contain them, with inclusive lower bounds.

    In batch mode the boxes are materialised first so Spark has accurate size statistics. It broadcasts them if
    they are few and below its threshold, and otherwise shuffles both sides by cell and splits skewed cells.
    """
    boxes = derive(boxes, cell="shiftleft(gx, 32) ^ gy").drop("gx", "gy")
    boxes = boxes.withColumnsRenamed({key: f"box_{key}" for key in on})
    if not points.isStreaming:
        boxes = _materialise_for_join(boxes)
    conditions = [
        f"cell = shiftleft({cell_index('x_mm', cell_size_mm[0])}, 32) ^ {cell_index('y_mm', cell_size_mm[1])}",
        *(f"{key} = box_{key}" for key in on),
        _IN_BOX,
        f"({also})",
    ]
    pairs = points.join(boxes, F.expr(" AND ".join(conditions)), how)
    return pairs.drop("cell", *(f"box_{key}" for key in on))


def locate_points(
    points: DataFrame, index: DataFrame, on: Sequence[str] = (), **predicates: str
) -> DataFrame:
    """Join points to each indexed polygon whose buffered bounding box contains them, and add ``inside``.

    A point matches one cell and one band per polygon, so there are no duplicate pairs. Extra ``predicates``
    may apply :func:`band_contains` to other positions in the point's half-metre grid row.
    """
    # Spark pushes filters on these predicates to the front of the join condition, so run the cheap box check first.
    predicates = {"inside": band_contains("x_mm", "y_mm"), **predicates}
    guarded = {
        name: f"IF({_IN_BOX}, {predicate}, false)"
        for name, predicate in predicates.items()
    }
    pairs = derive(_join_boxes(points, index, on), **guarded)
    edge_cols = (
        f"{name}_{field}" for name in _UNROLLED_EDGE_COLUMNS for field in _EDGE_FIELDS
    )
    return pairs.drop(*XY_BOUNDS, *edge_cols, "more_edges")


def points_outside(points: DataFrame, index: DataFrame) -> DataFrame:
    """Return the points that are not inside any indexed polygon."""
    return _join_boxes(
        points, index, also=band_contains("x_mm", "y_mm"), how="left_anti"
    )


def points_in_boxes(
    points: DataFrame, boxes: DataFrame, cell_mm: int = 256_000, on: Sequence[str] = ()
) -> DataFrame:
    """Join points to each large box that contains them."""
    return _join_boxes(
        points, explode_to_grid_cells(boxes, (cell_mm, cell_mm)), on, (cell_mm, cell_mm)
    ).drop(*XY_BOUNDS)
