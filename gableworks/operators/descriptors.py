"""Numeric features of points and buildings, for the models that impute missing input values.

Neighbourhoods are pre-aggregated per grid cell, so dense areas cost no more than sparse ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from gableworks.functions.basics import total
from gableworks.functions.planar import cell_index, polygon_edges, squared_length
from gableworks.operators.footprints import VERSION_COLUMN
from gableworks.operators.frames import derive, derive_once, summarise
from gableworks.sources.workspace import materialise


def _signed_log_bucket(value: str, unit: int, per_doubling: int = 1) -> str:
    """Return a SQL expression that buckets ``value`` on a coarse, sign-preserving log scale."""
    return (
        f"int(sign({value}) * round({per_doubling} * log2(1 + abs({value}) / {unit})))"
    )


# All point features are small integers, so any number of points reduces to few distinct feature vectors.
POINT_FEATURES = {
    "brightness": _signed_log_bucket("intensity", 20, per_doubling=2),
    "is_echo": "int(return_number > 1)",
    "has_later_return": "int(number_of_returns > return_number)",
    "above_terrain": _signed_log_bucket("z_mm - terrain", 300, per_doubling=2),
    "above_lowest": _signed_log_bucket("z_mm - lowest", 150),
    "below_highest": _signed_log_bucket("highest - z_mm", 150),
    "above_mean": _signed_log_bucket("z_mm - mean", 150),
    "relief": _signed_log_bucket("highest - lowest", 150),
    "crowding": _signed_log_bucket("n_near", 1),
    "echoes_near": "int(ceil(4 * echo_share))",
}
BUILDING_FEATURES = {
    "log_area": "ln(area)",
    "compactness": f"area / pow({total('sides')}, 2)",
    "longest_side": "array_max(sides)",
    "width": "area / array_max(sides)",
    "n_sides": "size(sides)",
    "n_rings": "size(rings)",
    "year": "IF(built_year BETWEEN 1000 AND 2100, built_year, 0)",
    "version": f"coalesce({VERSION_COLUMN}, 0)",
    "n_around": "n_around",
    "area_around": "area_around",
}

_POINT_CELL_MM = 2000
_CELLS_PER_BLOCK = 6
_NEIGHBOURHOOD_CELL_MM = 40_000


def _explode_to_neighbour_cells(cells: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Replicate each row to every cell in its 3x3 neighbourhood."""
    neighbours = ", ".join(
        f"struct({x_col} + {dx} AS {x_col}, {y_col} + {dy} AS {y_col})"
        for dx, dy in product((-1, 0, 1), repeat=2)
    )
    return cells.selectExpr(
        f"* EXCEPT ({x_col}, {y_col})", f"inline(array({neighbours}))"
    )


def extract_point_features(points: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``keep_cols`` and the ``POINT_FEATURES`` of each point, without using its classification.

    Terrain height is taken from the third lowest nearby cell, which makes it robust to low outliers.
    """
    cell_keys = ["source_name", "cx", "cy"]
    block_keys = ["source_name", "bx", "by"]
    points = derive(
        points,
        cx=cell_index("x_mm", _POINT_CELL_MM),
        cy=cell_index("y_mm", _POINT_CELL_MM),
    )
    cells = summarise(
        points,
        cell_keys,
        n_near="count(*)",
        lowest="min(z_mm)",
        highest="max(z_mm)",
        mean="sum(z_mm) / count(*)",
        echo_share="count_if(number_of_returns > 1) / count(*)",
    )
    cells = materialise(
        derive(cells, **{f"b{a}": cell_index(f"c{a}", _CELLS_PER_BLOCK) for a in "xy"}),
        "cells",
    )
    blocks = summarise(
        cells, block_keys, levels="slice(sort_array(collect_list(lowest)), 1, 3)"
    )
    terrain = summarise(
        _explode_to_neighbour_cells(blocks, "bx", "by"),
        block_keys,
        terrain="array_max(slice(sort_array(flatten(collect_list(levels))), 1, 3))",
    )
    cell_stats = cells.join(terrain, block_keys)
    features = derive(points.join(cell_stats, cell_keys), **POINT_FEATURES)
    return features.select(*keep_cols, *POINT_FEATURES)


def _with_neighbourhood_cell(buildings: DataFrame, cell_mm: int) -> DataFrame:
    return derive(
        buildings,
        **{f"s{a}": cell_index(f"min_{a}_mm + max_{a}_mm", 2 * cell_mm) for a in "xy"},
    )


def extract_building_features(buildings: DataFrame) -> DataFrame:
    """Add the ``BUILDING_FEATURES``: size, shape, age and neighbourhood building density."""
    gridded = _with_neighbourhood_cell(buildings, _NEIGHBOURHOOD_CELL_MM)
    cells = summarise(
        gridded, ["sx", "sy"], n="count(*)", area="sum(CAST(area AS decimal(20, 6)))"
    )
    neighbourhoods = summarise(
        _explode_to_neighbour_cells(cells, "sx", "sy"),
        ["sx", "sy"],
        n_around="sum(n)",
        area_around="double(sum(area)) / sum(n)",
    )
    side_lengths = (
        f"transform({polygon_edges('rings')}, side -> sqrt({squared_length('side')}))"
    )
    features = derive(
        derive_once(gridded.join(neighbourhoods, ["sx", "sy"]), sides=side_lengths),
        **BUILDING_FEATURES,
    )
    return features.drop("sx", "sy", "sides")


def neighbourhood_mean(
    buildings: DataFrame,
    output_col: str,
    value_expr: str,
    cell_mm: int,
    group_expr: str = "0",
) -> DataFrame:
    """Average the integer ``value_expr`` over the other buildings near each ``bid``, as ``output_col``.

    Only buildings with the same ``group_expr`` value are included. If there are none, the mean is -1.
    """
    keys = ["sx", "sy", "_alike"]
    gridded = derive(
        _with_neighbourhood_cell(buildings, cell_mm),
        _alike=group_expr,
        _value=value_expr,
    )
    cells = summarise(gridded, keys, _n="count(_value)", _sum="sum(_value)")
    neighbourhoods = summarise(
        _explode_to_neighbour_cells(cells, "sx", "sy"),
        keys,
        _n="sum(_n)",
        _sum="sum(_sum)",
    )
    leave_one_out_mean = (
        "try_divide(_sum - coalesce(_value, 0), _n - int(_value IS NOT NULL))"
    )
    return gridded.join(neighbourhoods, keys).selectExpr(
        "bid", f"coalesce({leave_one_out_mean}, -1D) AS {output_col}"
    )
