"""Survey coverage metrics for each footprint, computed on the global half-metre grid."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gableworks.functions.planar import (
    CELL_MM,
    cell_count,
    interior_cell_runs,
    grid_rows,
    upward_edges,
    scanline_crossings,
    is_within_crossings,
)
from gableworks.kernels.batches import unnest
from gableworks.kernels.grids import squared_distance_transform
from gableworks.operators.components import cell_clusters
from gableworks.operators.crops import CROP_KEYS, with_cells
from gableworks.operators.frames import (
    repartition_evenly,
    derive,
    derive_once,
    union_by_name,
    summarise,
)
from gableworks.operators.plots import PLOT_CELLS
from gableworks.operators.surveys import (
    height_differences,
    heights_by_survey,
    with_survey_pair_names,
    survey_names,
)
from gableworks.settings import Survey

# The fraction of footprint cells without a point. A building too small to contain a cell centre
# counts as fully covered if any point lies inside it.
NODATA_FRACTION = (
    "IF(n_cells > 0, (n_cells - n_filled) / n_cells, IF(n_inside > 0, 0D, 1D))"
)

_CELL_KEYS = ("bid", "plot", "cx", "cy")


def with_cell_count(buildings: DataFrame) -> DataFrame:
    """Add ``n_cells``, the number of cell centres inside the footprint, without enumerating the cells."""
    buildings = derive_once(buildings, edges=upward_edges("rings"))
    return derive_once(buildings, n_cells=cell_count("edges", grid_rows())).drop(
        "edges"
    )


def _repartition_cells_by_plot(cells: DataFrame) -> DataFrame:
    return derive(
        cells, plot=f"hash(cx DIV {PLOT_CELLS}, cy DIV {PLOT_CELLS})"
    ).repartition("bid", "plot")


def _aggregate_max_heights(cells: DataFrame, surveys: Sequence[Survey]) -> DataFrame:
    return heights_by_survey(
        _repartition_cells_by_plot(cells.filter("in_footprint")), _CELL_KEYS, surveys
    ).drop("plot")


def max_heights_from_crops(crops: DataFrame, surveys: Sequence[Survey]) -> DataFrame:
    """Return each survey's maximum height per building and filled footprint cell."""
    return _aggregate_max_heights(with_cells(crops), surveys)


def max_heights_from_rasters(
    rasters: DataFrame, surveys: Sequence[Survey]
) -> DataFrame:
    """Compute :func:`max_heights_from_crops` from existing rasters, without rescanning the points."""
    return _aggregate_max_heights(derive(rasters, z_mm="z_max_mm"), surveys)


def compare_surveys(
    max_heights: DataFrame, surveys: Sequence[Survey], threshold_mm: int = 1000
) -> DataFrame:
    """Count the cells both surveys fill, and those whose heights differ, per building and survey pair.

    A survey is also paired with itself; ``n_shared`` is then the number of cells it fills.
    """
    pairs = summarise(
        height_differences(max_heights),
        ["bid", "a", "b"],
        n_shared="count(*)",
        n_changed=f"count_if(abs(difference) > {threshold_mm})",
    )
    return derive(
        with_survey_pair_names(pairs, surveys), changed="2 * n_changed >= n_shared"
    )


def detect_survey_changes(crop_stats: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Return the comparison for each pair of surveys that both have a point inside a building."""
    present_surveys = summarise(
        crop_stats.filter("n_inside > 0"), ["bid"], names="collect_set(source_name)"
    )
    pairs = (
        present_surveys.selectExpr("bid", "names", "explode(names) AS source_a")
        .selectExpr("bid", "source_a", "explode(names) AS source_b")
        .filter("source_a < source_b")
    )
    compared = pairs.join(comparisons, ["bid", "source_a", "source_b"], "left")
    return compared.fillna(0, ["n_shared", "n_changed"])


def measure_coverage(
    buildings: DataFrame,
    crop_stats: DataFrame,
    comparisons: DataFrame,
    surveys: Sequence[Survey],
) -> DataFrame:
    """Return coverage metrics per building and configured survey, including those without points.

    Each row has the crop statistics, ``density``, the no-data ``fraction``, and ``differs_from``:
    the surveys that measured a different height for the building.
    """
    symmetric_pairs = """inline(array(struct(source_a AS source_name, source_b AS other),
        struct(source_b AS source_name, source_a AS other)))"""
    fill_stats = summarise(
        comparisons.selectExpr("bid", "n_shared", "changed", symmetric_pairs),
        CROP_KEYS,
        n_filled="max(n_shared)",
        differs_from="collect_set(other) FILTER (WHERE changed)",
    )
    building_surveys = with_cell_count(buildings).select(
        "bid",
        "area",
        "built_year",
        "n_cells",
        F.explode(survey_names(surveys)).alias("source_name"),
    )
    coverage = building_surveys.join(crop_stats, list(CROP_KEYS), "left").join(
        fill_stats, list(CROP_KEYS), "left"
    )
    return derive(
        coverage.fillna(0, ["n_points", "n_inside", "n_filled"]),
        density="n_inside / area",
        n_empty="n_cells - n_filled",
        fraction=NODATA_FRACTION,
    )


def point_densities(
    buildings: DataFrame, crops: DataFrame, surveys: Sequence[Survey]
) -> DataFrame:
    """Compute points per square metre of footprint for every building and survey, without using the grid."""
    building_surveys = buildings.select(
        "bid", F.explode(survey_names(surveys)).alias("source_name"), "area"
    )
    counts = summarise(crops, CROP_KEYS, n_inside="count_if(inside)")
    densities = building_surveys.join(counts, list(CROP_KEYS), "left").fillna(
        0, ["n_inside"]
    )
    return densities.selectExpr(
        *CROP_KEYS, "n_inside", "area", "n_inside / area AS density"
    )


def footprint_cells(buildings: DataFrame) -> DataFrame:
    """Return every footprint cell, flagged ``at_edge`` if it shares a side with a cell outside the footprint."""
    outlines = derive_once(buildings, edges=upward_edges("rings"))
    runs = outlines.selectExpr(
        "bid", "edges", f"inline({interior_cell_runs('edges', grid_rows())})"
    )
    runs = derive_once(
        repartition_evenly(runs, "bid", "cy"),
        below=scanline_crossings("edges", "(cy - 1)"),
        beside=scanline_crossings("edges", "cy"),
        above=scanline_crossings("edges", "(cy + 1)"),
    )
    cells = runs.selectExpr("*", "explode(sequence(cx_from, cx_to)) AS cx")
    neighbours = (
        ("beside", "cx - 1"),
        ("beside", "cx + 1"),
        ("below", "cx"),
        ("above", "cx"),
    )
    is_interior = " AND ".join(
        is_within_crossings(*neighbour) for neighbour in neighbours
    )
    return cells.selectExpr("bid", "cx", "cy", f"NOT ({is_interior}) AS at_edge")


def _survey_presence_flags(
    max_heights: DataFrame, surveys: Sequence[Survey]
) -> DataFrame:
    """Flag, per building, whether each survey fills any of its cells."""
    flags = ", ".join(f"count(heights[{i}]) > 0" for i in range(len(surveys)))
    return summarise(
        max_heights, ["bid"], present=f"CAST(array({flags}) AS array<boolean>)"
    )


def _explode_present_surveys(df: DataFrame, surveys: Sequence[Survey]) -> DataFrame:
    df = df.selectExpr("*", "posexplode(present) AS (survey_no, is_present)").filter(
        "is_present"
    )
    return df.withColumn("source_name", F.get(survey_names(surveys), "survey_no"))


def empty_cells(
    buildings: DataFrame, max_heights: DataFrame, surveys: Sequence[Survey]
) -> DataFrame:
    """Return the empty footprint cells of each survey that fills at least one cell of the building.

    ``fillable`` indicates whether another survey has a point in the cell.
    """
    fill_exprs = {
        f"fills_{i}": f"heights[{i}] IS NOT NULL" for i in range(len(surveys))
    }
    cell_flags = union_by_name(
        footprint_cells(buildings), derive(max_heights, **fill_exprs).drop("heights")
    )
    flags = ", ".join(f"bool_or({name}) IS TRUE" for name in fill_exprs)
    cells = summarise(
        _repartition_cells_by_plot(cell_flags),
        _CELL_KEYS,
        at_edge="bool_or(at_edge)",
        filled=f"CAST(array({flags}) AS array<boolean>)",
    ).filter("at_edge IS NOT NULL AND array_contains(filled, false)")
    cells = _explode_present_surveys(
        cells.join(_survey_presence_flags(max_heights, surveys), "bid"), surveys
    )
    return cells.filter("NOT filled[survey_no]").selectExpr(
        *CROP_KEYS, "cx", "cy", "at_edge", "array_contains(filled, true) AS fillable"
    )


def _max_gap_distance(cy_lists: pa.Array, sideways: pa.Array) -> pa.Array:
    cy, column_indices = unnest(cy_lists)
    squared_distances = squared_distance_transform(
        column_indices, cy.to_numpy(), sideways.flatten().to_numpy()
    )
    max_squared = np.zeros(len(cy_lists), np.int64)
    np.maximum.at(max_squared, column_indices, squared_distances)
    return pa.array(max_squared)


def gap_radii(
    buildings: DataFrame, max_heights: DataFrame, surveys: Sequence[Survey]
) -> DataFrame:
    """Compute the maximum gap radius per building and survey.

    The radius is the distance from an empty cell to the nearest filled or outside cell.
    It comes from an exact distance transform in two passes, along grid rows and then along columns.
    Each group is one grid row or column of one building: at most 4,000 cells.
    """
    row_window = "PARTITION BY bid, source_name, cy"
    cells = empty_cells(buildings, max_heights, surveys).select(*CROP_KEYS, "cx", "cy")
    cells = derive(cells, run=f"cx - row_number() OVER ({row_window} ORDER BY cx)")
    x_distance = f"1 + least(cx - min(cx) OVER ({row_window}, run), max(cx) OVER ({row_window}, run) - cx)"
    grid_columns = summarise(
        derive(cells, sideways=x_distance),
        [*CROP_KEYS, "cx"],
        cells="sort_array(collect_list(struct(cy, sideways)))",
    )
    max_squared = F.arrow_udf(_max_gap_distance, "bigint")("cells.cy", "cells.sideways")
    gaps = grid_columns.select(
        *CROP_KEYS, F.size("cells").alias("n_empty"), max_squared.alias("squared")
    )
    present_surveys = _explode_present_surveys(
        _survey_presence_flags(max_heights, surveys), surveys
    )
    return summarise(
        gaps.unionByName(
            present_surveys.selectExpr(*CROP_KEYS, "0 AS n_empty", "0L AS squared")
        ),
        CROP_KEYS,
        n_empty="sum(n_empty)",
        radius=f"sqrt(max(squared)) * {CELL_MM / 1000}D",
    )


def connected_gaps(gap_cells: DataFrame, min_cells: int = 4) -> DataFrame:
    """Cluster the output of :func:`empty_cells` into 4-connected gaps of at least ``min_cells`` cells."""
    cells = gap_cells.selectExpr(
        *CROP_KEYS, "cx", "cy", "at_edge", "bigint(fillable) AS n_fillable"
    )
    aggregates = {"at_edge": "bool_or(at_edge)", "n_fillable": "sum(n_fillable)"}
    return cell_clusters(cells, CROP_KEYS, aggregates, diagonal=False).filter(
        f"n_cells >= {min_cells}"
    )
