"""Crop point clouds to footprints and compute statistics per building and survey."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gableworks.functions.basics import height_percentile
from gableworks.functions.lidar import (
    IS_GROUND_POINT,
    IS_ROOF_POINT,
    POSITION,
    gps_year,
    usable_gps_time,
)
from gableworks.functions.planar import cell_centre, cell_index
from gableworks.operators.frames import derive, summarise
from gableworks.operators.plots import repartition_by_plot
from gableworks.operators.polygons import (
    band_contains,
    locate_points,
    build_polygon_index,
)
from gableworks.operators.surveys import is_configured, survey_setting
from gableworks.settings import Survey

MARGIN_MM = 2000
CROP_KEYS = ("bid", "source_name")

# Aggregate: the 5th percentile of a crop's ground points, falling back to its lowest point of any class.
GROUND_LEVEL = f"coalesce({height_percentile('z_mm', 5, IS_GROUND_POINT)}, min(z_mm))"


def build_crop_index(
    buildings: DataFrame, carry: Sequence[str] = (), margin_mm: int = MARGIN_MM
) -> DataFrame:
    """Build a spatial index of footprints for cropping; ``carry`` lists extra building columns to keep."""
    return build_polygon_index(buildings, ["bid", *carry], margin_mm)


def crop_points(
    points: DataFrame, buildings: DataFrame, surveys: Sequence[Survey]
) -> DataFrame:
    """Join each building to the points of configured surveys within its buffered envelope.

    ``inside`` indicates whether the point is within the footprint, and ``in_footprint`` whether the
    centre of its half-metre cell is.
    """
    return crop_with_index(points, build_crop_index(buildings), surveys)


def crop_with_index(
    points: DataFrame, index: DataFrame, surveys: Sequence[Survey]
) -> DataFrame:
    """Crop like :func:`crop_points`, using a prebuilt index. ``points`` may be a streaming DataFrame."""
    centre = (cell_centre(f"double({cell_index(axis)})") for axis in ("x_mm", "y_mm"))
    return locate_points(
        points.filter(is_configured(surveys)),
        index,
        in_footprint=band_contains(*centre),
    )


def with_cells(points: DataFrame) -> DataFrame:
    """Add each point's half-metre cell ``(cx, cy)``."""
    return derive(points, cx=cell_index("x_mm"), cy=cell_index("y_mm"))


def rasterise(
    crops: DataFrame, carry: Sequence[str] = (), together: Sequence[str] = ()
) -> DataFrame:
    """Compute the point count and height range per building, survey and half-metre cell.

    If ``together`` is given, repartition by those columns so that one task aggregates all cells with equal values.
    """
    cells = with_cells(crops)
    return summarise(
        cells.repartition(*together) if together else cells,
        [*carry, *CROP_KEYS, "cx", "cy"],
        n_points="count(*)",
        z_min_mm="min(z_mm)",
        z_max_mm="max(z_mm)",
        in_footprint="bool_or(in_footprint)",
    )


def summarise_crops(crops: DataFrame, surveys: Sequence[Survey]) -> DataFrame:
    """Compute point counts and the acquisition year per building and survey.

    The configured year takes precedence, then the year of the latest GPS time, then the latest
    file year; ``basis`` records which was used.
    """
    crop_stats = summarise(
        crops,
        CROP_KEYS,
        n_points="count(*)",
        n_inside="count_if(inside)",
        gps=gps_year(f"max({usable_gps_time()})"),
        file="max(IF(file_year > 0, file_year, NULL))",
    ).withColumn("configured", survey_setting(surveys, "year", "int"))
    year_cols = ("configured", "gps", "file")
    when_clauses = " ".join(
        f"WHEN {column} IS NOT NULL THEN '{column}'" for column in year_cols
    )
    return derive(
        crop_stats,
        survey_year=f"coalesce({', '.join(year_cols)})",
        basis=f"CASE {when_clauses} ELSE 'unknown' END",
    ).drop(*year_cols)


def ground_levels(crops: DataFrame) -> DataFrame:
    """Estimate the ground level per building and survey from the points in and around the footprint."""
    return summarise(
        crops,
        CROP_KEYS,
        n_ground=f"count_if({IS_GROUND_POINT})",
        ground_mm=GROUND_LEVEL,
    )


def approximate_roof_heights(crops: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate roof height percentiles with a fixed-size sketch; relative rank error is at most ``1 / accuracy``."""
    heights = summarise(
        crops.filter(IS_ROOF_POINT),
        CROP_KEYS,
        n_points="count(*)",
        min_z_mm="min(z_mm)",
        max_z_mm="max(z_mm)",
        p=f"percentile_approx(z_mm, array(0.5, 0.7, 0.95), {accuracy})",
    )
    return derive(heights, p50_mm="p[0]", p70_mm="p[1]", p95_mm="p[2]").drop("p")


def roof_positions(crops: DataFrame) -> DataFrame:
    """Return the distinct roof positions of each building, with their point count as ``weight``."""
    roof_points = repartition_by_plot(crops.filter(IS_ROOF_POINT), ["bid"])
    return summarise(roof_points, ["bid", "plot", *POSITION], weight="count(*)").drop(
        "plot"
    )


def downsample_positions(
    positions: DataFrame, max_per_cell: int = 4, cell_mm: int = 1000
) -> DataFrame:
    """Keep at most ``max_per_cell`` positions per building and cell, with the original count as ``n_in_cell``.

    Sampling uses a hash of the position, so it is deterministic and not biased by height.
    """
    partitioned = repartition_by_plot(
        positions.dropna(subset=["bid", "x_mm", "y_mm"]), ["bid"], cell_mm
    )
    position_cols = ", ".join(POSITION)
    cells = derive(
        partitioned,
        cx=cell_index("x_mm", cell_mm),
        cy=cell_index("y_mm", cell_mm),
        lot=f"xxhash64({position_cols})",
    )
    cell_window = f"PARTITION BY plot, bid, cx, cy ORDER BY lot, {position_cols}"
    ranked = derive(
        cells,
        rank=f"row_number() OVER ({cell_window})",
        n_in_cell=f"count(*) OVER ({cell_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    )
    return ranked.filter(f"rank <= {max_per_cell}").select(
        "bid", *POSITION, "n_in_cell"
    )
