"""Survey settings as literal expressions, and survey-level statistics that need no footprints.

The configured survey list is small. Inlining it as literals avoids joins on a low-cardinality
key and lets the filter on survey names be pushed down to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gableworks.functions.basics import height_percentile, point_bounds
from gableworks.functions.lidar import (
    BUILDING,
    IS_GROUND_POINT,
    NEVER_CLASSIFIED,
    OTHER,
    POSITION,
    usable_gps_time,
)
from gableworks.functions.planar import CELL_MM, cell_index
from gableworks.operators.footprints import TILE_KEYS, TILE_MM
from gableworks.operators.frames import derive, union_by_name, summarise
from gableworks.operators.plots import repartition_by_plot
from gableworks.settings import Survey

POINT_TILE = {
    "tile_x": cell_index("x_mm", TILE_MM),
    "tile_y": cell_index("y_mm", TILE_MM),
}


def _names(surveys: Sequence[Survey]) -> list[str]:
    return sorted(survey.name for survey in surveys)


def survey_names(surveys: Sequence[Survey]) -> Column:
    """Return the survey names as an array literal, sorted by code point."""
    return F.lit(_names(surveys)).cast("array<string>")


def is_configured(surveys: Sequence[Survey]) -> Column:
    """Return whether a row's ``source_name`` exactly matches a configured survey name."""
    return F.col("source_name").isin(_names(surveys))


def survey_setting(surveys: Sequence[Survey], setting: str, data_type: str) -> Column:
    """Look up a survey setting by each row's ``source_name``."""
    values = F.lit([getattr(survey, setting) for survey in surveys]).cast(
        f"array<{data_type}>"
    )
    names = F.lit([survey.name for survey in surveys]).cast("array<string>")
    return F.try_element_at(F.map_from_arrays(names, values), F.col("source_name"))


def heights_by_survey(
    points: DataFrame,
    cell_keys: Sequence[str],
    surveys: Sequence[Survey],
    lowest: bool = False,
) -> DataFrame:
    """Pivot to one row per cell, with each survey's maximum or minimum ``z_mm`` in ``heights``.

    The array is ordered by survey name and lets surveys be compared without a self-join.
    """
    agg_func = F.min if lowest else F.max
    source, z = F.col("source_name"), F.col("z_mm")
    heights = F.array(
        *[agg_func(F.when(source == name, z)) for name in _names(surveys)]
    )
    return points.groupBy(*cell_keys).agg(
        heights.cast("array<bigint>").alias("heights")
    )


def height_differences(cells: DataFrame) -> DataFrame:
    """Compute the ``difference`` for survey indices ``a <= b`` from :func:`heights_by_survey` output."""
    return (
        cells.selectExpr("*", "posexplode(heights) AS (a, z_a)")
        .filter("z_a IS NOT NULL")
        .selectExpr("*", "posexplode(heights) AS (b, z_b)")
        .filter("z_b IS NOT NULL AND a <= b")
        .selectExpr("* EXCEPT (heights, z_a, z_b)", "z_b - z_a AS difference")
    )


def with_survey_pair_names(pairs: DataFrame, surveys: Sequence[Survey]) -> DataFrame:
    """Replace the survey indices ``a`` and ``b`` with the names ``source_a`` and ``source_b``."""
    names = survey_names(surveys)
    return pairs.withColumns(
        {f"source_{side}": F.get(names, side) for side in "ab"}
    ).drop("a", "b")


def file_inventory(points: DataFrame, surveys: Sequence[Survey]) -> DataFrame:
    """Summarise each file's point count, bounds, class counts, distinct positions and timestamps."""
    file_keys = ["file_id", "source_name"]
    totals = summarise(
        points,
        file_keys,
        n_points="count(*)",
        n_positions="0L",
        n_ground=f"count_if({IS_GROUND_POINT})",
        n_building=f"count_if(classification = {BUILDING})",
        n_unclassified=f"count_if(classification IN ({NEVER_CLASSIFIED}, {OTHER}))",
        **point_bounds(),
        n_timed=f"count({usable_gps_time()})",
        last_delivered_at="max(delivered_at)",
    )
    # Count distinct positions separately to avoid shuffling all the other aggregates with each position.
    positions = repartition_by_plot(
        points.select(*file_keys, *POSITION), file_keys
    ).distinct()
    counts = summarise(
        positions, file_keys, n_positions=f"count({', '.join(POSITION)})"
    )
    stats = summarise(
        union_by_name(totals, counts),
        file_keys,
        **{name: f"max({name})" for name in totals.columns[2:]},
    )
    known_source = is_configured(surveys).alias("known_source")
    return stats.select("file_id", "source_name", known_source, *stats.columns[2:])


def height_offsets(
    points: DataFrame, surveys: Sequence[Survey], cell_mm: int = 2000
) -> DataFrame:
    """Compute percentiles of the ground height difference in shared cells, per tile and survey pair."""
    ground_points = derive(
        points.filter(IS_GROUND_POINT).filter(is_configured(surveys)),
        **POINT_TILE,
        cx=cell_index("x_mm", cell_mm),
        cy=cell_index("y_mm", cell_mm),
    )
    ground_heights = heights_by_survey(
        ground_points, [*TILE_KEYS, "cx", "cy"], surveys, lowest=True
    )
    percentiles = {
        f"p{p:02d}_mm": height_percentile("difference", p) for p in (5, 50, 95)
    }
    differences = height_differences(ground_heights).filter("a < b")
    offsets = summarise(
        differences, [*TILE_KEYS, "a", "b"], n_cells="count(*)", **percentiles
    )
    return with_survey_pair_names(offsets, surveys).select(
        *TILE_KEYS, "source_a", "source_b", "n_cells", *percentiles
    )


def surveyed_area(
    points: DataFrame, surveys: Sequence[Survey], precision: int = 14
) -> DataFrame:
    """Estimate covered cells and point density per survey and tile, per survey, and overall.

    Only one theta sketch of ``2 ** precision`` entries per survey and tile is shuffled;
    the totals merge those sketches. The standard error is 0.8% at the default precision.
    """
    cell_hash = f"xxhash64({cell_index('x_mm')}, {cell_index('y_mm')})"
    tile_sketches = summarise(
        derive(points.filter(is_configured(surveys)), **POINT_TILE),
        ["source_name", *TILE_KEYS],
        n_points="count(*)",
        sketch=f"theta_sketch_agg({cell_hash}, {precision})",
    )
    group_keys = ["source_name", *TILE_KEYS]
    totals = tile_sketches.groupingSets(
        [group_keys, ["source_name"], []], *group_keys
    ).agg(
        F.expr("sum(n_points) AS n_points"),
        F.expr(
            f"theta_sketch_estimate(theta_union_agg(sketch, {precision})) AS n_cells"
        ),
    )
    density = f"n_points / (n_cells * {(CELL_MM / 1000) ** 2}D)"
    return derive(totals.filter("n_points > 0"), density=density)
