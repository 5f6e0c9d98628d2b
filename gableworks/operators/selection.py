"""Choose a survey for each building, and derive its block model and job record from that choice."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gableworks.functions.basics import height_percentile
from gableworks.functions.lidar import IS_ROOF_POINT
from gableworks.functions.solids import extrude_polygon
from gableworks.operators.crops import CROP_KEYS, GROUND_LEVEL
from gableworks.operators.frames import derive, derive_once, summarise
from gableworks.operators.surveys import survey_setting
from gableworks.settings import IMAGE_MATCHED_SURVEY, Settings, Survey

MAX_NODATA_FRACTION = 0.1
BLOCK_PERCENTILE = 70

_TIE_BREAK_ORDER = "survey_year IS NULL, -bigint(survey_year), source_name"
_RECORDED_PARAMETERS = {
    "data_term": "double",
    "step_height": "double",
    "plane_k": "int",
    "plane_epsilon": "double",
    "plane_min_points": "int",
}
_RECORDED_PATHS = ("las_path", "config_path", "feature_path")


def choose_surveys(
    coverage: DataFrame,
    surveys: Sequence[Survey],
    max_nodata_fraction: float = MAX_NODATA_FRACTION,
) -> DataFrame:
    """Select the best eligible survey, if any, for each building and record the ``reason``.

    A survey is eligible if it has a point inside the building and does not predate it. The initial
    choice is the highest-priority survey that covers the roof (``preferred``), or else the one with
    the most coverage (``best_coverage``). A newer survey showing a different height overrides that choice
    (``newer_changed``). Date-only surveys are selected only as such an override, or when nothing else is
    eligible (``date_only``). Each building's group has one row per configured survey.
    """
    eligible = coverage.filter(
        "n_inside > 0 AND coalesce(survey_year >= built_year, true)"
    )
    eligible = eligible.withColumns(
        {
            "quality": survey_setting(surveys, "quality", "int"),
            "date_only": survey_setting(surveys, "select_only_for_date", "boolean"),
            "covers": F.col("fraction") <= max_nodata_fraction,
        }
    )
    initial_choice = f"""min(IF(date_only, NULL, struct(NOT covers, IF(covers, quality, fraction), {_TIE_BREAK_ORDER},
        survey_year))) OVER (PARTITION BY bid)"""
    reason = """CASE
        WHEN pick IS NULL THEN 'date_only'
        WHEN source_name = pick.source_name THEN IF(covers, 'preferred', 'best_coverage')
        WHEN survey_year > pick.survey_year AND array_contains(differs_from, pick.source_name)
            THEN 'newer_changed' END"""
    candidates = derive(derive(eligible, pick=initial_choice), reason=reason).filter(
        "reason IS NOT NULL"
    )
    final_choice = f"""min_by(struct(source_name, survey_year, fraction, reason),
        struct(reason != 'newer_changed', {_TIE_BREAK_ORDER}))"""
    return summarise(candidates, ["bid"], winner=final_choice).select("bid", "winner.*")


def with_chosen_survey(buildings: DataFrame, choices: DataFrame) -> DataFrame:
    """Left join buildings to their chosen survey, setting ``reason`` to ``no_source`` where there is none."""
    return buildings.join(choices, "bid", "left").fillna("no_source", ["reason"])


def chosen_crops(crops: DataFrame, choices: DataFrame) -> DataFrame:
    """Filter cropped points to each building's chosen survey."""
    return crops.join(choices.select(*CROP_KEYS), list(CROP_KEYS), "left_semi")


def measure_blocks(
    buildings: DataFrame, choices: DataFrame, crops: DataFrame
) -> DataFrame:
    """Add each building's chosen survey and its block model's ground and top heights, status and volume."""
    heights = summarise(
        chosen_crops(crops, choices),
        ["bid"],
        n_roof_points=f"count_if({IS_ROOF_POINT})",
        ground_mm=GROUND_LEVEL,
        top_mm=height_percentile("z_mm", BLOCK_PERCENTILE, IS_ROOF_POINT),
    )
    return derive(
        with_chosen_survey(buildings, choices).join(heights, "bid", "left"),
        n_roof_points="coalesce(n_roof_points, 0)",
        block_status="""CASE WHEN source_name IS NULL THEN 'no_source'
            WHEN top_mm IS NULL THEN 'no_points'
            WHEN top_mm <= ground_mm THEN 'no_height' ELSE 'ok' END""",
        volume="IF(top_mm > ground_mm, area * (top_mm - ground_mm) / 1000, NULL)",
    )


def with_block_solid(blocks: DataFrame) -> DataFrame:
    """Add ``faces``, the LoD 1.2 solid of each building with a valid block model."""
    solid = extrude_polygon("rings", "ground_mm", "top_mm")
    return derive_once(blocks, faces=f"IF(block_status = 'ok', {solid}, NULL)")


def with_route(buildings: DataFrame, surveys: Sequence[Survey]) -> DataFrame:
    """Add the chosen survey's ``kind``, and flag ``block_only`` if the building or survey requires low LoD."""
    force_low_lod = F.coalesce(
        survey_setting(surveys, "force_low_lod", "boolean"), F.lit(False)
    )
    return buildings.withColumns(
        {
            "kind": F.expr(
                f"IF(source_name = '{IMAGE_MATCHED_SURVEY}', 'dim', 'lidar')"
            ),
            "block_only": F.col("low_lod") | force_low_lod,
        }
    )


def parameter_by_kind(settings: Settings, name: str) -> Column:
    """Return a column with the named parameter's value for each row's survey ``kind``."""
    dim, lidar = (
        getattr(settings.parameters_for(kind), name) for kind in ("dim", "lidar")
    )
    return F.when(F.col("kind") == "dim", dim).otherwise(lidar)


def _fill_template(template: str, path: str) -> Column:
    """Substitute all placeholders in a single pass, so inserted values are never expanded again."""
    values = {
        "{path}": F.lit(path),
        "{bid}": F.col("bid"),
        "{pc_name}": F.col("source_name"),
    }
    tokens = re.split(f"({'|'.join(map(re.escape, values))})", template)
    return F.concat(
        *[values[token] if token in values else F.lit(token) for token in tokens]
    )


def build_job_records(
    blocks: DataFrame, surveys: Sequence[Survey], settings: Settings
) -> DataFrame:
    """Build a reconstruction job record for each building with a chosen survey."""
    templates = settings.templates
    return with_route(blocks.filter("source_name IS NOT NULL"), surveys).select(
        *CROP_KEYS,
        "kind",
        F.col("block_only").alias("low_lod"),
        "ground_mm",
        *[
            parameter_by_kind(settings, name).cast(data_type).alias(name)
            for name, data_type in _RECORDED_PARAMETERS.items()
        ],
        *[
            _fill_template(getattr(templates, name), templates.path).alias(name)
            for name in _RECORDED_PATHS
        ],
    )
