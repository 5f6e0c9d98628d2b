"""Jobs that build, write, report on and refresh block models (LoD 1.2), and evaluate stored models."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gableworks.functions.cityjson import feature_to_json
from gableworks.functions.wkt import multipolygon_wkt
from gableworks.operators.crops import MARGIN_MM, crop_points
from gableworks.operators.encoding import encode_models
from gableworks.operators.fit import measure_fit, stored_solids
from gableworks.operators.footprints import TILE_KEYS, current_buildings
from gableworks.operators.frames import (
    derive,
    derive_once,
    alias_expressions,
    union_by_name,
)
from gableworks.operators.polygons import bbox_pushdown_filter
from gableworks.operators.selection import with_block_solid
from gableworks.plans.area import RunInputs, SurveyedArea
from gableworks.plans.city_database import read_objects
from gableworks.settings import Grid, Survey
from gableworks.sources.city_files import FEATURES_FILE, feature_files, write_header
from gableworks.sources.editions import (
    get_latest_version,
    read_version_metadata,
    commit_version,
    new_version_path,
)
from gableworks.sources.text_files import read_text_files, write_text_files
from gableworks.sources.tiled_tables import load_tiles, save_tiles
from gableworks.sources.workspace import (
    materialise,
    resolve_output_folder,
    with_temp_table_cleanup,
)

FIRST_CUT_OFF = dt.datetime(2024, 6, 1, tzinfo=dt.UTC)

_REGISTERED = "unix_micros(tijdstipregistratielv)"
_DELIVERED = "unix_micros(delivered_at)"
_MODEL_COLUMNS = ("source_name", "status", "ground_mm", "top_mm", "volume")
_FEATURE_SCHEMA = """id string, vertices array<array<bigint>>,
    CityObjects map<string, struct<geometry: array<struct<semantics: struct<values: array<array<int>>>>>>>"""


@with_temp_table_cleanup
def model_lod12(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrude one flat-topped block per building, from the ground to its 70th percentile roof height."""
    return with_block_solid(SurveyedArea.read(spark, data_dir).blocks).selectExpr(
        "bid",
        "source_name",
        "block_status AS status",
        "n_roof_points",
        "ground_mm",
        "top_mm",
        "volume",
        "array_size(faces) AS n_faces",
        f"{multipolygon_wkt('faces.rings')} AS wkt",
    )


@with_temp_table_cleanup
def write_city_features(
    spark: SparkSession, data_dir: str, output: str | None = None, grid: Grid = Grid()
) -> DataFrame:
    """Write the blocks as CityJSON features with a manifest and a header, and read them back."""
    blocks = with_block_solid(
        SurveyedArea.read(spark, data_dir).blocks.filter("block_status = 'ok'")
    )
    models = derive(blocks, parts="array(array(struct('1.2' AS lod, faces)))")
    features = encode_models(models, {"identificatie": "bid"}, grid)
    features = materialise(
        features.selectExpr("bid", *TILE_KEYS, f"{feature_to_json()} AS feature_json"),
        "features",
    )
    version_path = new_version_path(
        resolve_output_folder(spark, output, "block-features")
    )
    write_text_files(feature_files(features, version_path, grid))
    write_header(version_path, grid)
    commit_version(version_path)

    saved_features = read_text_files(spark, version_path, FEATURES_FILE)
    saved_features = derive_once(
        saved_features, feature=f"from_json(text, '{_FEATURE_SCHEMA}')"
    )
    bounds = {
        f"{agg}_q{axis}": f"array_{agg}(transform(feature.vertices, v -> v[{index}]))"
        for agg in ("min", "max")
        for index, axis in enumerate("xyz")
    }
    return saved_features.selectExpr(
        "feature.id AS bid",
        "size(feature.vertices) AS n_vertices",
        "size(feature.CityObjects[concat(feature.id, '-0')].geometry[0].semantics.values[0]) AS n_faces",
        *alias_expressions(bounds),
        "text AS feature_json",
    )


@with_temp_table_cleanup
def tile_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report selected surveys, selection reasons and block counts, per tile and overall."""
    choice_keys = ["source_name", "reason"]
    scope = "array('tile_choice', 'tile', 'choice', 'all')[2 * grouping(tile_x) + grouping(reason)]"
    metrics = {
        "n_buildings": "count(*)",
        "n_blocks": "count_if(block_status = 'ok')",
        "area": "sum(area)",
        "volume": "coalesce(sum(volume), 0D)",
        "mean_fraction": "avg(fraction)",
    }
    grouped = SurveyedArea.read(spark, data_dir).blocks.groupingSets(
        [[*TILE_KEYS, *choice_keys], list(TILE_KEYS), choice_keys, []],
        *TILE_KEYS,
        *choice_keys,
    )
    report = grouped.agg(*map(F.expr, alias_expressions({"scope": scope, **metrics})))
    return report.filter("n_buildings > 0").select(
        "scope", *TILE_KEYS, *choice_keys, *metrics
    )


@with_temp_table_cleanup
def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's RMSE against the roof points of the currently preferred survey."""
    positions = materialise(
        SurveyedArea.read(spark, data_dir).roof_positions(), "roof-positions"
    )
    return measure_fit(stored_solids(read_objects(spark, data_dir)), positions).drop(
        "fit_share"
    )


def _build_block_models(
    buildings: DataFrame, points: DataFrame, surveys: Sequence[Survey]
) -> DataFrame:
    blocks = with_block_solid(SurveyedArea.crop(buildings, points, surveys).blocks)
    return derive(blocks, status="block_status").select(
        "bid", "fid", *TILE_KEYS, *_MODEL_COLUMNS, "faces"
    )


def save_blocks(inputs: RunInputs, table_path: str, cut_off: dt.datetime) -> None:
    """Build and save block models from the input that arrived before ``cut_off``."""
    cut_off_micros = (cut_off - dt.datetime.fromtimestamp(0, dt.UTC)) // dt.timedelta(
        microseconds=1
    )
    buildings = current_buildings(
        inputs.register.filter(f"({_REGISTERED} >= {cut_off_micros}) IS NOT TRUE")
    )
    models = _build_block_models(
        buildings, inputs.points.filter(F.col("delivered_at") < cut_off), inputs.surveys
    )
    save_tiles(
        models,
        table_path,
        facts={"points_before": cut_off_micros, "register_before": cut_off_micros},
    )


def refresh_blocks(inputs: RunInputs, table_path: str) -> DataFrame:
    """Incrementally refresh saved block models, and return them with the ``action`` taken on each.

    Only buildings with a new footprint or new points are rebuilt, using the points around them,
    and only the affected tiles are rewritten. Those tiles and the updated input watermarks are
    committed atomically.
    """
    existing = load_tiles(inputs.points.sparkSession, table_path)
    watermarks = read_version_metadata(get_latest_version(table_path))
    is_new = F.col("delivered_at") >= F.timestamp_micros(
        F.lit(watermarks["points_before"])
    )
    new_points = inputs.points.filter(is_new)
    next_watermarks = union_by_name(
        new_points.selectExpr(f"{_DELIVERED} AS points_before"),
        inputs.register.selectExpr(f"{_REGISTERED} AS register_before"),
    ).selectExpr(
        *(
            f"greatest(max({name}) + 1, {watermark}) AS {name}"
            for name, watermark in watermarks.items()
        )
    )
    watermarks = next_watermarks.first().asDict()

    buildings = materialise(current_buildings(inputs.register), "buildings")
    resurveyed = crop_points(new_points, buildings, inputs.surveys).selectExpr(
        "bid", "true AS resurveyed"
    )
    footprint_ids = buildings.select("bid", "fid").join(
        existing.selectExpr("bid", "fid AS saved_fid"), "bid", "full"
    )
    action_expr = """CASE WHEN saved_fid IS NULL THEN 'added' WHEN fid IS NULL THEN 'removed'
        WHEN fid != saved_fid OR resurveyed THEN 'rebuilt' ELSE 'kept' END AS action"""
    actions = materialise(
        footprint_ids.join(resurveyed.distinct(), "bid", "left").selectExpr(
            "bid", action_expr
        ),
        "actions",
    )

    changed = actions.filter("action != 'kept'")
    stale = buildings.join(changed, "bid", "left_semi")
    changed_tiles = union_by_name(
        stale.select(*TILE_KEYS),
        existing.join(changed, "bid", "left_semi").select(*TILE_KEYS),
    )
    changed_tiles = materialise(changed_tiles.distinct(), "touched-tiles")
    unchanged = existing.join(changed_tiles, list(TILE_KEYS), "left_semi").join(
        changed, "bid", "left_anti"
    )
    rebuilt = _build_block_models(
        stale,
        inputs.points.filter(bbox_pushdown_filter(stale, MARGIN_MM)),
        inputs.surveys,
    )
    merged = save_tiles(
        union_by_name(unchanged, rebuilt),
        table_path,
        only=changed_tiles,
        facts=watermarks,
    )
    return actions.join(merged, "bid", "left").select("bid", "action", *_MODEL_COLUMNS)


@with_temp_table_cleanup
def incremental_rebuild(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_off: dt.datetime = FIRST_CUT_OFF,
) -> DataFrame:
    """Build models from the input before ``cut_off``, then incrementally merge in all later changes."""
    inputs = RunInputs.read(spark, data_dir)
    table_path = resolve_output_folder(spark, output, "blocks")
    save_blocks(inputs, table_path, cut_off)
    return refresh_blocks(inputs, table_path)
