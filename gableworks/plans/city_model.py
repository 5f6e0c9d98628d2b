"""End-to-end pipeline that builds CityJSON models at three levels of detail from footprints and point clouds.

A run's output folder contains ``crop_stage`` and ``models``. Each version of ``models`` is one
committed batch of tiles. It contains a buildings table, the list of finished tiles and, for each
tile, the features, their manifest and header, and the merged document.
"""

from __future__ import annotations

import posixpath
from collections import defaultdict
from contextlib import nullcontext
from dataclasses import replace
from functools import partial
from itertools import pairwise
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gableworks.functions.basics import to_mm
from gableworks.functions.cityjson import feature_to_json
from gableworks.functions.lidar import IS_ROOF_POINT
from gableworks.functions.solids import LODS, lod_suffix
from gableworks.operators.documents import merge_documents
from gableworks.operators.encoding import encode_models
from gableworks.operators.features import (
    HEADER_COLUMNS,
    select_latest_files,
    with_vertices,
)
from gableworks.operators.fit import measure_fit
from gableworks.operators.footprints import TILE_KEYS
from gableworks.operators.frames import (
    derive,
    run_concurrently,
    rebalance,
    union_by_name,
    summarise,
)
from gableworks.operators.layers import BUILDING_ATTRIBUTES, seven_layers
from gableworks.operators.models import measure_solids
from gableworks.operators.ranking import running_total
from gableworks.operators.reconstruction import (
    by_size,
    parameter_groups,
    points_to_model,
    reconstruct_details,
)
from gableworks.operators.roof_lines import image_segments
from gableworks.operators.selection import with_block_solid, with_route
from gableworks.plans.area import RunInputs, SurveyedArea
from gableworks.plans.crop_stage import (
    CropStage,
    save_crop_stage,
    with_choice_attributes,
)
from gableworks.plans.gis_layers import load_layers, write_layer_files
from gableworks.plans.las_files import ingest_surveys
from gableworks.plans.roof_detection import chips_of_image_matched
from gableworks.run_config import RunConfig
from gableworks.settings import Settings
from gableworks.sources.city_files import (
    DOCUMENT_FILE,
    feature_files,
    scan_feature_files,
    tile_file,
    write_header,
)
from gableworks.sources.database import Database
from gableworks.sources.editions import (
    list_committed_versions,
    read_version_metadata,
    commit_version,
    new_version_path,
    read_datasets,
    write_dataset,
)
from gableworks.sources.files import list_names
from gableworks.sources.geopackage import scan_footprints, scan_geopackages
from gableworks.sources.survey_files import Box
from gableworks.sources.tables import (
    REGISTER_ATTRIBUTES,
    SCHEMAS,
    read_surveys,
    read_table,
)
from gableworks.sources.text_files import write_text_files
from gableworks.sources.wkb import least_corner
from gableworks.sources.workspace import (
    COLOCATED_JOIN_SETTINGS,
    materialise,
    resolve_output_folder,
    session_settings,
    scratch_space,
    with_temp_table_cleanup,
)

_OUTCOME_COLUMNS = ("lods", "incomplete", "volume_lod13", "volume_lod22", "fit_share")
_BLOCK_COLUMNS = (
    "source_name",
    "reason",
    "block_status",
    "ground_mm",
    "top_mm",
    "volume_lod12",
)
# Each table in a batch is small enough to broadcast, but across all batches that would send the whole
# dataset through the driver.
_LIMITED_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "256k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def _model_buildings(
    index: DataFrame,
    points: DataFrame,
    settings: Settings,
    extra_lines: DataFrame | None,
) -> DataFrame:
    """Add ``parts`` to the indexed buildings, falling back to the LoD1.2 block if detailed reconstruction fails."""

    def build_detailed_models() -> DataFrame:
        groups = parameter_groups(index, points, settings)
        return union_by_name(
            *(by_size(reconstruct_details, *group, extra_lines) for group in groups)
        )

    def build_block_models() -> DataFrame:
        blocks = with_block_solid(
            rebalance(index).withColumnRenamed("volume", "volume_lod12")
        )
        return materialise(measure_solids(blocks), "blocks")

    blocks, details = run_concurrently(
        index.sparkSession, build_block_models, build_detailed_models
    )
    block_sql = "struct('1.2' AS lod, faces)"
    models = derive(
        blocks.join(details, "bid", "left"),
        parts=f"""CASE WHEN wings IS NOT NULL
            THEN transform(wings, (solids, at) -> IF(at = 0, array_prepend(solids, {block_sql}), solids))
            WHEN faces IS NOT NULL THEN array(array({block_sql})) END""",
        lods=f"CASE WHEN wings IS NOT NULL THEN '{','.join(LODS)}' WHEN faces IS NULL THEN '' ELSE '1.2' END",
        error="""CASE WHEN faces IS NULL THEN block_status
            WHEN wings IS NULL AND NOT block_only THEN coalesce(error, 'no_planes') END""",
    )
    return materialise(
        derive(models, incomplete="error IS NOT NULL").drop("faces", "wings"), "models"
    )


def _with_fit_share(models: DataFrame, points: DataFrame) -> DataFrame:
    roof_points = derive(points.filter(IS_ROOF_POINT), weight="1")
    fits = measure_fit(
        models.selectExpr("bid", "inline(flatten(parts))"),
        roof_points,
        roofs_overlap=False,
    )
    rmse_aggs = {
        f"b3_rmse_{lod_suffix(lod)}": f"max(IF(lod = '{lod}', round(rmse, 6), NULL))"
        for lod in LODS
    }
    fits = summarise(
        fits, ["bid"], **rmse_aggs, fit_share="max(IF(lod = '2.2', fit_share, NULL))"
    )
    fit_share = "IF(volume_lod22 IS NULL, NULL, coalesce(fit_share, 0D))"
    return derive(models.join(fits, "bid", "left"), fit_share=fit_share)


def _feature_attributes(models: DataFrame) -> dict[str, str]:
    """Map attribute names to SQL expressions for the available register and coverage columns and model results."""
    passthrough_columns = [
        name
        for name in models.columns
        if name in REGISTER_ATTRIBUTES or name.startswith("b3_")
    ]
    attributes = {name: name for name in passthrough_columns} | {
        "b3_dak_type": "IF(error = 'no_planes', error, roof_type)",
        "b3_reconstructie_onvolledig": "incomplete",
    }
    for suffix in map(lod_suffix, LODS):
        attributes[f"b3_volume_{suffix}"] = f"round(volume_{suffix}, 6)"
        attributes[f"b3_val3dity_{suffix}"] = f"IF(volume_{suffix} IS NULL, NULL, '')"
    return attributes | {"b3_val3dity_lod12": "array_join(errors, ',')"}


def write_models(
    index: DataFrame,
    crops: DataFrame,
    folder: str,
    settings: Settings,
    extra_lines: DataFrame | None = None,
) -> DataFrame:
    """Reconstruct the indexed buildings, write their tiles to ``folder`` and return the CityJSON features.

    Buildings without a block model are still written, with their footprint and attributes.
    """
    index = materialise(
        derive(index, in_detail="block_status = 'ok' AND NOT block_only"), "to-model"
    )
    points = materialise(points_to_model(crops, index), "model-points")
    models = _with_fit_share(
        _model_buildings(index, points, settings, extra_lines), points
    )
    report_columns = ["bid", *TILE_KEYS, *_BLOCK_COLUMNS, *_OUTCOME_COLUMNS, "error"]
    encoded = encode_models(models, _feature_attributes(models), settings.grid)
    encoded = materialise(
        encoded.select(*report_columns, "objects", "stored", *HEADER_COLUMNS),
        "encoded-models",
    )
    features = derive(encoded, feature_json=feature_to_json())

    def write_documents() -> None:
        write_text_files(
            merge_documents(
                features, TILE_KEYS, tile_file(folder, DOCUMENT_FILE)
            ).fragments
        )

    run_concurrently(
        index.sparkSession,
        write_documents,
        lambda: write_text_files(feature_files(features, folder, settings.grid)),
        lambda: write_dataset(encoded.select(*report_columns), f"{folder}/buildings"),
        lambda: write_dataset(
            encoded.select(*TILE_KEYS).distinct(), f"{folder}/finished_tiles"
        ),
    )
    write_header(folder, settings.grid)
    return features


def _write_gis_layers(
    spark: SparkSession, version_path: str, config: RunConfig
) -> None:
    srid = config.settings.grid.srid
    features = materialise(
        select_latest_files(scan_feature_files(spark, version_path, srid)), "features"
    )
    layers = [
        layer._replace(srid=srid) for layer in seven_layers(with_vertices(features))
    ]
    if config.gis_files:
        write_layer_files(layers, F.concat("run_id", F.lit("/tile")))
    if config.database_url:
        load_layers(layers, Database(config.database_url))


def _list_committed_batches(stage: CropStage, location: str) -> dict[str, int]:
    """Map the path of each committed batch built from this crop stage to its attempt number."""
    metadata_by_path = {
        path: read_version_metadata(path) for path in list_committed_versions(location)
    }
    stage_name = posixpath.basename(stage.edition)
    return {
        path: metadata["attempt"]
        for path, metadata in metadata_by_path.items()
        if metadata["stage"] == stage_name
    }


def _tile_batch_predicates(pending: DataFrame, batch_size: int) -> list[str]:
    """Return range predicates that each select up to ``batch_size`` tiles, west to east, and allow pushdown."""
    tiles = derive(pending.select(*TILE_KEYS).distinct(), run="0", one="1")
    batch_starts = running_total(tiles, ["run"], "tile_x", "tile_y", "one").filter(
        f"before % {batch_size} = 0"
    )
    lower_bounds = [
        f"(tile_x > {x} OR (tile_x = {x} AND tile_y >= {y}))"
        for x, y in sorted(batch_starts.select(*TILE_KEYS).collect())
    ]
    return [
        f"{start} AND NOT {end}" for start, end in pairwise([*lower_bounds, "false"])
    ]


def _filter_crops_to_batch(crops: DataFrame, index: DataFrame) -> DataFrame:
    """Filter crops to one batch's tiles, so the scan skips finished or unselected tiles within its range."""
    tile_key = F.concat_ws(",", *TILE_KEYS)
    return crops.filter(
        tile_key.isin([tile for (tile,) in index.select(tile_key).distinct().collect()])
    )


def reconstruct_tiles(
    stage: CropStage,
    config: RunConfig,
    tiles: str = "true",
    keep_temporary: bool = False,
) -> None:
    """Reconstruct the stage's pending tiles that match the ``tiles`` predicate, and commit them in batches.

    Batches run concurrently to keep the cluster busy while one waits on a straggler building.
    Each batch cleans up its intermediate tables once it is committed.
    """
    spark = stage.index.sparkSession
    location = f"{config.output}/models"
    database_lock = Lock()
    committed = _list_committed_batches(stage, location)
    metadata = {
        "stage": posixpath.basename(stage.edition),
        "attempt": 1 + max(committed.values(), default=0),
    }
    pending = stage.index.filter(tiles)
    if committed:
        finished_tiles = read_datasets(
            spark, [f"{version_path}/finished_tiles" for version_path in committed]
        )
        pending = pending.join(finished_tiles, list(TILE_KEYS), "left_anti")

    def process_batch(predicate: str) -> None:
        index = pending.filter(predicate)
        lines = None
        version_path = new_version_path(location)
        if config.ortho_chips:
            chips = spark.read.schema(SCHEMAS["ortho_chips"]).parquet(
                config.ortho_chips
            )
            lines = image_segments(chips_of_image_matched(chips, index))
        with scratch_space(spark, keep_temporary):
            write_models(
                index,
                _filter_crops_to_batch(stage.crops, index),
                version_path,
                config.settings,
                lines,
            )
            if config.gis_files or config.database_url:
                with database_lock if config.database_url else nullcontext():
                    _write_gis_layers(spark, version_path, config)
            commit_version(version_path, metadata)

    # Write the first batch even if it is empty, so that every run has an output.
    predicates = _tile_batch_predicates(pending, config.tiles_per_instalment) or (
        [] if committed else ["false"]
    )
    with session_settings(spark, COLOCATED_JOIN_SETTINGS | _LIMITED_BROADCAST_CONF):
        run_concurrently(
            spark,
            *(partial(process_batch, predicate) for predicate in predicates),
            at_once=config.instalments_at_once,
        )


def read_inputs(spark: SparkSession, config: RunConfig) -> RunInputs:
    """Read the footprints and points specified in ``config``."""
    location = config.footprints
    settings = config.settings
    if location.endswith(".gpkg") or any(
        name.endswith(".gpkg") for name in list_names(location)
    ):
        register = materialise(
            scan_footprints(spark, location, settings.columns, settings.grid.srid),
            "register",
        )
    else:
        register = spark.read.parquet(location)
    if config.points:
        points = spark.read.schema(SCHEMAS["cloud_points"]).parquet(config.points)
    else:
        points = ingest_surveys(
            spark, config.surveys, config.output, Box.in_metres(*config.box)
        )
    return RunInputs(register, points, config.surveys)


@with_temp_table_cleanup
def run(
    spark: SparkSession,
    config: RunConfig,
    only_reconstruct: bool = False,
    keep_temporary: bool = False,
    tiles: str = "true",
) -> DataFrame:
    """Run cropping and reconstruction, and return the finished buildings with the ``attempt`` that wrote them.

    With ``only_reconstruct``, the run resumes from the saved crop stage without reading the inputs, and
    skips finished tiles. ``tiles`` is a SQL predicate on ``tile_x`` and ``tile_y``; tiles that do not
    match are left for a later attempt. A stage failure raises; a building failure is recorded in ``error``.
    """
    config = replace(
        config, output=resolve_output_folder(spark, config.output, "city-model")
    )
    location = f"{config.output}/crop_stage"
    with scratch_space(spark, keep_temporary):
        if only_reconstruct:
            stage = CropStage.load(spark, location)
        else:
            stage = save_crop_stage(
                read_inputs(spark, config), location, config.settings
            )
    reconstruct_tiles(stage, config, tiles, keep_temporary)
    paths_by_attempt = defaultdict(list)
    for version_path, attempt in _list_committed_batches(
        stage, f"{config.output}/models"
    ).items():
        paths_by_attempt[attempt].append(f"{version_path}/buildings")
    return union_by_name(
        *(
            derive(read_datasets(spark, paths), attempt=str(n))
            for n, paths in paths_by_attempt.items()
        )
    )


def read_published_buildings(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Read the ``pand`` layers of a finished run's GeoPackages, adding each row's tile and its layer's ``srid``.

    ``min_x_mm`` and ``min_y_mm`` are computed from the building's LoD1.2 block in the same files, if it has one.
    """
    srid = config.settings.grid.srid
    stage = CropStage.load(spark, f"{config.output}/crop_stage")
    version_paths = list(_list_committed_batches(stage, f"{config.output}/models"))
    buildings = scan_geopackages(
        spark, version_paths, BUILDING_ATTRIBUTES, "pand", srid=srid
    )
    blocks = scan_geopackages(
        spark, version_paths, {"identificatie": "string"}, "lod12_3d", srid=srid
    )
    corners = summarise(
        blocks.select("identificatie", least_corner("wkb").alias("corner")),
        ["identificatie"],
        **{f"min_{axis}_mm": to_mm(f"min(corner[{i}])") for i, axis in enumerate("xy")},
    )
    tile_columns = {
        name: rf"bigint(regexp_extract(location, r'.*/{name}=(-?\d+)/'))"
        for name in TILE_KEYS
    }
    return derive(buildings, srid=str(srid), **tile_columns).join(
        corners, "identificatie", "left"
    )


def _config_from_tables(
    spark: SparkSession, data_dir: str, output: str | None, settings: Settings
) -> RunConfig:
    return RunConfig(
        footprints=f"{data_dir}/footprints.parquet",
        points=f"{data_dir}/cloud_points.parquet",
        surveys=tuple(read_surveys(spark, data_dir)),
        output=resolve_output_folder(spark, output, "city-model"),
        settings=settings,
    )


def build_city_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the full pipeline on the tables in ``data_dir`` and return the outcome for each building."""
    buildings = run(spark, _config_from_tables(spark, data_dir, output, settings))
    return buildings.select("bid", *TILE_KEYS, *_BLOCK_COLUMNS, *_OUTCOME_COLUMNS).drop(
        "block_status"
    )


def resume_reconstruction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run in two attempts: process alternating tiles, then resume from the saved crop stage for the rest."""
    config = _config_from_tables(spark, data_dir, output, settings)
    run(spark, config, tiles="pmod(tile_x + tile_y, 2) = 0")
    return run(spark, config, only_reconstruct=True).selectExpr(
        "bid",
        *TILE_KEYS,
        "attempt",
        "source_name",
        "block_status AS status",
        "ground_mm",
        "top_mm",
        "volume_lod12 AS volume",
        "lods",
        "incomplete",
    )


def reconstruct_with_image_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Reconstruct the buildings assigned to the dense image matching survey, using orthophoto roof lines."""
    version_path = new_version_path(
        resolve_output_folder(spark, output, "image-assisted")
    )
    with scratch_space(spark):
        area = SurveyedArea.read(spark, data_dir, settings.columns)
        index = with_choice_attributes(with_route(area.blocks, area.surveys)).filter(
            "kind = 'dim'"
        )
        chips = chips_of_image_matched(
            read_table(spark, data_dir, "ortho_chips"), area.choices
        )
        index, lines = run_concurrently(
            spark,
            lambda: materialise(index, "work-list"),
            lambda: write_dataset(image_segments(chips), f"{version_path}/image_lines"),
        )
        line_counts = summarise(
            lines.selectExpr("identificatie AS bid"), ["bid"], n_image_lines="count(*)"
        )
        features = write_models(index, area.crops, version_path, settings, lines).join(
            line_counts, "bid", "left"
        )
        report = features.fillna(0, ["n_image_lines"]).selectExpr(
            "bid",
            "n_image_lines",
            *_OUTCOME_COLUMNS,
            "IF(lods != '', feature_json, NULL) AS feature_json",
        )
        report = write_dataset(report, f"{version_path}/report")
    commit_version(version_path)
    return report
