"""Partition a large area into self-contained tile folders that can be processed independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gableworks.functions.basics import XY_BOUNDS
from gableworks.functions.json_values import quote_string
from gableworks.operators.crops import MARGIN_MM
from gableworks.operators.footprints import TILE_KEYS, current_buildings
from gableworks.operators.frames import union_by_name, summarise
from gableworks.operators.polygons import points_in_boxes
from gableworks.operators.surveys import is_configured, survey_names
from gableworks.plans.area import RunInputs
from gableworks.run_config import settings_toml
from gableworks.settings import Settings
from gableworks.sources.city_files import tile_file
from gableworks.sources.editions import (
    cluster_for_write,
    commit_version,
    new_version_path,
)
from gableworks.sources.tables import read_table
from gableworks.sources.text_files import fragments, write_text_files
from gableworks.sources.workspace import (
    materialise,
    resolve_output_folder,
    with_temp_table_cleanup,
)

# Spark skips names that start with an underscore, so the tile folders can also be read as one table.
CONFIG_FILE = "_run.toml"
_FOLDERS = {
    "footprints": "input=footprints",
    "points": "input=points",
    "output": "_output",
}


def _build_tile_configs(
    tiles_df: DataFrame, version_path: str, inputs: RunInputs, settings: Settings
) -> DataFrame:
    """Build text fragments for each tile's config and for a marker that ensures its points folder exists."""
    configs_df = tiles_df.withColumns(
        {key: tile_file(version_path, name) for key, name in _FOLDERS.items()}
    )
    configs_df = configs_df.withColumn(
        "sections", F.lit(settings_toml(settings, tuple(inputs.surveys)))
    )
    paths_sql = ", ".join(
        f"'{key} = ', {quote_string(key)}, chr(10)" for key in _FOLDERS
    )
    return union_by_name(
        fragments(
            configs_df,
            tile_file(version_path, CONFIG_FILE),
            f"concat({paths_sql}, sections)",
        ),
        fragments(
            tiles_df, tile_file(version_path, f"{_FOLDERS['points']}/_SUCCESS"), "''"
        ),
    )


@with_temp_table_cleanup
def split_inputs_by_tile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write each tile's buildings, their points and a config file; return counts per tile and survey.

    A tile's bounding box covers its buildings plus a margin, so it may overlap neighbouring tiles.
    """
    inputs = RunInputs.read(spark, data_dir)
    version_path = new_version_path(resolve_output_folder(spark, output, "tile-inputs"))
    buildings_df = materialise(
        current_buildings(inputs.register, settings.columns), "buildings"
    )
    buffered_bounds = {
        name: f"{name[:3]}({name}) {'-' if 'min' in name else '+'} {MARGIN_MM}"
        for name in XY_BOUNDS
    }
    bboxes_df = materialise(
        summarise(buildings_df, TILE_KEYS, **buffered_bounds), "work-boxes"
    )
    points_df = read_table(spark, data_dir, "cloud_points").filter(
        is_configured(inputs.surveys)
    )
    tables = {
        "footprints": buildings_df.select(*TILE_KEYS, *inputs.register.columns),
        "points": points_in_boxes(points_df, bboxes_df),
    }
    for name, df in tables.items():
        df = cluster_for_write(df.withColumn("input", F.lit(name)), TILE_KEYS)
        df.write.mode("append").partitionBy(*TILE_KEYS, "input").parquet(version_path)
    write_text_files(_build_tile_configs(bboxes_df, version_path, inputs, settings))
    commit_version(version_path)

    schema = "fid bigint, file_id bigint, source_name string, tile_x bigint, tile_y bigint, input string"
    written_df = spark.read.schema(schema).parquet(version_path)
    building_counts_df = summarise(
        written_df.filter("input = 'footprints'"), TILE_KEYS, n_buildings="count(fid)"
    )
    point_counts_df = summarise(
        written_df.filter("input = 'points'"),
        [*TILE_KEYS, "source_name"],
        n_points="count(*)",
        n_files="count(DISTINCT file_id)",
    )
    report_df = bboxes_df.join(building_counts_df, list(TILE_KEYS)).withColumn(
        "source_name", F.explode(survey_names(inputs.surveys))
    )
    return report_df.join(point_counts_df, [*TILE_KEYS, "source_name"], "left").fillna(
        0, ["n_points", "n_files"]
    )
