"""Jobs that validate and regularise stored roof parts and roof lines, and build solids from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gableworks.functions.wkt import multipolygon_wkt
from gableworks.operators import roof_parts, snapping
from gableworks.operators.frames import filter_valid, derive, summarise
from gableworks.operators.line_merging import merge_segments
from gableworks.operators.roof_parts import WING
from gableworks.operators.shells import close_shells, flat_tops, sloped_tops
from gableworks.settings import ModelParameters
from gableworks.sources.editions import quarantine_invalid_rows, save_table
from gableworks.sources.tables import read_table
from gableworks.sources.workspace import (
    materialise,
    resolve_output_folder,
    with_temp_table_cleanup,
)

ALL_DIRECTION_SNAPS = ModelParameters(
    snap_parallel=True, snap_orthogonal=True, snap_symmetric=True
)


def _read_validated_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return roof_parts.judge_parts(read_table(spark, data_dir, "roof_parts"))


def _materialise_valid_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialise(
        filter_valid(_read_validated_parts(spark, data_dir)).drop("geom"), "roof-parts"
    )


def _materialise_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialise(
        roof_parts.anchored_planes(
            filter_valid(_read_validated_parts(spark, data_dir))
        ),
        "planes",
    )


@with_temp_table_cleanup
def measure_roof_parts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the area, slope, aspect and heights of roof parts, and quarantine invalid parts."""
    validated_df = materialise(
        _read_validated_parts(spark, data_dir).drop("rings"), "judged-parts"
    )
    quarantine_invalid_rows(
        validated_df, resolve_output_folder(spark, output, "roof-check"), "roof_parts"
    )
    return validated_df.select(
        "roof_id",
        "identificatie",
        "verdict",
        "area_2d",
        "area_3d",
        "slope",
        "aspect",
        "min_z",
        "max_z",
    )


def roof_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each roof as flat, multi-level flat or slanted."""
    return roof_parts.roof_types(_read_validated_parts(spark, data_dir)).drop(
        "rejections"
    )


@with_temp_table_cleanup
def regularise_planes(
    spark: SparkSession, data_dir: str, parameters: ModelParameters = ModelParameters()
) -> DataFrame:
    """Snap nearly coplanar roof planes of a building onto the best-supported one."""
    snapped_df = snapping.snap_coplanar(
        _materialise_planes(spark, data_dir),
        "identificatie",
        parameters.snap_angle,
        parameters.snap_offset,
    )
    return snapped_df.selectExpr(
        "id AS roof_id",
        "identificatie",
        "target_id",
        "target_id != id AS snapped",
        *"abcd",
    )


@with_temp_table_cleanup
def regularise_plane_directions(
    spark: SparkSession,
    data_dir: str,
    parameters: ModelParameters = ALL_DIRECTION_SNAPS,
) -> DataFrame:
    """Snap nearly parallel, orthogonal or symmetric roof planes and report each plane's rotation."""
    snapped_df = snapping.snap_directions(
        _materialise_planes(spark, data_dir), "identificatie", parameters
    )
    return snapped_df.selectExpr("id AS roof_id", "identificatie", "turned", *"abcd")


@with_temp_table_cleanup
def regularise_lines(
    spark: SparkSession, data_dir: str, parameters: ModelParameters = ModelParameters()
) -> DataFrame:
    """Merge the segments of each roof line into one line, extended so it can split the footprint."""
    segments_df = read_table(spark, data_dir, "roof_segments")
    lines_df = merge_segments(
        segments_df, parameters.line_distance, parameters.line_extension
    )
    return lines_df.drop("exact")


@with_temp_table_cleanup
def roof_part_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edges shared by roof parts and classify them as ridges, valleys or height steps."""
    return roof_parts.meeting_parts(_materialise_valid_parts(spark, data_dir))


@with_temp_table_cleanup
def model_lod13(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: ModelParameters = ModelParameters(),
) -> DataFrame:
    """Merge roof parts into flat levels, write the LoD 1.3 solids, and summarise each level."""
    parts_df = _materialise_valid_parts(spark, data_dir)
    part_levels_df = roof_parts.with_levels(
        roof_parts.with_wing_ground(parts_df), parameters.step_height
    )
    part_levels_df = materialise(part_levels_df, "levelled-parts")
    save_table(
        close_shells(flat_tops(part_levels_df), WING),
        resolve_output_folder(spark, output, "lod13"),
    )
    return summarise(
        part_levels_df,
        ["level_id", *WING],
        n_parts="int(count(*))",
        top_z="first(top_z)",
        ground_z="first(ground_z)",
        area="sum(area_2d)",
        volume="sum(area_2d) * first(top_z - ground_z)",
    )


@with_temp_table_cleanup
def model_lod22(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an LoD 2.2 solid per wing: project roof parts onto their planes and add walls and a floor."""
    validated_df = materialise(
        _read_validated_parts(spark, data_dir).drop("geom"), "judged-parts"
    )
    solids_df = close_shells(
        sloped_tops(roof_parts.with_wing_ground(filter_valid(validated_df))), WING
    )
    solids_df = derive(
        solids_df, wkt=multipolygon_wkt("faces.rings"), semantics="faces.sem"
    )
    return roof_parts.wing_measures(validated_df).join(
        solids_df.drop("faces"), list(WING), "left"
    )
