"""Jobs for the city object table and the surface table derived from it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gableworks.functions.basics import XY_BOUNDS, XYZ_BOUNDS
from gableworks.functions.solids import ROOF
from gableworks.functions.wkt import multipolygon_wkt
from gableworks.operators import city_objects
from gableworks.operators.features import NEWEST_FIRST, OBJECT_COLUMNS, feature_objects
from gableworks.operators.frames import (
    derive,
    top_n_per_key,
    run_concurrently,
    rebalance,
)
from gableworks.operators.ranking import with_sequential_id
from gableworks.plans.area import read_buildings
from gableworks.plans.city_features import ingest_features
from gableworks.sources.clustered import write_clustered
from gableworks.sources.editions import save_table
from gableworks.sources.tables import read_table
from gableworks.sources.workspace import (
    materialise,
    resolve_output_folder,
    with_temp_table_cleanup,
)

_IMPORT_STATS_COLUMNS = ("n_geometries", "n_corners", *XYZ_BOUNDS)


def read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the city object table, rebalanced to use all cores."""
    return rebalance(read_table(spark, data_dir, "city_objects"))


def explode_part_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per face of each stored building part, with its semantic value and class."""
    return city_objects.part_faces(read_objects(spark, data_dir))


def footprint_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored building's footprint as WKT."""
    return city_objects.footprint_polygons(read_objects(spark, data_dir))


def part_multipolygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored building part's full geometry and roof geometry as WKT."""
    return city_objects.part_multipolygons(read_objects(spark, data_dir))


def reconcile_register_and_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the register with the stored models to list the buildings to model, remodel or retire."""
    objects = read_table(spark, data_dir, "city_objects")
    return city_objects.reconcile(read_buildings(spark, data_dir), objects)


def save_surfaces(surfaces: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the surface table with ``surfaces``, adding the sequential key ``ogc_fid``."""
    materialised = materialise(surfaces, "surfaces")
    return save_table(
        with_sequential_id(materialised, ["id", "buildingpart"], "ogc_fid"), table_path
    )


@with_temp_table_cleanup
def building_surfaces(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the surface table: one row, with a colour, per building part and surface type (roof, floor, wall)."""
    surfaces = city_objects.surface_rows(read_objects(spark, data_dir))
    surfaces = derive(surfaces, wkt=multipolygon_wkt("polygons")).drop("polygons")
    return save_surfaces(
        surfaces, resolve_output_folder(spark, output, "surfaces")
    ).select(
        "id", "buildingpart", "ogc_fid", "json_attributes", "n_polygons", "wkt", "color"
    )


@with_temp_table_cleanup
def spatial_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the surfaces clustered by Z-order, for querying with ``sources.clustered.read_rows_in_bbox``."""
    surfaces = city_objects.with_z_order(
        city_objects.surface_rows(read_objects(spark, data_dir))
    )
    table_path = resolve_output_folder(spark, output, "clustered-surfaces")
    table = write_clustered(
        materialise(surfaces, "surfaces"), table_path, tie_break="id"
    )
    return table.select("id", "buildingpart", *XY_BOUNDS, "cell_x", "cell_y", "zkey")


def _update_copy(objects: DataFrame, table_path: str, update: Callable) -> DataFrame:
    """Save a working copy, commit the result of ``update`` as its next version, and flag changed rows."""
    before = save_table(objects, table_path)
    after = save_table(update(before), table_path)
    joined = after.join(
        before.selectExpr("object_id", "geombuilding AS former"), "object_id"
    )
    return joined.selectExpr(
        "object_id",
        "object_type",
        "geombuilding",
        "NOT geombuilding <=> former AS changed",
    )


def update_object_geometry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Set the geometry column to the footprint for buildings and to the full surface for parts."""
    table_path = resolve_output_folder(spark, output, "city-objects")
    return _update_copy(
        read_objects(spark, data_dir), table_path, city_objects.with_outer_geometry
    )


def update_roof_geometry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    semantic_value: int = ROOF,
) -> DataFrame:
    """Set the geometry column of building parts to their faces with ``semantic_value`` (roofs by default)."""
    return _update_copy(
        read_objects(spark, data_dir),
        resolve_output_folder(spark, output, "city-objects"),
        lambda objects: city_objects.with_semantic_geometry(objects, semantic_value),
    )


def _import_features(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write the features' objects as a city object table, deduplicated by ID using the latest file."""
    objects = feature_objects(ingest_features(spark, data_dir, output))
    latest_objects = top_n_per_key(objects, ["object_id"], NEWEST_FIRST).selectExpr(
        *OBJECT_COLUMNS, "string(NULL) AS geombuilding", "bid", *_IMPORT_STATS_COLUMNS
    )
    return save_table(latest_objects, f"{output}/imported")


@with_temp_table_cleanup
def import_city_objects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load features into a table with one row per object, in real-world coordinates."""
    table = _import_features(
        spark, data_dir, resolve_output_folder(spark, output, "import")
    )
    return table.select(
        "object_id",
        "bid",
        "object_type",
        "parent_id",
        *_IMPORT_STATS_COLUMNS,
        *OBJECT_COLUMNS[-2:],
    )


@with_temp_table_cleanup
def upsert_city_objects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new models into a copy of the city object table, deleting the parts this orphans."""
    output = resolve_output_folder(spark, output, "upsert")
    table_path = f"{output}/city_objects"
    existing, imported = run_concurrently(
        spark,
        lambda: save_table(read_table(spark, data_dir, "city_objects"), table_path),
        lambda: _import_features(spark, data_dir, output),
    )
    actions = materialise(city_objects.plan_upsert(existing, imported), "actions")
    merged = save_table(
        city_objects.apply_upsert(existing, imported, actions), table_path
    )
    report = merged.join(actions, "object_id", "full").fillna("kept", ["action"])
    return report.select("object_id", "action", *existing.columns[1:])
