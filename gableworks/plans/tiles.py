"""Jobs that publish surfaces, solids, blocks, features and trees as 3D tile sets."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gableworks.functions.basics import XY_BOUNDS, XYZ_BOUNDS, merged_bounds
from gableworks.functions.projection import with_lon_lat
from gableworks.operators import tile_contents
from gableworks.operators.city_objects import surface_rows
from gableworks.operators.documents import split_documents
from gableworks.operators.features import OBJECT_COLUMNS, feature_objects, with_vertices
from gableworks.operators.frames import (
    filter_valid,
    derive,
    derive_once,
    top_n_per_key,
    run_concurrently,
    rebalance,
    summarise,
)
from gableworks.operators.layers import styled
from gableworks.operators.models import feature_solids
from gableworks.operators.quadtree import (
    LEAF_CAPACITY,
    NODE_KEYS,
    assign_leaves,
    repartition_by_leaf,
)
from gableworks.operators.selection import with_block_solid
from gableworks.plans.area import SurveyedArea
from gableworks.plans.city_database import save_surfaces
from gableworks.plans.city_features import ingest_feature_files, read_features
from gableworks.plans.gis_layers import SLOPED_ROOFS
from gableworks.sources.city_files import read_documents
from gableworks.sources.editions import (
    list_committed_versions,
    load_table,
    quarantine_invalid_rows,
    save_table,
)
from gableworks.sources.tables import read_table
from gableworks.sources.tile_sets import TileSet, save_tile_set
from gableworks.sources.viewer_contents import GEOCENTRIC_BOUNDS, scan_meshes
from gableworks.sources.viewer_tiles import export_instances, export_meshes
from gableworks.sources.workspace import (
    materialise,
    resolve_output_folder,
    with_temp_table_cleanup,
)

BLOCK_COLOUR = "#b7b9bd"
BLOCK_ATTRIBUTES = ("oorspronkelijkbouwjaar", "kas_warenhuis", "status")
TILED_OBJECT_TYPES = ("Building", "BuildingPart")
TILED_ATTRIBUTES = {"identificatie": "string"}


def _save_meshes(
    items_df: DataFrame, location: str, outlines: bool, capacity: int
) -> TileSet:
    """Write a mesh tile set from materialised items that have ``polygons``, ``colors`` and bounds."""
    partitioned_df = repartition_by_leaf(assign_leaves(items_df, capacity))
    return save_tile_set(
        tile_contents.with_mesh(partitioned_df, outlines).drop("polygons"), location
    )


def _import_document_objects(documents_df: DataFrame, output: str) -> DataFrame:
    split_result = split_documents(documents_df)
    objects_df = top_n_per_key(
        feature_objects(split_result.features), ["object_id"], "tile_id DESC, bid"
    )
    objects_df = objects_df.selectExpr(*OBJECT_COLUMNS, "string(NULL) AS geombuilding")
    quarantine_invalid_rows(split_result.rejected, output, "documents")
    return save_table(objects_df, f"{output}/city_objects")


def surface_tile_set(
    spark: SparkSession,
    load_documents: Callable[[], DataFrame],
    output: str,
    outlines: bool = False,
    capacity: int = LEAF_CAPACITY,
    resume: bool = False,
) -> TileSet:
    """Build a tile set from tile documents, writing intermediate object and surface tables.

    With ``resume``, restart from the last of those tables committed in ``output``, if any,
    without calling ``load_documents``.
    """
    objects_path = f"{output}/city_objects"
    surfaces_path = f"{output}/surfaces"
    n_object_versions = len(list_committed_versions(objects_path))
    n_surface_versions = len(list_committed_versions(surfaces_path))
    if resume and n_surface_versions and n_surface_versions >= n_object_versions:
        surfaces_df = load_table(spark, surfaces_path)
    elif resume and n_object_versions:
        surfaces_df = save_surfaces(
            surface_rows(load_table(spark, objects_path)), surfaces_path
        )
    else:
        objects_df = rebalance(_import_document_objects(load_documents(), output))
        surfaces_df = save_surfaces(surface_rows(objects_df), surfaces_path)
    items_df = derive(
        surfaces_df.drop("json_attributes"), colors="array_repeat(color, n_polygons)"
    )
    return _save_meshes(
        tile_contents.with_bounds(items_df), f"{output}/tiles", outlines, capacity
    )


@with_temp_table_cleanup
def publish_surface_tiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    outlines: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Publish the coloured roofs, floors and walls of tile documents, and summarise each leaf."""
    output = resolve_output_folder(spark, output, "surface-tiles")
    tile_set = surface_tile_set(
        spark,
        lambda: rebalance(read_table(spark, data_dir, "city_tiles")),
        output,
        outlines,
        resume=resume,
    )
    class_counts = {
        f"n_{name}": f"count_if(buildingpart = '{name}')"
        for name in ("roof", "floor", "wall")
    }
    return summarise(
        tile_set.contents,
        NODE_KEYS,
        **class_counts,
        n_polygons="sum(n_polygons)",
        **merged_bounds(),
    )


def styled_tile_set(
    spark: SparkSession, data_dir: str, output: str, capacity: int = LEAF_CAPACITY
) -> TileSet:
    """Write the styled sloped-roof layer in longitude and latitude, and tile it with outlines."""
    solids_df = styled(feature_solids(read_features(spark, data_dir), SLOPED_ROOFS))
    layer_df = solids_df.selectExpr(
        "bid AS identificatie",
        "part_no",
        "faces.rings AS polygons",
        "colors",
        "style",
        "shaders",
    )
    layer_df = derive_once(
        tile_contents.with_bounds(layer_df), located=with_lon_lat("polygons")
    )
    vertices_sql = "flatten(flatten(located))"
    layer_df = derive(
        layer_df,
        polygons="located",
        west=f"array_min({vertices_sql}.lon)",
        south=f"array_min({vertices_sql}.lat)",
        east=f"array_max({vertices_sql}.lon)",
        north=f"array_max({vertices_sql}.lat)",
    ).drop("located")
    layer_df = save_table(
        repartition_by_leaf(assign_leaves(materialise(layer_df, "styled"), capacity)),
        f"{output}/layer",
    )
    meshes_df = tile_contents.with_mesh(
        layer_df.drop("style", "shaders"), outlines=True
    )
    return save_tile_set(
        tile_contents.with_geographic_coordinates(meshes_df.drop("polygons")),
        f"{output}/tiles",
    )


@with_temp_table_cleanup
def publish_styled_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish sloped-roof models coloured by surface class, and summarise each leaf."""
    tile_set = styled_tile_set(
        spark, data_dir, resolve_output_folder(spark, output, "styled-tiles")
    )
    return summarise(
        tile_set.contents,
        NODE_KEYS,
        n_solids="count(*)",
        n_triangles="sum(size(flatten(triangles)))",
        n_outline_edges="sum(size(outlines))",
        west="min(west)",
        south="min(south)",
        east="max(east)",
        north="max(north)",
        **merged_bounds(("min_z_mm", "max_z_mm")),
    )


def block_tile_set(
    spark: SparkSession,
    data_dir: str,
    output: str,
    attributes: Sequence[str] = BLOCK_ATTRIBUTES,
    capacity: int = LEAF_CAPACITY,
) -> TileSet:
    """Tile the block models in grey with outlines, including the selected register ``attributes``."""
    blocks_df = with_block_solid(
        SurveyedArea.read(spark, data_dir).blocks.filter("block_status = 'ok'")
    )
    items_df = blocks_df.selectExpr(
        "bid AS id",
        "top_mm - ground_mm AS height_mm",
        *attributes,
        *XY_BOUNDS,
        "ground_mm AS min_z_mm",
        "top_mm AS max_z_mm",
        "faces.rings AS polygons",
        f"array_repeat('{BLOCK_COLOUR}', size(faces)) AS colors",
    )
    return _save_meshes(
        materialise(items_df, "blocks"), f"{output}/tiles", True, capacity
    )


@with_temp_table_cleanup
def publish_block_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish footprints extruded to their measured height, and summarise each leaf."""
    tile_set = block_tile_set(
        spark, data_dir, resolve_output_folder(spark, output, "block-tiles")
    )
    return summarise(
        tile_set.contents,
        NODE_KEYS,
        n_buildings="count(*)",
        n_faces="sum(size(colors))",
        max_height_mm="max(height_mm)",
        **merged_bounds(),
    )


@with_temp_table_cleanup
def tile_city_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    object_types: Sequence[str] = TILED_OBJECT_TYPES,
    attributes: Mapping[str, str] = TILED_ATTRIBUTES,
    metadata_class: str = "building",
    capacity: int = LEAF_CAPACITY,
) -> DataFrame:
    """Partition whole features into a quadtree of tiles, and return its index."""
    items_df = tile_contents.feature_items(
        read_features(spark, data_dir), object_types, attributes
    )
    items_df = materialise(
        items_df.drop("polygons").withColumn("metadata_class", F.lit(metadata_class)),
        "items",
    )
    location = resolve_output_folder(spark, output, "feature-tiles")
    tile_set = save_tile_set(
        repartition_by_leaf(assign_leaves(items_df, capacity)), location
    )
    return tile_set.index.withColumnRenamed("n_items", "n_features")


def tree_tile_set(
    spark: SparkSession, data_dir: str, output: str, capacity: int = LEAF_CAPACITY
) -> TileSet:
    """Tile the valid trees grouped by model, and quarantine the invalid ones."""
    validated_df = tile_contents.validate_instances(
        read_table(spark, data_dir, "tree_instances")
    )
    instances_df = assign_leaves(
        tile_contents.instance_items(filter_valid(validated_df)), capacity
    )
    instances_df = repartition_by_leaf(
        tile_contents.with_leaf_offsets(instances_df).drop("x", "y"), "model_uri"
    )
    tile_set, _ = run_concurrently(
        spark,
        lambda: save_tile_set(instances_df, f"{output}/tiles"),
        lambda: quarantine_invalid_rows(validated_df, output, "trees"),
    )
    return tile_set


@with_temp_table_cleanup
def tile_tree_instances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish trees as instanced tiles, with each position relative to the centre of its leaf."""
    tile_set = tree_tile_set(
        spark, data_dir, resolve_output_folder(spark, output, "tree-tiles")
    )
    return tile_set.contents.select(
        "tree_id",
        *NODE_KEYS,
        "model_uri",
        "dx_mm",
        "dy_mm",
        "z",
        "size_factor",
        "rotation",
    )


@with_temp_table_cleanup
def export_building_tileset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    geoid_height: float = 0.0,
) -> DataFrame:
    """Write the styled sloped-roof models as 3D Tiles that a viewer can load, and list the files."""
    output = resolve_output_folder(spark, output, "building-tileset")
    tile_set = styled_tile_set(spark, data_dir, output)
    return export_meshes(
        tile_set, f"{output}/viewer", ["identificatie", "part_no"], geoid_height
    )


@with_temp_table_cleanup
def export_tree_tileset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    geoid_height: float = 0.0,
) -> DataFrame:
    """Write the trees as instanced 3D Tiles that a viewer can load, and list the files."""
    output = resolve_output_folder(spark, output, "tree-tileset")
    tile_set = tree_tile_set(spark, data_dir, output)
    return export_instances(
        tile_set, f"{output}/viewer", ["tree_id", "tags_json"], geoid_height
    )


@with_temp_table_cleanup
def export_block_tileset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    attributes: Sequence[str] = BLOCK_ATTRIBUTES,
    geoid_height: float = 0.0,
) -> DataFrame:
    """Write grey, outlined blocks with their id, height and register ``attributes`` as 3D Tiles.

    Returns one row per block, read back from the exported files.
    """
    output = resolve_output_folder(spark, output, "block-tileset")
    attribute_cols = list(dict.fromkeys([*attributes, "status"]))
    tile_set = block_tile_set(spark, data_dir, output, attribute_cols)
    export_meshes(
        tile_set, f"{output}/viewer", ["id", "height_mm", *attribute_cols], geoid_height
    )
    exported_df = scan_meshes(
        spark,
        f"{output}/viewer",
        {"id": "string", "height_mm": "bigint", "status": "string"},
    )
    count_cols = "n_triangles", "n_outline_edges"
    return exported_df.selectExpr(
        "id AS bid",
        *NODE_KEYS,
        "height_mm",
        "status AS register_status",
        *count_cols,
        *GEOCENTRIC_BOUNDS,
    )


@with_temp_table_cleanup
def tileset_from_documents(
    paths_df: DataFrame,
    output: str | None = None,
    outlines: bool = False,
    geoid_height: float = 0.0,
) -> DataFrame:
    """Convert stored CityJSON documents, such as a run's ``tile.city.json``, to coloured 3D Tiles.

    ``paths_df`` has each document's ``file_path`` and ``tile_id``. Buildings are deduplicated by
    highest ``tile_id``. Returns each roof, floor and wall, read back from the exported files.
    """
    spark = paths_df.sparkSession
    output = resolve_output_folder(spark, output, "document-tileset")
    tile_set = surface_tile_set(
        spark, lambda: read_documents(paths_df), output, outlines
    )
    attributes = dict.fromkeys(["id", "buildingpart", "color"], "string")
    export_meshes(tile_set, f"{output}/viewer", list(attributes), geoid_height)
    exported_df = scan_meshes(spark, f"{output}/viewer", attributes)
    return exported_df.select(
        "id", "buildingpart", *NODE_KEYS, "n_triangles", "color", *GEOCENTRIC_BOUNDS
    )


@with_temp_table_cleanup
def tileset_from_feature_files(
    runs_df: DataFrame,
    output: str | None = None,
    name_mapper: Callable[[Column], Column] = lambda name: name,
    object_types: Sequence[str] = TILED_OBJECT_TYPES,
    attributes: Mapping[str, str] = TILED_ATTRIBUTES,
    geoid_height: float = 0.0,
) -> DataFrame:
    """Convert stored runs, as accepted by ``sources.city_files.scan_runs``, to 3D Tiles of whole buildings.

    Each object uses its highest level of detail, and buildings are deduplicated by highest ``run_id``.
    Returns one row per building, read back from the exported files.
    """
    spark = runs_df.sparkSession
    output = resolve_output_folder(spark, output, "feature-tileset")
    latest_df = top_n_per_key(
        filter_valid(ingest_feature_files(runs_df, output, name_mapper)),
        ["bid"],
        "run_id DESC, file_path DESC",
    )
    attribute_cols = list(TILED_ATTRIBUTES | dict(attributes))
    items_df = tile_contents.feature_items(
        with_vertices(latest_df), object_types, attributes
    )
    items_df = materialise(
        items_df.select(*attribute_cols, *XYZ_BOUNDS, "polygons"), "items"
    )
    coloured_df = derive(
        items_df, colors=f"array_repeat('{BLOCK_COLOUR}', size(polygons))"
    )
    export_meshes(
        _save_meshes(coloured_df, f"{output}/tiles", False, LEAF_CAPACITY),
        f"{output}/viewer",
        attribute_cols,
        geoid_height,
    )
    exported_df = scan_meshes(spark, f"{output}/viewer", TILED_ATTRIBUTES)
    return exported_df.select(
        "identificatie", *NODE_KEYS, "n_triangles", *GEOCENTRIC_BOUNDS
    )
