"""Operators for the stored city object table: WKT geometry, surface extraction, upserts and reconciliation.

Geometry is selected by position, not by label: an object's last geometry, and that geometry's last
shell or surface. Only a face's first (exterior) ring is kept unless ``keep_holes`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gableworks.functions.basics import XY_BOUNDS, vertex_bounds
from gableworks.functions.cityjson import parse_boundaries
from gableworks.functions.json_values import (
    as_list,
    as_typed,
    get_member,
    parse_document,
)
from gableworks.functions.projection import z_order
from gableworks.functions.solids import ROOF, surface_class
from gableworks.functions.wkt import multipolygon_wkt, polygon_wkt
from gableworks.operators.features import OBJECT_COLUMNS
from gableworks.operators.footprints import VERSION_COLUMN
from gableworks.operators.frames import (
    derive,
    derive_from_json,
    derive_once,
    union_by_name,
    summarise,
)
from gableworks.operators.hierarchy import with_descendants
from gableworks.operators.models import SURFACE_CLASSES
from gableworks.settings import SRID

IS_BUILDING = "object_type = 'Building'"
IS_PART = "object_type = 'BuildingPart'"
MAX_COLOUR = 10_000_000


def _last_element_sql(value: str, path: str = "") -> str:
    return f"try_element_at({as_list(value, path)}, -1)"


def with_last_geometry(objects: DataFrame) -> DataFrame:
    """Add a ``Building``'s last ``surface``, and a ``BuildingPart``'s last ``shell``.

    A shell zips faces and semantic values into ``struct<rings, sem>``, padding the shorter list
    with nulls. Both columns are null if the JSON is malformed or has unexpected nesting.
    """
    objects = derive_from_json(
        objects, _shape=_last_element_sql(parse_document("geometry_json", "["))
    )
    objects = derive_once(
        objects, _text=f"to_json({_last_element_sql('_shape', 'boundaries')})"
    )
    faces_sql = f"IF(_text = '[]', array(), {parse_boundaries('_text', 3)})"
    semantics_sql = (
        f"coalesce({as_list(_last_element_sql('_shape', 'semantics.values'))}, array())"
    )
    shell_sql = f"zip_with({faces_sql}, {semantics_sql}, (rings, v) -> struct(rings, {as_typed('v', 'int')} AS sem))"
    return derive_once(
        objects,
        surface=f"IF({IS_BUILDING}, {parse_boundaries('_text', 2)}, NULL)",
        shell=f"IF({IS_PART}, {shell_sql}, NULL)",
    ).drop("_shape", "_text")


def _shell_polygons_sql(condition: str = "true", keep_holes: bool = False) -> str:
    """Build SQL for the polygons of ``shell`` faces matching ``condition``, which refers to a face as ``side``."""
    faces_sql = f"filter(shell, side -> side.rings IS NOT NULL AND {condition}).rings"
    return (
        faces_sql
        if keep_holes
        else f"transform({faces_sql}, rings -> slice(rings, 1, 1))"
    )


def _footprint_sql(keep_holes: bool = False) -> str:
    """Build SQL for ``surface`` as a polygon. By default, all rings, including holes, are flattened into one."""
    return (
        "surface"
        if keep_holes
        else "IF(surface IS NULL, NULL, array(flatten(surface)))"
    )


def part_faces(objects: DataFrame) -> DataFrame:
    """Explode each building part's last shell into one row per position, classified by semantic value."""
    shells = with_last_geometry(objects.filter(IS_PART))
    return shells.selectExpr(
        "object_id", "posexplode(shell) AS (face_no, side)"
    ).selectExpr(
        "object_id",
        "face_no",
        "side.sem",
        f"{surface_class('side.sem')} AS buildingpart",
        "array_size(side.rings) AS n_rings",
        "array_size(side.rings[0]) AS n_vertices",
    )


def footprint_polygons(objects: DataFrame, keep_holes: bool = False) -> DataFrame:
    """Return each building's footprint as one closed 3D polygon."""
    buildings = derive(
        with_last_geometry(objects.filter(IS_BUILDING)), plan=_footprint_sql(keep_holes)
    )
    return buildings.selectExpr(
        "object_id",
        "array_size(flatten(plan)) + array_size(plan) AS n_vertices",
        f"IF(plan IS NULL, NULL, {SRID}) AS srid",
        f"{polygon_wkt('plan')} AS wkt",
    )


def part_multipolygons(objects: DataFrame, keep_holes: bool = False) -> DataFrame:
    """Return full and roof-only multipolygons for each building part that has faces."""
    parts = derive_once(
        with_last_geometry(objects.filter(IS_PART)),
        faces=_shell_polygons_sql(keep_holes=keep_holes),
        roofs=_shell_polygons_sql(f"side.sem = {ROOF}", keep_holes),
    )
    return parts.filter("size(faces) > 0").selectExpr(
        "object_id",
        "size(faces) AS n_faces",
        "size(roofs) AS n_roof_faces",
        f"{SRID} AS srid",
        f"{multipolygon_wkt('faces')} AS wkt",
        f"{multipolygon_wkt('roofs')} AS roof_wkt",
    )


def with_outer_geometry(objects: DataFrame) -> DataFrame:
    """Set ``geombuilding`` to the footprint for buildings and to all faces for building parts."""
    wkt_sql = f"""CASE WHEN {IS_BUILDING} THEN {polygon_wkt(_footprint_sql())}
        WHEN {IS_PART} THEN {multipolygon_wkt("faces")} ELSE geombuilding END"""
    objects_with_faces = derive_once(
        with_last_geometry(objects), faces=_shell_polygons_sql()
    )
    return derive(objects_with_faces, geombuilding=wkt_sql).select(*objects.columns)


def with_semantic_geometry(objects: DataFrame, semantic_value: int = ROOF) -> DataFrame:
    """Set each building part's ``geombuilding`` to its faces that match ``semantic_value``."""
    objects_with_faces = derive_once(
        with_last_geometry(objects),
        faces=_shell_polygons_sql(f"side.sem = {int(semantic_value)}"),
    )
    wkt_sql = f"IF({IS_PART}, {multipolygon_wkt('faces')}, geombuilding)"
    return derive(objects_with_faces, geombuilding=wkt_sql).select(*objects.columns)


def surface_rows(
    objects: DataFrame, keep_holes: bool = False, seed: int = 0
) -> DataFrame:
    """Return one row per building part and surface class present, with its ``polygons`` and a ``color``.

    The colour is a hash of the row's key, so it is deterministic across reruns and task retries.
    """
    part_classes = with_last_geometry(objects.filter(IS_PART)).withColumn(
        "buildingpart", F.explode(F.lit(list(SURFACE_CLASSES)))
    )
    polygons_sql = _shell_polygons_sql(
        f"{surface_class('side.sem')} = buildingpart", keep_holes
    )
    colour_sql = f"pmod(xxhash64(object_id, buildingpart, {seed}), {MAX_COLOUR + 1})"
    return (
        derive_once(part_classes, polygons=polygons_sql)
        .filter("size(polygons) > 0")
        .selectExpr(
            "coalesce(object_id, raise_error('a surface row needs an id')) AS id",
            "buildingpart",
            "attributes_json AS json_attributes",
            "size(polygons) AS n_polygons",
            "polygons",
            f"{SRID} AS srid",
            f"concat('#', lpad(lower(hex({colour_sql})), 6, '0')) AS color",
        )
    )


def with_z_order(surfaces: DataFrame) -> DataFrame:
    """Add the bounding box of ``polygons``, its centre in whole metres, and the centre's Z-order key ``zkey``."""
    surfaces_with_bounds = derive_once(
        surfaces, **vertex_bounds("flatten(flatten(polygons))", "xy")
    )
    cell_exprs = {
        f"cell_{axis}": f"least(greatest(floor(({min_col} + {max_col}) / 2000), 0), {2**31 - 1})"
        for axis, min_col, max_col in zip("xy", XY_BOUNDS[:2], XY_BOUNDS[2:])
    }
    return derive(
        derive(surfaces_with_bounds, **cell_exprs), zkey=z_order("cell_x", "cell_y")
    )


def plan_upsert(existing: DataFrame, imported: DataFrame) -> DataFrame:
    """Return the upsert ``action`` for every object affected by an import. All other objects are kept.

    Imported objects are ``inserted`` or ``replaced``. Existing descendants of an imported object
    that are missing from the import are stale records from its previous model, and are ``deleted``.
    """
    imported_ids = imported.select("object_id")
    children = existing.filter("parent_id IS NOT NULL").join(
        imported_ids, "object_id", "left_anti"
    )
    affected_ids = with_descendants(
        imported_ids,
        children.selectExpr("parent_id AS object_id", "object_id AS child"),
    )
    flagged_ids = affected_ids.join(
        derive(imported_ids, imported="true"), "object_id", "left"
    ).join(existing.selectExpr("object_id", "true AS stored"), "object_id", "left")
    action_sql = "CASE WHEN imported IS NULL THEN 'deleted' WHEN stored THEN 'replaced' ELSE 'inserted' END"
    return flagged_ids.selectExpr("object_id", f"{action_sql} AS action")


def apply_upsert(
    existing: DataFrame, imported: DataFrame, actions: DataFrame
) -> DataFrame:
    """Apply the actions from :func:`plan_upsert` and return the updated table."""
    unchanged = existing.join(actions, "object_id", "left_anti")
    return union_by_name(unchanged, imported.select(*OBJECT_COLUMNS))


def reconcile(buildings: DataFrame, objects: DataFrame) -> DataFrame:
    """Report whether a model exists and is up to date for each building id in the register or object table."""
    version_sql = as_typed(get_member("attributes", VERSION_COLUMN), "int")
    models = derive_from_json(
        objects.filter(IS_BUILDING), attributes=parse_document("attributes_json")
    )
    source_records = union_by_name(
        buildings.selectExpr(
            "bid", "true AS registered", f"{VERSION_COLUMN} AS register_version"
        ),
        models.selectExpr(
            "object_id AS bid", "true AS modelled", f"{version_sql} AS model_version"
        ),
        objects.filter(IS_PART).selectExpr("parent_id AS bid", "true AS part"),
    )
    summary = summarise(
        source_records,
        ["bid"],
        register_version="max(register_version)",
        model_version="max(model_version)",
        n_parts="int(count(part))",
        registered="count(registered) > 0",
        modelled="count(modelled) > 0",
    )
    state_sql = """CASE WHEN NOT modelled THEN 'unmodelled' WHEN NOT registered THEN 'unregistered'
        WHEN n_parts = 0 THEN 'no_parts' WHEN register_version = model_version THEN 'current'
        WHEN register_version != model_version THEN 'outdated' ELSE 'unknown_version' END"""
    return derive(summary.filter("registered OR modelled"), state=state_sql).drop(
        "registered", "modelled"
    )
