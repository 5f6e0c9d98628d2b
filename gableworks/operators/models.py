"""Faces, triangles, volumes and validity checks for building model solids.

Each solid is stored in one row, so per-solid operations are projections that need no shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gableworks.functions import solids as geometry
from gableworks.functions.basics import (
    total,
    vertex_bounds,
    drop_consecutive_duplicates,
)
from gableworks.functions.cityjson import solids_by_lod
from gableworks.functions.solids import LODS
from gableworks.kernels.batches import (
    with_batch_slicing,
    structs_to_matrix,
    nest,
    matrix_to_lists,
    unnest,
)
from gableworks.kernels.triangles import triangulate
from gableworks.operators.frames import derive, derive_once, summarise
from gableworks.operators.ranking import exact_percentiles

SOLID_KEYS = ("bid", "part_no", "lod")
FACE_KEYS = (*SOLID_KEYS, "shell_no", "face_no")
SURFACE_CLASSES = ("roof", "wall", "floor")
BUILDING_OBJECT = "get(filter(objects, o -> o.object_id = bid), 0)"


def feature_solids(features: DataFrame, lods: tuple[str, ...] = LODS) -> DataFrame:
    """Return one row per building part and LoD, selecting ``faces`` by LoD label rather than position.

    ``attributes_json`` comes from the building at LoD 1.2 and from the part at other levels.
    """
    parts = features.selectExpr(
        "bid",
        "run_id",
        "vertices",
        f"{BUILDING_OBJECT}.attributes_json AS building_attributes",
        "posexplode(filter(objects, o -> o.object_type = 'BuildingPart')) AS (part_no, part)",
    )
    solids = parts.selectExpr(
        "*", f"inline({solids_by_lod('part.geometry', 'vertices', lods)})"
    )
    return solids.selectExpr(
        *SOLID_KEYS,
        "run_id",
        "part.object_id",
        "IF(lod = '1.2', building_attributes, part.attributes_json) AS attributes_json",
        "faces",
    )


def solid_faces(solids: DataFrame) -> DataFrame:
    """Explode solids into one row per face with its ``rings``, ``normals``, ``surface`` class and ``area``."""
    faces = derive_once(solids, shells="faces.shell_no")
    faces = faces.selectExpr("* EXCEPT (faces)", "posexplode(faces) AS (face_at, face)")
    faces = faces.selectExpr(
        "* EXCEPT (shells, face_at, face)",
        "int(face_at + 1 - array_position(shells, face.shell_no)) AS face_no",
        "face.*",
    )
    faces = derive_once(
        faces, normals=f"transform(rings, ring -> {geometry.ring_normal('ring')})"
    )
    return derive(
        faces, surface=geometry.surface_class("sem"), area=geometry.face_area("normals")
    )


def roof_faces(solids: DataFrame) -> DataFrame:
    """Return one row per roof face with its ``roof_no``, bounding box and plane.

    The plane passes through ``centre`` with gradient ``rise_x``, ``rise_y``. The gradient is null
    for vertical or zero-area faces.
    """
    roof_rings = f"filter(faces, side -> side.sem = {geometry.ROOF}).rings"
    roofs = derive_once(
        solids.selectExpr(
            "* EXCEPT (faces)", f"posexplode({roof_rings}) AS (roof_no, rings)"
        ),
        normal=geometry.ring_normal("rings[0]"),
        centre=geometry.ring_centre("rings[0]"),
        **vertex_bounds("flatten(rings)", "xy"),
    )
    gradients = {
        f"rise_{axis}": f"try_divide(-normal.{axis}, normal.z)" for axis in "xy"
    }
    return derive(roofs, **gradients).drop("normal")


def measure_solids(solids: DataFrame) -> DataFrame:
    """Add each solid's signed ``volume``, area per surface class and validation ``errors``."""
    measured = derive_once(solids, sides=geometry.with_normals("faces"))
    measured = derive_once(measured, volume=geometry.solid_volume("sides"))
    areas = {
        f"{surface}_area": total(
            f"""transform(filter(sides, side -> {geometry.surface_class("side.sem")} = '{surface}'),
                side -> {geometry.face_area("side.normals")})"""
        )
        for surface in SURFACE_CLASSES
    }
    return derive(
        measured, errors=geometry.solid_errors("sides", "volume"), **areas
    ).drop("sides")


def building_models(solids: DataFrame) -> DataFrame:
    """Sum solid measurements per building and LoD, and collect their distinct ``errors``."""
    return summarise(
        measure_solids(solids),
        ["bid", "lod", "run_id"],
        n_solids="int(count(*))",
        volume="sum(volume)",
        **{f"{surface}_area": f"sum({surface}_area)" for surface in SURFACE_CLASSES},
        errors="sort_array(array_distinct(flatten(collect_set(errors))))",
    )


def triangle_count(rings: str, normals: str) -> str:
    """Return SQL for a face's :func:`triangulate_polygons` triangle count, without triangulating it."""
    ring_counts = f"""zip_with({rings}, {normals}, (ring, normal) ->
        IF({geometry.length("normal")} > 0, size({drop_consecutive_duplicates("ring")}) + 2, 0))"""
    return f"IF({geometry.length(f'{normals}[0]')} > 0, {total(ring_counts, 'int')} - 4, 0)"


def _triangulate_rows(polygon_lists: pa.Array) -> pa.Array:
    faces, row_indices = unnest(polygon_lists)
    rings, face_indices = unnest(faces)
    vertices, ring_indices = unnest(rings)
    triangles, triangle_face_indices = triangulate(
        structs_to_matrix(vertices, "xyz"), ring_indices, face_indices
    )
    triangles_per_face = nest(
        matrix_to_lists(triangles.reshape(-1, 9)), triangle_face_indices, len(faces)
    )
    return nest(triangles_per_face, row_indices, len(polygon_lists))


def triangulate_polygons(polygons: Column | str) -> Column:
    """Triangulate each 3D polygon in an array. Each triangle is nine coordinates in millimetres."""
    return F.arrow_udf(
        with_batch_slicing(_triangulate_rows), "array<array<array<bigint>>>"
    )(polygons)


def with_triangles(faces: DataFrame) -> DataFrame:
    """Add ``triangles``, the triangle count and the unit normal to the output of :func:`solid_faces`."""
    faces = faces.withColumn("triangles", triangulate_polygons(F.array("rings"))[0])
    unit_normal = {
        f"n{axis}": f"try_divide(normals[0].{axis}, {geometry.length('normals[0]')})"
        for axis in "xyz"
    }
    return derive(faces, n_triangles="size(triangles)", **unit_normal)


def quality_report(models: DataFrame) -> DataFrame:
    """Aggregate validity and volume metrics per run and LoD, and per LoD across runs (null ``run_id``).

    A valid model's ratio is its volume divided by that of the same building's valid LoD 2.2 model.
    """
    reference_volume = "max(IF(valid AND lod = '2.2' AND volume > 0, volume, NULL)) OVER (PARTITION BY bid)"
    models = derive(models, valid="size(errors) = 0")
    models = derive(
        models, ratio=f"IF(valid, volume / {reference_volume}, NULL)"
    ).selectExpr("*", "explode(array(struct(run_id), struct(NULL AS run_id))) AS scope")
    group_keys = ["scope", "lod"]
    counts = summarise(
        models,
        group_keys,
        n_models="count(*)",
        n_valid="count_if(valid)",
        n_open="count_if(array_contains(errors, 'open_shell'))",
        valid_volume="sum(IF(valid, volume, 0D))",
        n_ratios="count(ratio)",
    )
    ratios = models.filter("ratio IS NOT NULL").selectExpr(
        *group_keys, "ratio AS value", "1 AS weight"
    )
    medians = exact_percentiles(
        ratios, group_keys, {"median_ratio": 50}, bucket_width=1e-4
    )
    return counts.join(medians, group_keys, "left").selectExpr(
        "scope.run_id", "* EXCEPT (scope)"
    )
