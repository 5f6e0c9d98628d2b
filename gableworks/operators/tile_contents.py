"""Prepare 3D tile content: meshes with colours and outlines, complete features, and instances."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gableworks.functions import cityjson
from gableworks.functions.basics import XYZ_BOUNDS, rotate_ring, to_mm, vertex_bounds
from gableworks.functions.projection import NATIONAL_GRID
from gableworks.kernels.batches import with_batch_slicing, nest, unnest
from gableworks.operators.frames import derive, derive_once, alias_expressions
from gableworks.operators.models import BUILDING_OBJECT, triangulate_polygons
from gableworks.operators.quadtree import side_mm

MAX_INSTANCE_COORDINATE = 10_000_000


def with_bounds(
    items: DataFrame, vertices_expr: str = "flatten(flatten(polygons))"
) -> DataFrame:
    """Add the six bounding box columns for each item's vertices."""
    items = derive_once(items, _corners=vertices_expr)
    return derive(items, **vertex_bounds("_corners")).drop("_corners")


def with_mesh(items: DataFrame, outlines: bool) -> DataFrame:
    """Triangulate each item's ``polygons`` into ``triangles``, and optionally add ``outlines``.

    Outlines are the deduplicated ring edges, each stored as six coordinates in millimetres.
    """
    if outlines:
        edges = f"""flatten(transform(flatten(polygons), ring -> zip_with(ring, {rotate_ring("ring")},
            (p, q) -> CASE WHEN p < q THEN concat_ws(' ', p.x, p.y, p.z, q.x, q.y, q.z)
                           WHEN q < p THEN concat_ws(' ', q.x, q.y, q.z, p.x, p.y, p.z) END)))"""
        distinct_edges = f"array_compact(array_distinct({edges}))"
        items = derive_once(
            items,
            outlines=f"transform({distinct_edges}, edge -> CAST(split(edge, ' ') AS array<bigint>))",
        )
    return items.withColumn("triangles", triangulate_polygons("polygons"))


def _to_degrees(shape_lists: pa.Array) -> pa.Array:
    shapes, row_indices = unnest(shape_lists)
    values, shape_indices = unnest(shapes)
    x, y, z = values.to_numpy().reshape(-1, 3).T / 1000
    geo_coords = np.column_stack([*np.degrees(NATIONAL_GRID.unproject(x, y)), z])
    return nest(
        nest(geo_coords.ravel(), shape_indices, len(shapes)),
        row_indices,
        len(shape_lists),
    )


def with_geographic_coordinates(meshes: DataFrame) -> DataFrame:
    """Add WGS84 (longitude, latitude, height) triangles and outlines. The meshes must have ``outlines``."""
    to_wgs84 = F.arrow_udf(with_batch_slicing(_to_degrees), "array<array<double>>")
    return meshes.withColumns(
        {
            "triangles_wgs84": to_wgs84(F.flatten("triangles")),
            "outlines_wgs84": to_wgs84("outlines"),
        }
    )


def feature_items(
    features: DataFrame, object_types: Sequence[str], attributes: Mapping[str, str]
) -> DataFrame:
    """Filter each feature's objects to ``object_types``, and add bounds and typed ``attributes``.

    Features whose selected objects reference no vertices are dropped. ``polygons`` holds the faces to render.
    """
    selected_objects = F.filter(
        "objects", lambda obj: obj.object_type.isin(list(object_types))
    )
    items = derive_once(
        derive_once(features, own=BUILDING_OBJECT),
        parsed="try_parse_json(own.attributes_json)",
    )
    items = items.withColumn("objects", selected_objects)
    items = with_bounds(
        items, cityjson.referenced_vertices(cityjson.concat_boundaries("objects"))
    )
    attribute_exprs = {
        name: cityjson.get_attribute("own", "parsed", name, dtype)
        for name, dtype in attributes.items()
    }
    return items.filter("min_x_mm IS NOT NULL").selectExpr(
        "bid",
        *alias_expressions(attribute_exprs | {"identificatie": "bid"}),
        *XYZ_BOUNDS,
        "scale",
        "translate",
        f"{cityjson.feature_to_json()} AS feature_json",
        f"flatten(transform(objects, item -> {cityjson.highest_lod_faces('item.geometry', 'vertices')})) AS polygons",
    )


def validate_instances(instances: DataFrame) -> DataFrame:
    """Add a ``verdict`` column. A valid instance has in-range coordinates and a non-empty model URI."""
    in_bounds = " AND ".join(
        f"abs({axis}) < {MAX_INSTANCE_COORDINATE}" for axis in "xy"
    )
    verdict = f"""CASE WHEN ({in_bounds}) IS NOT TRUE THEN 'bad_position'
        WHEN coalesce(model_uri, '') = '' THEN 'no_model' ELSE 'ok' END"""
    return derive(instances, verdict=verdict)


def instance_items(instances: DataFrame) -> DataFrame:
    """Convert valid instances to point items, filling a null height, size or rotation with its default."""
    with_defaults = derive(
        instances,
        z="coalesce(z, 0D)",
        size_factor="coalesce(size_factor, 1D)",
        rotation="coalesce(rotation, 0D)",
    )
    return derive(
        with_defaults, **{name: f"coalesce({to_mm(name[4])}, 0)" for name in XYZ_BOUNDS}
    )


def with_leaf_offsets(items: DataFrame) -> DataFrame:
    """Add ``dx_mm`` and ``dy_mm``, each point item's offset from the centre of its quadtree leaf."""
    offsets = {
        f"d{axis}_mm": f"min_{axis}_mm - (2 * t{axis} + 1) * {side_mm()} DIV 2"
        for axis in "xy"
    }
    return derive(items, **offsets)
