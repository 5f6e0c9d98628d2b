"""Export tile sets in the OGC 3D Tiles 1.1 format, ready to be served to a globe viewer.

Tasks write the leaf content files. Each inner node gets its own small tile set file that references
its children, so the tree is never collected on one machine.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gableworks.functions.basics import XY_BOUNDS
from gableworks.functions.projection import NATIONAL_GRID, to_geocentric
from gableworks.kernels.batches import structs_to_matrix, unnest
from gableworks.kernels.tile_payloads import (
    Mesh,
    encode_instanced_tile,
    encode_mesh_tile,
)
from gableworks.operators.frames import derive, summarise
from gableworks.operators.quadtree import NODE_KEYS, side_mm
from gableworks.sources.editions import commit_version, new_version_path
from gableworks.sources.files import write_file, write_text
from gableworks.sources.text_files import format_file_path, fragments, write_text_files
from gableworks.sources.tile_sets import TileSet
from gableworks.sources.workspace import materialise

ROOT_FILE = "tileset.json"
ITEMS_PER_FILE = 20_000
# Files store 32-bit offsets from their centre, which have millimetre precision within a square this wide.
_MAX_FILE_EXTENT_MM = 32_768_000
# Pad bounding regions to cover that rounding error. A radian of longitude is at least 3,000 km up to 60° north.
_BOUNDS_PADDING_METRES = 0.01

_EMPTY_TILE_SET = {
    "asset": {"version": "1.1"},
    "geometricError": 0,
    "root": {
        "boundingVolume": {"region": [0] * 6},
        "geometricError": 0,
        "refine": "ADD",
    },
}

Encoder = Callable[[pa.RecordBatch], bytes]


def _to_geocentric(coords_mm: np.ndarray, geoid_height: float) -> np.ndarray:
    x, y, z = coords_mm.reshape(-1, 3).T / 1000
    return to_geocentric(*NATIONAL_GRID.unproject(x, y), z + geoid_height)


def _encode_meshes(
    items: pa.RecordBatch, attributes: Sequence[str], geoid_height: float
) -> bytes:
    faces, face_to_item = unnest(items["triangles"])
    triangles, triangle_to_face = unnest(faces)
    colours = np.array(
        [
            list(bytes.fromhex(colour[1:]))
            for colour in items["colors"].flatten().to_pylist()
        ]
    )
    outlines = np.empty(0)
    edge_to_item = np.empty(0, int)
    if "outlines" in items.schema.names:
        edges, edge_to_item = unnest(items["outlines"])
        outlines = edges.flatten().to_numpy()
    mesh = Mesh(
        _to_geocentric(triangles.flatten().to_numpy(), geoid_height).reshape(-1, 3, 3),
        colours[triangle_to_face],
        face_to_item[triangle_to_face],
        _to_geocentric(outlines, geoid_height).reshape(-1, 2, 3),
        edge_to_item,
        {name: items[name] for name in attributes},
    )
    return encode_mesh_tile(mesh)


def _encode_instances(
    items: pa.RecordBatch, attributes: Sequence[str], geoid_height: float
) -> bytes:
    """Encode model instances as an i3dm tile.

    Rotation is clockwise from grid north, seen from above. A non-finite scale or rotation is treated as missing.
    """
    coords_mm = structs_to_matrix(items, ["min_x_mm", "min_y_mm", "min_z_mm"])
    transforms = structs_to_matrix(items, ["size_factor", "rotation"])
    scale, rotation_deg = np.where(np.isfinite(transforms), transforms, (1, 0)).T
    positions = _to_geocentric(coords_mm, geoid_height)

    def to_unit_vectors(bearing: np.ndarray) -> np.ndarray:
        step = np.column_stack(
            [np.sin(bearing), np.cos(bearing), np.zeros(len(bearing))]
        )
        direction = _to_geocentric(coords_mm + 1000 * step, geoid_height) - positions
        return direction / np.linalg.norm(direction, axis=1, keepdims=True)

    feature_table = {
        "POSITION": positions,
        "NORMAL_UP": to_unit_vectors(np.radians(rotation_deg)),
        "NORMAL_RIGHT": to_unit_vectors(np.radians(rotation_deg + 90)),
        "SCALE": scale,
    }
    return encode_instanced_tile(
        items["model_uri"][0].as_py(),
        feature_table,
        items.select(list(attributes)).to_pydict(),
    )


def format_node_name(level: str = "level", tx: str = "tx", ty: str = "ty") -> str:
    """Return a SQL expression for the base name of a node's files."""
    return f"concat_ws('_', {level}, {tx}, {ty})"


def _write_tree(
    index: DataFrame, files: DataFrame, folder: str, geoid_height: float
) -> None:
    """Write one tile set file per inner node, and the root file for the level 0 nodes."""
    # A bounding box reaches its maximum latitude at the point nearest the central meridian.
    eastings = (
        "min_x_mm",
        "max_x_mm",
        f"greatest(min_x_mm, least(max_x_mm, {NATIONAL_GRID.false_easting * 1000}D))",
    )
    points = [
        (f"{x} / 1000", f"{y} / 1000")
        for x in eastings
        for y in ("min_y_mm", "max_y_mm")
    ]
    lon_lat_exprs = [
        ", ".join(unproject(*point) for point in points)
        for unproject in (NATIONAL_GRID.longitude, NATIONAL_GRID.latitude)
    ]
    padding = {"least": -_BOUNDS_PADDING_METRES, "greatest": _BOUNDS_PADDING_METRES}
    region = [
        f"radians({func}({values})) + {padding[func] / 3e6}D"
        for func in padding
        for values in lon_lat_exprs
    ]
    region += [
        f"{bound}_z_mm / 1000 + {geoid_height + padding[func]}D"
        for bound, func in zip(("min", "max"), padding)
    ]
    tile = f"""struct(
        struct(array({", ".join(region)}) AS region) AS boundingVolume,
        IF(is_leaf, 0D, {side_mm()} / 4000) AS geometricError,
        IF(is_leaf, contents, array(struct(concat({format_node_name()}, '.json') AS uri))) AS contents)"""
    parent = f"concat({format_node_name('level - 1', 'shiftright(tx, 1)', 'shiftright(ty, 1)')}, '.json')"
    contents = summarise(
        files, NODE_KEYS, contents="sort_array(collect_list(struct(uri)))"
    )
    tiles = index.join(contents, list(NODE_KEYS), "left").selectExpr(
        f"IF(level = 0, '{ROOT_FILE}', {parent}) AS parent",
        f"{side_mm()} / 2000 AS error",
        f"{tile} AS tile",
    )
    region_aggs = enumerate(("min", "min", "max", "max", "min", "max"))
    parent_nodes = summarise(
        tiles,
        ["parent", "error"],
        children="sort_array(collect_list(tile))",
        region=f"array({', '.join(f'{func}(tile.boundingVolume.region[{i}])' for i, func in region_aggs)})",
    )
    document = """to_json(struct(struct('1.1' AS version) AS asset, error AS geometricError,
        struct(struct(region) AS boundingVolume, error AS geometricError, 'ADD' AS refine, children) AS root),
        map('ignoreNullFields', 'true'))"""
    write_text_files(
        fragments(parent_nodes, format_file_path(folder, "%s", "parent"), document)
    )


def _export_tiles(
    tiles: TileSet,
    location: str,
    suffix_expr: str,
    encode: Encoder,
    keys: Sequence[str],
    geoid_height: float,
) -> DataFrame:
    """Write the leaf contents and the tree. A leaf that is too wide or has too many items is split across files."""
    version_path = new_version_path(location)

    def write_content_file(items: pa.Table) -> pa.Table:
        content = encode(
            items.sort_by([(key, "ascending") for key in keys])
            .combine_chunks()
            .to_batches()[0]
        )
        write_file(f"{version_path}/{items['uri'][0]}", [content])
        file_info = items.select([*NODE_KEYS, "uri"]).slice(0, 1)
        return file_info.append_column("n_items", [[len(items)]]).append_column(
            "n_bytes", [[len(content)]]
        )

    shard = f"pmod(xxhash64({', '.join(keys)}), ceil(n_items / {ITEMS_PER_FILE}))"
    items = tiles.contents.join(
        tiles.index.select(*NODE_KEYS, "n_items"), list(NODE_KEYS)
    )
    grid_cell = ", ".join(
        f"pmod(min_{axis}_mm + max_{axis}_mm, 2 * {side_mm()}) DIV {2 * _MAX_FILE_EXTENT_MM}"
        for axis in "xy"
    )
    items = derive(
        items,
        uri=f"concat(concat_ws('_', {format_node_name()}, {grid_cell}, {shard}), {suffix_expr})",
    )
    files = items.groupBy("uri").applyInArrow(
        write_content_file,
        "level int, tx bigint, ty bigint, uri string, n_items bigint, n_bytes bigint",
    )
    files = materialise(files, "tile-files")
    write_text(f"{version_path}/{ROOT_FILE}", json.dumps(_EMPTY_TILE_SET))
    _write_tree(tiles.index, files, version_path, geoid_height)
    commit_version(version_path)
    return files


def export_meshes(
    tiles: TileSet, location: str, attributes: Sequence[str], geoid_height: float = 0.0
) -> DataFrame:
    """Export a mesh tile set as glTF and list the written files. ``attributes`` must uniquely identify an item.

    ``geoid_height`` is added to all heights above sea level to convert them to ellipsoidal heights.
    """
    export_columns = {
        *NODE_KEYS,
        *XY_BOUNDS,
        *attributes,
        "triangles",
        "colors",
        "outlines",
    }
    contents = tiles.contents.drop(
        *(name for name in tiles.contents.columns if name not in export_columns)
    )
    visible_tiles = tiles._replace(
        contents=contents.filter("size(flatten(triangles)) > 0")
    )
    encode = partial(_encode_meshes, attributes=attributes, geoid_height=geoid_height)
    return _export_tiles(
        visible_tiles, location, "'.glb'", encode, attributes, geoid_height
    )


def export_instances(
    tiles: TileSet, location: str, attributes: Sequence[str], geoid_height: float = 0.0
) -> DataFrame:
    """Export a tile set of instances as i3dm, with one model per file. See :func:`export_meshes`."""
    encode = partial(
        _encode_instances, attributes=attributes, geoid_height=geoid_height
    )
    return _export_tiles(
        tiles,
        location,
        "concat('_', md5(model_uri), '.i3dm')",
        encode,
        attributes,
        geoid_height,
    )
