"""Read exported 3D Tiles the way a viewer does, to audit the published output."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gableworks.kernels.tile_payloads import decode_mesh_tile
from gableworks.operators.frames import repartition_evenly
from gableworks.operators.quadtree import NODE_KEYS
from gableworks.sources.editions import get_latest_version
from gableworks.sources.files import read_bytes
from gableworks.sources.text_files import read_text_files
from gableworks.sources.viewer_tiles import ROOT_FILE, format_node_name

GEOCENTRIC_BOUNDS = ("min_x", "min_y", "min_z", "max_x", "max_y", "max_z")

_TILE_SET_SCHEMA = (
    "root struct<children: array<struct<contents: array<struct<uri: string>>>>>"
)


def find_reachable_files(spark: SparkSession, version_path: str) -> DataFrame:
    """Return the ``uri`` and leaf keys of each content file that is reachable from the root file.

    A node's ancestors can be derived from its name, so one join checks every link on every path.
    """
    children = f"from_json(text, '{_TILE_SET_SCHEMA}').root.children"
    links = read_text_files(spark, version_path, "*.json", whole=True).selectExpr(
        "substring_index(location, '/', -1) AS parent",
        f"explode(flatten(array_compact({children}.contents)).uri) AS child",
    )
    files = links.where("NOT endswith(child, '.json')").selectExpr(
        "child AS uri", "split(child, '_') AS name"
    )
    files = files.selectExpr(
        "uri", "int(name[0]) AS level", "bigint(name[1]) AS tx", "bigint(name[2]) AS ty"
    )

    def format_ancestor_uri(levels_up: str) -> str:
        return f"concat({format_node_name(f'level - ({levels_up})', f'shiftright(tx, {levels_up})', f'shiftright(ty, {levels_up})')}, '.json')"

    required_links = (
        files.distinct()
        .selectExpr("*", "explode(sequence(0, level)) AS up")
        .selectExpr(
            *files.columns,
            f"IF(up = level, '{ROOT_FILE}', {format_ancestor_uri('up + 1')}) AS parent",
            f"IF(up = 0, uri, {format_ancestor_uri('up')}) AS child",
        )
    )
    link_counts = (
        required_links.join(links, ["parent", "child"], "left_semi")
        .groupBy(*files.columns)
        .count()
    )
    return link_counts.where("count = level + 1").drop("count")


def scan_meshes(
    spark: SparkSession, location: str, attributes: Mapping[str, str]
) -> DataFrame:
    """Compute per-item mesh metrics from the glTF files of the latest tile set at ``location``.

    Each row has the item's leaf keys, the declared ``attributes``, the ``shown_color`` of its first triangle,
    ``n_triangles``, ``n_outline_edges`` and the bounding box of its vertices in geocentric metres.
    """
    version_path = get_latest_version(location)
    metric_types = {
        "shown_color": "string",
        "n_triangles": "bigint",
        "n_outline_edges": "bigint",
    }
    column_types = {
        "level": "int",
        "tx": "bigint",
        "ty": "bigint",
        **attributes,
        **metric_types,
    }
    column_types |= dict.fromkeys(GEOCENTRIC_BOUNDS, "double")
    schema = StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
    )
    arrow_schema = to_arrow_schema(schema)

    def scan_file(file: dict) -> pa.RecordBatch:
        mesh = decode_mesh_tile(read_bytes(f"{version_path}/{file['uri']}"))
        item_indices, offsets, counts = np.unique(
            mesh.triangle_items, return_index=True, return_counts=True
        )
        bounds = [
            ufunc.reduceat(ufunc.reduce(mesh.triangles, axis=1), offsets)
            for ufunc in (np.minimum, np.maximum)
        ]
        columns = {
            **{name: np.full(len(item_indices), file[name]) for name in NODE_KEYS},
            **{name: mesh.attributes[name].take(item_indices) for name in attributes},
            "shown_color": [
                f"#{bytes(colour).hex()}" for colour in mesh.colours[offsets].tolist()
            ],
            "n_triangles": counts,
            "n_outline_edges": np.bincount(
                mesh.outline_items, minlength=item_indices[-1] + 1
            )[item_indices],
            **dict(zip(GEOCENTRIC_BOUNDS, np.hstack(bounds).T)),
        }
        return pa.record_batch(columns).cast(arrow_schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (scan_file(file) for batch in batches for file in batch.to_pylist())

    return repartition_evenly(
        find_reachable_files(spark, version_path), "uri"
    ).mapInArrow(scan_partition, schema)
