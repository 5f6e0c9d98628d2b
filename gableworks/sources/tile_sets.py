"""Tile set storage. The leaf contents and the quadtree index are committed together as one version."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from gableworks.operators.quadtree import NODE_KEYS, tree_nodes
from gableworks.sources.editions import commit_version, new_version_path, write_dataset


class TileSet(NamedTuple):
    """A saved tile set: one row per item in ``contents`` and one per node in ``index``."""

    contents: DataFrame
    index: DataFrame


def save_tile_set(tiled_items: DataFrame, location: str) -> TileSet:
    """Write items already clustered by leaf, index the written rows, and commit both as a new version."""
    version_path = new_version_path(location)
    contents = write_dataset(tiled_items, f"{version_path}/contents")
    index = write_dataset(
        tree_nodes(contents).sortWithinPartitions(*NODE_KEYS), f"{version_path}/index"
    )
    commit_version(version_path)
    return TileSet(contents, index)
