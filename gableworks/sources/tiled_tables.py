"""Versioned tables that support overwriting individual tiles.

Each version stores the rows of the tiles it changed, plus a manifest that maps every tile to the
version holding its current rows. An update therefore rewrites only the affected tiles and is atomic.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gableworks.operators.footprints import TILE_KEYS
from gableworks.sources.editions import (
    get_latest_version,
    cluster_for_write,
    commit_version,
    new_version_path,
    read_dataset,
    read_datasets,
    write_dataset,
)

_MANIFEST_COLUMNS = [*TILE_KEYS, "edition"]


def load_tiles(spark: SparkSession, location: str) -> DataFrame:
    """Read the current rows of all tiles. Only the referenced version names are collected to the driver."""
    latest_path = get_latest_version(location)
    manifest = read_dataset(spark, f"{latest_path}/directory")
    versions = {
        posixpath.basename(latest_path),
        *(name for (name,) in manifest.select("edition").distinct().collect()),
    }
    df = read_datasets(spark, [f"{location}/{name}/rows" for name in sorted(versions)])
    return df.join(manifest, _MANIFEST_COLUMNS, "left_semi").drop("edition")


def save_tiles(
    df: DataFrame,
    location: str,
    only: DataFrame | None = None,
    facts: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Overwrite the whole table, or just the tiles listed in ``only``, with ``df`` and return the updated table."""
    spark = df.sparkSession
    version_path = new_version_path(location)
    versioned_df = df.withColumn("edition", F.lit(posixpath.basename(version_path)))
    manifest = (
        write_dataset(
            cluster_for_write(versioned_df, TILE_KEYS), f"{version_path}/rows"
        )
        .select(*_MANIFEST_COLUMNS)
        .distinct()
    )
    if only is not None:
        previous_manifest = read_dataset(
            spark, f"{get_latest_version(location)}/directory"
        )
        manifest = manifest.unionByName(
            previous_manifest.join(only, list(TILE_KEYS), "left_anti")
        )
    write_dataset(manifest, f"{version_path}/directory")
    commit_version(version_path, facts)
    return load_tiles(spark, location)
