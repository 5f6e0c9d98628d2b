"""Versioned outputs, where each version is a full snapshot.

Every write goes to a new version folder (``edition-*``) under the output location and ends with a
commit marker. Readers use the latest committed version. A rerun therefore never duplicates rows,
an interrupted write leaves the previous version readable, and nothing is ever deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gableworks.sources.files import exists, list_names, read_bytes, write_text

COMMIT_MARKER = "_COMPLETE"
_SCHEMA_FILE = "_SCHEMA"
_VERSION_PATTERN = re.compile(r"edition-(\d{6})-[0-9a-f]{8}")
_DELTA_ENCODED_COLUMN_SETS = (
    {"x_mm", "y_mm"},
    {"cx", "cy", "z_max_mm"},
    {"cx", "cy", "heights"},
)
_DELTA_ENCODING_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#bid": "true",
    "parquet.enable.dictionary#source_name": "true",
    # Scans are split by bytes and files. These rows are tiny, so cap rows per file to keep reads parallel.
    "maxRecordsPerFile": "500000",
}


def _list_versions(location: str) -> list[re.Match]:
    return [
        match
        for name in list_names(location)
        if (match := _VERSION_PATTERN.fullmatch(name))
    ]


def new_version_path(location: str) -> str:
    """Return a path for the next version. Readers ignore it until it is committed."""
    next_version = 1 + max(
        (int(match[1]) for match in _list_versions(location)), default=0
    )
    return f"{location}/edition-{next_version:06d}-{uuid.uuid4().hex[:8]}"


def commit_version(
    version_path: str, metadata: Mapping[str, Any] | None = None
) -> None:
    """Write the commit marker, making the version and its ``metadata`` visible atomically."""
    write_text(f"{version_path}/{COMMIT_MARKER}", json.dumps(metadata or {}))


def list_committed_versions(location: str) -> list[str]:
    """Return the paths of all committed versions, oldest first."""
    version_paths = [f"{location}/{match[0]}" for match in _list_versions(location)]
    return [path for path in version_paths if exists(f"{path}/{COMMIT_MARKER}")]


def get_latest_version(location: str) -> str:
    """Return the path of the latest committed version."""
    version_paths = list_committed_versions(location)
    if not version_paths:
        raise FileNotFoundError(f"{location} is missing or was never completed")
    return version_paths[-1]


def read_version_metadata(version_path: str) -> dict[str, Any]:
    """Read the metadata stored in a version's commit marker."""
    return json.loads(read_bytes(f"{version_path}/{COMMIT_MARKER}"))


def get_parquet_options(df: DataFrame) -> dict[str, str]:
    """Return Parquet write options. Points and raster cells are delta encoded, as consecutive values are close."""
    return (
        _DELTA_ENCODING_OPTIONS
        if any(cols <= set(df.columns) for cols in _DELTA_ENCODED_COLUMN_SETS)
        else {}
    )


def write_dataset(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: Any
) -> DataFrame:
    """Write one Parquet dataset of a version, with a schema sidecar file, and return a scan of it."""
    df.write.options(**get_parquet_options(df) | options).partitionBy(
        *partition_by
    ).parquet(folder)
    write_text(f"{folder}/{_SCHEMA_FILE}", df.schema.json())
    return read_dataset(df.sparkSession, folder)


def read_dataset_schema(folder: str) -> StructType:
    """Read the schema saved by :func:`write_dataset`, which is available even for an empty dataset."""
    return StructType.fromJson(json.loads(read_bytes(f"{folder}/{_SCHEMA_FILE}")))


def read_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset written by :func:`write_dataset`."""
    schema = read_dataset_schema(folder)
    return (
        spark.read.schema(schema)
        .parquet(folder)
        .selectExpr(*map("`{}`".format, schema.names))
    )


def read_datasets(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read several unpartitioned datasets with the same schema into one DataFrame."""
    return spark.read.schema(read_dataset_schema(folders[0])).parquet(*folders)


def cluster_for_write(
    df: DataFrame, cluster_cols: Sequence[str], sort_cols: Sequence[str] = ()
) -> DataFrame:
    """Rebalance and sort rows so that a small group is written to one file and a skewed one is split."""
    return df.hint("rebalance", *cluster_cols).sortWithinPartitions(
        *cluster_cols, *sort_cols
    )


def save_table(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    metadata: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Write and commit ``df`` as the next version of a table, and return a scan of it."""
    version_path = new_version_path(location)
    written_df = write_dataset(df, version_path, partition_by)
    commit_version(version_path, metadata)
    return written_df


def load_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest committed version of a table written by :func:`save_table`."""
    return read_dataset(spark, get_latest_version(location))


def quarantine_invalid_rows(
    validated_df: DataFrame, output: str, name: str
) -> DataFrame:
    """Save rows whose ``verdict`` is not ``ok`` to a quarantine table under ``output`` for inspection."""
    return save_table(
        validated_df.filter("verdict != 'ok'"), f"{output}/quarantine/{name}"
    )
