"""Z-order clustered tables that support file pruning for bounding box queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gableworks.functions.basics import XY_BOUNDS, merged_bounds
from gableworks.operators.frames import summarise, task_count
from gableworks.sources.editions import (
    get_latest_version,
    commit_version,
    new_version_path,
    read_dataset_schema,
    write_dataset,
)

ROWS_PER_FILE = 250_000
MAX_LISTED_FILES = 10_000


def write_clustered(
    df: DataFrame, location: str, tie_break: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write rows in ``zkey`` order, record each file's bounds, and return a scan of the rows.

    The ``tie_break`` column lets a skewed key be split across several files.
    """
    version_path = new_version_path(location)
    partitioned_df = df.repartitionByRange(
        task_count(df.sparkSession), "zkey", tie_break
    )
    written_df = write_dataset(
        partitioned_df.sortWithinPartitions("zkey"),
        f"{version_path}/rows",
        maxRecordsPerFile=rows_per_file,
    )
    file_stats_df = summarise(
        written_df.selectExpr("_metadata.file_name", "zkey", *XY_BOUNDS),
        ["file_name"],
        n_rows="count(*)",
        min_zkey="min(zkey)",
        max_zkey="max(zkey)",
        **merged_bounds(XY_BOUNDS),
    )
    write_dataset(file_stats_df, f"{version_path}/files")
    commit_version(version_path)
    return written_df


def read_rows_in_bbox(
    spark: SparkSession,
    location: str,
    bbox_mm: tuple[int, int, int, int],
    named_files: int = MAX_LISTED_FILES,
) -> DataFrame:
    """Return the rows whose envelope intersects the bounding box ``(west, south, east, north)``.

    Only intersecting files are opened, and only their names are collected to the driver. If more than
    ``named_files`` match, the whole folder is scanned and Parquet footer statistics skip the other files.
    """
    west, south, east, north = map(int, bbox_mm)
    intersects_bbox = f"min_x_mm <= {east} AND max_x_mm >= {west} AND min_y_mm <= {north} AND max_y_mm >= {south}"
    version_path = get_latest_version(location)
    file_names = (
        spark.read.parquet(f"{version_path}/files")
        .filter(intersects_bbox)
        .select("file_name")
        .take(named_files + 1)
    )
    paths = (
        [f"{version_path}/rows/{name}" for (name,) in file_names]
        if len(file_names) <= named_files
        else [f"{version_path}/rows"]
    )
    schema = read_dataset_schema(f"{version_path}/rows")
    df = (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema)
    )
    return df.filter(intersects_bbox)
