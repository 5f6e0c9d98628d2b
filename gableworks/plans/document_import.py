"""Import a merged CityJSON document of any size into the city object table, staging it as JSON Lines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gableworks.functions.basics import XYZ_BOUNDS
from gableworks.functions.cityjson import feature_to_json
from gableworks.operators.documents import HEADER_TEXT, split_documents
from gableworks.operators.features import (
    HEADER_COLUMNS,
    OBJECT_COLUMNS,
    feature_objects,
    with_vertices,
)
from gableworks.operators.frames import (
    filter_valid,
    derive,
    top_n_per_key,
    run_concurrently,
    union_by_name,
)
from gableworks.sources.city_files import read_documents, scan_feature_lines
from gableworks.sources.editions import (
    commit_version,
    new_version_path,
    quarantine_invalid_rows,
    save_table,
)
from gableworks.sources.storage import RANGE_BYTES
from gableworks.sources.text_files import (
    format_file_path,
    to_line_fragments,
    build_write_plan,
)
from gableworks.sources.workspace import (
    materialise,
    resolve_output_folder,
    qualify_path,
    with_temp_table_cleanup,
)

TARGET_FILE_BYTES = 128 << 20

_STATS_COLUMNS = ("n_geometries", "n_corners", *XYZ_BOUNDS)


@with_temp_table_cleanup
def export_feature_lines(
    spark: SparkSession,
    location: str,
    output: str,
    file_bytes: int = TARGET_FILE_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Split a document into JSON Lines files of about ``file_bytes``, and return the ``file_path`` of each.

    Each file contains the document header followed by one feature per line. An invalid document, rejected
    features and objects unreachable from any root object are quarantined.
    """
    document = spark.range(1).select(
        F.col("id").alias("tile_id"),
        F.lit(qualify_path(spark, location)).alias("file_path"),
    )
    split = split_documents(read_documents(document, range_bytes))
    features, _ = run_concurrently(
        spark,
        lambda: materialise(
            split.features.selectExpr(
                "bid", *HEADER_COLUMNS, f"{feature_to_json()} AS text"
            ),
            "split-features",
        ),
        lambda: quarantine_invalid_rows(split.rejected, output, "documents"),
    )
    n_files = math.ceil(
        features.selectExpr("coalesce(sum(octet_length(text)), 1)").first()[0]
        / file_bytes
    )
    features = derive(features, part=f"pmod(xxhash64(bid), {n_files})")
    version_path = new_version_path(f"{output}/features")
    file_path = format_file_path(version_path, "part_%d.city.jsonl", "part")
    headers = to_line_fragments(
        features.select("part", *HEADER_COLUMNS).distinct(), file_path, HEADER_TEXT
    )
    written_files = materialise(
        build_write_plan(
            union_by_name(
                headers,
                to_line_fragments(
                    features, file_path, "text", section="1", order="bid"
                ),
            )
        ),
        "written",
    )
    commit_version(version_path)
    return written_files.selectExpr("location AS file_path")


@with_temp_table_cleanup
def load_feature_lines(
    paths: DataFrame, output: str | None = None, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Overwrite the city object table with the contents of the JSON Lines files listed in ``file_path``.

    Objects are deduplicated by ``object_id``, keeping the one with the lowest feature ID. Invalid files and
    lines are quarantined. Returns the written rows, with each object's feature ID, counts and bounds.
    """
    spark = paths.sparkSession
    output = resolve_output_folder(spark, output, "lines-import")
    parsed_lines = materialise(scan_feature_lines(paths, range_bytes), "feature-lines")
    objects = feature_objects(
        with_vertices(
            derive(filter_valid(parsed_lines), n_feature_vertices="size(stored)")
        )
    )
    objects = top_n_per_key(
        objects, ["object_id"], "bid, file_path, offset"
    ).selectExpr(
        *OBJECT_COLUMNS,
        "string(NULL) AS geombuilding",
        "bid",
        "n_feature_vertices",
        *_STATS_COLUMNS,
    )
    table, _ = run_concurrently(
        spark,
        lambda: save_table(objects, f"{output}/city_objects"),
        lambda: quarantine_invalid_rows(
            parsed_lines.select("file_path", "offset", "verdict"),
            output,
            "feature_lines",
        ),
    )
    return table.select(
        "object_id",
        "bid",
        "n_feature_vertices",
        *OBJECT_COLUMNS[1:3],
        *_STATS_COLUMNS,
        *OBJECT_COLUMNS[3:],
    )


@with_temp_table_cleanup
def import_document(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Import the document at ``location`` by running :func:`export_feature_lines`, then :func:`load_feature_lines`."""
    output = resolve_output_folder(spark, output, "document-import")
    return load_feature_lines(export_feature_lines(spark, location, output), output)
