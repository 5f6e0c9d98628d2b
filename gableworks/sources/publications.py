"""Publish runs under a storage prefix, each in a folder that can be replaced independently.

A ``run_<id>`` folder contains the merged document, the header, and the features as JSON Lines files
of bounded size. Its commit marker lists the checksums of all these files. The marker is truncated before
the first file is replaced and written after the last, so readers can detect a partially written folder.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gableworks.operators.documents import merge_documents
from gableworks.operators.frames import (
    repartition_evenly,
    derive,
    union_by_name,
    summarise,
)
from gableworks.sources.city_files import DOCUMENT_FILE, HEADER_FILE
from gableworks.sources.editions import COMMIT_MARKER
from gableworks.sources.files import (
    is_file,
    list_names,
    tap_chunks,
    read_bytes,
    read_chunks,
)
from gableworks.sources.text_files import (
    format_file_path,
    fragments,
    to_line_fragments,
    read_text_files,
    write_text_files,
    build_write_plan,
)
from gableworks.sources.workspace import materialise

FEATURE_FILE_BYTES = 64 << 20

_FEATURE_FILE_SUFFIX = ".city.jsonl"
_OBJECTS_KEY = b'"CityObjects"'


def publish_runs(
    features: DataFrame,
    runs: DataFrame,
    prefix: str,
    file_bytes: int = FEATURE_FILE_BYTES,
) -> None:
    """Write a folder for each run in ``features``, leaving other folders untouched.

    A large run's feature files are written in parallel. Stale feature files from an earlier, larger
    publication are truncated.
    """

    def build_run_path(pattern: str, *columns: str) -> Column:
        return format_file_path(prefix, f"run_%d/{pattern}", "run_id", *columns)

    @F.arrow_udf("array<string>")
    def list_names_udf(folders: pa.Array) -> pa.Array:
        return pa.array(map(list_names, folders.to_pylist()), pa.list_(pa.string()))

    file_counts = summarise(
        features,
        ["run_id"],
        n_files=f"ceil(sum(octet_length(feature_json)) / {file_bytes})",
    )
    folders = materialise(
        file_counts.withColumn("earlier", list_names_udf(build_run_path(""))),
        "run-folders",
    )
    write_text_files(fragments(folders, build_run_path(COMMIT_MARKER), "''"))

    existing_files = folders.selectExpr("run_id", "explode(earlier) AS name").filter(
        F.col("name").endswith(_FEATURE_FILE_SUFFIX)
    )
    sharded = derive(
        features.join(folders.drop("earlier"), "run_id"),
        number="pmod(xxhash64(bid), n_files)",
    )
    # Raw line breaks cannot occur inside JSON strings, so it is safe to replace them with spaces.
    line_expr = r"trim(translate(feature_json, '\n\r', '  '))"
    checksums = build_write_plan(
        union_by_name(
            fragments(existing_files, build_run_path("%s", "name"), "''"),
            to_line_fragments(
                sharded,
                build_run_path(f"features-%05d{_FEATURE_FILE_SUFFIX}", "number"),
                line_expr,
                order="bid",
            ),
            merge_documents(
                features, ["run_id"], build_run_path(DOCUMENT_FILE)
            ).fragments,
            fragments(
                runs.join(folders, "run_id", "left_semi"),
                build_run_path(HEADER_FILE),
                "header_json",
            ),
        )
    )
    checksums = derive(checksums, name="substring_index(location, '/', -1)")
    marker_path = F.regexp_replace("location", "[^/]+$", COMMIT_MARKER)
    write_text_files(
        to_line_fragments(
            checksums, marker_path, "concat(sha256, '  ', name)", order="name"
        )
    )


def count_city_objects(chunks: Iterable[bytes]) -> int:
    """Count the members of ``CityObjects`` in a compact JSON document without loading it all into memory."""
    count = 0
    depth = 0
    in_string = False
    in_objects = False
    tail = b""
    pending_escape = b""
    for chunk in chunks:
        text = re.sub(rb"\\.", b"__", pending_escape + chunk)
        text, pending_escape = (
            (text[:-1], b"\\") if text.endswith(b"\\") else (text, b"")
        )
        data = np.frombuffer(text + b" ", np.uint8)
        quoted = np.logical_xor.accumulate(data == ord('"')) ^ in_string
        depths = depth + np.cumsum(
            ((data == ord("{")).astype(int) - (data == ord("}"))) * ~quoted
        )
        buffer = tail + text
        for offset in np.flatnonzero(
            (data == ord(":")) & ~quoted & (depths <= 2)
        ).tolist():
            if depths[offset] == 1:
                in_objects = buffer.endswith(_OBJECTS_KEY, 0, len(tail) + offset)
            else:
                count += in_objects
        depth = depths[-1]
        in_string = quoted[-1]
        tail = buffer[-len(_OBJECTS_KEY) :]
    return count


def _compute_file_stats(location: str) -> dict | None:
    """Return a file's checksum and its object count (for a document) or line count, or None if it is missing."""
    if not is_file(location):
        return None
    digest = hashlib.sha256()
    chunks = tap_chunks(read_chunks(location), digest.update)
    is_document = location.endswith(f"/{DOCUMENT_FILE}")
    count = (
        count_city_objects(chunks)
        if is_document
        else sum(chunk.count(b"\n") for chunk in chunks)
    )
    return {"sha256": digest.hexdigest(), "count": count}


def read_published_runs(spark: SparkSession, prefix: str) -> DataFrame:
    """Summarise each run under ``prefix`` whose files all match the checksums in its commit marker."""

    @F.arrow_udf("sha256 string, count bigint")
    def file_stats_udf(locations: pa.Array) -> pa.Array:
        stats_type = pa.struct({"sha256": pa.string(), "count": pa.int64()})
        return pa.array(map(_compute_file_stats, locations.to_pylist()), stats_type)

    @F.arrow_udf("string")
    def read_marker_udf(folders: pa.Array) -> pa.Array:
        marker_paths = (
            f"{prefix}/{folder}/{COMMIT_MARKER}" for folder in folders.to_pylist()
        )
        return pa.array(
            [
                read_bytes(path).decode() if is_file(path) else ""
                for path in marker_paths
            ],
            pa.string(),
        )

    # Spark's readers skip names that start with an underscore, so discover folders by their header files.
    folders = read_text_files(spark, prefix, HEADER_FILE, whole=True).selectExpr(
        r"regexp_extract(location, r'/(run_-?\d+)/[^/]*$') AS folder"
    )
    entries = folders.filter("folder != ''").select(
        "folder", F.explode(F.split(read_marker_udf("folder"), "\n"))
    )
    files = entries.filter("col != ''").selectExpr(
        "bigint(substr(folder, 5)) AS run_id",
        "left(col, 64) AS promised",
        "substr(col, 67) AS name",
    )
    file_stats = file_stats_udf(format_file_path(prefix, "run_%d/%s", "run_id", "name"))
    folders = summarise(
        repartition_evenly(files, "run_id", "name").withColumn("found", file_stats),
        ["run_id"],
        n_features=f"sum(found.count) FILTER (WHERE endswith(name, '{_FEATURE_FILE_SUFFIX}'))",
        n_tile_objects=f"sum(found.count) FILTER (WHERE name = '{DOCUMENT_FILE}')",
        header_sha256=f"max(found.sha256) FILTER (WHERE name = '{HEADER_FILE}')",
        whole="bool_and(found.sha256 <=> promised)",
    )
    return folders.filter("whole").drop("whole")
