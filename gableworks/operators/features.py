"""Parse and validate reconstruction output files into *features*: one valid model per building.

A feature row has its ``bid``, its parsed ``objects``, its ``stored`` integer vertices, the
``scale`` and ``translate`` of its run, and ``vertices`` decoded to integer millimetres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gableworks.functions import cityjson
from gableworks.functions.basics import is_finite, let, vertex_bounds
from gableworks.functions.json_values import (
    as_list,
    as_typed,
    get_member,
    parse_document,
)
from gableworks.operators.frames import (
    allow_duplicate_map_keys,
    derive,
    derive_from_json,
    derive_once,
    top_n_per_key,
    alias_expressions,
    summarise,
)
from gableworks.settings import SRID, Grid
from gableworks.sources.workspace import materialise

NEWEST_FIRST = "written_at DESC, file_no DESC"
HEADER_COLUMNS = ("scale", "translate", "crs")
OBJECT_COLUMNS = (
    "object_id",
    "object_type",
    "parent_id",
    "attributes_json",
    "geometry_json",
)


def validate_headers(documents: DataFrame, srid: int = SRID) -> DataFrame:
    """Parse the ``version``, transform and ``crs`` from ``header_json`` and add a validation ``verdict``."""

    def parse_transform_field(name: str) -> str:
        entries = as_list("document", f"transform.{name}")
        return f"transform({entries}, entry -> {as_typed('entry', 'double')})"

    headers = derive_once(
        derive_from_json(documents, document=parse_document("header_json")),
        version=as_typed(get_member("document", "version"), "string"),
        scale=parse_transform_field("scale"),
        translate=parse_transform_field("translate"),
        crs=as_typed(get_member("document", "metadata.referenceSystem"), "string"),
    )
    is_valid_transform = f"""size(scale) = 3 AND size(translate) = 3 AND array_min(scale) > 0
        AND forall(concat(scale, translate), number -> {is_finite("number")})"""
    verdict = rf"""CASE
        WHEN NOT {as_typed(get_member("document", "type"), "string")} <=> 'CityJSON' THEN 'bad_json'
        WHEN ({is_valid_transform}) IS NOT TRUE THEN 'bad_transform'
        WHEN (crs RLIKE r'(?<!\d){srid:d}\z') IS NOT TRUE THEN 'bad_crs'
        ELSE 'ok' END"""
    return derive(headers, verdict=verdict)


def manifest_lines(runs: DataFrame) -> DataFrame:
    """Return one ``(run_id, file_path)`` row per non-blank manifest line."""
    lines = runs.select(
        "run_id", F.explode(F.split("manifest_text", "\n")).alias("line")
    )
    paths = lines.select("run_id", F.btrim("line", F.lit(" \r")).alias("file_path"))
    return paths.filter("file_path != ''")


def compare_with_manifests(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Reconcile manifest entries with written files, counting both per run and path."""
    entries = manifest_lines(runs).unionByName(
        files.select("run_id", "file_path", "file_no"), allowMissingColumns=True
    )
    counts = summarise(
        entries,
        ["run_id", "file_path"],
        n_listed="count_if(file_no IS NULL)",
        n_files="count(DISTINCT file_no)",
    )
    state = "CASE WHEN n_files = 0 THEN 'missing' WHEN n_listed = 0 THEN 'unlisted' ELSE 'present' END"
    return derive(counts, state=state)


def parse_features(files: DataFrame) -> DataFrame:
    """Parse ``feature_json`` into ``bid``, ``objects`` and ``stored``, and add a validation ``verdict``.

    Objects are parsed individually, so a feature is ``too_large`` only if a single object exceeds 128 MiB.
    """

    def is_feature(content: str) -> str:
        feature_type, bid = (
            as_typed(f"{content}.{name}", "string") for name in field_names
        )
        has_root_object = f"array_contains(map_keys({content}.CityObjects), {bid})"
        return f"{feature_type} = 'CityJSONFeature' AND {has_root_object} AND {content}.vertices IS NOT NULL"

    field_names = ("type", "id")
    parse_error = f"""CASE WHEN lenient IS NULL THEN {cityjson.content_parse_error("feature_json")}
        WHEN {is_feature("lenient")} THEN 'bad_vertices' ELSE 'bad_json' END"""
    parse_error = let(
        "lenient",
        cityjson.parse_content("feature_json", field_names, "variant"),
        parse_error,
    )
    has_valid_indices = cityjson.indices_are_valid(
        cityjson.concat_boundaries("objects"), "size(stored)"
    )
    verdict = f"""CASE WHEN document IS NULL THEN {parse_error} WHEN ({is_feature("document")}) IS NOT TRUE THEN 'bad_json'
        WHEN stored IS NULL OR NOT {has_valid_indices} THEN 'bad_vertices' ELSE 'ok' END"""
    # Use a single expression, because each operator boundary would copy a large feature into a new row.
    bid = as_typed("document.id", "string")
    feature = f"struct({bid} AS bid, objects AS objects, stored AS stored, {verdict} AS verdict)"
    feature = let(
        "stored", cityjson.parse_stored_vertices("document.vertices"), feature
    )
    feature = let("objects", cityjson.parse_objects("document.CityObjects"), feature)
    feature = let(
        "document", cityjson.parse_content("feature_json", field_names), feature
    )
    allow_duplicate_map_keys(files.sparkSession)
    return files.selectExpr("*", f"inline_outer(array({feature}))")


def valid_headers(runs: DataFrame, srid: int = SRID) -> DataFrame:
    """Return the transform and CRS of each run with a valid header."""
    return (
        validate_headers(runs, srid)
        .filter("verdict = 'ok'")
        .select("run_id", *HEADER_COLUMNS)
    )


def validate_files(
    files: DataFrame, headers: DataFrame, manifest_entries: DataFrame
) -> DataFrame:
    """Validate each file independently, checking its run's header, the manifest and its content."""
    manifest_entries = manifest_entries.distinct().withColumn("listed", F.lit(True))
    parsed = parse_features(files).join(
        manifest_entries, ["run_id", "file_path"], "left"
    )
    verdict = """CASE WHEN scale IS NULL THEN 'bad_header' WHEN listed IS NULL THEN 'unlisted'
        ELSE verdict END"""
    return derive(parsed.join(headers, "run_id", "left"), verdict=verdict).drop(
        "listed"
    )


def with_vertices(features: DataFrame) -> DataFrame:
    """Add ``vertices`` in integer millimetres."""
    return derive_once(features, vertices=cityjson.decode_vertices("stored"))


def select_latest_files(validated_files: DataFrame) -> DataFrame:
    """Return the latest valid file for each building. This also drops redelivered duplicates."""
    return top_n_per_key(
        validated_files.filter("verdict = 'ok'"), ["bid"], NEWEST_FIRST
    ).drop("verdict")


def final_verdicts(validated_files: DataFrame) -> DataFrame:
    """Return one row per file, marking valid files other than their building's latest as ``superseded``."""
    latest = select_latest_files(validated_files).selectExpr(
        "file_no", "true AS newest"
    )
    files = top_n_per_key(validated_files, ["file_no"], "written_at").join(
        latest, "file_no", "left"
    )
    verdict = "IF(verdict = 'ok' AND newest IS NULL, 'superseded', verdict)"
    return derive(files, verdict=verdict).drop("newest")


def requantise_features(features: DataFrame, grid: Grid) -> DataFrame:
    """Re-encode the features' ``vertices`` using one shared transform."""
    header = (list(map(float, grid.scale)), list(map(float, grid.translate)), grid.crs)
    with_header = features.withColumns(
        dict(zip(HEADER_COLUMNS, map(F.lit, header)))
    ).drop("stored")
    return derive_once(with_header, stored=cityjson.encode_vertices("vertices"))


def feature_objects(features: DataFrame) -> DataFrame:
    """Explode features to one row per object, resolving vertex indices to coordinates and adding bounds."""
    with_vertex_json = derive_once(
        features, spelt=f"transform(vertices, v -> {cityjson.position_to_json('v')})"
    )
    objects = with_vertex_json.selectExpr("* EXCEPT (objects)", "inline(objects)")
    boundaries = "coalesce(array_join(geometry.boundaries, ','), '')"
    objects = derive_once(
        objects,
        corners=cityjson.referenced_vertices(boundaries),
        n_corners=f"size({cityjson.vertex_indices(boundaries)})",
        geometry_json=cityjson.geometry_to_json(
            "geometry", lambda index: f"spelt[{index}]"
        ),
    )
    return derive(
        objects, n_geometries="greatest(size(geometry), 0)", **vertex_bounds("corners")
    ).drop("spelt", "corners", "geometry", "rest", "children", "is_root")


def compare_reruns(validated_files: DataFrame) -> DataFrame:
    """Compare the referenced vertices of each superseded file with those of the building's latest file."""
    valid_files = with_vertices(validated_files.filter("verdict = 'ok'"))
    used_vertices = cityjson.referenced_vertices(cityjson.concat_boundaries("objects"))
    vertex_sets = derive_once(valid_files, corners=used_vertices).selectExpr(
        "bid",
        "file_no",
        "written_at",
        "array_distinct(transform(corners, p -> concat_ws(' ', p.x, p.y, p.z))) AS corners",
        "array_max(corners.z) AS top_mm",
    )
    vertex_sets = materialise(
        top_n_per_key(vertex_sets, ["file_no"], "written_at"), "corners"
    )
    pairs = vertex_sets.alias("old").join(
        top_n_per_key(vertex_sets, ["bid"], NEWEST_FIRST).alias("new"), "bid"
    )
    shared_count = "size(array_intersect(old.corners, new.corners))"
    columns = {
        "old_file_no": "old.file_no",
        "new_file_no": "new.file_no",
        "bid": "bid",
        "n_kept": shared_count,
        "n_removed": "size(old.corners) - n_kept",
        "n_added": "size(new.corners) - n_kept",
        "top_change_mm": "new.top_mm - old.top_mm",
        "same_corners": "n_removed + n_added = 0",
    }
    return pairs.filter("old.file_no != new.file_no").selectExpr(
        *alias_expressions(columns)
    )
