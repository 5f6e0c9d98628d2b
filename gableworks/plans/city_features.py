"""Jobs that validate, merge, split and publish the CityJSON files written by reconstruction runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gableworks.functions.basics import XYZ_BOUNDS, vertex_bounds
from gableworks.functions.cityjson import feature_to_json
from gableworks.operators import features as files
from gableworks.operators.documents import HEADER_TEXT, merge_documents, split_documents
from gableworks.operators.frames import (
    alias_expressions,
    run_concurrently,
    rebalance,
    union_by_name,
)
from gableworks.settings import SRID, Grid
from gableworks.sources.city_files import scan_runs, write_header
from gableworks.sources.editions import (
    get_latest_version,
    commit_version,
    new_version_path,
    quarantine_invalid_rows,
)
from gableworks.sources.publications import publish_runs, read_published_runs
from gableworks.sources.tables import read_table
from gableworks.sources.text_files import (
    format_file_path,
    to_line_fragments,
    read_text_files,
    write_text_files,
)
from gableworks.sources.workspace import (
    materialise,
    resolve_output_folder,
    with_temp_table_cleanup,
)


def read_validated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every feature file in ``data_dir``, parsing and validating each independently."""
    runs = read_table(spark, data_dir, "model_runs")
    raw_files = rebalance(read_table(spark, data_dir, "model_features"))
    return files.validate_files(
        raw_files, files.valid_headers(runs), files.manifest_lines(runs)
    )


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid model for each building, without materialising it."""
    return files.with_vertices(
        files.select_latest_files(read_validated_files(spark, data_dir))
    )


def _file_verdicts(validated: DataFrame) -> DataFrame:
    return files.final_verdicts(validated).select(
        "file_no", "run_id", "file_path", "verdict"
    )


def ingest_features(
    spark: SparkSession, data_dir: str, output: str, keep_text: bool = False
) -> DataFrame:
    """Like :func:`read_features`, but parse once, quarantine the other files and materialise the result."""
    validated = read_validated_files(spark, data_dir)
    validated = materialise(
        validated if keep_text else validated.drop("feature_json"), "screened"
    )
    features, _ = run_concurrently(
        spark,
        lambda: materialise(files.select_latest_files(validated), "features"),
        lambda: quarantine_invalid_rows(
            _file_verdicts(validated), output, "feature_files"
        ),
    )
    return files.with_vertices(features)


def read_city_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate each run's header, which defines the CRS and transform of its features."""
    header_exprs = {
        "version": "version",
        "srid": str(SRID),
        **{
            f"{name}_{axis}": f"get({name}, {index})"
            for name in ("scale", "translate")
            for index, axis in enumerate("xyz")
        },
    }
    return files.validate_headers(read_table(spark, data_dir, "model_runs")).selectExpr(
        "run_id",
        "verdict",
        *(
            f"IF(verdict = 'ok', {expr}, NULL) AS {name}"
            for name, expr in header_exprs.items()
        ),
    )


def audit_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manifest entries with no feature file, and feature files with no manifest entry."""
    return files.compare_with_manifests(
        read_table(spark, data_dir, "model_features"),
        read_table(spark, data_dir, "model_runs"),
    )


@with_temp_table_cleanup
def read_city_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each feature file's validation verdict, and quarantine invalid or superseded files."""
    summary_exprs = {
        "bid": "bid",
        "n_objects": "size(objects)",
        "n_vertices": "size(stored)",
    }
    validated = read_validated_files(spark, data_dir).selectExpr(
        "file_no",
        "run_id",
        "file_path",
        "written_at",
        "verdict",
        *(
            f"IF(verdict = 'ok', {expr}, NULL) AS {name}"
            for name, expr in summary_exprs.items()
        ),
    )
    verdicts = files.final_verdicts(materialise(validated, "screened"))
    quarantine_invalid_rows(
        verdicts, resolve_output_folder(spark, output, "feature-check"), "feature_files"
    )
    return verdicts.select("file_no", "run_id", "verdict", *summary_exprs)


def ingest_feature_files(
    runs: DataFrame, output: str, to_manifest_entry: Callable[[Column], Column]
) -> DataFrame:
    """Validate each run's feature files in storage, and quarantine missing or invalid files."""
    validated = scan_runs(runs, to_manifest_entry)
    quarantine_invalid_rows(
        validated.select("run_id", "file_path", "n_bytes", "verdict"),
        output,
        "feature_files",
    )
    return validated


@with_temp_table_cleanup
def describe_feature_files(
    runs: DataFrame,
    output: str | None = None,
    to_manifest_entry: Callable[[Column], Column] = lambda name: name,
) -> DataFrame:
    """Return the verdict for each run's files in storage, with the ID, counts and bounds of valid files.

    ``runs`` must have the schema expected by ``sources.city_files.scan_runs``.
    """
    validated = ingest_feature_files(
        runs,
        resolve_output_folder(runs.sparkSession, output, "feature-scan"),
        to_manifest_entry,
    )
    summary_exprs = {
        "bid": "bid",
        "n_objects": "size(objects)",
        "n_vertices": "size(stored)",
        **vertex_bounds("vertices"),
    }
    summary_columns = (
        f"IF(verdict = 'ok', {expr}, NULL) AS {name}"
        for name, expr in summary_exprs.items()
    )
    return files.with_vertices(validated).selectExpr(
        "run_id", "file_path", "verdict", "n_bytes", *summary_columns
    )


@with_temp_table_cleanup
def compare_model_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the differences between each superseded model and its replacement."""
    return files.compare_reruns(read_validated_files(spark, data_dir))


@with_temp_table_cleanup
def requantise_vertices(
    spark: SparkSession, data_dir: str, output: str | None = None, grid: Grid = Grid()
) -> DataFrame:
    """Requantise all features to a shared grid, write them with one header, and return their vertices."""
    requantised = files.requantise_features(read_features(spark, data_dir), grid)
    requantised = materialise(
        requantised.selectExpr("bid", "stored", f"{feature_to_json()} AS text"), "moved"
    )
    version_path = new_version_path(resolve_output_folder(spark, output, "shared-grid"))
    requantised.select("text").write.text(f"{version_path}/features")
    write_header(version_path, grid)
    commit_version(version_path)
    axis_transforms = zip("xyz", grid.scale, grid.translate)
    return requantised.selectExpr(
        "bid", "posexplode(stored) AS (vertex_no, q)"
    ).selectExpr(
        "bid",
        "vertex_no",
        *(f"q.{axis} AS q{axis}" for axis in "xyz"),
        *(
            f"q.{axis} * {scale}D + {offset}D AS {axis}"
            for axis, scale, offset in axis_transforms
        ),
    )


def write_run_documents(features: DataFrame, base_path: str) -> DataFrame:
    """Write one document per run as a new version; return each document's ``file_path``, counts and bounds."""
    version_path = new_version_path(base_path)
    file_path = format_file_path(version_path, "run_%d.city.json", "run_id")
    merged = merge_documents(features, ["run_id"], file_path)
    write_text_files(merged.fragments)
    commit_version(version_path)
    return merged.summary.withColumn("file_path", file_path)


@with_temp_table_cleanup
def merge_city_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each run's features into one compact document with a recomputed offset."""
    output = resolve_output_folder(spark, output, "merged-tiles")
    summary = write_run_documents(
        ingest_features(spark, data_dir, output), f"{output}/documents"
    )
    documents = read_text_files(
        spark, get_latest_version(f"{output}/documents"), "*.city.json", whole=True
    )
    documents = documents.selectExpr(
        r"bigint(regexp_extract(location, r'run_(-?\d+)[^/]*$')) AS run_id",
        "text AS tile_json",
    )
    return summary.join(documents, "run_id").select(
        "run_id", "n_features", "n_objects", "n_vertices", *XYZ_BOUNDS, "tile_json"
    )


@with_temp_table_cleanup
def split_city_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert each tile document to JSON Lines: a header followed by one feature per building."""
    output = resolve_output_folder(spark, output, "split-tiles")
    split_result = split_documents(rebalance(read_table(spark, data_dir, "city_tiles")))
    feature_exprs = {
        "n_objects": "size(objects)",
        "n_vertices": "size(vertices)",
        **vertex_bounds("vertices"),
        "feature_json": feature_to_json(),
    }
    features = split_result.features.selectExpr(
        "bid", "tile_id", *alias_expressions(feature_exprs), *files.HEADER_COLUMNS
    )
    features, _ = run_concurrently(
        spark,
        lambda: materialise(features, "split-features"),
        lambda: quarantine_invalid_rows(split_result.rejected, output, "documents"),
    )
    version_path = new_version_path(f"{output}/features")
    file_path = format_file_path(version_path, "tile_%d.city.jsonl", "tile_id")
    headers = features.select("tile_id", *files.HEADER_COLUMNS).distinct()
    write_text_files(
        union_by_name(
            to_line_fragments(headers, file_path, HEADER_TEXT),
            to_line_fragments(
                features, file_path, "feature_json", section="1", order="bid"
            ),
        )
    )
    commit_version(version_path)
    return features.drop(*files.HEADER_COLUMNS)


@with_temp_table_cleanup
def publish_outputs(
    spark: SparkSession, data_dir: str, prefix: str | None = None
) -> DataFrame:
    """Publish all runs under a storage prefix, republish the latest run, and report the published runs."""
    prefix = resolve_output_folder(spark, prefix, "published")
    features = ingest_features(spark, data_dir, f"{prefix}/_intake", keep_text=True)
    runs = read_table(spark, data_dir, "model_runs")
    publish_runs(features, runs, prefix)
    latest_run_id = features.agg(F.max("run_id")).first()[0]
    publish_runs(features.filter(F.col("run_id") == latest_run_id), runs, prefix)
    return read_published_runs(spark, prefix)
