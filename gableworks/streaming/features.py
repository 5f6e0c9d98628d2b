"""Streaming updates to the city object and run progress tables from reconstruction feature files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gableworks.functions.json_values import parse_document
from gableworks.operators import features
from gableworks.operators.city_objects import IS_PART
from gableworks.operators.features import NEWEST_FIRST, OBJECT_COLUMNS
from gableworks.operators.frames import (
    derive,
    derive_from_json,
    top_n_per_key,
    run_concurrently,
    union_by_name,
    summarise,
)
from gableworks.sources.tables import read_table
from gableworks.sources.workspace import resolve_output_folder
from gableworks.streaming.micro_batches import (
    ChangeLog,
    build_foreach_batch_writer,
    latest_per_key,
    replay_table,
)

_FILE_COLUMNS = ("bid", "file_no", "run_id", "written_at")
_HOUR_KEY = ("run_id", "hour_start")
_MICROS_PER_HOUR = 3_600_000_000


def _object_log(output: str) -> ChangeLog:
    def filter_to_latest_files(objects: DataFrame) -> DataFrame:
        latest = top_n_per_key(objects, ["bid"], f"{NEWEST_FIRST}, batch")
        return objects.join(
            latest.select("bid", "batch"), ["bid", "batch"], "left_semi"
        )

    return ChangeLog(f"{output}/city_objects", filter_to_latest_files)


def build_feature_streams(
    files: DataFrame, runs: DataFrame, output: str
) -> list[DataStreamWriter]:
    """Build a stream that upserts each building's latest valid file and quarantines invalid files."""
    validated = features.validate_files(
        files, features.valid_headers(runs), features.manifest_lines(runs)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            objects = features.feature_objects(
                features.with_vertices(features.select_latest_files(batch_df))
            )
            objects = objects.select(*_FILE_COLUMNS, *OBJECT_COLUMNS, "max_z_mm")
            rejected = batch_df.filter("verdict != 'ok'").select(
                "file_no", "run_id", "file_path", "verdict"
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: _object_log(output).append(objects, batch_id),
                lambda: ChangeLog(f"{output}/quarantine").append(rejected, batch_id),
            )
        finally:
            batch_df.unpersist()

    return [
        build_foreach_batch_writer(
            validated.drop("feature_json"), upsert_batch, f"{output}/progress"
        )
    ]


def read_current_objects(spark: SparkSession, output: str) -> DataFrame:
    """Read the objects from each building's latest file, as written by :func:`build_feature_streams`."""
    return _object_log(output).current(spark).drop("batch")


def stream_feature_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feature files and return a summary of each building's current model."""
    output, runs = resolve_output_folder(spark, output, "feature-stream"), read_table(
        spark, data_dir, "model_runs"
    )
    files = read_table(spark, data_dir, "model_features")
    replay_table(
        files, output, lambda stream: build_feature_streams(stream, runs, output)
    )
    return summarise(
        read_current_objects(spark, output),
        _FILE_COLUMNS,
        n_objects="int(count(*))",
        n_parts=f"int(count_if({IS_PART}))",
        max_z_mm="max(max_z_mm)",
    )


def _hourly_progress_log(output: str) -> ChangeLog:
    return ChangeLog(f"{output}/hours", latest_per_key(*_HOUR_KEY))


def build_progress_streams(files: DataFrame, output: str) -> list[DataStreamWriter]:
    """Build a stream that counts files, paths, malformed files and bytes per run and UTC hour.

    There is no watermark: a file that is resent weeks later must still be deduplicated. The state
    holds only keys and counts, never file contents.
    """
    micros = "unix_micros(written_at)"
    hourly = derive(
        files,
        hour_start=f"timestamp_micros({micros} - pmod({micros}, {_MICROS_PER_HOUR}))",
    )
    new_files = derive_from_json(
        hourly, broken=f"{parse_document('feature_json')} IS NULL"
    )
    new_files = new_files.selectExpr(
        *_HOUR_KEY, "file_no", "broken", "octet_length(feature_json) AS size"
    )
    new_files = new_files.dropDuplicates(["file_no"])
    new_paths = hourly.select(*_HOUR_KEY, "file_path").dropDuplicates()
    progress = summarise(
        union_by_name(new_files, new_paths),
        _HOUR_KEY,
        n_files="count(file_no)",
        n_paths="count(file_path)",
        n_broken="count_if(broken)",
        n_bytes="sum(coalesce(size, 0))",
    )
    return [
        build_foreach_batch_writer(
            progress, _hourly_progress_log(output).append, f"{output}/progress"
        )
    ]


def read_current_progress(spark: SparkSession, output: str) -> DataFrame:
    """Read the hourly progress table maintained by :func:`build_progress_streams`."""
    return _hourly_progress_log(output).current(spark).drop("batch")


def stream_run_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feature files and return hourly output metrics for each run."""
    output = resolve_output_folder(spark, output, "progress-stream")
    files = read_table(spark, data_dir, "model_features")
    replay_table(files, output, lambda stream: build_progress_streams(stream, output))
    return read_current_progress(spark, output)
