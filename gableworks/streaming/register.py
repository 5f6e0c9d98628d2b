"""Streaming updates to each building's current footprint as register versions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gableworks.operators.footprints import HAS_ID, VERSION_COLUMN, map_register_columns
from gableworks.operators.frames import derive, summarise
from gableworks.operators.polygons import measure_polygons
from gableworks.sources.tables import read_table
from gableworks.sources.workspace import resolve_output_folder
from gableworks.streaming.micro_batches import (
    ChangeLog,
    build_foreach_batch_writer,
    latest_per_key,
    replay_table,
)


def _footprint_log(output: str) -> ChangeLog:
    return ChangeLog(f"{output}/footprints", latest_per_key("bid"))


def build_register_streams(versions: DataFrame, output: str) -> list[DataStreamWriter]:
    """Build streams that upsert the latest version per building ID and quarantine rows without an ID.

    The state holds one row per building. There is no watermark, because a version may arrive years late.
    """
    records = map_register_columns(versions)
    latest = summarise(
        records.filter(HAS_ID).selectExpr("bid", "struct(* EXCEPT (bid)) AS version"),
        ["bid"],
        current=f"max_by(version, struct(version.{VERSION_COLUMN}, version.fid))",
        n_rows="count(*)",
    )
    validated = derive(
        measure_polygons(latest.select("bid", "n_rows", "current.*")),
        verdict="IF(area IS NULL, 'bad_geometry', 'ok')",
    )
    missing_id = derive(records.filter(f"NOT {HAS_ID}"), verdict="'no_id'")
    return [
        build_foreach_batch_writer(
            validated, _footprint_log(output).append, f"{output}/progress/footprints"
        ),
        build_foreach_batch_writer(
            missing_id,
            ChangeLog(f"{output}/quarantine").append,
            f"{output}/progress/quarantine",
        ),
    ]


def read_current_footprints(spark: SparkSession, output: str) -> DataFrame:
    """Read the footprint table maintained by :func:`build_register_streams`."""
    return _footprint_log(output).current(spark)


def stream_footprint_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the register and return each building's current version."""
    output = resolve_output_folder(spark, output, "footprint-stream")
    replay_table(
        read_table(spark, data_dir, "footprints"),
        output,
        lambda stream: build_register_streams(stream, output),
    )
    return read_current_footprints(spark, output).select(
        "bid", "fid", VERSION_COLUMN, "n_rows", "verdict", "area"
    )
