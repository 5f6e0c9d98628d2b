"""Streaming updates to the point table and per-building coverage as survey data arrives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gableworks.functions.planar import CELL_MM
from gableworks.operators.coverage import NODATA_FRACTION, with_cell_count
from gableworks.operators.crops import (
    CROP_KEYS,
    MARGIN_MM,
    build_crop_index,
    crop_with_index,
    with_cells,
)
from gableworks.operators.frames import derive, run_concurrently, summarise
from gableworks.operators.polygons import MAX_SIDE_MM
from gableworks.operators.selection import MAX_NODATA_FRACTION
from gableworks.plans.area import read_buildings, read_points
from gableworks.settings import Survey
from gableworks.sources import las
from gableworks.sources.tables import read_surveys, read_table
from gableworks.sources.workspace import (
    materialise,
    resolve_output_folder,
    with_temp_table_cleanup,
)
from gableworks.streaming.micro_batches import (
    ChangeLog,
    build_foreach_batch_writer,
    latest_per_key,
    replay_table,
)

_MASK_SIDE = 8


def _upload_log(output: str) -> ChangeLog:
    def select_latest_per_path(uploads: DataFrame) -> DataFrame:
        latest_expr = "max(struct(received_at, upload_id, source_name, verdict, batch))"
        per_path = summarise(
            uploads, ["file_path"], newest=latest_expr, n_uploads="sum(n_uploads)"
        )
        return per_path.select("file_path", "n_uploads", "newest.*")

    return ChangeLog(f"{output}/uploads", select_latest_per_path)


def _point_log(output: str) -> ChangeLog:
    def filter_to_current_uploads(points: DataFrame) -> DataFrame:
        return points.join(
            read_current_uploads(points.sparkSession, output), "upload_id", "left_semi"
        )

    return ChangeLog(f"{output}/points", filter_to_current_uploads)


def build_upload_streams(
    uploads: DataFrame, surveys: Sequence[Survey], output: str
) -> list[DataStreamWriter]:
    """Build a stream that decodes each path's latest upload and quarantines rejected uploads.

    Points are written first and become visible only once their upload is committed to the
    catalogue, so each path's points are replaced atomically.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = las.judge_files(las.with_inline_headers(batch_df), surveys)
        catalogue = validated.drop("file_bytes")
        run_concurrently(
            batch_df.sparkSession,
            lambda: _point_log(output).append(las.decode_points(validated), batch_id),
            lambda: ChangeLog(f"{output}/quarantine").append(
                catalogue.filter("verdict != 'ok'"), batch_id
            ),
        )
        _upload_log(output).append(derive(catalogue, n_uploads="1L"), batch_id)

    return [build_foreach_batch_writer(uploads, ingest_batch, f"{output}/progress")]


def read_current_uploads(spark: SparkSession, output: str) -> DataFrame:
    """Read each path's latest upload, regardless of arrival order, along with its ``n_uploads``."""
    current_uploads = _upload_log(output).current(spark)
    return current_uploads.select(
        "file_path", "upload_id", "n_uploads", "source_name", "verdict"
    )


def read_current_points(spark: SparkSession, output: str) -> DataFrame:
    """Read the point table maintained by :func:`build_upload_streams`."""
    return _point_log(output).current(spark).drop("batch")


def stream_las_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the LAS uploads and return each path's current upload with its point statistics."""
    output, surveys = resolve_output_folder(spark, output, "las-stream"), read_surveys(
        spark, data_dir
    )
    uploads = read_table(spark, data_dir, "las_uploads")
    replay_table(
        uploads, output, lambda stream: build_upload_streams(stream, surveys, output)
    )
    point_stats = summarise(
        read_current_points(spark, output),
        ["upload_id"],
        n_points="count(*)",
        min_z_mm="min(z_mm)",
        max_z_mm="max(z_mm)",
    )
    current_uploads = read_current_uploads(spark, output)
    report = current_uploads.join(point_stats, "upload_id", "left").fillna(
        0, ["n_points"]
    )
    return report.select(*current_uploads.columns, *point_stats.columns[1:])


def _coverage_log(output: str) -> ChangeLog:
    return ChangeLog(f"{output}/coverage", latest_per_key(*CROP_KEYS))


def _neighbour_blocks_predicate(blocks: DataFrame) -> str:
    """Build a file-skipping predicate that covers every block that can share a building with ``blocks``."""
    padding = (MAX_SIDE_MM + 2 * MARGIN_MM) // (_MASK_SIDE * CELL_MM) + 1
    bound_exprs = (
        f"coalesce({agg}(block_{axis}), 0)" for axis in "xy" for agg in ("min", "max")
    )
    min_x, max_x, min_y, max_y = blocks.selectExpr(*bound_exprs).first()
    return f"""block_x BETWEEN {min_x - padding} AND {max_x + padding}
        AND block_y BETWEEN {min_y - padding} AND {max_y + padding}"""


def build_coverage_streams(
    points: DataFrame, crop_index: DataFrame, surveys: Sequence[Survey], output: str
) -> list[DataStreamWriter]:
    """Build a stream that updates coverage for the buildings affected by each batch of points.

    ``crop_index`` is the buildings' crop index and must include ``n_cells``. Filled cells are stored
    as 64-bit masks of 8 by 8 cells, which merge across batches without double-counting.
    """
    block_keys = [*CROP_KEYS, "n_cells", "block_x", "block_y"]
    aggregations = {
        "n_points": "sum(n_points)",
        "n_inside": "sum(n_inside)",
        "last_delivered_at": "max(last_delivered_at)",
    }

    def merge_masks(df: DataFrame) -> DataFrame:
        return summarise(df, block_keys, mask="bit_or(mask)", **aggregations)

    mask_log = ChangeLog(f"{output}/filled_cells", merge_masks)
    coverage_log = _coverage_log(output)

    def update_coverage(batch_df: DataFrame, batch_id: int) -> None:
        mask_log.append(merge_masks(batch_df), batch_id)
        all_masks = mask_log.read(batch_df.sparkSession)
        new_masks = all_masks.filter(f"batch = {batch_id}")
        affected_keys = new_masks.select(*CROP_KEYS).distinct()
        blocks = merge_masks(
            all_masks.filter(_neighbour_blocks_predicate(new_masks)).join(
                affected_keys, list(CROP_KEYS), "left_semi"
            )
        )
        coverage = summarise(
            blocks,
            [*CROP_KEYS, "n_cells"],
            n_filled="sum(bit_count(mask))",
            **aggregations,
        )
        coverage = derive(coverage, fraction=NODATA_FRACTION)
        coverage_log.append(
            derive(
                coverage, ready=f"n_inside > 0 AND fraction <= {MAX_NODATA_FRACTION}D"
            ),
            batch_id,
        )

    bit_index = f"int(pmod(cx, {_MASK_SIDE}) * {_MASK_SIDE} + pmod(cy, {_MASK_SIDE}))"
    point_masks = with_cells(crop_with_index(points, crop_index, surveys)).selectExpr(
        *CROP_KEYS,
        "n_cells",
        f"floor(cx / {_MASK_SIDE}) AS block_x",
        f"floor(cy / {_MASK_SIDE}) AS block_y",
        f"IF(in_footprint, shiftleft(1L, {bit_index}), 0L) AS mask",
        "1L AS n_points",
        "bigint(inside) AS n_inside",
        "delivered_at AS last_delivered_at",
    )
    return [
        build_foreach_batch_writer(point_masks, update_coverage, f"{output}/progress")
    ]


def read_current_coverage(spark: SparkSession, output: str) -> DataFrame:
    """Read the coverage table maintained by :func:`build_coverage_streams`."""
    latest = _coverage_log(output).current(spark)
    return latest.select(
        *CROP_KEYS, "n_points", "n_inside", "fraction", "ready", "last_delivered_at"
    )


@with_temp_table_cleanup
def stream_point_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the points and report which buildings are ready for reconstruction."""
    output, surveys = resolve_output_folder(
        spark, output, "coverage-stream"
    ), read_surveys(spark, data_dir)
    crop_index = build_crop_index(
        with_cell_count(read_buildings(spark, data_dir)), carry=["n_cells"]
    )
    crop_index = materialise(crop_index, "crop-index")
    points = read_points(spark, data_dir).select(
        "source_name", "x_mm", "y_mm", "delivered_at"
    )
    replay_table(
        points,
        output,
        lambda stream: build_coverage_streams(stream, crop_index, surveys, output),
    )
    return read_current_coverage(spark, output)
