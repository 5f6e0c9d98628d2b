"""Test that streaming jobs, restarted between input batches, match the brute-force reference results."""

from gableworks.streaming import features, point_clouds, register
from gableworks.streaming.micro_batches import (
    ChangeLog,
    run_available_now,
    read_parquet_stream,
)
from tests.compare import assert_rows_equal, group_by
from tests.naive import city as c
from tests.naive import geometry as g
from tests.naive.las import load_uploads


def test_footprint_updates_recover_from_missing_checkpoint_commit(
    spark, data_dir, town, tmp_path
):
    expected = [
        (bid, row["fid"], row["voorkomenidentificatie"], len(town.versions[bid]))
        + (
            ("ok", town.by_id[bid].area)
            if bid in town.by_id
            else ("bad_geometry", None)
        )
        for bid, row in town.current.items()
    ]
    actual_df = register.stream_footprint_updates(spark, data_dir, str(tmp_path))
    assert_rows_equal(actual_df, expected)

    # Simulate a crash after the last micro-batch is written but before it is committed to the checkpoint.
    for commit_file in (tmp_path / "progress/footprints/commits").glob("*1*"):
        commit_file.unlink()
    input_dir = f"{tmp_path}/inbox"
    run_available_now(
        spark,
        register.build_register_streams(
            read_parquet_stream(spark, input_dir, spark.read.parquet(input_dir).schema),
            str(tmp_path),
        ),
    )
    assert_rows_equal(
        register.read_current_footprints(spark, str(tmp_path)).select(
            *actual_df.columns
        ),
        expected,
    )
    quarantine_df = ChangeLog(f"{tmp_path}/quarantine").read(spark)
    assert quarantine_df.count() == len(town.register) - sum(
        map(len, town.versions.values())
    )


def test_las_ingest_is_idempotent(spark, data_dir, tmp_path):
    expected, expected_points = [], []
    for path, versions in group_by(
        load_uploads(data_dir), lambda upload: upload.path
    ).items():
        latest, points = versions[-1], list(versions[-1].points())
        z_bounds = g.bounds([point[5:] for point in points], 1)
        expected.append(
            (
                path,
                latest.id,
                len(versions),
                latest.source,
                latest.verdict,
                len(points),
                *z_bounds,
            )
        )
        expected_points += points
    for _ in range(2):
        assert_rows_equal(
            point_clouds.stream_las_ingest(spark, data_dir, str(tmp_path)), expected
        )
    assert_rows_equal(
        point_clouds.read_current_points(spark, str(tmp_path)), expected_points, key=2
    )


def test_computes_point_coverage(spark, data_dir, town):
    expected = [
        (
            *crop.key,
            len(crop.z),
            crop.inside.sum(),
            crop.fraction,
            crop.inside.any() and crop.fraction <= 0.1,
        )
        + (crop.columns["delivered_at"].max().astype("datetime64[us]").astype(int),)
        for crop in town.crops
    ]
    actual_df = point_clouds.stream_point_coverage(spark, data_dir)
    assert_rows_equal(
        actual_df.selectExpr(*actual_df.columns[:-1], "unix_micros(last_delivered_at)"),
        expected,
        key=2,
    )


def test_upserts_features(spark, data_dir, city):
    expected = []
    for file in city.features:
        n_parts = sum(
            obj.get("type") == "BuildingPart" for obj in file.objects.values()
        )
        max_z = g.bounds(
            [file.vertices[idx] for idx in c.indices(file.objects.values())]
        )[5]
        expected.append(
            (
                file.bid,
                file.file_no,
                file.run_id,
                file.written_at,
                len(file.objects),
                n_parts,
                max_z,
            )
        )
    assert_rows_equal(features.stream_feature_upserts(spark, data_dir), expected)


def test_aggregates_run_progress_by_hour(spark, data_dir, city):
    files_by_run_hour = group_by(
        city.files,
        lambda file: (
            file.run_id,
            file.written_at.replace(minute=0, second=0, microsecond=0),
        ),
    )
    expected = [
        (
            *key,
            len(files),
            len({file.file_path for file in files}),
            sum(c.load(file.feature_json) is None for file in files),
            sum(len((file.feature_json or "").encode()) for file in files),
        )
        for key, files in files_by_run_hour.items()
    ]
    assert_rows_equal(features.stream_run_progress(spark, data_dir), expected, key=2)
