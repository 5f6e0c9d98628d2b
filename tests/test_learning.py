"""Test the held-out accuracy of the trained models on a sample large enough to measure it."""

import shutil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gableworks.plans import learning as jobs
from gableworks.sources.editions import load_table
from tests.compare import assert_rows_equal, rows


@pytest.fixture(scope="module")
def large_sample(samples):
    return str(samples / "sf0.1")


def copy_with_modified_table(data_dir, target_dir, table_name, get_updates):
    """Copy all tables to ``target_dir``, merging ``get_updates(row)`` into each row of ``table_name``."""
    shutil.copytree(data_dir, target_dir)
    table = pq.read_table(target_dir / f"{table_name}.parquet")
    updated_rows = [row | get_updates(row) for row in table.to_pylist()]
    pq.write_table(
        pa.Table.from_pylist(updated_rows, table.schema),
        target_dir / f"{table_name}.parquet",
    )
    return str(target_dir)


def test_point_classifier_recall(spark, large_sample):
    predictions = jobs.learn_point_classes(spark, large_sample).toArrow().to_pandas()
    points = pd.read_parquet(f"{large_sample}/cloud_points.parquet")
    assert len(predictions) == len(
        points.query(
            "classification == 0 or (classification in (2, 5, 6) and file_id % 5 == 0)"
        )
    )
    held_out = predictions.query("classification > 0")
    recall = (
        (held_out.predicted == held_out.classification)
        .groupby(held_out.classification)
        .mean()
    )
    assert recall[2] >= 0.93 and recall[6] >= 0.95 and recall[5] >= 0.6, recall


def test_held_out_classes_do_not_leak_into_predictions(spark, data_dir, tmp_path):
    def relabel(point):
        return (
            {"classification": 5}
            if point["file_id"] % 5 == 0 and point["classification"] in (2, 6)
            else {}
        )

    input_dirs = data_dir, copy_with_modified_table(
        data_dir, tmp_path / "tables", "cloud_points", relabel
    )
    baseline, relabelled = (
        rows(jobs.learn_point_classes(spark, input_dir).drop("classification"))
        for input_dir in input_dirs
    )
    assert_rows_equal(relabelled, baseline, key=5)


def test_height_model_outperforms_median_baseline(spark, large_sample, tmp_path):
    predictions = (
        jobs.learn_missing_heights(spark, large_sample, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert (predictions.predicted > 0).all() and (
        (predictions.role == "fill") == predictions.height.isna()
    ).all()
    test_set = predictions.query("role == 'test'")
    median = predictions.query("role == 'train'").height.median()
    mae = (test_set.predicted - test_set.height).abs().mean()
    assert mae / (median - test_set.height).abs().mean() <= 0.6
    assert load_table(spark, f"{tmp_path}/quality").first().mean_error == pytest.approx(
        mae
    )


def test_low_lod_classifier_roc_auc(spark, large_sample):
    test_set = (
        jobs.learn_low_lod_flag(spark, large_sample)
        .where("role = 'test'")
        .toArrow()
        .to_pandas()
    )
    margins = np.subtract.outer(
        test_set.score[test_set.label].values, test_set.score[~test_set.label].values
    )
    assert (
        test_set.score.between(0, 1).all() and (np.sign(margins).mean() + 1) / 2 >= 0.8
    )


def test_scores_are_zero_without_positive_examples(spark, data_dir, tmp_path):
    unflagged_dir = copy_with_modified_table(
        data_dir, tmp_path / "tables", "footprints", lambda row: {"kas_warenhuis": None}
    )
    assert {
        row["score"] for row in rows(jobs.learn_low_lod_flag(spark, unflagged_dir))
    } == {0}


def test_held_out_flags_do_not_leak_into_predictions(spark, data_dir, tmp_path):
    baseline = rows(jobs.learn_low_lod_flag(spark, data_dir).drop("label"))
    held_out_ids = {row["bid"] for row in baseline if row["role"] == "test"}

    def flip_label(row):
        should_flip = (
            row["identificatie"] in held_out_ids and row["kas_warenhuis"] is not None
        )
        return {"kas_warenhuis": not row["kas_warenhuis"]} if should_flip else {}

    flipped_dir = copy_with_modified_table(
        data_dir, tmp_path / "tables", "footprints", flip_label
    )
    assert held_out_ids and len({row["score"] for row in baseline}) > 1
    assert_rows_equal(
        jobs.learn_low_lod_flag(spark, flipped_dir).drop("label"), baseline
    )


def test_held_out_heights_do_not_leak_into_predictions(spark, data_dir, town, tmp_path):
    baseline = rows(jobs.learn_missing_heights(spark, data_dir))
    roof_coords = {"test": set(), "train": set()}
    for row in (row for row in baseline if row["role"] in roof_coords):
        roof_coords[row["role"]] |= {
            (x, y)
            for crop in town.by_id[row["bid"]].crops.values()
            for x, y, _ in crop.roof
        }
    test_only_coords = roof_coords["test"] - roof_coords["train"]

    def offset_height(point):
        return (
            {"z_mm": point["z_mm"] + 300}
            if (point["x_mm"], point["y_mm"]) in test_only_coords
            else {}
        )

    perturbed = rows(
        jobs.learn_missing_heights(
            spark,
            copy_with_modified_table(
                data_dir, tmp_path / "tables", "cloud_points", offset_height
            ),
        )
    )
    assert sum(row.pop("height") or 0 for row in perturbed) > sum(
        row.pop("height") or 0 for row in baseline
    )
    assert_rows_equal(perturbed, baseline)
