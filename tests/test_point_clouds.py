"""Test the point cloud jobs against brute-force reference implementations."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from gableworks.plans import point_clouds as jobs
from tests.compare import assert_rows_equal, group_by, rows
from tests.naive import geometry as g
from tests.naive.town import is_adjusted_gps_time

POSITION_COLUMNS = ["x_mm", "y_mm", "z_mm"]


def test_file_inventory(spark, data_dir, town):
    known_sources = {survey["source_name"] for survey in town.surveys}
    expected = [
        (
            *key,
            key[1] in known_sources,
            len(file_points),
            len(file_points.drop_duplicates(POSITION_COLUMNS)),
            *(
                file_points.classification.isin(classes).sum()
                for classes in ([2], [6], [0, 1])
            ),
            *file_points[POSITION_COLUMNS].min(),
            *file_points[POSITION_COLUMNS].max(),
            is_adjusted_gps_time(file_points.gps_time).sum(),
            file_points.delivered_at.max(),
        )
        for key, file_points in town.frame.groupby(["file_id", "source_name"])
    ]
    assert_rows_equal(jobs.survey_file_inventory(spark, data_dir), expected, key=2)


def test_height_offsets(spark, data_dir, town):
    ground = town.known.query("classification == 2")
    min_heights = (
        ground.groupby([ground.x_mm // 2000, ground.y_mm // 2000, "source_name"])
        .z_mm.min()
        .reset_index()
    )
    pairs = min_heights.merge(min_heights, on=["x_mm", "y_mm"]).query(
        "source_name_x < source_name_y"
    )
    expected = [
        (
            *key,
            len(cells),
            *(g.percentile(cells.z_mm_y - cells.z_mm_x, p) for p in (5, 50, 95)),
        )
        for key, cells in pairs.groupby(
            [pairs.x_mm // 625, pairs.y_mm // 625, "source_name_x", "source_name_y"]
        )
    ]
    assert_rows_equal(jobs.survey_height_offsets(spark, data_dir), expected, key=4)


def test_surveyed_area_is_within_five_percent(spark, data_dir, town):
    cells = town.known.assign(cx=town.known.x_mm // 500, cy=town.known.y_mm // 500)
    groups = dict(
        iter(cells.groupby(["source_name", cells.cx // 2500, cells.cy // 2500]))
    )
    groups |= {
        (name, None, None): points
        for name, points in [*cells.groupby("source_name"), (None, cells)]
    }
    actual = rows(jobs.approx_surveyed_area(spark, data_dir))
    assert len(actual) == len(groups)
    for row in actual:
        points = groups[row["source_name"], row["tile_x"], row["tile_y"]]
        assert row["n_points"] == len(points)
        assert row["n_cells"] == pytest.approx(
            len(points.drop_duplicates(["cx", "cy"])), rel=0.05
        )
        assert row["density"] == pytest.approx(4 * row["n_points"] / row["n_cells"])


def test_crops(spark, data_dir, town):
    expected = Counter(
        (*crop.key, *point)
        for crop in town.crops
        for point in zip(
            *(
                column.tolist()
                for column in (crop.x, crop.y, crop.z, crop.classes, crop.inside)
            )
        )
    )
    actual = Counter(
        zip(*jobs.crop_points(spark, data_dir).toArrow().to_pydict().values())
    )
    assert not (actual - expected) and not (expected - actual)
    assert sum(row[-1] for row in actual if row[1:4] == ("AHN3", 5000, -3000)) == 1


def test_rasters(spark, data_dir, town):
    expected = [
        (
            *crop.key,
            *cell,
            len(heights),
            min(heights),
            max(heights),
            cell in crop.building.cells,
        )
        for crop in town.crops
        for cell, heights in crop.raster.items()
    ]
    assert_rows_equal(jobs.rasterise_points(spark, data_dir), expected, key=4)


def test_density(spark, data_dir, town):
    expected = [
        (*c.key, c.inside.sum(), c.building.area, c.inside.sum() / c.building.area)
        for c in town.pairs
    ]
    assert_rows_equal(jobs.point_density(spark, data_dir), expected, key=2)


def test_nodata_fraction(spark, data_dir, town):
    expected = [
        (*crop.key, len(crop.building.cells), len(crop.empty), crop.fraction)
        for crop in town.pairs
    ]
    assert_rows_equal(jobs.nodata_fraction(spark, data_dir), expected, key=2)


def test_nodata_radius(spark, data_dir, town):
    expected = [
        (*crop.key, len(crop.empty), crop.radius)
        for crop in town.crops
        if crop.radius is not None
    ]
    assert_rows_equal(jobs.nodata_radius(spark, data_dir), expected, key=2)


def test_coverage_gaps(spark, data_dir, town):
    neighbour_offsets = [(0, 1), (1, 0), (0, -1), (-1, 0)]
    expected = []
    for crop in town.crops:
        cells, building_crops = crop.building.cells, crop.building.crops.values()
        for gap in g.connected_cell_groups(crop.empty, neighbour_offsets):
            if len(gap) >= 4 and crop.empty != cells:
                at_edge = any(
                    (x + dx, y + dy) not in cells
                    for x, y in gap
                    for dx, dy in neighbour_offsets
                )
                n_fillable = sum(
                    any(cell in other.raster for other in building_crops)
                    for cell in gap
                )
                expected.append((*crop.key, *min(gap), len(gap), at_edge, n_fillable))
    assert_rows_equal(jobs.coverage_gaps(spark, data_dir), expected, key=4)


def test_acquisition_year(spark, data_dir, town):
    assert_rows_equal(
        jobs.acquisition_year(spark, data_dir),
        [(*c.key, *c.dating) for c in town.crops],
        key=2,
    )


def test_ground_elevation(spark, data_dir, town):
    expected = [
        (*crop.key, (crop.classes == 2).sum(), crop.ground) for crop in town.crops
    ]
    assert_rows_equal(jobs.ground_elevation(spark, data_dir), expected, key=2)


def test_roof_percentile_rank_error_is_within_one_percent(spark, data_dir, town):
    heights = {
        crop.key: np.sort(crop.roof[:, 2]) for crop in town.crops if len(crop.roof)
    }
    actual = rows(jobs.approx_roof_percentiles(spark, data_dir))
    assert len(actual) == len(heights)
    for row in actual:
        z = heights[row["bid"], row["source_name"]]
        assert (row["n_points"], row["min_z_mm"], row["max_z_mm"]) == (
            len(z),
            z[0],
            z[-1],
        )
        for p in (50, 70, 95):
            ranks = np.flatnonzero(z == row[f"p{p}_mm"]) + 1
            assert abs(ranks - len(z) * p / 100).min() <= len(z) / 100 + 1


def test_change_detection(spark, data_dir, town):
    expected = [
        (*a.key, b.name, *a.compare(b))
        for building in town.buildings
        for (_, a), (_, b) in combinations(sorted(building.crops.items()), 2)
        if a.inside.any() and b.inside.any()
    ]
    assert_rows_equal(jobs.detect_change(spark, data_dir), expected, key=3)


def test_point_cloud_selection(spark, data_dir, town):
    expected = [
        (
            b.bid,
            *(
                (b.chosen.name, b.chosen.year, b.chosen.fraction)
                if b.chosen
                else [None] * 3
            ),
            b.choice[1],
        )
        for b in town.buildings
    ]
    assert_rows_equal(jobs.select_pointcloud(spark, data_dir), expected)


def test_job_records(spark, data_dir, town):
    def build_record(building):
        bid, name = building.chosen.key
        source_type, data_term = ("dim", 6) if name == "DIM" else ("lidar", 10)
        paths = (
            f"/tmp/features/{bid}/crop/{bid}_{name}.las",
            f"/tmp/features/{bid}/config{name}.toml",
            f"/data/output/features/{bid}.city.jsonl",
        )
        return (
            bid,
            name,
            source_type,
            building.block_only,
            building.chosen.ground,
            data_term,
            3,
            50,
            0.2,
            10,
            *paths,
        )

    assert_rows_equal(
        jobs.building_job_records(spark, data_dir),
        [build_record(b) for b in town.buildings if b.chosen],
    )


def test_downsampling_caps_points_per_cell_without_height_bias(spark, data_dir, town):
    def get_cell_key(point):
        return point[0], point[1] // 1000, point[2] // 1000

    before = group_by(
        {
            (b.bid, *p)
            for b in town.buildings
            if b.chosen
            for p in b.chosen.roof.tolist()
        },
        get_cell_key,
    )
    after = group_by(
        (tuple(row.values()) for row in rows(jobs.thin_dense_crops(spark, data_dir))),
        get_cell_key,
    )
    assert after.keys() == before.keys()
    percent_ranks = []
    for key, sampled in after.items():
        original = sorted(before[key], key=lambda p: (p[3], p[1], p[2]))
        assert len(set(sampled)) == len(sampled) == min(4, len(original)) and {
            p[4] for p in sampled
        } == {len(original)}
        ranks = [original.index(point[:4]) for point in sampled]
        percent_ranks += [
            rank / (len(original) - 1) for rank in ranks if len(original) > 4
        ]
    assert np.mean(percent_ranks) == pytest.approx(0.5, abs=0.03)
