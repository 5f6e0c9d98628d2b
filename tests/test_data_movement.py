"""Test that point and geometry operations limit shuffles, storage and memory use without changing results."""

import random
import tracemalloc
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gableworks.operators import coverage, crops, models, polygons, surveys
from gableworks.plans import point_clouds
from gableworks.settings import Survey
from gableworks.sources import text_files
from gableworks.sources.files import resolve_filesystem
from gableworks.sources.workspace import materialise

SURVEYS = [Survey(name="a", quality=0), Survey(name="b", quality=1)]
POINTS_SCHEMA = """bid string, source_name string, x_mm bigint, y_mm bigint, z_mm bigint, classification int,
    inside boolean, in_footprint boolean"""
POINT_COORDS = [(x, y, x + y) for x in range(0, 2000, 250) for y in range(0, 2000, 250)]


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with AQE disabled so that partition coalescing does not hide how rows are distributed."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(scope="module")
def roof(session):
    return session.createDataFrame(
        [("house", "a", *point, 6, True, True) for point in POINT_COORDS * 2],
        POINTS_SCHEMA,
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def find_shuffles(df, capsys):
    return [
        line
        for line in get_query_plan(df, capsys).splitlines()
        if "Exchange hashpartitioning" in line
    ]


def count_nonempty_partitions(df):
    return len(set(df.select(F.spark_partition_id()).collect()))


def test_small_building_cells_share_one_partition(session, roof):
    max_heights_df = coverage.max_heights_from_crops(
        roof.filter("x_mm >= 500"), SURVEYS
    )
    assert count_nonempty_partitions(max_heights_df) == 1
    ring = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)]
    house_df = session.createDataFrame(
        [("house", [ring])],
        "bid string, geom array<array<struct<x: double, y: double>>>",
    )
    empty_cells_df = coverage.empty_cells(
        polygons.measure_polygons(house_df), max_heights_df, SURVEYS
    )
    assert sorted(empty_cells_df.collect()) == [
        ("house", "a", 0, cy, True, False) for cy in range(4)
    ]


def test_triangulation_peak_memory_is_close_to_output_size(monkeypatch):
    monkeypatch.setattr(models.F, "arrow_udf", lambda func, return_type: func)
    ring = [
        {"x": x, "y": y, "z": 0} for x, y in ((0, 0), (900, 0), (900, 900), (0, 900))
    ]
    geometries = pa.array([[[ring]] * 6, None, [[ring]]] * 3000)
    sample_result = models.triangulate_polygons(geometries[:3]).to_pylist()
    tracemalloc.start()
    try:
        triangles, (_, peak_bytes) = (
            models.triangulate_polygons(geometries),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * triangles.nbytes
    assert triangles.to_pylist() == sample_result * 3000 and [
        len(faces) for faces in sample_result
    ] == [6, 0, 1]


def test_large_text_file_is_sorted_across_partitions(session, tmp_path):
    numbers_df = session.range(5000).orderBy(F.hash("id"))
    path = tmp_path / "long.txt"
    fragments_df = text_files.fragments(
        numbers_df, F.lit(str(path)), "string(id)", "id % 2", "id", ","
    )
    text_files.write_large_text_file(fragments_df)
    assert path.read_text() == "".join(
        ",".join(sorted(map(str, range(parity, 5000, 2)))) for parity in (0, 1)
    )


def test_large_bbox_join_uses_shuffled_hash_join_without_sort(session, roof, capsys):
    bounds = (
        "id * 1000 AS min_x_mm",
        "id * 1000 + 1000 AS max_x_mm",
        "0L AS min_y_mm",
        "1000L AS max_y_mm",
    )
    joined_df = polygons.points_in_boxes(
        roof, session.range(120_000).selectExpr("id", *bounds)
    )
    plan = get_query_plan(joined_df, capsys)
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Sort" not in plan
    expected = sorted((x // 1000, x, y) for x, y, _ in POINT_COORDS * 2 if y < 1000)
    assert sorted(joined_df.select("id", "x_mm", "y_mm").collect()) == expected


def test_materialised_points_use_under_four_bytes_per_row(session):
    rng = random.Random(1)
    points = [
        (3 * 10**8 + 9 * i + rng.randrange(200), 6 * 10**9 + 7 * i + rng.randrange(200))
        for i in range(9000)
    ]
    stored_df = materialise(
        session.createDataFrame(points, "x_mm bigint, y_mm bigint").coalesce(1),
        "points",
    )
    assert sum(
        Path(resolve_filesystem(file)[1]).stat().st_size
        for file in stored_df.inputFiles()
    ) < 4 * len(points)
    assert stored_df.collect() == points


def test_small_building_roof_positions_share_one_partition(roof):
    positions_df = crops.roof_positions(roof)
    assert (
        count_nonempty_partitions(positions_df)
        == 1
        < count_nonempty_partitions(
            crops.roof_positions(roof.withColumn("x_mm", F.expr("x_mm * 200")))
        )
    )
    assert sorted(positions_df.collect()) == [
        ("house", *point, 2) for point in POINT_COORDS
    ]


def test_rasters_are_not_shuffled_by_cell(session, data_dir, capsys):
    assert not any(
        "cx" in shuffle
        for shuffle in find_shuffles(
            point_clouds.rasterise_points(session, data_dir), capsys
        )
    )


def test_downsampling_uses_one_shuffle(session, capsys):
    columns = ["bid", "x_mm", "y_mm", "z_mm"]
    sampled_df = crops.downsample_positions(
        session.createDataFrame([("house", *point) for point in POINT_COORDS], columns)
    )
    assert len(find_shuffles(sampled_df, capsys)) == 1
    cell_counts = Counter(
        (row.x_mm // 1000, row.y_mm // 1000, row.n_in_cell)
        for row in sampled_df.collect()
    )
    assert cell_counts == {(cx, cy, 16): 4 for cx in (0, 1) for cy in (0, 1)}


def test_file_inventory_is_not_shuffled_by_position(roof, capsys):
    null_columns = {
        "file_id": "bigint(NULL)",
        "gps_time": "double(NULL)",
        "delivered_at": "timestamp(NULL)",
    }
    points_df = materialise(
        roof.withColumns({name: F.expr(sql) for name, sql in null_columns.items()}),
        "points",
    )
    inventory_df = surveys.file_inventory(points_df, SURVEYS)
    assert not any("x_mm" in shuffle for shuffle in find_shuffles(inventory_df, capsys))
    assert inventory_df.select(
        "file_id", "n_points", "n_positions", "max_z_mm"
    ).collect() == [(None, 128, 64, 3500)]
