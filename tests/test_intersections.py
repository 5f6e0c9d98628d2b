"""Test self-intersection detection for solids."""

import numpy as np
from gableworks.plans import model_checks
from gableworks.sources.editions import load_table
from tests.compare import assert_rows_equal, group_by, rows
from tests.shapes import box

SCHEMA = """bid string, part_no int, lod string,
    faces array<struct<shell_no: int, sem: int, rings: array<array<struct<x: bigint, y: bigint, z: bigint>>>>>"""


def level(z, *bounds):
    return [(x, y, z) for x, y in box(*bounds)]


def vertical_rectangle(y, *bounds):
    return [(x, y, z) for x, z in box(*bounds)]


def depth_in_triangle(points, vertices, normal):
    inward = np.cross(normal, np.roll(vertices, -1, axis=0) - vertices)
    return (
        (
            (points[:, None] - vertices)
            * inward
            / np.linalg.norm(inward, axis=1)[:, None]
        )
        .sum(axis=2)
        .min(axis=1)
    )


def test_report_combines_validation_errors_with_written_intersections(
    spark, data_dir, tmp_path
):
    report = rows(model_checks.find_self_intersections(spark, data_dir, str(tmp_path)))
    intersections = group_by(
        rows(load_table(spark, str(tmp_path))),
        lambda row: (row["bid"], row["part_no"], row["lod"]),
    )
    expected = []
    for *solid_key, errors, _ in model_checks.validate_solids(
        spark, data_dir
    ).collect():
        kinds = [
            intersection["kind"]
            for intersection in intersections.get(tuple(solid_key), [])
        ]
        errors = sorted(
            {*errors.split(","), "self_intersection" if kinds else ""} - {""}
        )
        expected.append(
            (*solid_key, kinds.count("crossed"), kinds.count("pair"), ",".join(errors))
        )
    assert all(
        row.pop("n_untested") > 0 or "non_planar" not in row["errors"] for row in report
    )
    assert_rows_equal(report, expected, key=3)
    assert 0 < len(intersections) < len(report) / 5
