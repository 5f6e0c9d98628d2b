"""Test the face, triangulation, volume and validation jobs against brute-force reference implementations."""

import numpy as np
import pytest

from gableworks.plans import model_checks as jobs
from tests.compare import assert_rows_equal, group_by, rows
from tests.naive import geometry as g


def test_faces(spark, data_dir, city):
    expected = [
        (
            *solid.key,
            shell_no,
            face_no,
            solid.object_id,
            sem,
            g.SURFACE_TYPES.get(sem),
            len(rings),
            g.face_area(rings),
        )
        for solid in city.solids
        for shell_no, face_no, sem, rings in solid.faces
    ]
    assert_rows_equal(jobs.model_faces(spark, data_dir), expected, key=5)


def test_triangles_cover_their_faces(spark, data_dir, city):
    faces = {
        (*solid.key, i, j): rings
        for solid in city.solids
        for i, j, _, rings in solid.faces
    }
    actual = rows(jobs.triangulate_faces(spark, data_dir))
    assert len(actual) == len(faces)
    for *key, count, nx, ny, nz, triangles in (row.values() for row in actual):
        rings, vertices = faces[tuple(key)], np.reshape(triangles, (-1, 3, 3))
        assert count == len(triangles) == g.triangle_count(rings) and (nx is None) == (
            count == 0
        )
        if count:
            normal = g.area_vector(rings[0]) / np.linalg.norm(g.area_vector(rings[0]))
            assert abs(normal - (nx, ny, nz)).max() < 1e-9
            assert set(map(tuple, vertices.reshape(-1, 3).tolist())) <= set(
                sum(rings, [])
            )
            areas = (
                np.cross(
                    vertices[:, 1] - vertices[:, 0], vertices[:, 2] - vertices[:, 0]
                )
                @ normal
                / 2e6
            )
            if "non_planar" not in g.errors([[rings]]):
                assert abs(areas).sum() == pytest.approx(
                    g.face_area(rings), abs=0.01
                ), key


def test_volumes(spark, data_dir, city):
    def sum_surface_area(solids, surface_type):
        return sum(
            g.face_area(rings)
            for s in solids
            for *_, sem, rings in s.faces
            if g.SURFACE_TYPES.get(sem) == surface_type
        )

    expected = [
        (
            *key,
            len(solids),
            sum(s.volume for s in solids),
            *(sum_surface_area(solids, name) for name in ("roof", "wall", "floor")),
        )
        for key, solids in city.models.items()
    ]
    assert ("house", "2.2", 1, 600, 100, 240, 80) in expected
    assert_rows_equal(jobs.solid_volume(spark, data_dir), expected, key=2)


def test_validity(spark, data_dir, city):
    expected = [
        (*solid.key, ",".join(sorted(solid.errors)), not solid.errors)
        for solid in city.solids
    ]
    assert ("inside out", 0, "2.2", "bad_orientation", False) in expected
    assert_rows_equal(jobs.validate_solids(spark, data_dir), expected, key=3)


def test_quality_report(spark, data_dir, city):
    valid_volumes = {
        key: sum(s.volume for s in solids)
        for key, solids in city.models.items()
        if not any(s.errors for s in solids)
    }
    groups = group_by(city.models, lambda key: (city.by_id[key[0]].run_id, key[1]))
    expected = []
    for scope, keys in (
        groups | group_by(city.models, lambda key: (None, key[1]))
    ).items():
        valid_keys = [key for key in keys if key in valid_volumes]
        ratios = [
            valid_volumes[key] / valid_volumes[key[0], "2.2"]
            for key in valid_keys
            if valid_volumes.get((key[0], "2.2"), 0) > 0
        ]
        n_open = sum(
            any("open_shell" in s.errors for s in city.models[key]) for key in keys
        )
        median = g.percentile(ratios, 50) if ratios else None
        expected.append(
            (
                *scope,
                len(keys),
                len(valid_keys),
                n_open,
                sum(map(valid_volumes.get, valid_keys)),
                len(ratios),
                median,
            )
        )
    assert_rows_equal(jobs.model_quality_report(spark, data_dir), expected, key=2)
