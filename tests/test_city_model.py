"""End-to-end tests that check each run's report against its output files using an independent reader."""

import json
from pathlib import Path

import numpy as np
import pytest

from gableworks.plans import city_model as jobs
from tests.compare import assert_rows_equal, rows
from tests.naive import city as c
from tests.naive import geometry as g


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("city")
    return output_dir, {
        row["bid"]: row
        for row in rows(jobs.build_city_model(spark, data_dir, str(output_dir)))
    }


def read_written_features(output_dir):
    """Yield ``(bid, objects in metres)`` for each feature, asserting that it matches its tile's merged document."""
    for tile_dir in output_dir.glob("models/*/tile_x=*/tile_y=*"):
        header, merged = (
            json.loads((tile_dir / name).read_text())
            for name in ("features_metadata.city.json", "tile.city.json")
        )
        tile_vertices = c.decode(merged["vertices"], merged)
        for line in (
            Path((tile_dir / "features.txt").read_text().strip())
            .read_bytes()
            .splitlines()
        ):
            feature = json.loads(line)
            vertices = c.decode(feature["vertices"], header)
            objects = {
                key: c.resolve_vertices(item, vertices)
                for key, item in feature["CityObjects"].items()
            }
            assert objects == {
                key: c.resolve_vertices(merged["CityObjects"][key], tile_vertices)
                for key in objects
            }
            yield feature["id"], objects


def test_report_includes_every_building_and_its_block_model(built, town):
    expected = [
        (b.bid, *b.tile, b.block[0], b.choice[1], *b.block[2:]) for b in town.buildings
    ]
    assert_rows_equal([tuple(row.values())[:8] for row in built[1].values()], expected)
    for building in town.buildings:
        allowed = (
            [("1.2", False)]
            if building.block_only
            else [("1.2,1.3,2.2", False), ("1.2", True)]
        )
        row = built[1][building.bid]
        assert (row["lods"], row["incomplete"]) in (
            allowed if building.block[4] else [("", True)]
        )
        assert {
            row[name] is None for name in ("volume_lod13", "volume_lod22", "fit_share")
        } == {len(row["lods"]) < 4}


def test_written_solids_are_valid_and_match_report(built, town):
    features = list(read_written_features(built[0]))
    assert sorted(bid for bid, _ in features) == sorted(
        building.bid for building in town.buildings
    )
    for bid, objects in features:
        row, building, volumes = built[1][bid], town.by_id[bid], {}
        if not building.block[4]:
            assert [
                geometry["lod"]
                for item in objects.values()
                for geometry in item["geometry"]
            ] == ["0"]
            continue
        points, n_inliers = building.chosen.roof, 0
        assert objects[bid]["attributes"]["b3_pw_bron"] == building.chosen.name
        for lod, shells, faces in (
            s
            for o in objects.values()
            for s in c.labelled_solids(o["geometry"], c.is_triple, c.coords_to_mm)
        ):
            volumes[lod] = volumes.get(lod, 0) + g.volume(shells)
            assert lod == "1.2" or not g.errors(shells)
            assert g.bounds(c.flatten(shells))[2] == row["ground_mm"]
            for vertex in {p[:2] for p in c.flatten(shells)} - set(
                sum(building.rings, [])
            ):
                assert g.inside(building.rings, *vertex) or any(
                    g.is_within_distance(vertex, e, 10) for e in g.edges(building.rings)
                )
            for rings in (
                rings for *_, sem, rings in faces if sem == 1 and lod == "2.2"
            ):
                normal = g.area_vector(rings[0])
                near_plane = abs(
                    (points - np.mean(rings[0], axis=0)) @ normal
                ) <= 300 * np.linalg.norm(normal)
                n_inliers += (near_plane & g.inside(rings, *points.T[:2])).sum()
        assert volumes == pytest.approx(
            {
                lod: row["volume_lod" + lod.replace(".", "")]
                for lod in row["lods"].split(",")
            }
        )
        assert (row["fit_share"] or 0) == pytest.approx(n_inliers / len(points))


def test_reconstruction_matches_known_volumes_and_fits_most_roofs(built, town):
    report = built[1]
    known_volumes = {"gable": 600, "stepped": 624, "pyramid": 700, "chequered": 936}
    assert {bid: report[bid]["volume_lod22"] for bid in known_volumes} == pytest.approx(
        known_volumes, rel=0.02
    )
    assert report["stepped"]["volume_lod13"] == pytest.approx(624, rel=0.02)
    fit_shares = [
        report[b.bid]["fit_share"] or 0
        for b in town.blocks
        if not b.block_only and len(b.chosen.roof) >= 50
    ]
    assert np.mean(np.array(fit_shares) >= 0.8) >= 0.9


def test_image_assisted_reconstruction(spark, data_dir, town):
    actual = {
        row["bid"]: row
        for row in rows(jobs.reconstruct_with_image_lines(spark, data_dir))
    }
    assert actual.keys() == {
        building.bid for building in town.buildings if building.block[0] == "DIM"
    }
    house = actual["photographed"]
    assert house["n_image_lines"] >= 5 and house["fit_share"] > 0.97
    assert (
        house["volume_lod22"] == pytest.approx(624, rel=0.02)
        and json.loads(house["feature_json"])["id"] == "photographed"
    )
