"""Test LoD 1.2 block models and downstream jobs against brute-force reference implementations."""

import json
from pathlib import Path

import numpy as np
import pytest

from gableworks.operators.crops import crop_points
from gableworks.plans import blocks
from gableworks.plans.area import RunInputs
from gableworks.plans.tile_inputs import split_inputs_by_tile
from gableworks.sources.editions import get_latest_version
from tests.compare import assert_rows_equal, group_by, parse_wkt, rows
from tests.naive import city as c
from tests.naive import geometry as g
from tests.naive.town import Town
from tests.odd_rows import JUNE


def test_block_models(spark, data_dir, town):
    actual = rows(blocks.model_lod12(spark, data_dir))
    for row in actual:
        if wkt := row.pop("wkt"):
            assert g.volume([parse_wkt(wkt)]) == pytest.approx(row["volume"])
            assert g.errors([parse_wkt(wkt)]) <= {"non_manifold"}
    expected = [
        (
            b.bid,
            *b.block[:2],
            len(b.chosen.roof) if b.chosen else 0,
            *b.block[2:],
            b.block[4] and b.n_faces,
        )
        for b in town.buildings
    ]
    assert_rows_equal(actual, expected)


def test_written_features_decode_to_block_models(spark, data_dir, town, tmp_path):
    actual = rows(blocks.write_city_features(spark, data_dir, str(tmp_path)))
    version_dir = Path(get_latest_version(str(tmp_path)))
    header = json.loads((version_dir / "features_metadata.city.json").read_text())
    feature_paths = (version_dir / "features.txt").read_text().splitlines()
    assert c.validate_header(header) == "ok"
    assert sum(
        len(Path(path).read_text().splitlines()) for path in feature_paths
    ) == len(actual)
    assert sorted(row["bid"] for row in actual) == sorted(
        building.bid for building in town.blocks
    )
    for bid, n_vertices, n_faces, *bounds, feature_json in (
        row.values() for row in actual
    ):
        building, feature = town.by_id[bid], json.loads(feature_json)
        vertices, objects = (
            c.decode(feature["vertices"], header),
            feature["CityObjects"],
        )
        corners = {
            (*p, z)
            for ring in building.rings
            for p in ring
            for z in building.block[2:4]
        }
        assert sorted(vertices) == sorted(corners) and n_vertices == len(corners)
        assert (
            tuple(bounds) == g.bounds(feature["vertices"])
            and n_faces == building.n_faces
        )
        assert objects[bid]["attributes"]["identificatie"] == bid and objects[
            f"{bid}-0"
        ]["parents"] == [bid]
        footprint, block = (
            c.map_nested(o["geometry"][0]["boundaries"], vertices.__getitem__)
            for o in objects.values()
        )
        assert g.volume(block) == pytest.approx(building.block[4])
        assert g.face_area(footprint[0]) == pytest.approx(building.area)


def test_coverage_report(spark, data_dir, town):
    expected = []
    for scope in ("tile_choice", "tile", "choice", "all"):

        def get_group_key(b, scope=scope):
            tile = b.tile if "tile" in scope else (None, None)
            return (
                scope,
                *tile,
                *((b.block[0], b.choice[1]) if "choice" in scope else (None, None)),
            )

        for key, buildings in group_by(town.buildings, get_group_key).items():
            volumes = [b.block[4] for b in buildings if b.block[4]]
            fractions = [b.chosen.fraction for b in buildings if b.chosen]
            mean = np.mean(fractions) if fractions else None
            expected.append(
                (
                    *key,
                    len(buildings),
                    len(volumes),
                    sum(b.area for b in buildings),
                    sum(volumes),
                    mean,
                )
            )
    assert_rows_equal(blocks.tile_coverage_report(spark, data_dir), expected, key=5)


def test_stored_model_rmse(spark, data_dir, town, city):
    distances_by_model = {}
    for item in (item for item in city.stored if item.object_type == "BuildingPart"):
        if (building := town.by_id.get(item.parent_id)) and building.chosen:
            points = building.chosen.roof
            for lod, _, faces in c.labelled_solids(
                item.geometry, c.is_triple, c.coords_to_mm
            ):
                min_distances = distances_by_model.setdefault(
                    (building.bid, lod), np.full(len(points), np.inf)
                )
                for *_, sem, rings in faces:
                    if sem == 1 and (normal := g.area_vector(rings[0]))[2]:
                        distance = abs(
                            (points - np.mean(rings[0], axis=0)) @ normal
                        ) / np.linalg.norm(normal)
                        np.minimum(
                            min_distances,
                            distance / 1000,
                            out=min_distances,
                            where=g.inside(rings, *points.T[:2]),
                        )
    expected = [
        (
            *key,
            len(matched),
            len(min_distances) - len(matched),
            np.sqrt(np.mean(matched**2)),
        )
        for key, min_distances in distances_by_model.items()
        if len(matched := min_distances[np.isfinite(min_distances)])
    ]
    actual = rows(blocks.model_rmse(spark, data_dir))
    assert_rows_equal(actual, expected, key=2)
    assert {row["lod"] for row in actual if row["bid"] == "gable"} == {"1.3", "2.2"}


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, data_dir, town, tmp_path
):
    previous = Town(
        data_dir,
        lambda row: not row["tijdstipregistratielv"]
        or row["tijdstipregistratielv"] < JUNE,
    ).by_id

    def get_expected_action(building):
        if building.bid not in previous:
            return "added"
        has_new_points = any(
            (crop.columns["delivered_at"] >= np.datetime64("2024-06")).any()
            for crop in building.crops.values()
        )
        return (
            "rebuilt"
            if has_new_points
            or previous[building.bid].row["fid"] != building.row["fid"]
            else "kept"
        )

    expected = [(b.bid, get_expected_action(b), *b.block) for b in town.buildings]
    expected += [
        (bid, "removed", *[None] * 5) for bid in previous.keys() - town.by_id.keys()
    ]
    assert_rows_equal(
        blocks.incremental_rebuild(spark, data_dir, str(tmp_path)), expected
    )
    rerun_df = blocks.refresh_blocks(RunInputs.read(spark, data_dir), str(tmp_path))
    assert_rows_equal(rerun_df, [(b.bid, "kept", *b.block) for b in town.buildings])
