"""Test the city object table jobs against brute-force reference implementations."""

import re
from collections import Counter
from itertools import pairwise

from gableworks.operators.city_objects import part_multipolygons
from gableworks.plans import city_database as jobs
from gableworks.sources.clustered import read_rows_in_bbox
from gableworks.sources.editions import get_latest_version, read_dataset
from tests.compare import assert_rows_equal, parse_wkt, rows, collect_with_parsed_json
from tests.naive import city as c
from tests.naive import geometry as g


def footprint(item):
    surface = c.get_nested(item.geometry, -1, "boundaries", -1)
    if not c.is_nested_list(surface, 2, c.is_triple):
        return None, None, None
    ring = sum(c.coords_to_mm(surface), [])
    return len(ring) + 1, 2154, "POLYGON Z " + g.wkt_rings([ring])


def outer_rings(item, sem_filter=None):
    return [
        rings[:1]
        for rings, sem in c.last_shell(item.object_type, item.geometry)
        if rings and sem_filter in (None, sem)
    ]


def surface_rows(city):
    return [
        (o, name, polygons)
        for o in city.stored
        for name, polygons in c.surfaces(o.object_type, o.geometry).items()
    ]


def imported(file, key):
    item = c.resolve_vertices(file.objects[key], file.vertices)
    return (
        item.get("type"),
        c.get_nested(item, "parents", 0),
        item.get("attributes"),
        item.get("geometry"),
    )


def test_part_faces(spark, data_dir, city):
    expected = [
        (
            item.object_id,
            face_no,
            sem,
            g.SURFACE_TYPES.get(sem),
            rings and len(rings),
            rings and len(rings[0]),
        )
        for item in city.stored
        for face_no, (rings, sem) in enumerate(
            c.last_shell(item.object_type, item.geometry)
        )
    ]
    assert_rows_equal(jobs.explode_part_faces(spark, data_dir), expected, key=2)


def test_footprint_polygons(spark, data_dir, city):
    expected = [
        (item.object_id, *footprint(item))
        for item in city.stored
        if item.object_type == "Building"
    ]
    assert_rows_equal(jobs.footprint_polygon(spark, data_dir), expected)


def test_part_multipolygons(spark, data_dir, city):
    parts = [
        (item.object_id, outer_rings(item), outer_rings(item, 1))
        for item in city.stored
    ]
    expected = [
        (key, len(a), len(b), 2154, g.multipolygon_wkt(a), g.multipolygon_wkt(b))
        for key, a, b in parts
        if a
    ]
    assert_rows_equal(jobs.part_multipolygon(spark, data_dir), expected)


def test_part_multipolygons_optionally_preserve_holes(spark):
    geometry_with_hole = (
        '[{"boundaries": [[[[[0,0,0],[9,0,0],[0,9,0]], [[1,1,0],[1,2,0],[2,1,0]]]]]}]'
    )
    part_df = spark.createDataFrame(
        [("p", "BuildingPart", geometry_with_hole)],
        ["object_id", "object_type", "geometry_json"],
    )
    ring_counts = [
        len(parse_wkt(part_multipolygons(part_df, keep_holes).first().wkt)[0])
        for keep_holes in (False, True)
    ]
    assert ring_counts == [1, 2]


def test_geometry_updates(spark, data_dir, city):
    def build_expected_rows(**updaters_by_type):
        values = [
            (o, updaters_by_type.get(o.object_type, lambda o: o.geombuilding)(o))
            for o in city.stored
        ]
        return [
            (o.object_id, o.object_type, value, value != o.geombuilding)
            for o, value in values
        ]

    expected_objects = build_expected_rows(
        Building=lambda o: footprint(o)[2],
        BuildingPart=lambda o: g.multipolygon_wkt(outer_rings(o)),
    )
    assert_rows_equal(jobs.update_object_geometry(spark, data_dir), expected_objects)
    expected_roofs = build_expected_rows(
        BuildingPart=lambda o: g.multipolygon_wkt(outer_rings(o, 1))
    )
    assert_rows_equal(jobs.update_roof_geometry(spark, data_dir), expected_roofs)


def test_building_surfaces_is_idempotent(spark, data_dir, city, tmp_path):
    actual, rerun = (
        rows(jobs.building_surfaces(spark, data_dir, str(tmp_path))) for _ in range(2)
    )
    assert_rows_equal(rerun, actual, key=2)
    assert sorted(row.pop("ogc_fid") for row in actual) == list(
        range(1, len(actual) + 1)
    )
    colours = [row.pop("color") for row in actual]
    assert (
        all(re.fullmatch("#[0-9a-f]{6}", colour) for colour in colours)
        and "#800000" < max(colours) <= "#989680"
    )
    expected = [
        (o.object_id, name, o.attributes_json, len(p), g.multipolygon_wkt(p))
        for o, name, p in surface_rows(city)
    ]
    assert_rows_equal(actual, expected, key=2)


def test_z_order_clustering_and_bbox_lookup(spark, data_dir, city, tmp_path):
    expected = []
    for item, name, polygons in surface_rows(city):
        bbox = g.bounds(c.flatten(polygons), 2)
        x, y = (max((bbox[axis] + bbox[axis + 2]) // 2000, 0) for axis in (0, 1))
        expected.append(
            (item.object_id, name, *bbox, x, y, int(f"{x:b}", 4) + 2 * int(f"{y:b}", 4))
        )
    assert_rows_equal(
        jobs.spatial_layout(spark, data_dir, str(tmp_path)), expected, key=2
    )

    files = rows(
        read_dataset(spark, f"{get_latest_version(str(tmp_path))}/files").orderBy(
            "min_zkey", "max_zkey"
        )
    )
    assert len(files) > 1 and all(
        a["max_zkey"] <= b["min_zkey"] for a, b in pairwise(files)
    )
    pruned_df = read_rows_in_bbox(
        spark, str(tmp_path), (-70000, -50000, -50000, -30000)
    )
    assert len(pruned_df.inputFiles()) == 1 and {
        row["id"] for row in rows(pruned_df)
    } == {"gable-0"}
    assert read_rows_in_bbox(spark, str(tmp_path), (-9e9, -9e9, -8e9, -8e9)).isEmpty()
    unpruned_df = read_rows_in_bbox(
        spark, str(tmp_path), (-70000, -50000, -50000, -30000), named_files=0
    )
    assert len(unpruned_df.inputFiles()) == len(files)
    assert_rows_equal(
        unpruned_df.select("id", "buildingpart"),
        [(row["id"], row["buildingpart"]) for row in rows(pruned_df)],
    )


def test_import(spark, data_dir, city):
    expected = []
    for key, file in city.imported.items():
        object_type, parent_id, attributes, geometry = imported(file, key)
        vertices = [file.vertices[i] for i in c.indices([file.objects[key]])]
        counts = len(geometry or []), len(vertices)
        expected.append(
            (
                key,
                file.bid,
                object_type,
                parent_id,
                *counts,
                *g.bounds(vertices),
                attributes,
                geometry,
            )
        )
    assert_rows_equal(
        collect_with_parsed_json(
            jobs.import_city_objects(spark, data_dir),
            "attributes_json",
            "geometry_json",
        ),
        expected,
    )


def test_upsert_deletes_stale_descendants_at_any_depth(spark, data_dir, city):
    stored = {item.object_id: item for item in city.stored}

    def get_expected_result(key):
        if key in city.imported:
            return (
                "replaced" if key in stored else "inserted",
                *imported(city.imported[key], key),
                None,
            )
        ancestry, item = [key], stored[key]
        while ancestry[-1] in stored and stored[ancestry[-1]].parent_id not in ancestry:
            ancestry.append(stored[ancestry[-1]].parent_id)
        if city.imported.keys() & ancestry:
            return "deleted", *[None] * 5
        stored_values = item.attributes_json, item.geometry_json, item.geombuilding
        return "kept", item.object_type, item.parent_id, *stored_values

    actual = rows(jobs.upsert_city_objects(spark, data_dir))
    for row in (row for row in actual if row["action"] != "kept"):
        row |= {
            name: c.load(row[name], object)
            for name in ("attributes_json", "geometry_json")
        }
    assert get_expected_result("house-7-0-0")[0] == "deleted"
    assert_rows_equal(
        actual, [(key, *get_expected_result(key)) for key in stored | city.imported]
    )


def test_reconciliation(spark, data_dir, town, city):
    version_field = "voorkomenidentificatie"
    registered = {
        building.bid: building.row[version_field] for building in town.buildings
    }
    buildings = (item for item in city.stored if item.object_type == "Building")
    modelled = {
        item.object_id: c.int_or_none(
            c.get_nested(c.load(item.attributes_json), version_field)
        )
        for item in buildings
    }
    part_counts = Counter(
        item.parent_id for item in city.stored if item.object_type == "BuildingPart"
    )
    expected = []
    for bid in registered | modelled:
        versions = registered.get(bid), modelled.get(bid)
        statuses = {
            "unmodelled": bid not in modelled,
            "unregistered": bid not in registered,
            "no_parts": not part_counts[bid],
            "unknown_version": None in versions,
            "outdated": versions[0] != versions[1],
        }
        expected.append(
            (
                bid,
                *versions,
                part_counts[bid],
                next(filter(statuses.get, statuses), "current"),
            )
        )
    assert_rows_equal(jobs.reconcile_register_and_models(spark, data_dir), expected)
