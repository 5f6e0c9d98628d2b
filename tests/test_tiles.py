"""Test the tileset jobs against a recursive quadtree reference implementation."""

import pytest

from gableworks.plans import tiles as jobs
from gableworks.sources.editions import get_latest_version, read_dataset
from tests.compare import assert_rows_equal, table
from tests.naive import city as c
from tests.naive import geometry as g


def leaf_tiles(items):
    return [
        (node, tile_items)
        for node, is_leaf, tile_items in g.tile_tree(items)
        if is_leaf
    ]


def test_publishes_surface_tiles_and_resumes_without_input(
    spark, data_dir, city, tmp_path
):
    features = sorted(
        sorted(city.split.items(), reverse=True), key=lambda entry: entry[1][0]
    )
    objects = {
        object_id: c.resolve_vertices(obj, vertices)
        for _, (_, feature_objects, vertices, _) in features
        for object_id, obj in feature_objects.items()
    }
    items = [
        (g.bounds(c.flatten(polygons)), surface_type, len(polygons))
        for obj in objects.values()
        for surface_type, polygons in c.surfaces(
            obj.get("type"), obj.get("geometry")
        ).items()
    ]
    expected = []
    for node, tile_items in leaf_tiles(items):
        _, surface_types, polygon_counts = zip(*tile_items)
        expected.append(
            (
                *node,
                *map(surface_types.count, ("roof", "floor", "wall")),
                sum(polygon_counts),
                *g.span(tile_items),
            )
        )
    assert_rows_equal(
        jobs.publish_surface_tiles(spark, data_dir, str(tmp_path)), expected, key=3
    )
    resumed_df = jobs.publish_surface_tiles(
        spark, "no input", str(tmp_path), outlines=True, resume=True
    )
    assert_rows_equal(resumed_df, expected, key=3)


def test_publishes_styled_tiles(spark, data_dir, city, tmp_path):
    expected = []
    for node, tile_items in leaf_tiles(
        [
            (g.bounds(solid.corners), solid)
            for solid in city.solids
            if solid.lod == "2.2"
        ]
    ):
        solids = [solid for _, solid in tile_items]
        n_triangles = sum(
            g.triangle_count(rings) for solid in solids for rings in solid.polygons
        )
        n_edges = sum(
            len({frozenset(e) for e in g.edges(sum(s.polygons, [])) if e[0] != e[1]})
            for s in solids
        )
        lon_lat_bounds = g.bounds(
            [
                g.to_lon_lat(x / 1000, y / 1000)
                for solid in solids
                for x, y, _ in solid.corners
            ],
            2,
        )
        expected.append(
            (
                *node,
                len(solids),
                n_triangles,
                n_edges,
                *lon_lat_bounds,
                *g.span(tile_items)[2::3],
            )
        )
    assert_rows_equal(
        jobs.publish_styled_tiles(spark, data_dir, str(tmp_path)),
        expected,
        key=3,
        tolerance=1e-9,
    )
    row = read_dataset(
        spark, f"{get_latest_version(f'{tmp_path}/tiles')}/contents"
    ).first()
    x, y, z = (coord / 1000 for coord in row.triangles[-1][-1][6:])
    assert row.triangles_wgs84[-1][6:] == pytest.approx(
        [*g.to_lon_lat(x, y), z], abs=1e-9
    )


def test_publishes_block_tiles(spark, data_dir, town):
    items = [
        ((*b.box[:2], b.block[2], *b.box[2:], b.block[3]), b.n_faces)
        for b in town.blocks
    ]
    expected = [
        (
            *node,
            len(tile_items),
            sum(n_faces for _, n_faces in tile_items),
            max(bbox[5] - bbox[2] for bbox, _ in tile_items),
            *g.span(tile_items),
        )
        for node, tile_items in leaf_tiles(items)
    ]
    assert_rows_equal(jobs.publish_block_tiles(spark, data_dir), expected, key=3)


def test_builds_feature_quadtree(spark, data_dir, city):
    items = []
    for file in city.features:
        building_objects = [
            obj
            for obj in file.objects.values()
            if obj.get("type") in ("Building", "BuildingPart")
        ]
        if vertices := [file.vertices[idx] for idx in c.indices(building_objects)]:
            items.append((g.bounds(vertices),))
    expected = [
        (*node, is_leaf, len(tile_items), *g.span(tile_items))
        for node, is_leaf, tile_items in g.tile_tree(items, 3)
    ]
    assert_rows_equal(
        jobs.tile_city_features(spark, data_dir, capacity=3), expected, key=3
    )


def test_assigns_tree_instances_to_tiles(spark, data_dir):
    trees = [
        ((g.to_mm(tree["x"]), g.to_mm(tree["y"]), 0) * 2, tree)
        for tree in table(data_dir, "tree_instances")
        if tree["model_uri"]
        and all(tree[axis] is not None and abs(tree[axis]) < 1e7 for axis in "xy")
    ]
    expected = []
    for (level, *tile_xy), tile_items in leaf_tiles(trees):
        for position, tree in tile_items:
            offsets = (
                coord - (2 * idx + 1) * 2 ** (22 - level) * 1000
                for coord, idx in zip(position, tile_xy)
            )
            instance_attrs = (
                default if tree[name] is None else tree[name]
                for name, default in dict(z=0, size_factor=1, rotation=0).items()
            )
            expected.append(
                (
                    tree["tree_id"],
                    level,
                    *tile_xy,
                    tree["model_uri"],
                    *offsets,
                    *instance_attrs,
                )
            )
    assert_rows_equal(jobs.tile_tree_instances(spark, data_dir), expected)


def test_exported_tileset_contains_all_blocks(spark, data_dir, town):
    items = [((*b.box[:2], b.block[2], *b.box[2:], b.block[3]), b) for b in town.blocks]
    expected = []
    for node, tile_items in leaf_tiles(items):
        for _, b in tile_items:
            walls = [edge for edge in g.edges(b.rings) if edge[0] != edge[1]]
            n_triangles = 2 * (len(walls) + 2 * len(b.rings) - 4) + 2 * len(walls)
            n_edges = 2 * len(set(map(frozenset, walls))) + len(
                {start for start, _ in walls}
            )
            vertices = [(*start, z) for start, _ in walls for z in b.block[2:4]]
            block_attrs = b.block[3] - b.block[2], b.row["status"], n_triangles, n_edges
            expected.append(
                (b.bid, *node, *block_attrs, *g.geocentric_bounds(vertices))
            )
    assert_rows_equal(
        jobs.export_block_tileset(spark, data_dir), expected, tolerance=0.005
    )
