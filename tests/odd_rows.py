"""Synthetic edge-case rows appended to the sample tables. Some are intentionally malformed.

Coordinates lie around the origin, where flooring and truncating towards zero give different results.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.naive.city import resolve_vertices
from tests.shapes import (
    GABLE_RINGS,
    GABLE_VERTICES,
    HEADER,
    box,
    make_feature,
    geom,
    make_las_bytes,
    make_point_grid,
    make_solid,
)

FIRST_KEY = 9_000_001
MAY = dt.datetime(2024, 5, 1, tzinfo=dt.UTC)
JUNE = dt.datetime(2024, 6, 1, tzinfo=dt.UTC)
QUOTED_ID = 'é "q" {bid}\\ $1'

# Surveyed houses: (bounding box, source name, roof height as a function of the offset from the south-west corner).
HOUSES = {
    "gable": ((-60, -40, -50, -32), "AHN4", lambda u, v: 9 - abs(v - 4) * 0.75),
    "stepped": ((-40, -40, -28, -32), "AHN4", lambda u, v: np.where(u < 6, 4, 9)),
    "pyramid": (
        (-20, -40, -10, -30),
        "AHN3",
        lambda u, v: 9 - np.maximum(abs(u - 5), abs(v - 5)) * 0.6,
    ),
    "chequered": (
        (0, -42, 12, -30),
        "AHN4",
        lambda u, v: np.where((u < 6) == (v < 6), 4, 9),
    ),
    "photographed": ((20, -40, 32, -32), "DIM", lambda u, v: np.where(u < 6, 4, 9)),
}


def _footprints():
    geometries = {
        "courtyard": geom(box(-5, -5, 5, 5), box(-2, -2, 2, 2)),
        "kiosk": geom(box(-0.2, -0.2, 0.2, 0.2)),
        QUOTED_ID: geom(box(5, -5, 9, 0)[::-1] + [(5, 0)]),
        "just apart": geom(box(9.051, -5, 12, 0)),
        "just touching": geom(box(12.03, 0.04, 14, 2)),
        "twin a": geom(box(20, 0, 26, 6)),
        "twin b": geom(box(20, 0, 26, 6)),
        "within twins": geom(box(22, 2, 23, 3)),
        "spiked": geom([(30, 0), (34, 0), (34, 2), (38, 2), (34, 2), (34, 4), (30, 4)]),
        "comb": geom(
            [(40, 0), (50, 0), *((50 - i, 6 if i % 2 else 1) for i in range(11))]
        ),
        "bow tie": geom([(0, 50), (4, 54), (4, 50), (0, 56)]),
        "endless": geom(box(0, 60, 1e300, 61)),
        "too long": geom(box(0, 70, 2000.001, 71)),
        "hollow": [*geom(box(0, 80, 1, 81)), None],
        "gap": [[None, *geom(box(0, 80, 1, 81))[0]]],
        "empty ring": [[]],
        **{name: geom(box(*bbox)) for name, (bbox, *_) in HOUSES.items()},
    }
    rows = [
        {"identificatie": name, "geom": geometry}
        for name, geometry in geometries.items()
    ]
    for name, y, updated_geom in (
        ("retired", 100, []),
        ("redrawn", 110, geom(box(0, 110, 5, 114))),
    ):
        rows.append(
            {
                "identificatie": name,
                "geom": updated_geom,
                "voorkomenidentificatie": -1,
                "tijdstipregistratielv": JUNE,
            }
        )
        rows.append({"identificatie": name, "geom": geom(box(0, y, 4, y + 4))})
    return rows


def _cloud_points():
    def make_point_rows(coords, source, classification, **overrides):
        base_row = dict(
            source_name=source,
            classification=classification,
            intensity=0,
            return_number=1,
            number_of_returns=1,
        )
        base_row |= {"file_id": FIRST_KEY, "delivered_at": MAY, **overrides}
        return [
            base_row | dict(x_mm=x, y_mm=y, z_mm=z)
            for x, y, z in np.array(coords).tolist()
        ]

    boundary_points = [
        (x, y, -500)
        for x in range(-7000, 12001, 1000)
        for y in range(-7000, 7001, 1000)
    ]
    rows = [
        *make_point_rows(boundary_points, "AHN3", 6, gps_time=math.nan, file_year=0),
        *make_point_rows(
            boundary_points[::3] * 2, "Dim_uav", 2, gps_time=604800.0, delivered_at=JUNE
        ),
        *make_point_rows(
            make_point_grid(29, -1, 51, 7, lambda u, v: 3 + 0 * u, step=0.9),
            "AHN4",
            6,
            gps_time=-5.0,
        ),
        *make_point_rows(
            [(x * 1000, 200_000 + x * 1000, 0) for x in range(-300, 300)], "AHN4", 6
        ),
    ]
    for (west, south, east, north), source, height_fn in HOUSES.values():
        rows += make_point_rows(
            make_point_grid(west, south, east, north, height_fn), source, 6
        )
        rows += make_point_rows(
            make_point_grid(
                west, south - 1.5, east, south - 0.5, lambda u, v: 0 * u, noise=0
            ),
            source,
            2,
        )
    return rows


def _ortho_chips():
    pixels = np.full((48, 64), 60, np.uint8)
    pixels[8:40, 8:32], pixels[8:40, 32:56] = 120, 200
    chip = dict(
        identificatie="photographed",
        west=18.0,
        north=-30.0,
        pixel_size=0.25,
        n_cols=64,
        n_rows=48,
    )
    payloads = (pixels.tobytes(), b"\xfa" * pixels.size, pixels.tobytes()[:100], None)
    return [chip | {"pixels": payload} for payload in payloads] + [
        chip | {"n_cols": 0, "pixels": b"ab"}
    ]


def _las_uploads():
    records = [
        (5, -5, 15, 0xE6, 3e8),
        (-(2**31), 2**31 - 1, -25, 2, -1.5),
        (5, -5, 15, 0xE6, 3e8),
    ]
    payloads = [
        make_las_bytes(records, scale=0.0001),
        make_las_bytes(records, 7, 41, minor=4),
        make_las_bytes(records, 3, 34, encoding=0),
        make_las_bytes([]),
        make_las_bytes(records, 6, 30, minor=4, count=2**64 - 1),
        make_las_bytes(records, 6, 30, minor=4)[:240],
        make_las_bytes(records, scale=math.nan),
        make_las_bytes(records, scale=-0.01),
        make_las_bytes(records, length=27),
        make_las_bytes(records, 129),
        make_las_bytes(records)[:-1],
        b"",
    ]
    paths = [f"/surveys/uav/{i}.las" for i in range(len(payloads))]
    extra_paths = [
        "/surveys/uav/0.las",
        "no folder.las",
        "/root.las",
        "/surveys/uav/../x.las",
    ]
    files = zip(paths + extra_paths, payloads + payloads[:1] * len(extra_paths))
    return [
        dict(file_path=path, received_at=MAY, file_bytes=payload)
        for path, payload in files
    ]


def _features():
    attributes = {
        "oorspronkelijkbouwjaar": 1999.5,
        "voorkomenidentificatie": "3",
        "status": 7,
        "geconstateerd": "true",
        "documentdatum": "2023-02-29",
        "begingeldigheid": "2024-02-29",
        "documentnummer": 'line\nbreak ] "é" 😀',
        "tijdstipregistratie": "2020-03-01T23:59:59.25",
        "eindregistratie": "2020-03-01 10:00:00",
        "b3_h_maaiveld": 3,
        "boundaries": [[99]],
    }
    non_planar_vertices = [[0, 0, 0], *GABLE_VERTICES[1:9], [10000, 4000, 9400]]
    shared_id_feature = make_feature("shares")
    shared_id_feature["CityObjects"] |= {
        "house-0": {"geometry": [{"type": "MultiPoint", "boundaries": [1, []]}, {}]},
        "bare": {},
    }
    well_formed = [
        make_feature("house", attributes=attributes),
        make_feature(
            QUOTED_ID,
            make_solid(lod="1.2"),
            make_solid(GABLE_RINGS[1:], lod="1.2"),
            make_solid([[]], lod="1.2"),
            make_solid(lod=2.2),
        ),
        make_feature(
            "inside out",
            make_solid(
                [ring[::-1] for ring in GABLE_RINGS], [1, "1", 1.5, None, 4, True]
            ),
        ),
        make_feature(
            "bent",
            make_solid([*GABLE_RINGS, [1], [2, 2, 3], [0, 1, 5, 4]], [1] * 12),
            vertices=non_planar_vertices,
        ),
        shared_id_feature,
        {
            "type": "CityJSONFeature",
            "id": "void",
            "CityObjects": {"void": {"type": "Building"}},
            "vertices": [],
        },
    ]
    malformed = [
        *(
            make_feature("house", make_solid([[0, 1, index]]))
            for index in (10, -1, "2", 2.5, None, 10**12)
        ),
        *(
            make_feature("house", vertices=[vertex, *GABLE_VERTICES])
            for vertex in ([0, 0], [0, 0, 0.5], [0, 0, "1"], None)
        ),
        make_feature("house") | {"id": 7},
        make_feature("house") | {"vertices": {}},
        [make_feature("house")],
    ]
    text = json.dumps(make_feature("house"))
    return [
        *(json.dumps(feature, indent=1) for feature in well_formed + malformed),
        text + " x",
        text + ",1]",
        text + text,
    ]


def _model_features():
    files = enumerate(_features())
    return [
        dict(
            run_id=FIRST_KEY + (i == 5),
            file_path=f"/odd/{i}",
            written_at=JUNE,
            feature_json=text,
        )
        for i, text in files
    ]


def _model_runs():
    headers = [
        HEADER,
        HEADER | {"version": 1.1},
        HEADER | {"transform": {"scale": [1, "1", 1], "translate": [0, 0, 0]}},
        HEADER | {"transform": {"scale": [1, 1, 1], "translate": [0, 0]}},
        HEADER | {"metadata": {"referenceSystem": "EPSG:32154"}},
        HEADER | {"metadata": {"referenceSystem": 2154}},
    ]
    manifest = "".join(f" /odd/{i} \r\n\n" for i in range(40))
    texts = [
        *(json.dumps(header) + "\r\n" for header in headers),
        json.dumps(HEADER) + "}",
    ]
    return [
        dict(started_at=JUNE, header_json=text, manifest_text=manifest)
        for text in texts
    ]


def _city_tiles():
    cyclic_hierarchy = {
        "root": {"parents": [], "children": ["a", "a", "nobody"]},
        "a": {"parents": ["root"], "children": ["b"]},
        "b": {"parents": ["a"], "children": ["a", "house-0"]},
        "orphan": {"type": "BuildingPart", "parents": ["gone"]},
        "lone": {"type": "Bridge"},
    }
    contents = [
        (
            make_feature("house")["CityObjects"] | cyclic_hierarchy,
            [*GABLE_VERTICES, [1, 2, 3]],
        ),
        (
            make_feature("house", make_solid([[0, 1, 99]]))["CityObjects"],
            GABLE_VERTICES,
        ),
        (make_feature("house")["CityObjects"], [[0.5, 0, 0], *GABLE_VERTICES]),
        ([], []),
    ]
    documents = (
        HEADER | {"CityObjects": objects, "vertices": vertices}
        for objects, vertices in contents
    )
    return [
        dict(file_path="/odd/tile", tile_json=json.dumps(document))
        for document in documents
    ]


def _city_objects():
    def to_geometry_json(*solids):
        vertices = [(x - 60000, y - 40000, z - 62.5) for x, y, z in GABLE_VERTICES]
        return json.dumps(
            resolve_vertices({"geometry": list(solids)}, vertices)["geometry"]
        )

    parts = {
        "gable-0": (
            "gable",
            to_geometry_json(make_solid(values=[1] * 9, lod="1.3"), make_solid()),
        ),
        "gable-1": ("gable", to_geometry_json(make_solid(values=["1", 1.5, None, 4]))),
        "house-7": ("house", to_geometry_json(make_solid([], [1, 2]))),
        "house-7-0": ("house-7", to_geometry_json(make_solid([[0, 1, 2], []]))),
        "house-7-0-0": ("house-7-0", to_geometry_json(make_solid()) + "]"),
        "own parent": ("own parent", '[{"boundaries": [[[[[0, 0, "1"]]]]]}]'),
        "tiny": (
            None,
            '[7, {"boundaries": [[[[[-1e-9, 1E3, 2]]]]], "semantics": {"values": [[3]]}}]',
        ),
    }
    rows = [
        dict(
            object_id=object_id,
            object_type="BuildingPart",
            parent_id=parent_id,
            geometry_json=text,
        )
        for object_id, (parent_id, text) in parts.items()
    ]
    return [
        *rows,
        dict(
            object_id="gable",
            object_type="Building",
            attributes_json='{"voorkomenidentificatie": "1"}',
        ),
        dict(
            object_id="gable-mast",
            object_type="BuildingInstallation",
            parent_id="gable",
            geometry_json=to_geometry_json(make_solid(lod="1.2")),
        ),
    ]


def _roof_parts():
    def make_part(name, rings, plane, ground=-2.0):
        coefficients = plane and dict(zip("abcd", map(float, plane)))
        return dict(
            identificatie=name,
            part_no=0,
            ground_z=ground,
            geom=geom(*rings),
            plane=coefficients,
            n_points=9,
        )

    return [
        make_part("crossing", [box(-4, -4, 0, 4)], (0, -0.25, 1, -5)),
        make_part("crossing", [box(0, -4, 4, 1)], (0, -0.5, -2, 10)),
        make_part("crossing", [box(0, 1, 4, 4)[::-1]], (0, 0, 1e200, -9e200)),
        make_part("atrium", [box(10, 0, 20, 10), box(13, 3, 17, 7)], (0, 0, 1, -8)),
        make_part("atrium", [box(13, 3, 15, 7)], (0.01, 0, 1, -8.3)),
        make_part("atrium", [box(20, 10, 20.1, 10.1)], (0.3, 0, 1, -9)),
        make_part("atrium", [box(30, 0, 31, 1)], (1, 0, 0.01, 0)),
        *(
            make_part("stairs", [box(40 + i, 0, 41 + i, 3)], (0, 0, 1, -2.9 * i))
            for i in range(6)
        ),
        make_part("sunk", [box(0, 20, 1, 21)], (0, 0, 1, 2)),
        make_part("sunk", [box(1, 20, 2, 21)], (0, 0, 1, -5), ground=math.nan),
        make_part("sunk", [box(2, 20, 3, 21)], (0, 0, 0, 0)),
        make_part("sunk", [box(3, 20, 4, 21)], None),
    ]


def _roof_segments():
    random_segments = (
        np.random.default_rng(2).uniform(-15, 15, (150, 4)).round(3).tolist()
    )
    edge_case_segments = [
        *((0, i / 2, 5, i / 2) for i in range(-4, 4)),
        (5, 0, 0, 0),
        (0, 0, 5, 0),
        (1, 1, 1, 1.0004),
        (math.inf, 0, 1, 1),
    ]
    segments = [("ladder", segment) for segment in edge_case_segments] + [
        ("busy", segment) for segment in random_segments
    ]
    return [
        dict(
            zip(("x1", "y1", "x2", "y2"), map(float, segment)),
            identificatie=name,
            found_in="image",
        )
        for name, segment in segments
    ]


def _tree_instances():
    coords = [(-0.0625, 0.0625)] * 120 + [
        (1e7, 0.0),
        (math.nan, 0.0),
        (-9_000_000.0, 9_000_000.0),
    ]
    return [dict(x=x, y=y, model_uri="oak.glb") for x, y in coords] + [
        dict(x=1.0, y=1.0, z=math.inf, model_uri=" "),
        dict(x=2.0, y=1.0, z=math.nan, size_factor=math.nan, model_uri="oak.glb"),
    ]


EDGE_CASE_ROWS = {
    "cloud_sources": list,
    "cloud_points": _cloud_points,
    "las_uploads": _las_uploads,
    "footprints": _footprints,
    "ortho_chips": _ortho_chips,
    "roof_parts": _roof_parts,
    "roof_segments": _roof_segments,
    "model_runs": _model_runs,
    "model_features": _model_features,
    "city_tiles": _city_tiles,
    "city_objects": _city_objects,
    "tree_instances": _tree_instances,
}


def add_edge_case_rows(sample_dir, output_dir):
    """Copy the sample tables to ``output_dir``, appending edge-case rows with sequential keys in the first column."""
    for name, make_rows in EDGE_CASE_ROWS.items():
        sample_table = pq.read_table(sample_dir / f"{name}.parquet")
        rows = [
            {sample_table.column_names[0]: key} | row
            for key, row in enumerate(make_rows(), FIRST_KEY)
        ]
        edge_case_table = pa.Table.from_pylist(rows, sample_table.schema)
        pq.write_table(
            pa.concat_tables([sample_table, edge_case_table]),
            output_dir / f"{name}.parquet",
            row_group_size=100_000,
        )
