"""Builders for small synthetic test inputs: footprints, roofs, CityJSON and LAS bytes."""

from __future__ import annotations

import sqlite3
import struct
from contextlib import closing

import numpy as np

HEADER = {
    "type": "CityJSON",
    "version": "1.1",
    "transform": {"scale": [0.001, 0.001, 0.001], "translate": [-5.0, -4.0, -1.0]},
    "metadata": {"referenceSystem": "urn:ogc:def:crs:EPSG::2154"},
}

# A 10 m by 8 m house with eaves at 6 m and a ridge at 9 m. Its volume is 600 cubic metres.
GABLE_VERTICES = [
    *(
        [x, y, z]
        for z in (0, 6000)
        for x, y in ((0, 0), (10000, 0), (10000, 8000), (0, 8000))
    ),
    [0, 4000, 9000],
    [10000, 4000, 9000],
]
GABLE_RINGS = [
    [0, 3, 2, 1],
    [0, 1, 5, 4],
    [1, 2, 6, 9, 5],
    [2, 3, 7, 6],
    [3, 0, 4, 8, 7],
    [4, 5, 9, 8],
    [6, 7, 8, 9],
]
GABLE_VALUES = [0, 2, 2, 2, 2, 1, 1]


def box(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north)]


def geom(*rings):
    return [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in rings]


def make_solid(rings=GABLE_RINGS, values=GABLE_VALUES, lod="2.2"):
    return {
        "type": "Solid",
        "lod": lod,
        "boundaries": [[[ring] for ring in rings]],
        "semantics": {"values": [values]},
    }


def make_feature(bid, *solids, attributes=None, vertices=GABLE_VERTICES):
    footprint = {"type": "MultiSurface", "lod": "0", "boundaries": [[[0, 1, 2, 3]]]}
    objects = {
        bid: {
            "type": "Building",
            "attributes": attributes or {},
            "children": [f"{bid}-0"],
            "geometry": [footprint],
        },
        f"{bid}-0": {
            "type": "BuildingPart",
            "parents": [bid],
            "geometry": list(solids) or [make_solid()],
        },
    }
    return {
        "type": "CityJSONFeature",
        "id": bid,
        "CityObjects": objects,
        "vertices": vertices,
    }


def make_point_grid(west, south, east, north, height_fn, step=0.4, noise=0.015):
    """Return a jittered point grid in millimetres. ``height_fn(u, v)`` takes offsets from the south-west corner."""
    rng = np.random.default_rng(1)
    u, v = (
        axis.ravel()
        for axis in np.mgrid[
            step / 2 : east - west : step, step / 2 : north - south : step
        ]
    )
    u, v = (axis + rng.uniform(-step / 3, step / 3, len(axis)) for axis in (u, v))
    z = height_fn(u, v) + rng.normal(0, noise, len(u))
    return np.round(np.column_stack([u + west, v + south, z]) * 1000).astype(np.int64)


def make_las_bytes(
    records, point_format=1, length=28, scale=0.01, minor=2, encoding=1, count=None
):
    """Encode ``(x, y, z, classification, gps_time)`` records as a LAS file, field by field."""
    header_size = 375 if minor == 4 else 227
    header = bytearray(header_size)
    count = len(records) if count is None else count
    struct.pack_into("<4s2xH", header, 0, b"LASF", encoding)
    struct.pack_into("<BB", header, 24, 1, minor)
    struct.pack_into(
        "<HHI4xBHI",
        header,
        92,
        2021,
        header_size,
        header_size + 3,
        point_format,
        length,
        count * (minor < 4),
    )
    struct.pack_into("<6d", header, 131, scale, scale, scale, -100.0, 50.0, 0.0)
    if minor == 4:
        struct.pack_into("<Q", header, 247, count)
    body = bytearray(max(length, 38) * len(records))
    for record_offset, (x, y, z, classification, gps_time) in zip(
        range(0, len(body), length), records
    ):
        layout = "<3iHBB4xd" if point_format < 6 else "<3iHBxB5xd"
        struct.pack_into(
            layout, body, record_offset, x, y, z, 65000, 0xD2, classification, gps_time
        )
    return bytes(header + b"pad" + body[: length * len(records)])


def write_geopackage(path, features, epsg=2154):
    """Write ``(code, shed, year, rings)`` features to a GeoPackage that mimics third-party output.

    Geometries are encoded as big-endian 3D multipolygons with an envelope.
    """

    def encode_geometry(rings):
        encoded_rings = [
            struct.pack(">I", len(r) + 1)
            + b"".join(struct.pack(">3d", *p, 7) for p in r + r[:1])
            for r in rings
        ]
        return (
            struct.pack(">2sBBi32x", b"GP", 0, 2, 5)
            + struct.pack(">BIIBII", 0, 1006, 1, 0, 1003, len(rings))
            + b"".join(encoded_rings)
        )

    with closing(sqlite3.connect(path)) as conn, conn:
        conn.executescript(f"""
            CREATE TABLE gpkg_spatial_ref_sys AS
                SELECT 5 srs_id, 'epsg' organization, {epsg} organization_coordsys_id;
            CREATE TABLE gpkg_geometry_columns AS SELECT 'my layer' table_name, 'shape' column_name, 5 srs_id;
            CREATE TABLE "my layer" (id INTEGER PRIMARY KEY, code TEXT, shed BOOLEAN, year INT, shape BLOB);
        """)
        rows = [
            (*values, rings and encode_geometry(rings)) for *values, rings in features
        ]
        conn.executemany('INSERT INTO "my layer" VALUES (NULL, ?, ?, ?, ?)', rows)
