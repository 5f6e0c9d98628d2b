"""Derive *buildings* from versioned register records: one valid, current footprint per id, with its tile."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame

from gableworks.functions.planar import cell_index
from gableworks.operators.frames import derive, top_n_per_key, rebalance
from gableworks.operators.polygons import measure_polygons
from gableworks.settings import FootprintColumns

TILE_MM = 1_250_000
TILE_KEYS = ("tile_x", "tile_y")
VERSION_COLUMN = "voorkomenidentificatie"
HAS_ID = "coalesce(trim(bid) != '', false)"
_NEWEST_FIRST = f"{VERSION_COLUMN} DESC NULLS LAST, fid DESC"


def map_register_columns(
    register: DataFrame, columns: FootprintColumns = FootprintColumns()
) -> DataFrame:
    """Add ``bid``, ``low_lod`` and ``built_year`` from the configured columns, which must exist."""
    missing = [name for name in astuple(columns) if name not in register.columns]
    if missing:
        raise ValueError(f"the footprints lack the configured columns {missing}")
    if VERSION_COLUMN not in register.columns:
        register = derive(register, **{VERSION_COLUMN: "CAST(NULL AS int)"})
    return derive(
        register,
        bid=f"CAST(`{columns.id}` AS string)",
        low_lod=f"coalesce(CAST(`{columns.low_lod}` AS boolean), false)",
        built_year=f"CAST(`{columns.built_year}` AS int)",
    )


def with_tile(footprints: DataFrame, tile_mm: int = TILE_MM) -> DataFrame:
    """Add the processing tile containing the envelope's centre, and flag envelopes that cross its boundary."""
    tile_exprs = {
        f"tile_{axis}": cell_index(f"min_{axis}_mm + max_{axis}_mm", 2 * tile_mm)
        for axis in "xy"
    }
    crosses_edge = " OR ".join(
        f"min_{axis}_mm < tile_{axis} * {tile_mm} OR max_{axis}_mm > (tile_{axis} + 1) * {tile_mm}"
        for axis in "xy"
    )
    return derive(derive(footprints, **tile_exprs), crosses_edge=crosses_edge)


def current_buildings(
    register: DataFrame, columns: FootprintColumns = FootprintColumns()
) -> DataFrame:
    """Return the latest version of each id, with all its register columns, if its polygon is valid.

    There is no fallback to an older version when the latest one is invalid.
    """
    latest = top_n_per_key(
        map_register_columns(register, columns).filter(HAS_ID), ["bid"], _NEWEST_FIRST
    )
    return with_tile(measure_polygons(latest).filter("area IS NOT NULL"))


def validate_footprints(
    register: DataFrame, columns: FootprintColumns = FootprintColumns()
) -> DataFrame:
    """Add a validation ``verdict`` to every register row; the ``ok`` rows match :func:`current_buildings`."""
    footprints = map_register_columns(register, columns)
    latest = top_n_per_key(footprints.filter(HAS_ID), ["bid"], _NEWEST_FIRST)
    footprints = measure_polygons(rebalance(footprints)).join(
        latest.selectExpr("fid", "true AS newest"), "fid", "left"
    )
    verdict = f"""CASE WHEN NOT {HAS_ID} THEN 'no_id' WHEN newest IS NULL THEN 'superseded'
        WHEN area IS NULL THEN 'bad_geometry' ELSE 'ok' END"""
    return with_tile(
        derive(footprints, verdict=verdict, area="IF(newest, area, NULL)").drop(
            "newest"
        )
    )
