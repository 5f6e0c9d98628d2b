"""Map projection and Z-order curve encoding as column expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from gableworks.functions.basics import let

# The GRS80 ellipsoid.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257222101

E2 = FLATTENING * (2 - FLATTENING)
_E = math.sqrt(E2)
# Conformal to geodetic latitude: the coefficients of sin(2 chi) to sin(8 chi) (Snyder 1987, eq. 3-5).
_LATITUDE_SERIES = (
    E2 / 2 + 5 * E2**2 / 24 + E2**3 / 12 + 13 * E2**4 / 360,
    7 * E2**2 / 48 + 29 * E2**3 / 240 + 811 * E2**4 / 11520,
    7 * E2**3 / 120 + 81 * E2**4 / 1120,
    4279 * E2**4 / 161280,
)


def _isometric_latitude(lat_degrees: float) -> float:
    sin_lat = math.sin(math.radians(lat_degrees))
    return math.atanh(sin_lat) - _E * math.atanh(_E * sin_lat)


def _parallel_radius(lat_degrees: float) -> float:
    lat_radians = math.radians(lat_degrees)
    return (
        SEMI_MAJOR_AXIS
        * math.cos(lat_radians)
        / math.sqrt(1 - E2 * math.sin(lat_radians) ** 2)
    )


@dataclass(frozen=True)
class LambertConic:
    """A northern-hemisphere Lambert conformal conic projection on GRS80. Angles are in degrees."""

    parallels: tuple[float, float]
    origin_lon: float
    origin_lat: float
    false_easting: float
    false_northing: float

    def _cone(self) -> tuple[float, float, float]:
        """Return the cone constant, the projected radius of the equator and the northing of the pole."""
        radii = [_parallel_radius(parallel) for parallel in self.parallels]
        isometric_lats = [_isometric_latitude(parallel) for parallel in self.parallels]
        cone_constant = math.log(radii[0] / radii[1]) / (
            isometric_lats[1] - isometric_lats[0]
        )
        equator_radius = (
            radii[0] / cone_constant * math.exp(cone_constant * isometric_lats[0])
        )
        pole_northing = self.false_northing + equator_radius * math.exp(
            -cone_constant * _isometric_latitude(self.origin_lat)
        )
        return cone_constant, equator_radius, pole_northing

    def longitude(self, x: str, y: str) -> str:
        """Return the longitude of projected coordinates given in metres."""
        cone_constant, _, pole_northing = self._cone()
        theta = f"atan2({x} - {self.false_easting}D, {pole_northing}D - {y})"
        return f"({self.origin_lon}D + degrees({theta}) / {cone_constant}D)"

    def latitude(self, x: str, y: str) -> str:
        """Return the latitude of projected coordinates given in metres."""
        cone_constant, equator_radius, pole_northing = self._cone()
        radius = f"hypot({x} - {self.false_easting}D, {pole_northing}D - {y})"
        conformal_lat = f"pi() / 2 - 2 * atan(pow({radius} / {equator_radius}D, {1 / cone_constant}D))"
        series = " + ".join(
            f"{coefficient}D * sin({2 * order} * chi)"
            for order, coefficient in enumerate(_LATITUDE_SERIES, 1)
        )
        return let("chi", conformal_lat, f"degrees(chi + {series})")

    def unproject(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert projected coordinate arrays to longitude and latitude in radians, for use inside a task."""
        cone_constant, equator_radius, pole_northing = self._cone()
        east_offset = x - self.false_easting
        south_offset = pole_northing - y
        chi = np.pi / 2 - 2 * np.arctan(
            (np.hypot(east_offset, south_offset) / equator_radius)
            ** (1 / cone_constant)
        )
        series = sum(
            coefficient * np.sin(2 * order * chi)
            for order, coefficient in enumerate(_LATITUDE_SERIES, 1)
        )
        return (
            math.radians(self.origin_lon)
            + np.arctan2(east_offset, south_offset) / cone_constant,
            chi + series,
        )

    def project(self, lon: str, lat: str) -> tuple[str, str]:
        """Project a longitude and latitude to grid coordinates in metres."""
        cone_constant, equator_radius, pole_northing = self._cone()
        sin_lat = f"sin(radians({lat}))"
        radius = f"{equator_radius}D * exp(-{cone_constant}D * (atanh({sin_lat}) - {_E}D * atanh({_E}D * {sin_lat})))"
        theta = f"radians({lon} - {self.origin_lon}D) * {cone_constant}D"
        return (
            f"({self.false_easting}D + {radius} * sin({theta}))",
            f"({pole_northing}D - {radius} * cos({theta}))",
        )


# EPSG:2154.
NATIONAL_GRID = LambertConic((44.0, 49.0), 3.0, 46.5, 700_000.0, 6_600_000.0)


def to_geocentric(lon: np.ndarray, lat: np.ndarray, height: np.ndarray) -> np.ndarray:
    """Convert lon/lat in radians and ellipsoidal heights to ECEF coordinates in metres, one row per position."""
    radius = SEMI_MAJOR_AXIS / np.sqrt(1 - E2 * np.sin(lat) ** 2)
    axis_distance = (radius + height) * np.cos(lat)
    z = (radius * (1 - E2) + height) * np.sin(lat)
    return np.column_stack(
        [axis_distance * np.cos(lon), axis_distance * np.sin(lon), z]
    )


def with_lon_lat(polygons: str, projection: LambertConic = NATIONAL_GRID) -> str:
    """Add ``lon`` and ``lat`` in EPSG:4326 to every polygon vertex, preserving order."""
    x, y = "p.x / 1000", "p.y / 1000"
    vertex = f"""struct(p.x AS x, p.y AS y, p.z AS z,
        {projection.longitude(x, y)} AS lon, {projection.latitude(x, y)} AS lat)"""
    return f"transform({polygons}, rings -> transform(rings, ring -> transform(ring, p -> {vertex})))"


def z_order(x: str, y: str, bits: int = 31) -> str:
    """Interleave two non-negative ``bigint`` values: ``x`` takes the even bits and ``y`` the odd."""
    return " | ".join(
        f"(shiftleft({x} & {1 << bit}L, {bit}) | shiftleft({y} & {1 << bit}L, {bit + 1}))"
        for bit in range(bits)
    )
