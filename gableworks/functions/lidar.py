"""Point cloud conventions: column names, LAS classification codes and GPS time."""

from __future__ import annotations

NEVER_CLASSIFIED = 0
OTHER = 1
GROUND = 2
VEGETATION = 5
BUILDING = 6
POSITION = ("x_mm", "y_mm", "z_mm")
NORMAL = ("nx", "ny", "nz")
COEFFICIENTS = ("a", "b", "c", "d")
IS_GROUND_POINT = f"classification = {GROUND}"
IS_ROOF_POINT = f"inside AND classification = {BUILDING}"

# Offset added to adjusted GPS time to get Unix time, ignoring leap seconds.
_GPS_TO_UNIX = 1_315_964_800
_SECONDS_PER_WEEK = 604_800


def usable_gps_time(time: str = "gps_time") -> str:
    """Return the GPS time if it identifies a date; null for seconds-of-week or out-of-range values."""
    return f"IF(abs({time}) < 2e9 AND ({time} < 0 OR {time} > {_SECONDS_PER_WEEK}), {time}, NULL)"


def gps_year(time: str) -> str:
    """Return the UTC year of an adjusted GPS time, regardless of the session time zone."""
    days = f"floor((floor({time}) + {_GPS_TO_UNIX}) / 86400)"
    return f"year(date_from_unix_date(CAST({days} AS int)))"
