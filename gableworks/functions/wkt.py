"""Well-known text in metres from rings of millimetre vertices."""

from __future__ import annotations

from gableworks.functions.basics import format_metres


def _rings_wkt(polygon: str, axes: str) -> str:
    position = ", ".join(format_metres(f"corner.{axis}") for axis in axes)
    ring = f"""array_join(transform(concat(outline, slice(outline, 1, 1)),
        corner -> concat_ws(' ', {position})), ',')"""
    return f"concat('((', array_join(transform({polygon}, outline -> {ring}), '),('), '))')"


def _geometry_tag(kind: str, axes: str) -> str:
    return f"{kind} Z " if "z" in axes else f"{kind} "


def polygon_wkt(polygon: str, axes: str = "xyz") -> str:
    """``POLYGON`` text, each ring closed by repeating its first vertex."""
    return f"concat('{_geometry_tag('POLYGON', axes)}', {_rings_wkt(polygon, axes)})"


def multipolygon_wkt(polygons: str, axes: str = "xyz") -> str:
    """``MULTIPOLYGON`` text; null for no polygons."""
    members = f"array_join(transform({polygons}, member -> {_rings_wkt('member', axes)}), ',')"
    return f"IF(size({polygons}) > 0, concat('{_geometry_tag('MULTIPOLYGON', axes)}(', {members}, ')'), NULL)"
