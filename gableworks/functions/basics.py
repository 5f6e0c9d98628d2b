"""General-purpose SQL expression helpers.

Geometry is stored in nested arrays and processed with higher-order functions, which are most
readable as SQL. Each helper takes SQL expressions and returns one.
"""

from __future__ import annotations

XY_BOUNDS = ("min_x_mm", "min_y_mm", "max_x_mm", "max_y_mm")
XYZ_BOUNDS = ("min_x_mm", "min_y_mm", "min_z_mm", "max_x_mm", "max_y_mm", "max_z_mm")


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``body`` with ``name`` bound to ``value``, which is computed only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def total(values: str, sql_type: str = "double") -> str:
    """Sum an array, returning 0 if it is empty."""
    return (
        f"aggregate({values}, CAST(0 AS {sql_type}), (so_far, term) -> so_far + term)"
    )


def is_finite(value: str) -> str:
    """Check that a number is not null, NaN or infinite."""
    return f"coalesce(abs({value}) < double('inf'), false)"


def to_mm(metres: str) -> str:
    """Convert metres to integer millimetres, rounding half away from zero; null if non-finite or out of range.

    The decimal representation is rounded before scaling, because in floating point
    0.5005 * 1000 is just under 500.5.
    """
    return f"IF(abs({metres}) < 1e15, CAST(rint(round({metres}, 3) * 1000) AS bigint), NULL)"


def sorted_distinct(values: str) -> str:
    """Sort an array ascending and deduplicate it. Avoids ``array_distinct``, which is quadratic on structs."""
    deduplicated = "filter(ordered, (value, at) -> NOT value <=> get(ordered, at - 1))"
    return let("ordered", f"sort_array({values})", deduplicated)


def binary_search_index(sorted_values: str, value: str) -> str:
    """Find a value's 0-based index in an ascending array by binary search. The value must be present."""
    candidate_index = "found + shiftleft(1, power)"
    return f"""aggregate(sequence(length(bin(size({sorted_values}))) - 1, 0, -1), 0,
        (found, power) -> IF(get({sorted_values}, {candidate_index}) <= {value}, {candidate_index}, found))"""


def format_metres(mm: str) -> str:
    """Format millimetres as metres with exactly three decimals, without exponent or negative zero."""
    return f"CAST(({mm}) * 0.001BD AS string)"


def rotate_ring(ring: str) -> str:
    """Rotate a ring left by one, so each position holds the next element."""
    return f"concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1))"


def drop_consecutive_duplicates(ring: str) -> str:
    """Remove consecutive duplicate vertices from a ring, treating the last and first as adjacent."""
    return (
        f"filter({ring}, (entry, at) -> NOT entry <=> {ring}[(at + 1) % size({ring})])"
    )


def height_percentile(z_mm: str, percent: int, condition: str = "true") -> str:
    """Aggregate heights to the nearest-rank percentile, at ascending rank ``ceil(n * percent / 100)``.

    The aggregate keeps one counter per distinct millimetre and combines them before the
    shuffle, so its state does not grow with the number of points. The fraction is reduced by a
    small epsilon so that floating-point error never rounds an exact rank up to the next one.
    """
    fraction = percent / 100 * (1 - 1e-14)
    return (
        f"CAST(percentile_disc({fraction!r}D) WITHIN GROUP (ORDER BY {z_mm})"
        f" FILTER (WHERE {condition}) AS bigint)"
    )


def vertex_bounds(vertices: str, axes: str = "xyz") -> dict[str, str]:
    """Return bounding box expressions for a vertex array, keyed by column name (``min_x_mm`` etc.)."""
    return {
        f"{bound}_{axis}_mm": f"array_{bound}({vertices}.{axis})"
        for bound in ("min", "max")
        for axis in axes
    }


def point_bounds() -> dict[str, str]:
    """Return bounding box aggregates over ``x_mm``, ``y_mm`` and ``z_mm``, keyed by column name."""
    return {name: f"{name[:3]}({name[4:]})" for name in XYZ_BOUNDS}


def merged_bounds(columns: tuple[str, ...] = XYZ_BOUNDS) -> dict[str, str]:
    """Return aggregates that merge a group's bounding boxes, keyed by column name."""
    return {name: f"{name[:3]}({name})" for name in columns}
