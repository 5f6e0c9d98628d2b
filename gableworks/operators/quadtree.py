"""The quadtree shared by all 3D tile sets.

Nodes at level ``L`` are squares with a side of ``2 ** (23 - L)`` metres. An item is assigned to the
node containing its bounding box centre and is never clipped. A node with more than ``capacity`` items
is split, down to level 20.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gableworks.functions.basics import merged_bounds
from gableworks.functions.planar import cell_index
from gableworks.operators.frames import derive, summarise

NODE_KEYS = ("level", "tx", "ty")
LEAF_CAPACITY = 100
MAX_LEVEL = 20
MIN_SIDE_MM = 8000
_LEVELS_PER_PASS = 10


def side_mm(level: str = "level") -> str:
    """Return SQL for the side length in millimetres of a node at ``level``."""
    return f"shiftleft({MIN_SIDE_MM}L, {MAX_LEVEL} - {level})"


def _count_splits(cell_counts: DataFrame, capacity: int) -> DataFrame:
    """Count the nodes over capacity among each cell and its nine nearest ancestors.

    The largest of those nodes covers at most ``4 ** 9`` cells, which bounds the window partition size
    regardless of data skew.
    """
    ancestors = cell_counts.selectExpr(
        "*", f"explode(sequence(0, {_LEVELS_PER_PASS - 1})) AS up"
    )
    node_window = "PARTITION BY up, shiftright(cell_x, up), shiftright(cell_y, up)"
    over_capacity = derive(ancestors, n=f"sum(n) OVER ({node_window})").filter(
        f"n > {capacity}"
    )
    return summarise(over_capacity, ["cell_x", "cell_y"], divisions="int(count(*))")


def assign_leaves(items: DataFrame, capacity: int = LEAF_CAPACITY) -> DataFrame:
    """Assign each item to a leaf ``(level, tx, ty)`` based on its bounding box.

    A leaf's level equals its number of ancestors over capacity. These are computed from counts alone,
    independently for the upper and lower ten levels, which avoids one pass per level.
    """
    max_level_coords = {
        f"t{axis}": cell_index(f"min_{axis}_mm + max_{axis}_mm", 2 * MIN_SIDE_MM)
        for axis in "xy"
    }
    assigned = derive(items, **max_level_coords, level="0")
    cell_keys = ["cell_x", "cell_y"]
    counts = assigned.selectExpr("tx AS cell_x", "ty AS cell_y", "1 AS n")
    for shift, total_shift in ((1, 1), (_LEVELS_PER_PASS, _LEVELS_PER_PASS + 1)):
        counts = derive(
            counts, **{name: f"shiftright({name}, {shift})" for name in cell_keys}
        )
        counts = summarise(counts, cell_keys, n="sum(n)")
        assigned = derive(
            assigned,
            **{f"cell_{axis}": f"shiftright(t{axis}, {total_shift})" for axis in "xy"},
        )
        assigned = assigned.join(_count_splits(counts, capacity), cell_keys, "left")
        assigned = derive(assigned, level="level + coalesce(divisions, 0)").drop(
            "divisions", *cell_keys
        )
    return derive(
        assigned,
        **{
            name: f"shiftright({name}, {MAX_LEVEL} - level)"
            for name in max_level_coords
        },
    )


def repartition_by_leaf(items: DataFrame, *sort_cols: str) -> DataFrame:
    """Repartition and sort items by leaf. Leaves at ``MAX_LEVEL`` have no size limit, so they are salted."""
    salt = F.when(F.col("level") == MAX_LEVEL, F.xxhash64(*items.columns))
    return items.repartition(*NODE_KEYS, salt).sortWithinPartitions(
        *NODE_KEYS, *sort_cols
    )


def tree_nodes(items: DataFrame) -> DataFrame:
    """Return the items' assigned leaves and all their ancestors, with ``is_leaf``, ``n_items`` and item bounds."""
    leaves = summarise(items, NODE_KEYS, n_items="count(*)", **merged_bounds())
    ancestors = derive(
        leaves.selectExpr("*", "explode(sequence(0, level)) AS up"),
        level="level - up",
        tx="shiftright(tx, up)",
        ty="shiftright(ty, up)",
    )
    return summarise(
        ancestors,
        NODE_KEYS,
        is_leaf="max(up) = 0",
        n_items="sum(n_items)",
        **merged_bounds(),
    )
