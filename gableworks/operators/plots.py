"""Spatial partitioning that keeps neighbouring points together.

Grouping by position or by a small cell scatters each building across all tasks. Map-side aggregation then merges
few rows, and shuffle compression worsens as the task count grows. Rows are instead partitioned by *plot*,
a square of whole cells that is small enough to spread a very large building or file across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gableworks.functions.planar import CELL_MM, cell_index
from gableworks.operators.frames import derive
from gableworks.sources.workspace import get_bucket_key

PLOT_CELLS = 64


def plot_key(cell_mm: int = CELL_MM) -> str:
    """Return SQL for the partition key shared by all points in a plot, for the given cell size."""
    return f"hash({', '.join(cell_index(axis, PLOT_CELLS * cell_mm) for axis in ('x_mm', 'y_mm'))})"


def repartition_by_plot(
    points: DataFrame, keys: Sequence[str], cell_mm: int = CELL_MM
) -> DataFrame:
    """Add ``plot`` and repartition by ``keys`` and ``plot``, unless the input is already bucketed.

    Aggregations and windows whose keys include those columns then need no further shuffle.
    """
    points = derive(points, plot=plot_key(cell_mm))
    return points if get_bucket_key(points) else points.repartition(*keys, "plot")
