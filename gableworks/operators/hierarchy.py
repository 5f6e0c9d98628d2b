"""Traverse parent-child links between city objects to any depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gableworks.sources.workspace import materialise


def with_descendants(
    seeds: DataFrame, links: DataFrame, scope_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``seeds`` plus a copy of each seed row for every descendant ``object_id``.

    ``links`` has an ``object_id`` and a ``child`` per row, and the ``scope_keys`` columns within
    which ids are unique. The traversal is breadth-first, one level per iteration; visited objects
    are skipped, so it terminates on cycles.
    """
    visited = frontier = seeds
    while True:
        children = frontier.join(links, [*scope_keys, "object_id"]).drop("object_id")
        children = children.withColumnRenamed("child", "object_id").select(
            *seeds.columns
        )
        unvisited = children.distinct().join(visited, seeds.columns, "left_anti")
        frontier = materialise(unvisited, "generation")
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier)
