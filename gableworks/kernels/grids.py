"""Connected components and distance transforms, vectorised over a whole Arrow batch."""

from __future__ import annotations

import numpy as np


def least_connected(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes ``0 .. num_nodes - 1`` with the smallest node in their connected component, given the edges."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        src, dst = root[src], root[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return root


def label_connected_cells(codes: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Label each cell with the index of the first cell in its connected component. ``codes`` must be sorted.

    Two cells are adjacent when their codes differ by one of ``offsets``.
    """
    src = np.tile(np.arange(len(codes)), len(offsets))
    neighbour_codes = codes[src] + np.repeat(offsets, len(codes))
    dst = np.minimum(np.searchsorted(codes, neighbour_codes), len(codes) - 1)
    has_neighbour = codes[dst] == neighbour_codes
    return least_connected(len(codes), src[has_neighbour], dst[has_neighbour])


def squared_distance_transform(
    column: np.ndarray, cy: np.ndarray, horizontal_dist: np.ndarray
) -> np.ndarray:
    """Return each empty cell's squared distance, in cells, to the nearest non-empty cell.

    Cells must be sorted by ``column`` and ``cy``. ``horizontal_dist`` is the unsquared distance within the
    cell's own row. Each pass widens the search by one row, until no shorter distance is possible.
    """
    is_run_start = np.r_[True, (np.diff(column) != 0) | (np.diff(cy) != 1)]
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    active = np.arange(len(cy))
    vertical_dist = np.minimum(
        active - run_starts[run_ids] + 1,
        np.r_[run_starts[1:], len(cy)][run_ids] - active,
    )
    min_sq_dist = np.minimum(horizontal_dist, vertical_dist) ** 2
    row_offset = 1
    while len(active := active[min_sq_dist[active] > row_offset**2]):
        nearest = np.minimum(
            horizontal_dist[active - row_offset], horizontal_dist[active + row_offset]
        )
        min_sq_dist[active] = np.minimum(
            min_sq_dist[active], nearest**2 + row_offset**2
        )
        row_offset += 1
    return min_sq_dist
