"""Pairwise dot products between two row blocks of a sparse binary matrix."""

from __future__ import annotations

import numpy as np

from gableworks.llm.arrays import RaggedArray, ragged_ranges

# Number of dense product cells that cost as much to compute as one pair of sparse entries.
_DENSE_SPEEDUP = 256
_CELLS_PER_STEP = 1 << 21


def _add_dense_product(
    left: RaggedArray, right: RaggedArray, columns: np.ndarray, product: np.ndarray
) -> None:
    """Add the contribution of ``columns`` to ``product`` in place, using chunked dense matrix multiplication."""
    chunk_size = max(_CELLS_PER_STEP // max(product.shape), 1)
    for start in range(0, len(columns), chunk_size):
        panels = []
        for matrix, n_rows in zip((left, right), product.shape):
            chunk = columns[start : start + chunk_size]
            entries = ragged_ranges(matrix.bounds[chunk], matrix.sizes[chunk])
            panels.append(np.zeros((len(chunk), n_rows), np.float32))
            panels[-1][entries.owners, matrix.values[entries.values]] = 1
        product += (panels[0].T @ panels[1]).astype(product.dtype)


def _add_sparse_product(
    left: RaggedArray, right: RaggedArray, columns: np.ndarray, product: np.ndarray
) -> None:
    """Add the contribution of ``columns`` to ``product`` in place, by summing their sparse outer products."""
    chunk_ids = np.cumsum(left.sizes[columns] * right.sizes[columns]) // _CELLS_PER_STEP
    for chunk in np.split(columns, np.flatnonzero(np.diff(chunk_ids)) + 1):
        left_entries = ragged_ranges(left.bounds[chunk], left.sizes[chunk])
        entry_columns = chunk[left_entries.owners]
        right_entries = ragged_ranges(
            right.bounds[entry_columns], right.sizes[entry_columns]
        )
        row_indices = np.repeat(left.values[left_entries.values], right_entries.sizes)
        flat_indices = (
            row_indices * product.shape[1] + right.values[right_entries.values]
        )
        product += np.bincount(flat_indices, minlength=product.size).reshape(
            product.shape
        )


def _group_by_column(
    rows: RaggedArray, codes: np.ndarray, n_columns: int
) -> RaggedArray:
    return RaggedArray(
        rows.owners[np.argsort(codes)],
        np.r_[0, np.cumsum(np.bincount(codes, minlength=n_columns))],
    )


def count_overlaps(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Count the columns that each row of ``left`` shares with each row of ``right``.

    Each input row lists its nonzero column ids. Frequent columns, which are typical of near-duplicates,
    use dense multiplication; the rest use sparse multiplication.
    """
    column_ids, codes = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left_by_column = _group_by_column(left, codes[: len(left.values)], len(column_ids))
    right_by_column = _group_by_column(
        right, codes[len(left.values) :], len(column_ids)
    )
    product = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    n_pairs = left_by_column.sizes * right_by_column.sizes
    is_dense = n_pairs * _DENSE_SPEEDUP >= product.size
    for add_product, mask in (
        (_add_dense_product, is_dense),
        (_add_sparse_product, ~is_dense),
    ):
        if len(columns := np.flatnonzero(mask & (n_pairs > 0))):
            add_product(left_by_column, right_by_column, columns, product)
    return product
