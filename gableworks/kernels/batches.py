"""Conversions between nested Arrow arrays and flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the list offsets into the flattened elements, treating null lists as empty."""
    return np.r_[0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]


def unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the index of each element's parent list."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), np.diff(list_offsets(lists))
    )


def nest(
    elements: pa.Array | np.ndarray, parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group elements sorted by ``parent_indices`` into ``num_lists`` lists. Inverse of :func:`unnest`."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)), elements
    )


def with_batch_slicing(
    func: Callable[[pa.Array], pa.Array], size: int = 250
) -> Callable[[pa.Array], pa.Array]:
    """Wrap a row-wise ``func`` to process ``size`` rows at a time, so temporary arrays do not grow with the batch."""

    def apply_in_slices(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(rows.slice(start, size)) for start in range(0, len(rows) or 1, size)]
        )

    return apply_in_slices


def structs_to_matrix(
    records: pa.Table | pa.RecordBatch | pa.StructArray, field_names: Iterable[str]
) -> np.ndarray:
    """Stack the named numeric fields as matrix columns. Nulls become NaN."""
    get_field = records.field if isinstance(records, pa.StructArray) else records.column
    return np.column_stack(
        [get_field(name).to_numpy(zero_copy_only=False) for name in field_names]
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def polygons_to_lists(polygons: pa.Array, axes: str) -> list[list[list[tuple]]]:
    """Convert each polygon to a list of rings of coordinate tuples. A null polygon has no rings."""
    rings = polygons.flatten()
    vertices = list(
        zip(*(rings.flatten().field(axis).to_numpy().tolist() for axis in axes))
    )
    ring_lists = [
        vertices[start:end] for start, end in pairwise(list_offsets(rings).tolist())
    ]
    return [
        ring_lists[start:end]
        for start, end in pairwise(list_offsets(polygons).tolist())
    ]


def _structs_to_tuples(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_structs_to_tuples, value.values()))
    return list(map(_structs_to_tuples, value)) if isinstance(value, list) else value


def rows_to_dicts(rows: pa.Table | pa.StructArray) -> list[dict]:
    """Convert each row to a dict, with nested structs as tuples."""
    return [
        {name: _structs_to_tuples(value) for name, value in row.items()}
        for row in rows.to_pylist()
    ]


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[list[pa.Table]]:
    """Yield the groups completed by each batch. The batches must be sorted by ``keys``.

    Spark's grouped functions open one stream per group, which costs as much as running the kernel on a small roof.
    """
    pending, prev_key = [], None
    for batch in filter(len, batches):
        key_changed = np.any(
            [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys], axis=0
        )
        completed = []
        for start, end in pairwise(
            [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        ):
            if (
                group_key := [batch[key][start] for key in keys]
            ) != prev_key and pending:
                completed.append(pa.Table.from_batches(pending))
                pending = []
            pending.append(batch.slice(start, end - start))
            prev_key = group_key
        if completed:
            yield completed
    if pending:
        yield [pa.Table.from_batches(pending)]
