"""Helpers for running NumPy routines in Spark tasks, with size-bounded slices and per-worker model caching."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Small enough that arrays with one value per byte of text fit in the CPU cache.
SLICE_BYTES = 1 << 17


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each at most ``size`` bytes excluding its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def map_texts(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF that returns ``return_type``.

    The UDF is marked nondeterministic only to stop Catalyst from duplicating it into a filter or
    another projection, which would process every text again.
    """

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[row_slice])
            for texts in batches
            for row_slice in slice_by_bytes(texts, size)
        )

    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()(text_col)


def broadcast_model[D, M](
    spark: SparkSession, data: D, build_model: Callable[[D], M]
) -> Callable[[], M]:
    """Broadcast plain, size-bounded ``data`` and return a getter for the model built from it.

    Each Python worker builds the model lazily and reuses it, along with any cached state, in later
    tasks. A new worker rebuilds it.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_model() -> M:
        cache = broadcast.value
        if "model" not in cache:
            cache["model"] = build_model(cache["data"])
        return cache["model"]

    return get_model
