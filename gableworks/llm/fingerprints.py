"""Document fingerprinting with closed syncmers (Edgar 2021), and pairwise positional matching.

A k-mer is a closed syncmer if its smallest s-mer is at the start or end. This depends only on the k-mer,
so a passage yields the same anchors regardless of its position. Every ``k - s`` consecutive k-mers contain
a syncmer, so two texts with a common substring of ``2k - s - 1`` bytes are guaranteed to share an anchor.
None of these functions require a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gableworks.kernels.batches import nest
from gableworks.llm.arrays import (
    RaggedArray,
    as_ragged_bytes,
    hash_spans,
    mix64,
    sliding_uint64,
    iter_windows,
)
from gableworks.llm.tasks import map_texts

# A fingerprint is a sequence of these records in text order. Positions are UTF-8 byte offsets.
ANCHOR_DTYPE = np.dtype([("start", "<i4"), ("length", "i1"), ("hash", "<i8")])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _closed_syncmers(data: RaggedArray, k: int, s: int) -> RaggedArray:
    windows = sliding_uint64(data.values)
    is_closed = np.zeros(max(len(data.values) - k + 1, 0), bool)
    for part in iter_windows(len(is_closed)):
        smer_hashes = mix64(
            windows[part.start : part.stop + k - s] << np.uint64(64 - 8 * s)
        )
        min_hashes = _sliding_minimum(smer_hashes, k - s + 1)
        is_closed[part] = (min_hashes == smer_hashes[: len(min_hashes)]) | (
            min_hashes == smer_hashes[k - s :]
        )
    starts = np.flatnonzero(is_closed)
    candidates = RaggedArray(starts, np.searchsorted(starts, data.bounds))
    return candidates.select(starts + k <= data.bounds[1:][candidates.owners])


def _compute_fingerprints(texts: pa.Array, k: int, s: int) -> pa.Array:
    data = as_ragged_bytes(texts)
    syncmers = _closed_syncmers(data, k, s)
    fallback_rows = np.flatnonzero(syncmers.sizes == 0)
    starts = np.insert(
        syncmers.values, syncmers.bounds[fallback_rows], data.bounds[fallback_rows]
    )
    ends = np.insert(
        syncmers.values + k,
        syncmers.bounds[fallback_rows],
        data.bounds[fallback_rows + 1],
    )
    records = RaggedArray(
        np.empty(len(starts), ANCHOR_DTYPE),
        np.r_[0, np.cumsum(np.maximum(syncmers.sizes, 1))],
    )
    records.values["start"] = starts - data.bounds[records.owners]
    records.values["length"] = ends - starts
    records.values["hash"] = hash_spans(data.values, starts, ends).view(np.int64)
    return records.to_binary()


def fingerprint(text: Column | str, k: int = 40, s: int = 6) -> Column:
    """Return a binary fingerprint of a text's closed syncmers, about one per ``(k - s + 1) / 2`` bytes.

    Null text is treated as empty. A text too short to contain a syncmer is used as a single anchor, so
    identical texts always match. If several s-mers tie for the minimum, only one needs to be at either end.
    Each row is processed independently from this column alone: duplicate rows get identical fingerprints,
    and fingerprint size grows with text length.
    """
    if not 0 < s <= 8 or not s < k <= 64:
        raise ValueError("syncmers need 0 < s <= 8 and s < k <= 64")
    return map_texts(text, lambda texts: _compute_fingerprints(texts, k, s), "binary")


def _unpack_anchors(fingerprints: pa.Array) -> RaggedArray:
    data = as_ragged_bytes(fingerprints)
    return RaggedArray(
        data.values.view(ANCHOR_DTYPE), data.bounds // ANCHOR_DTYPE.itemsize
    )


def extract_anchors(packed: Column | str) -> Column:
    """Unpack a fingerprint into an array of ``(start, length, hash)`` to explode and join across a corpus."""

    @F.arrow_udf("array<struct<start: int, length: tinyint, hash: bigint>>")
    def unpack(fingerprints: pa.Array) -> pa.Array:
        records = _unpack_anchors(fingerprints)
        fields = [
            np.ascontiguousarray(records.values[name]) for name in ANCHOR_DTYPE.names
        ]
        return pa.ListArray.from_arrays(
            records.bounds, pa.StructArray.from_arrays(fields, ANCHOR_DTYPE.names)
        )

    return unpack(packed)


def _occurrence_keys(records: RaggedArray) -> pa.Array:
    """Build a join key for each anchor from its row, its hash and that hash's occurrence index within the row."""
    keys = mix64(
        records.values["hash"].astype(np.uint64) + records.owners.astype(np.uint64)
    )
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(keys))
    is_group_start = np.diff(keys[order], prepend=np.uint64(0)) != 0
    keys[order] += (
        positions - np.maximum.accumulate(positions * is_group_start)
    ).astype(np.uint64)
    return pa.array(keys)


def _match_fingerprints(first: pa.Array, second: pa.Array) -> pa.Array:
    left = _unpack_anchors(first)
    right = _unpack_anchors(second)
    match_indices = (
        pc.index_in(_occurrence_keys(left), _occurrence_keys(right))
        .fill_null(-1)
        .to_numpy()
    )
    matched = left.select(match_indices >= 0)
    similarity = matched.sizes / np.maximum(left.sizes + right.sizes - matched.sizes, 1)

    row_indices = matched.owners
    starts = matched.values["start"]
    ends = starts + matched.values["length"]
    shifts = right.values["start"][match_indices[match_indices >= 0]] - starts
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (
        (np.diff(row_indices) != 0) | (np.diff(shifts) != 0) | (starts[1:] > ends[:-1])
    )
    is_start = is_boundary[:-1]
    is_end = is_boundary[1:]
    passages = pa.StructArray.from_arrays(
        [
            starts[is_start],
            (starts + shifts)[is_start],
            ends[is_end] - starts[is_start],
        ],
        ["start", "other_start", "length"],
    )
    return pa.StructArray.from_arrays(
        [similarity, nest(passages, row_indices[is_start], len(first))],
        ["likeness", "passages"],
    )


def match(first: Column | str, second: Column | str) -> Column:
    """Compare two fingerprints and return a struct of their similarity (``likeness``) and shared ``passages``.

    The n-th occurrence of an anchor is matched with its n-th occurrence in the other text. ``likeness`` is
    the Jaccard similarity of the anchor multisets, from 0 to 1. A null fingerprint matches nothing.
    Overlapping anchors with the same relative offset are merged into one passage ``(start, other_start, length)``.
    """
    return_type = "likeness double, passages array<struct<start: int, other_start: int, length: int>>"
    return F.arrow_udf(_match_fingerprints, return_type)(first, second)
