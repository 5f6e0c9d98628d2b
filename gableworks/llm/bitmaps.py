"""Parity bitmaps that give a lower bound on the size of two sets' symmetric difference (Sandes et al. 2020).

Each element flips one bit. Shared elements flip the same bits in both bitmaps, so every differing
bit implies an element that belongs to only one of the sets.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa

from gableworks.llm.arrays import RaggedArray, as_ragged_bytes, ragged_ranges

# The bound holds at any width, but is loose for sets much larger than the widest bitmap.
_LEAST_BITS, _MOST_BITS = 64, 4096


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build the parity bitmap of a set of hashes. Its width is a power of two, about one or two bits per element."""
    n_bits = min(max(1 << (len(hashes) - 1).bit_length(), _LEAST_BITS), _MOST_BITS)
    return np.packbits(
        np.bincount(hashes & (n_bits - 1), minlength=n_bits) & 1
    ).tobytes()


def _words(bitmaps: pa.Array) -> RaggedArray:
    data = as_ragged_bytes(bitmaps)
    return RaggedArray(data.values.view(np.uint64), data.bounds // 8)


def _fold_bitmaps(bitmaps: RaggedArray, rows: np.ndarray, width: int) -> np.ndarray:
    """XOR-fold the selected bitmaps to ``width`` 64-bit words, returning a ``(width, len(rows))`` array."""
    words = ragged_ranges(bitmaps.bounds[rows], bitmaps.sizes[rows])
    return np.bitwise_xor.reduceat(
        bitmaps.values[words.values].reshape(-1, width), words.bounds[:-1] // width
    ).T.copy()


def may_be_within_distance(
    left: pa.Array, right: pa.Array, max_distance: np.ndarray
) -> np.ndarray:
    """Return a mask of the bitmap pairs whose sets may differ by at most ``max_distance`` elements."""
    lhs = _words(left)
    rhs = _words(right)
    is_candidate = max_distance >= 0
    for widths in product(np.unique(lhs.sizes), np.unique(rhs.sizes)):
        lhs_rows = np.flatnonzero(lhs.sizes == widths[0])
        rhs_rows = np.flatnonzero(rhs.sizes == widths[1])
        if is_candidate[pairs := np.ix_(lhs_rows, rhs_rows)].any():
            lower_bound = np.zeros((len(lhs_rows), len(rhs_rows)), np.uint16)
            for a, b in zip(
                _fold_bitmaps(lhs, lhs_rows, min(widths)),
                _fold_bitmaps(rhs, rhs_rows, min(widths)),
            ):
                lower_bound += np.bitwise_count(a[:, None] ^ b)
            is_candidate[pairs] = lower_bound <= max_distance[pairs]
    return is_candidate
