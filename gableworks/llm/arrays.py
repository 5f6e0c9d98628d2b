"""Flat NumPy representations of text batches: bytes, words and n-gram hashes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gableworks.kernels.batches import list_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_WINDOW_SIZE = 1 << 18


class RaggedArray(NamedTuple):
    """Variable-length lists stored contiguously: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array, missing: int = 0) -> RaggedArray:
        """Convert an Arrow list array. Null lists become empty and null values become ``missing``."""
        return cls(lists.flatten().fill_null(missing).to_numpy(), list_offsets(lists))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def lists(self) -> list[np.ndarray]:
        """Return a view of each list."""
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def select(self, mask: np.ndarray) -> RaggedArray:
        """Filter each list to the values where ``mask`` is true."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def as_sets(self) -> RaggedArray:
        """Return a copy with each list sorted in ascending order and deduplicated."""
        sorted_lists = RaggedArray(self.values.copy(), self.bounds)
        for values in sorted_lists.lists():
            values.sort()
        is_first_occurrence = np.ones(len(sorted_lists.values) + 1, bool)
        is_first_occurrence[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_first_occurrence[self.bounds] = True
        return sorted_lists.select(is_first_occurrence[:-1])

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds, self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each list."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )


def as_ragged_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of a string or binary array, treating nulls as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def iter_windows(length: int, size: int = _WINDOW_SIZE) -> Iterator[slice]:
    """Yield one or more slices covering ``length`` elements, to limit temporary array sizes for long texts."""
    return (
        slice(start, min(start + size, length))
        for start in range(0, max(length, 1), size)
    )


def ragged_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> RaggedArray:
    """Build one range per start: ``counts[i]`` numbers from ``starts[i]`` in increments of ``step``."""
    bounds = np.r_[0, np.cumsum(counts)]
    return RaggedArray(
        np.repeat(starts - step * bounds[:-1], counts) + step * np.arange(bounds[-1]),
        bounds,
    )


def runs(flags: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the start offsets (grouped by list) and end offsets of the maximal runs of true values in each list."""
    padded = np.r_[False, flags.values, False]
    is_boundary = np.zeros(len(flags.values) + 1, bool)
    is_boundary[flags.bounds] = True
    starts = np.flatnonzero(padded[1:] & (is_boundary | ~padded[:-1]))
    ends = np.flatnonzero(padded[:-1] & (is_boundary | ~padded[1:]))
    return RaggedArray(starts, np.searchsorted(starts, flags.bounds)), ends


def span_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by any span. Spans may overlap."""
    deltas = np.zeros(length + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the whitespace bytes that separate words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_spans(data: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the start offsets (grouped by text) and end offsets of the words in ``data.values``."""
    return runs(RaggedArray(~is_space(data.values), data.bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian integer, zero-padding past the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans may have any length."""
    uint64_view = sliding_uint64(data)
    hashes = np.empty(len(starts), np.uint64)
    for window in iter_windows(len(starts), _WINDOW_SIZE // 8):
        blocks = ragged_ranges(
            starts[window],
            np.maximum((ends[window] - starts[window] + 7) >> 3, 1),
            step=8,
        )
        remaining = (np.repeat(ends[window], blocks.sizes) - blocks.values).astype(
            np.uint64
        )
        content = uint64_view[blocks.values] << (64 - 8 * np.minimum(remaining, 8))
        hashes[window] = np.add.reduceat(
            mix64(mix64(content) + remaining), blocks.bounds[:-1]
        )
    return hashes


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Return the hashes of each text's words, in order."""
    data = as_ragged_bytes(texts)
    starts, ends = word_spans(data)
    return RaggedArray(hash_spans(data.values, starts.values, ends), starts.bounds)


def ngram_hashes(
    words: RaggedArray, ngram_size: int, keep_short: bool = False
) -> RaggedArray:
    """Return the polynomial hash of every n-gram in each list, in order.

    Lists shorter than ``ngram_size`` produce no hashes. With ``keep_short``, non-empty ones are hashed whole instead.
    """
    counts = np.maximum(words.sizes - ngram_size + 1, keep_short & (words.sizes > 0))
    starts = ragged_ranges(words.bounds[:-1], counts)
    ends = np.minimum(starts.values + ngram_size, np.repeat(words.bounds[1:], counts))
    powers, inverses = (
        np.cumprod(np.full(len(words.values), base, np.uint64))
        for base in (_MIX_2, pow(_MIX_2, -1, 1 << 64))
    )
    sums = np.cumulative_sum(words.values * powers, include_initial=True)
    return RaggedArray(
        mix64((sums[ends] - sums[starts.values]) * inverses[starts.values]),
        starts.bounds,
    )
