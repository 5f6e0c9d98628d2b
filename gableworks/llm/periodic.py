"""Detect and collapse periodic repetition in text using string synchronising sets (Kempa and Kociumaka 2019).

A *run* is a maximal span of words that repeats its smallest period at least three times. The shortest
periods are found by comparing the text with shifted copies of itself. Each subsequent scale ``width``,
a power of two, finds the periods from 1.5 to 3 times that width:

1. A position is *synchronising* if, among the next ``width + 1`` windows of ``width`` words, the first or
   the last has the minimum hash. Highly periodic windows, identified from the runs found so far, are excluded.
2. This selection depends only on the position's *context* of ``2 * width`` words, and every run at this scale
   contains two such positions one period apart. Nearby positions with equal contexts give a candidate period.
3. Each candidate is verified by comparing the surrounding words, so hashes affect cost but never correctness.

Each scale takes linear time, and a text of n words has about log n scales.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gableworks.kernels.batches import nest
from gableworks.llm.arrays import (
    RaggedArray,
    as_ragged_bytes,
    span_mask,
    mix64,
    ragged_ranges,
    runs,
    sliding_min,
    word_spans,
)
from gableworks.llm.corpus import unwrap_rows, wrap_rows
from gableworks.llm.tasks import map_texts

_INITIAL_WIDTH = 4
_EXCLUDED_HASH = np.iinfo(np.uint64).max
_RESULT_FIELDS = {
    "text": "string",
    "n_words": "bigint",
    "n_dropped": "bigint",
    "runs": "array<struct<start: bigint, length: bigint, period: bigint>>",
}


def _maximal_cubes(
    words: np.ndarray, start: np.ndarray, n_matches: np.ndarray, period: np.ndarray
) -> np.ndarray:
    """Filter periodic spans to maximal cubes (at least three periods long), as (start, end, period) rows."""
    end = start + n_matches + period
    is_maximal = (words[start - 1] != words[start - 1 + period]) & (
        words[end] != words[end - period]
    )
    return np.column_stack([start, end, period])[is_maximal & (n_matches >= 2 * period)]


def _periodic_regions(words: np.ndarray, period: int) -> np.ndarray:
    """Find all maximal cubes with the given short ``period`` by direct comparison."""
    starts, ends = runs(
        RaggedArray(
            words[:-period] == words[period:],
            np.array([0, max(len(words) - period, 0)]),
        )
    )
    return _maximal_cubes(
        words, starts.values, ends - starts.values, np.full(len(ends), period)
    )


def synchronising_set(hashes: np.ndarray, width: int, cubes: np.ndarray) -> np.ndarray:
    """Return synchronising positions, given the ``hashes`` of all ``width``-grams and the shorter-period ``cubes``."""
    start, end, _ = cubes[
        (3 * cubes[:, 2] <= width) & (cubes[:, 1] - cubes[:, 0] >= width)
    ].T
    ranks = np.where(
        span_mask(start, end - width + 1, len(hashes)),
        _EXCLUDED_HASH,
        hashes >> np.uint64(1),
    )
    min_ranks = sliding_min(ranks, width + 1)
    return np.flatnonzero(
        (min_ranks != _EXCLUDED_HASH)
        & (np.minimum(ranks[:-width], ranks[width:]) == min_ranks)
    )


def _find_candidates(
    positions: np.ndarray, contexts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions whose context recurs within this scale's period range, and the recurrence distances.

    Contexts are not highly periodic, so each occurs at most nine times within the search distance.
    """
    order = np.argsort(contexts, kind="stable")
    positions = positions[order]
    contexts = contexts[order]
    active = np.arange(len(order))
    matches = []
    for step in count(1):
        active = active[active + step < len(order)]
        active = active[contexts[active] == contexts[active + step]]
        distance = positions[active + step] - positions[active]
        active = active[distance < 3 * width]
        distance = distance[distance < 3 * width]
        matches.append(
            np.stack([positions[active], distance])[:, 2 * distance >= 3 * width]
        )
        if not len(active):
            candidates = np.hstack(matches)
            return tuple(candidates[:, np.lexsort(candidates)])


def _verify_candidates(
    words: np.ndarray, positions: np.ndarray, periods: np.ndarray, width: int
) -> np.ndarray:
    """Compare the words around sorted candidates and return the confirmed cubes.

    A run has a candidate in every period, so the merged candidate intervals cover the entire run.
    """
    low = np.maximum(positions - periods, 0)
    high = np.minimum(positions + 2 * width + periods, len(words) - periods)
    is_new_interval = (np.diff(periods, prepend=0) != 0) | (low > np.roll(high, 1))
    indices = ragged_ranges(
        low[is_new_interval], high[np.roll(is_new_interval, -1)] - low[is_new_interval]
    )
    shifts = np.repeat(periods[is_new_interval], indices.sizes)
    starts, ends = runs(
        RaggedArray(
            words[indices.values] == words[indices.values + shifts], indices.bounds
        )
    )
    return _maximal_cubes(
        words,
        indices.values[starts.values],
        ends - starts.values,
        shifts[starts.values],
    )


def find_runs(words: np.ndarray) -> np.ndarray:
    """Return all runs as sorted (start, end, period) rows.

    ``words`` holds integer word ids, and must start and end with sentinels that each occur only once.
    """
    width, hashes = _INITIAL_WIDTH, mix64(words.astype(np.uint64))
    for half_width in (1, 2):
        hashes = mix64(mix64(hashes[:-half_width]) + hashes[half_width:])
    cubes = np.vstack(
        [_periodic_regions(words, period) for period in range(1, 3 * width // 2)]
    )
    while 9 * width <= 2 * len(words):
        contexts = mix64(mix64(hashes[:-width]) + hashes[width:])
        sync_positions = synchronising_set(hashes, width, cubes)
        positions, periods = _find_candidates(
            sync_positions, contexts[sync_positions], width
        )
        if len(positions):
            cubes = np.vstack(
                [cubes, _verify_candidates(words, positions, periods, width)]
            )
        width, hashes = 2 * width, contexts
    # Long runs also match at multiples of their period, so deduplicate and keep the smallest period.
    cubes = cubes[np.lexsort(cubes.T[::-1])]
    cubes = cubes[np.diff(cubes[:, :2], axis=0, prepend=-1).any(axis=1)]
    return cubes[np.lexsort((cubes[:, 2], cubes[:, 0]))]


def _collapse_batch(texts: pa.Array, min_words: int, min_repeats: int) -> pa.Array:
    """Collapse runs in a batch of texts. The returned ``text`` field is null for unchanged texts."""
    data = as_ragged_bytes(texts)
    starts, ends = word_spans(data)
    words_and_gaps = RaggedArray(
        data.values, np.append(0, np.column_stack([starts.values, ends]))
    ).to_binary()
    word_ids = (
        words_and_gaps.take(np.arange(1, 2 * len(ends), 2))
        .dictionary_encode()
        .indices.to_numpy()
    )
    # Delimit texts with unique negative sentinels so that runs cannot cross document boundaries.
    sentinel_indices = np.arange(len(starts.bounds))
    spans = find_runs(np.insert(word_ids, starts.bounds, -1 - sentinel_indices))
    start, end, period = spans[
        spans[:, 1] - spans[:, 0] >= np.maximum(min_words, min_repeats * spans[:, 2])
    ].T
    row_indices = np.searchsorted(starts.bounds + sentinel_indices, start) - 1
    start = start - row_indices - 1
    end = end - row_indices - 1

    is_changed = np.bincount(row_indices, minlength=len(texts)) > 0
    drop_starts, drop_ends = runs(
        RaggedArray(span_mask(start + period, end, len(ends)), starts.bounds)
    )
    start_byte = ends[drop_starts.values - 1]
    end_byte = ends[drop_ends - 1]
    retained_chunks = np.split(
        data.values, np.column_stack([start_byte, end_byte]).ravel()
    )[::2]
    bounds = (
        data.bounds
        - np.cumulative_sum(end_byte - start_byte, include_initial=True)[
            drop_starts.bounds
        ]
    )
    fields = [start - starts.bounds[row_indices], end - start, period]
    run_structs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    results = [
        pc.if_else(
            is_changed,
            RaggedArray(np.concatenate(retained_chunks), bounds)
            .to_binary()
            .view(pa.string()),
            None,
        ),
        starts.sizes,
        np.diff(
            np.cumulative_sum(drop_ends - drop_starts.values, include_initial=True)[
                drop_starts.bounds
            ]
        ),
        nest(run_structs, row_indices, len(texts)),
    ]
    return pa.StructArray.from_arrays(results, list(_RESULT_FIELDS))


def collapse_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Remove the words after each run's first period from ``text``, and list the detected ``runs``.

    A run qualifies if it spans at least ``min_words`` words and ``min_repeats`` periods. Each entry in
    ``runs`` has a ``start`` (zero-based word index), ``length`` and ``period``, sorted by start and then
    period. Runs may overlap or be nested. ``n_words`` is the original word count and ``n_dropped`` is the
    number of words removed, each with its preceding whitespace. The rest of the text is unchanged.

    Each text is processed independently and in full, without a shuffle, so ids are ignored and duplicate
    rows get identical results. Null text stays null and, like empty text, has no words or runs. Other
    columns pass through unless their names collide with an output column. Empty input returns no rows.
    """
    if min_repeats < 3:
        raise ValueError("a run repeats its period at least three times")
    collapse = partial(_collapse_batch, min_words=min_words, min_repeats=min_repeats)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_FIELDS.items()
    )
    rows = wrap_rows(docs).withColumn(
        "found", map_texts("row.text", collapse, schema, size=1 << 18)
    )
    result_cols = {name: F.col("found")[name] for name in _RESULT_FIELDS}
    return unwrap_rows(
        rows, **result_cols | {"text": F.coalesce("found.text", "row.text")}
    )
