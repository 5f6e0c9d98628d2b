"""Tests for parity bitmaps against exact symmetric set differences."""

import numpy as np
import pyarrow as pa

from gableworks.llm.bitmaps import may_be_within_distance, parity_bitmap


def build_bitmaps(sets):
    return pa.array(
        [parity_bitmap(np.array(sorted(members), np.int64)) for members in sets],
        pa.binary(),
    )


def test_no_false_negatives_at_exact_distance():
    pool = np.random.default_rng(0).integers(1 << 56, size=20_000).tolist()
    sizes = (0, 1, 63, 64, 65, 128, 129, 500, 513, 4096, 4097, 19_000)
    sets = [
        set(pool[offset : offset + size]) for size in sizes for offset in (0, 1, 40)
    ]
    distances = np.array([[len(a ^ b) for b in sets[1:]] for a in sets])
    assert may_be_within_distance(
        build_bitmaps(sets), build_bitmaps(sets)[1:], distances
    ).all()
    assert not may_be_within_distance(
        build_bitmaps(sets), build_bitmaps(sets)[1:], np.full_like(distances, -1)
    ).any()


def test_prunes_pairs_at_twice_the_max_distance():
    pool = np.random.default_rng(1).integers(1 << 56, size=10_000).tolist()
    for size in (250, 257, 1000, 5000):
        pair = build_bitmaps([pool[:size], pool[size // 5 : size + size // 5 - 2]])
        assert may_be_within_distance(
            pair, pair, np.full((2, 2), size // 5)
        ).tolist() == [[True, False], [False, True]]
