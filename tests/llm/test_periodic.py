"""Tests for periodic word runs against a brute-force search over every period."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gableworks.llm import periodic
from gableworks.llm.arrays import RaggedArray, ngram_hashes
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    row_multiset,
    edge_case_texts,
    random_text,
    table,
    split_words,
)

NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), min_size=1, max_size=7),
    lambda inner: st.lists(
        st.tuples(inner, st.integers(1, 9)), min_size=1, max_size=3
    ).map(
        lambda parts: [
            word for words, n_repeats in parts for word in words * n_repeats
        ][:1500]
    ),
    max_leaves=8,
)


def brute_force_runs(words, min_words=24, min_repeats=3):
    """Return ``(start, length, period)`` for each periodic run."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1].astype(
        np.int32
    )
    min_periods = {}
    for period in range(1, len(words) // 3 + 1):
        if (
            np.count_nonzero(matches := word_ids[:-period] == word_ids[period:])
            >= 2 * period
        ):
            for start, end in (
                np.flatnonzero(np.diff(np.r_[False, matches, False]))
                .reshape(-1, 2)
                .tolist()
            ):
                if end - start >= 2 * period:
                    min_periods.setdefault((start, end - start + period), period)
    runs = [
        (*span, period)
        for span, period in min_periods.items()
        if span[1] >= max(min_words, min_repeats * period)
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeats(words, runs):
    removed_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in removed_positions]


def find_runs(words):
    runs = periodic.find_runs(np.r_[-1, words, -2])
    return [(start - 1, end - start, period) for start, end, period in runs.tolist()]


@settings(max_examples=200, deadline=None)
@given(NESTED_REPEATS)
def test_nested_repeats_match_brute_force(words):
    assert find_runs(words) == brute_force_runs(words, min_words=0)


def test_every_period_is_detected_at_exactly_three_repeats():
    for period in [*range(1, 100), 191, 192, 767, 768]:
        for pattern in (
            list(range(period)),
            [0] * (period - 1) + [1],
            ([0, 1, 2] * period)[: period - 1] + [3],
        ):
            assert (0, 3 * period, period) in find_runs(pattern * 3)
            assert period not in [run[2] for run in find_runs((pattern * 3)[:-1])]


def test_synchronising_set_is_sparse_and_locally_consistent():
    def get_sync_positions(words):
        hashes = ngram_hashes(RaggedArray(words, np.array([0, len(words)])), 16).values
        return periodic.synchronising_set(hashes, 16, np.empty((0, 3), int))

    words = np.random.default_rng(0).integers(50, size=4000, dtype=np.uint64)
    positions = get_sync_positions(words)
    assert (get_sync_positions(words[777:]) + 777).tolist() == positions[
        positions >= 777
    ].tolist()
    assert np.diff(positions).max() <= 16 and len(positions) < 4000 * 3 / 16


@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (6, 5)])
def test_edge_case_rows_match_brute_force(spark, min_words, min_repeats):
    rng = random.Random(3)
    texts = [
        f"{random_text(n, 9)} {(random_text(-n, n) + ' ') * rng.randint(2, 9)}\n{random_text(n, 3)}"
        for n in range(1, 40)
    ]
    texts += [
        "a " * 23,
        "a " * 24,
        "a " * 12,
        "a " * 12,
        "a A " * 12,
        ("x " * 30 + "y\t") * 4,
    ]
    rows = [*enumerate(texts), *edge_case_texts()]
    result = periodic.collapse_runs(
        table(spark, rows, clashing=True), min_words, min_repeats
    )
    expected = Counter()
    for doc_id, text in rows:
        runs = brute_force_runs(words := split_words(text), min_words, min_repeats)
        retained_words = remove_repeats(words, runs)
        expected[
            doc_id,
            len(words),
            len(words) - len(retained_words),
            tuple(runs),
            tuple(retained_words),
        ] += 1
    actual = result.select("doc_id", "n_words", "n_dropped", "runs", "text").collect()
    assert (
        Counter(
            (*row[:3], tuple(map(tuple, row.runs)), tuple(split_words(row.text)))
            for row in actual
        )
        == expected
    )
    assert_extra_columns_preserved(result, replaced=["n_words"])


def test_preserves_surrounding_whitespace_and_null_texts(spark):
    result = periodic.collapse_runs(
        table(spark, [(1, " so:\n" + "ha  ho " * 20 + "\n\nend\n"), (2, None)])
    )
    assert row_multiset(result, "text") == Counter(
        [(" so:\nha  ho \n\nend\n",), (None,)]
    )
    assert periodic.collapse_runs(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="three times"):
        periodic.collapse_runs(table(spark, []), min_repeats=2)
