"""Tests for the NumPy routines against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gableworks.llm.arrays import RaggedArray, ngram_hashes, word_hashes
from gableworks.llm.sparse import count_overlaps
from tests.llm.corpora import split_words

TEXTS = st.lists(st.none() | st.text("ab \n\x0bé\x00\x1c", max_size=40), max_size=8)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_hashes_are_equal_iff_ngrams_are_equal(texts, width, keep_short):
    ngrams = ngram_hashes(
        word_hashes(pa.array(["skipped", *texts], pa.string())[1:]), width, keep_short
    )
    pairs = set()
    for words, hashes in zip(map(split_words, texts), ngrams.lists(), strict=True):
        count = max(len(words) - width + 1, keep_short and bool(words))
        pairs |= set(
            zip(
                (tuple(words[i : i + width]) for i in range(count)),
                hashes.tolist(),
                strict=True,
            )
        )
    assert (
        len(pairs) == len(dict(pairs)) == len({hash_value for _, hash_value in pairs})
    )


def test_overlap_counts_are_exact_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n_rows, 9000)) < np.geomspace(0.001, 0.9, 9000)
        for n_rows in (700, 300)
    )
    ragged_arrays = [
        RaggedArray(np.nonzero(matrix)[1], np.r_[0, np.cumsum(matrix.sum(axis=1))])
        for matrix in (left, right)
    ]
    assert np.array_equal(count_overlaps(*ragged_arrays), left.astype(float) @ right.T)
