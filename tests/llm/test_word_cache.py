"""Tests for word cache eviction."""

import pyarrow as pa

from gableworks.llm.word_cache import ID_LIST_TYPE, WordCache


def test_frequent_words_evict_older_long_words():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([list(word) for word in words.to_pylist()], ID_LIST_TYPE)

    cache = WordCache(encode, max_bytes=10_000)
    # Synthetic input: three long words that nearly fill the cache, followed by a text of many short words.
    cache(pa.array([letter * 655 for letter in "xyz"]))
    text = "".join(f" {n}" for n in range(100))
    for _ in range(4):
        cache_misses.clear()
        assert cache(pa.array([text])).values.tolist() == list(text.encode())
    assert cache_misses == []
