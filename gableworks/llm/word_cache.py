"""Cache token ids per distinct word, for tokenizers that use the standard byte-level split regex."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gableworks.llm.arrays import RaggedArray, as_ragged_bytes, hash_spans, is_space
from gableworks.sources.files import read_bytes

# Pre-tokenizer regex for byte-level BPE. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The cache is copied whenever it grows, so use larger slices to amortise the cost.
CACHED_SLICE_BYTES = 2 << 20
MAX_VOCABULARY_BYTES = 64 << 20
ID_LIST_TYPE = pa.list_(pa.int32())

_WORD_BATCH_SIZE = 4096
# Multiplier applied to word usage counts after each eviction.
_DECAY_FACTOR = 0.9


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from ``folder`` (default ``$TOKENIZER_DIR``), raising if it is too large to broadcast."""
    content = read_bytes(
        f"{folder or os.environ['TOKENIZER_DIR']}/{name}",
        length=MAX_VOCABULARY_BYTES + 1,
    )
    if len(content) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{name} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return content


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode a string or binary array to Python strings. Nulls become empty, and invalid UTF-8 becomes U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).fill_null(b"").to_numpy(False)
    ]


def find_safe_split_offsets(data: RaggedArray) -> np.ndarray:
    """Return all text boundaries, plus interior offsets that no ``SPLIT_PATTERN`` match or lookahead crosses.

    It is safe to split between an ASCII letter and a following ASCII non-letter, and before a space that
    is not followed by whitespace. Non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    """
    values = data.values
    is_letter = ((values | 0x20) >= ord("a")) & ((values | 0x20) <= ord("z"))
    is_non_space = ~(
        is_space(values) | (values == 0xC2) | ((values >= 0xE1) & (values <= 0xE3))
    )
    is_non_space[data.bounds[data.bounds < len(values)]] = False
    split_mask = np.zeros(len(values) + 1, bool)
    split_mask[1:-1] = is_letter[:-1] & ~is_letter[1:] & (values[1:] < 0x80)
    split_mask[:-2] |= (values[:-1] == 0x20) & is_non_space[1:]
    split_mask[data.bounds] = True
    return np.flatnonzero(split_mask)


class WordCache:
    """Encode batches of texts, calling ``encode`` only for words missing from the cache.

    When cached words and ids exceed ``max_bytes``, the entries used by the fewest recent batches are evicted
    until a quarter of the capacity is free. This stops a burst of long or rare words from filling the cache
    permanently.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = 24 << 20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([b""])
        self._ids = pa.array([[]], ID_LIST_TYPE)
        # Lookup index: sorted hashes and the cache position of each word. The last entry is a sentinel.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)
        self._uses = np.zeros(1, np.float32)

    def _find_or_add(self, words: pa.Array) -> np.ndarray:
        """Return the cache positions of distinct words, inserting misses. An equality check handles hash collisions."""
        data = as_ragged_bytes(words)
        hashes = hash_spans(data.values, data.bounds[:-1], data.bounds[1:])
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        positions = np.empty(len(words), np.int32)
        positions[order] = self._places[slots]
        is_miss = pc.not_equal(self._words.take(positions), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_miss)
        positions[is_miss] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words.slice(start, _WORD_BATCH_SIZE)
            for start in range(0, len(new_words), _WORD_BATCH_SIZE)
        )
        self._ids = pa.concat_arrays(
            [self._ids, *map(self._encode, batches)], pa.system_memory_pool()
        )
        self._words = pa.concat_arrays(
            [self._words, new_words], pa.system_memory_pool()
        )
        slots = slots[is_miss[order]]
        miss_idx = order[is_miss[order]]
        self._hashes = np.insert(self._hashes, slots, hashes[miss_idx])
        self._places = np.insert(self._places, slots, positions[miss_idx])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[positions] += 1
        return positions

    def _forget(self) -> None:
        if self._words.nbytes + self._ids.nbytes <= self._max_bytes:
            return
        sizes = pc.binary_length(self._words).to_numpy() + 4 * (
            self._ids.value_lengths().to_numpy() + np.int64(2)
        )
        order = np.argsort(-self._uses, kind="stable")
        keep_mask = np.empty(len(sizes), bool)
        keep_mask[order] = np.cumsum(sizes[order]) <= self._max_bytes * 3 // 4
        # Never evict the first word, because the index sentinel points to it.
        keep_mask[0] = True
        index_mask = keep_mask[self._places]
        new_positions = np.cumsum(keep_mask, dtype=np.int32) - 1
        self._hashes, self._places = (
            self._hashes[index_mask],
            new_positions[self._places[index_mask]],
        )
        self._words = pc.filter(
            self._words, keep_mask, memory_pool=pa.system_memory_pool()
        )
        self._ids = pc.filter(self._ids, keep_mask, memory_pool=pa.system_memory_pool())
        self._uses = self._uses[keep_mask] * _DECAY_FACTOR

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null text produces no ids."""
        data = as_ragged_bytes(texts)
        split_offsets = find_safe_split_offsets(data)
        encoded = (
            RaggedArray(data.values, split_offsets).to_binary().dictionary_encode()
        )
        positions = self._find_or_add(encoded.dictionary)
        ids = RaggedArray.from_arrow(self._ids.take(positions).take(encoded.indices))
        self._forget()
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(split_offsets, data.bounds)]
        )
