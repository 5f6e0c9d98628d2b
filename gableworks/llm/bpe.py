"""Byte-level BPE as a monoid: encodings of adjacent byte ranges are joined by a binary tree reduction.

Two tokens are *compatible* if encoding their concatenated bytes yields the same two tokens. A token list is
the encoding of its bytes if and only if all adjacent tokens are compatible: the first merge across a token
boundary would also happen in that pair alone, since its merges occur in the same order. So after re-encoding
a window around the boundary between two encodings, the tokens outside it are final as soon as both ends of
the window are compatible with their neighbours. Until then, the window keeps doubling.

Merges never cross from one match of the split pattern to the next. Joining across matches is
therefore plain concatenation, which is done for a whole batch at once.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gableworks.llm.arrays import RaggedArray, as_ragged_bytes
from gableworks.llm.tasks import map_texts, broadcast_model
from gableworks.llm.word_cache import (
    CACHED_SLICE_BYTES,
    ID_LIST_TYPE,
    SPLIT_PATTERN,
    WordCache,
    read_vocabulary,
    decode_texts,
)

Tokens = tuple[bytes, ...]

_MAX_CACHED_BYTES = 32
_WINDOW_CACHE_SIZE = 1 << 17
_RECENT_HALVES = 256


class BytePairEncoder:
    """BPE encoder and decoder backed by a table of merge ranks, which also serve as token ids."""

    def __init__(
        self, ranks: Mapping[bytes, int], leaf_bytes: int = 8, leaf_ids: int = 1 << 14
    ):
        self._ranks = ranks
        self._leaf_bytes = leaf_bytes
        self._leaf_ids = leaf_ids
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            map(self._tokens.get, range(max(self._tokens) + 1)), pa.binary()
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._remembered = lru_cache(_WINDOW_CACHE_SIZE)(self.merge)
        # Cache recent halves: a long run of one character has matching halves, and joining them is the worst case.
        self._recent = lru_cache(_RECENT_HALVES)(self.reduce)

    def merge(self, data: bytes) -> Tokens:
        """Apply standard BPE: repeatedly merge the lowest-ranked adjacent pair, taking the leftmost on ties."""
        get_rank, size = self._ranks.get, len(data)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        ranked_pairs = (
            (get_rank(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)
        )
        heap = sorted(pair for pair in ranked_pairs if pair[0] is not None)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if next_pos[start] != middle or next_pos[middle] != end:
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, 0, start
            if start and (rank := get_rank(data[prev_pos[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_pos[start], start, end))
            if (
                end < size
                and (rank := get_rank(data[start : next_pos[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, end, next_pos[end]))
        return tuple(
            [
                self._tokens[get_rank(data[i : next_pos[i]])]
                for i in range(size)
                if next_pos[i]
            ]
        )

    def _window(self, data: bytes) -> Tokens:
        return (
            self._remembered(data)
            if len(data) <= _MAX_CACHED_BYTES
            else self.merge(data)
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes. This operation is associative."""
        if (
            not left
            or not right
            or self._window(left[-1] + right[0]) == (left[-1], right[0])
        ):
            return left + right
        n_left = n_right = 1
        while True:
            window = self._window(b"".join(left[-n_left:] + right[:n_right]))
            if n_left < len(left) and self._window(left[-n_left - 1] + window[0]) != (
                left[-n_left - 1],
                window[0],
            ):
                n_left *= 2
            elif n_right < len(right) and self._window(window[-1] + right[n_right]) != (
                window[-1],
                right[n_right],
            ):
                n_right *= 2
            else:
                return left[:-n_left] + window + right[n_right:]

    def reduce(self, data: bytes) -> Tokens:
        """Encode ``data`` by recursively encoding each half and joining the results."""
        if len(data) <= self._leaf_bytes:
            return self._window(data)
        middle = len(data) // 2
        encode_half = self.reduce if len(data) <= _MAX_CACHED_BYTES else self._recent
        return self.join(encode_half(data[:middle]), encode_half(data[middle:]))

    def encode(self, text: str) -> list[int]:
        """Encode a text as token ids. A split pattern match that is in the vocabulary becomes a single token."""
        ids = []
        for piece in map(str.encode, self._split(text)):
            ids += map(
                self._ranks.__getitem__,
                (piece,) if piece in self._ranks else self.reduce(piece),
            )
        return ids

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text in an Arrow array as a list of token ids."""
        return pa.array(map(self.encode, decode_texts(texts)), ID_LIST_TYPE)

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode ``ids`` to bytes by recursively decoding and concatenating the halves. Unknown ids are skipped."""
        if len(ids) <= self._leaf_ids:
            return as_ragged_bytes(
                self._spellings.take(ids[(ids >= 0) & (ids < len(self._spellings))])
            ).values.tobytes()
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


class Codec:
    """Column functions that encode and decode with one BPE rank file. They are row-wise and need no shuffle."""

    def __init__(self, spark: SparkSession, name: str, directory: str | None = None):
        """Read and broadcast the rank file ``name``, which has a base64 token and its rank on each line."""
        lines = (
            line.rpartition(b" ")
            for line in read_vocabulary(name, directory).splitlines()
            if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(f"{name} does not have a token for every byte")

        def build_model(
            rank_table: Mapping[bytes, int],
        ) -> tuple[BytePairEncoder, WordCache]:
            encoder = BytePairEncoder(rank_table)
            return encoder, WordCache(encoder.encode_all)

        self._model = broadcast_model(spark, ranks, build_model)

    def encode(self, text: Column | str) -> Column:
        """Encode a whole text of any length as token ids, without special tokens. Null or empty text gives no ids.

        Only this column is read, so duplicate rows get identical ids and an empty DataFrame stays empty.
        """
        get_model = self._model

        def encode(texts: pa.Array) -> pa.Array:
            _, word_cache = get_model()
            return word_cache(texts).to_lists()

        return map_texts(text, encode, "array<int>", CACHED_SLICE_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null lists, null ids and unknown ids produce no bytes."""
        get_model = self._model

        @F.arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            encoder, _ = get_model()
            return pa.array(
                map(
                    encoder.decode, RaggedArray.from_arrow(id_lists, missing=-1).lists()
                ),
                pa.binary(),
            )

        return decode(ids)
