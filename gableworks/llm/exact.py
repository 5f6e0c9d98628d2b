"""Exact deduplication using content-defined chunking (Muthitacharoen et al. 2001).

Texts are split at content-defined boundaries, and each distinct chunk gets an identifier that is verified
against its bytes. Each text is represented by a manifest of chunk identifiers, and only these short manifests
are compared. Whole documents are never shuffled, and a chunk is shuffled at most once per task that holds it.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gableworks.llm.arrays import (
    RaggedArray,
    as_ragged_bytes,
    mix64,
    sliding_uint64,
    iter_windows,
)
from gableworks.llm.corpus import (
    DOC_KEY_EXPR,
    replicate_rows,
    store,
    unwrap_rows,
    wrap_rows,
)
from gableworks.llm.tasks import map_texts
from gableworks.operators.frames import derive, top_n_per_key, summarise
from gableworks.sources.workspace import with_temp_table_cleanup


def split_into_chunks(data: RaggedArray, chunk_bytes: int) -> pa.Array:
    """Split each text into a list of content-defined chunks. An empty text produces one empty chunk.

    A chunk ends after an eight-byte window whose hash is below a threshold, with probability ``1 / chunk_bytes``.
    Except for a text's last chunk, sizes range from a quarter of ``chunk_bytes`` to four times ``chunk_bytes``.
    """
    min_size = max(chunk_bytes // 4, 8)
    max_size = max(4 * chunk_bytes, 8)
    windows = sliding_uint64(data.values)
    threshold = np.uint64(((1 << 64) - 1) // chunk_bytes)
    candidates = (
        np.flatnonzero(
            np.concatenate(
                [
                    mix64(windows[part]) < threshold
                    for part in iter_windows(len(windows))
                ]
            )
        )
        + 8
    )
    candidates = [*candidates.tolist(), len(data.values) + max_size]
    chunk_bounds, row_offsets = [0], [0]
    for start, end in pairwise(data.bounds.tolist()):
        while (
            start := min(
                candidates[bisect_left(candidates, start + min_size)], start + max_size
            )
        ) < end:
            chunk_bounds.append(start)
        chunk_bounds.append(end)
        row_offsets.append(len(chunk_bounds) - 1)
    return pa.ListArray.from_arrays(
        row_offsets, RaggedArray(data.values, np.array(chunk_bounds)).to_binary()
    )


def _explode_chunks(
    docs: DataFrame, ignore_case: bool, chunk_bytes: int, hash_bits: int
) -> DataFrame:
    """Return one row per chunk: ``doc``, the text's ``digest``, ``position``, ``chunk`` and the chunk's ``hash``."""

    def digest_and_chunk(texts: pa.Array) -> pa.Array:
        data = as_ragged_bytes(pc.ascii_lower(texts) if ignore_case else texts)
        digests = pa.array(
            [hashlib.sha256(text).digest() for text in data.lists()], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [digests, split_into_chunks(data, chunk_bytes)], ["digest", "chunks"]
        )

    chunked_docs = docs.select(
        F.expr(DOC_KEY_EXPR),
        map_texts(
            "text", digest_and_chunk, "digest binary, chunks array<binary>"
        ).alias("cut"),
    )
    chunks = chunked_docs.selectExpr(
        "doc", "cut.digest", "posexplode(cut.chunks) AS (position, chunk)"
    )
    return derive(chunks, hash=f"shiftrightunsigned(xxhash64(chunk), {64 - hash_bits})")


def _build_chunk_manifests(chunks: DataFrame) -> DataFrame:
    """Return the ``digest``, chunk manifest (``recipe``) and row count (``n_rows``) for each ``doc``.

    Chunks are deduplicated by content. A hash that maps to a single chunk is used as its identifier.
    The few chunks with hash collisions are identified by both hash and content.
    """
    distinct = chunks.select("hash", "chunk").distinct()
    collisions = store(
        summarise(distinct, ["hash"], collides="count(*) > 1").filter("collides"),
        "collisions",
    )
    items = chunks.join(collisions, "hash", "left").selectExpr(
        "doc",
        "digest",
        "struct(position, hash, if(collides, chunk, NULL) AS chunk) AS item",
    )
    return summarise(
        items,
        ["doc", "digest"],
        recipe="sort_array(collect_set(item))",
        n_rows="count_if(item.position = 0)",
    )


@with_temp_table_cleanup
def find_duplicates(
    docs: DataFrame,
    ignore_case: bool = True,
    chunk_bytes: int = 1024,
    hash_bits: int = 64,
) -> DataFrame:
    """Group exact duplicates and flag the row to keep in each group.

    Returns ``doc``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    By default, ASCII letters are lowercased before texts are compared and hashed. Null text is treated as
    empty. Each group keeps exactly one row, with the largest id (nulls rank lowest). Rows with the same id
    and text also count as duplicates. The result is exact for any ``hash_bits``: fewer bits only cause
    more collisions and therefore larger manifests.
    Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    manifests = store(
        _build_chunk_manifests(
            _explode_chunks(docs, ignore_case, chunk_bytes, hash_bits)
        ),
        "recipes",
    )
    groups = summarise(
        manifests, ["recipe"], keeper="max(doc)", group_size="sum(n_rows)"
    ).filter("group_size > 1")
    rows = manifests.join(store(groups, "groups"), "recipe", "left")
    rows = derive(
        rows, keeper="coalesce(keeper, doc)", group_size="coalesce(group_size, 1)"
    )
    return replicate_rows(rows, "n_rows").selectExpr(
        "doc",
        "doc.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "doc = keeper AND repeat = 0 AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_duplicates(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that :func:`find_duplicates` flags as ``kept``."""
    kept_keys = find_duplicates(docs, ignore_case).filter("kept").select("doc")
    return unwrap_rows(
        top_n_per_key(wrap_rows(docs), ["doc"], "doc").join(
            kept_keys, "doc", "left_semi"
        )
    )
