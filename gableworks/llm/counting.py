"""Compute the corpus-wide frequency of each document's n-grams.

One row per n-gram would shuffle several times the corpus size. Instead, the document-by-n-gram matrix is
partitioned into *blocks* of documents and *buckets* of hashes. Both have bounded size, so their number
grows with the corpus. Each block sends its distinct hashes and partial counts to the buckets as packed
arrays. Each bucket sums the counts and returns totals only for hashes that occur more than once.

Each sender writes to at most ``FAN_OUT`` receivers. With more buckets, counts pass through *relays*, which
pre-aggregate one range of buckets for a subset of senders. This keeps the packed arrays large at any corpus
size, and bounds the number of rows a bucket receives even for an n-gram that occurs in every block.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from gableworks.llm.arrays import RaggedArray, as_ragged_bytes
from gableworks.llm.corpus import DOC_KEY_EXPR, store
from gableworks.operators.frames import (
    derive,
    top_n_per_key,
    union_by_name,
    summarise,
    task_count,
)

BLOCK_BYTES = 2 << 20
# At the default block size, one hop handles 32 GiB of text and two hops handle 128 TiB.
FAN_OUT = 4096
# Target bytes of text per task, as blocks or their partial counts, even if the session sets fewer partitions.
TASK_BYTES = 64 << 20

_DOC_KEY_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
_BLOCK_SCHEMA = pa.schema(
    {"doc": _DOC_KEY_TYPE, "text": pa.string(), "n_rows": pa.int64()}
)
_COUNTS_SCHEMA = "sender bigint, bucket bigint, keys binary, counts binary"
_NARROW, _WIDE = np.dtype("<u4"), np.dtype("<u8")


def _slots(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each hash to a slot: its bucket in the upper 32 bits and its key within the bucket in the lower 32."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32 << 32) | (hashes & 0xFFFFFFFF)


def _unpack_column(table: pa.Table, name: str, kind: np.dtype = _NARROW) -> RaggedArray:
    data = as_ragged_bytes(table[name].combine_chunks())
    return RaggedArray(data.values.view(kind), data.bounds // kind.itemsize)


def _pack_counts(
    senders: np.ndarray, buckets: np.ndarray, keys: RaggedArray, counts: np.ndarray
) -> pa.Table:
    packed = RaggedArray(
        np.minimum(counts, 0xFFFFFFFF).astype(_NARROW), keys.bounds
    ).to_binary()
    table = pa.table(
        {
            "sender": senders,
            "bucket": buckets,
            "keys": keys.to_binary(),
            "counts": packed,
        }
    )
    return table.filter(keys.sizes > 0)


def _bucket_counts(
    sender: int, slots: np.ndarray, counts: np.ndarray, bucket_span: int
) -> pa.Table:
    """Pack sorted slots and counts into one row per ``bucket_span`` buckets. A single bucket needs only 32-bit keys."""
    buckets = (slots >> 32).astype(np.int64) // bucket_span
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    keys = RaggedArray(
        slots.astype(_WIDE if bucket_span > 1 else _NARROW), np.r_[starts, len(slots)]
    )
    return _pack_counts(np.full(len(starts), sender), buckets[starts], keys, counts)


def _pack_duplicate_totals(
    partial_counts: pa.Table, keys: RaggedArray, totals: np.ndarray
) -> pa.Table:
    is_repeated = totals > 1
    return _pack_counts(
        partial_counts["sender"],
        partial_counts["bucket"],
        keys.select(is_repeated),
        totals[is_repeated],
    )


def _look_up_totals(
    slots: np.ndarray, totals: pa.Table, bucket_span: int
) -> np.ndarray:
    """Look up each slot's total in the aggregated output of :func:`_bucket_counts`, defaulting to 1."""
    if bucket_span > 1:
        repeated_slots = _unpack_column(totals, "keys", _WIDE).values
    else:
        keys = _unpack_column(totals, "keys")
        repeated_slots = (
            np.repeat(totals["bucket"].to_numpy().astype(np.uint64) << 32, keys.sizes)
            | keys.values
        )
    indices = pc.index_in(slots, pa.array(repeated_slots)).fill_null(
        len(repeated_slots)
    )
    return np.append(_unpack_column(totals, "counts").values, 1)[indices.to_numpy()]


def _sum_counts(partial_counts: pa.Table) -> pa.Table:
    keys = _unpack_column(partial_counts, "keys")
    codes = pa.array(keys.values).dictionary_encode().indices.to_numpy()
    return _pack_duplicate_totals(
        partial_counts,
        keys,
        np.bincount(codes, _unpack_column(partial_counts, "counts").values)[codes],
    )


def _repartition_by_keys(df: DataFrame, min_partitions: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, using the session default unless it is below ``min_partitions``."""
    return (
        df.repartition(min_partitions, *keys)
        if min_partitions > task_count(df.sparkSession)
        else df.repartition(*keys)
    )


def _aggregate_duplicate_counts(
    partial_counts: DataFrame, bucket_span: int, fan_out: int, min_partitions: int
) -> DataFrame:
    """For each row covering ``bucket_span`` buckets, return the keys that repeat in the corpus and their totals."""
    if bucket_span == 1:
        return (
            _repartition_by_keys(partial_counts, min_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(_sum_counts, _COUNTS_SCHEMA)
        )
    next_span = bucket_span // fan_out

    def combine_counts(received: pa.Table) -> pa.Table:
        slots, codes = np.unique(
            _unpack_column(received, "keys", _WIDE).values, return_inverse=True
        )
        counts = np.bincount(codes, _unpack_column(received, "counts").values)
        return _bucket_counts(received["relay"][0].as_py(), slots, counts, next_span)

    def propagate_totals(received: pa.Table, totals: pa.Table) -> pa.Table:
        keys = _unpack_column(received, "keys", _WIDE)
        return _pack_duplicate_totals(
            received, keys, _look_up_totals(keys.values, totals, next_span)
        )

    def group_by_relay() -> GroupedData:
        routed = derive(partial_counts, relay=f"sender DIV {fan_out}", range="bucket")
        return _repartition_by_keys(routed, min_partitions, "relay", "range").groupBy(
            "relay", "range"
        )

    totals = _aggregate_duplicate_counts(
        group_by_relay().applyInArrow(combine_counts, _COUNTS_SCHEMA),
        next_span,
        fan_out,
        min_partitions,
    )
    totals_by_relay = derive(totals, range=f"bucket DIV {fan_out}").groupBy(
        "sender", "range"
    )
    return (
        group_by_relay()
        .cogroup(totals_by_relay)
        .applyInArrow(propagate_totals, _COUNTS_SCHEMA)
    )


def _group_into_blocks(
    docs: DataFrame, piles: DataFrame, n_blocks: int, min_partitions: int
) -> GroupedData:
    """Deduplicate by ``doc``, keeping its ``text`` and row count ``n_rows``, and group by ``block``.

    ``piles`` lists the skewed documents, whose duplicate rows would overflow a block. Hash partitioning
    cannot spread identical rows, so these are deduplicated before the shuffle into blocks.
    """
    unskewed = derive(docs.join(piles, "doc", "left_anti"), n_rows="1L")
    assigned = derive(
        union_by_name(unskewed, top_n_per_key(docs.join(piles, "doc"), ["doc"], "doc")),
        block=f"pmod(xxhash64(doc), {n_blocks})",
    )
    assigned = _repartition_by_keys(assigned, min_partitions, "block")
    return summarise(
        assigned, ["block", "doc"], text="any_value(text)", n_rows="sum(n_rows)"
    ).groupBy("block")


def with_corpus_counts(
    docs: DataFrame,
    extract_ngrams: Callable[[pa.Array], RaggedArray],
    process_block: Callable[[pa.RecordBatch, RaggedArray, np.ndarray], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Apply ``process_block(block, ngrams, counts)`` to each block of ``doc``, ``text`` and ``n_rows``.

    Rows with the same id and text are deduplicated, and ``n_rows`` holds their count.
    ``ngrams`` is ``extract_ngrams(block["text"])``, and ``counts`` holds each n-gram's frequency across all
    rows of ``docs``. Identical n-grams get the same count, and counts are never underestimated. At any corpus
    size, a few in ten thousand are overestimated because of key collisions within a bucket. ``fan_out``
    affects only how counts are routed, not the result.
    """
    spark = docs.sparkSession
    keyed_docs = docs.selectExpr(DOC_KEY_EXPR, "text")
    sizes = derive(keyed_docs, n_bytes="coalesce(octet_length(text), 0) + 16L")
    sizes = store(summarise(sizes, ["doc", "n_bytes"], n_rows="count(*)"), "sizes")
    skewed_docs = store(
        sizes.filter(f"(n_rows - 1) * n_bytes > {block_bytes}").select("doc", "n_rows"),
        "piles",
    )
    n_bytes = sizes.selectExpr("coalesce(sum(n_bytes), 0)").first()[0]
    n_blocks = max(math.ceil(n_bytes / block_bytes), 4 * task_count(spark))
    n_buckets = max(
        math.ceil(n_bytes / block_bytes / 4), 4 * spark.sparkContext.defaultParallelism
    )
    n_hops = math.ceil(math.log(n_buckets, fan_out))
    hop_fan_out = math.ceil(n_buckets ** (1 / n_hops))
    bucket_span = hop_fan_out ** (n_hops - 1)

    def count_ngrams(block: pa.Table) -> pa.Table:
        ngrams = extract_ngrams(block["text"].combine_chunks())
        ngram_slots = _slots(ngrams.values, n_buckets)
        n_duplicates = block["n_rows"].to_numpy() - 1
        slots, counts = np.unique(ngram_slots, return_counts=True)
        duplicate_slots = ngram_slots[np.repeat(n_duplicates > 0, ngrams.sizes)]
        np.add.at(
            counts,
            np.searchsorted(slots, duplicate_slots),
            np.repeat(n_duplicates, ngrams.sizes * (n_duplicates > 0)),
        )
        return _bucket_counts(block["block"][0].as_py(), slots, counts, bucket_span)

    def apply_totals(block: pa.Table, totals: pa.Table) -> pa.Table:
        batch = (
            block.select(_BLOCK_SCHEMA.names)
            .cast(_BLOCK_SCHEMA)
            .combine_chunks()
            .to_batches()[0]
        )
        ngrams = extract_ngrams(batch["text"])
        return process_block(
            batch,
            ngrams,
            _look_up_totals(_slots(ngrams.values, n_buckets), totals, bucket_span),
        )

    build_blocks = partial(
        _group_into_blocks,
        keyed_docs,
        skewed_docs,
        n_blocks,
        min_partitions := math.ceil(n_bytes / TASK_BYTES),
    )
    totals = _aggregate_duplicate_counts(
        build_blocks().applyInArrow(count_ngrams, _COUNTS_SCHEMA),
        bucket_span,
        hop_fan_out,
        min_partitions,
    )
    return (
        build_blocks()
        .cogroup(totals.groupBy("sender"))
        .applyInArrow(apply_totals, schema)
    )
