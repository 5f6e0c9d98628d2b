"""Store token ids in ORC files that support stripe-level reads and metadata-based pruning."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gableworks.llm.arrays import RaggedArray, as_ragged_bytes
from gableworks.llm.tasks import broadcast_model, slice_by_bytes
from gableworks.llm.word_cache import (
    CACHED_SLICE_BYTES,
    ID_LIST_TYPE,
    WordCache,
    read_vocabulary,
    find_safe_split_offsets,
    decode_texts,
)
from gableworks.operators.frames import summarise

_ROW_SCHEMA = (
    "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids array<int>"
)
_PART_SCHEMA = "part int, part_start bigint"


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether each match of the standard split regex is encoded independently into tokens of exactly its bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (pre_tokenizer.get("type"), model.get("type")) != (
        "ByteLevel",
        "BPE",
    ) or not pre_tokenizer.get("use_regex", True):
        return False
    extra_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    has_all_bytes = all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    return has_all_bytes and not any(
        [*extra_options, pre_tokenizer["add_prefix_space"], config["normalizer"]]
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = tokenizer.encode_batch_fast(
        decode_texts(texts), add_special_tokens=False
    )
    return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes words as token ids, ignoring added tokens.

    Words that cannot affect each other's encoding are concatenated to reduce tokenizer overhead.
    The resulting ids are split back into words using each token's byte length.
    """
    base_tokenizer = Tokenizer(tokenizer.model)
    base_tokenizer.pre_tokenizer, vocabulary = (
        tokenizer.pre_tokenizer,
        base_tokenizer.get_vocab(),
    )
    token_lengths = np.bincount(
        list(vocabulary.values()), list(map(len, vocabulary))
    ).astype(np.int64)

    def encode_words(words: pa.Array) -> pa.Array:
        data = as_ragged_bytes(pa.array(decode_texts(words), pa.string()))
        can_concat = np.isin(
            data.bounds[1:-1],
            find_safe_split_offsets(RaggedArray(data.values, data.bounds[[0, -1]])),
        ) & (data.sizes[1:] > 1)
        chunks = RaggedArray(data.values, data.bounds[np.r_[True, ~can_concat, True]])
        ids = _encode(base_tokenizer, chunks.to_binary()).flatten().to_numpy()
        return RaggedArray(
            ids,
            np.searchsorted(np.cumsum(token_lengths[ids]), data.bounds, side="right"),
        ).to_lists()

    return encode_words


def build_text_encoder(
    tokenizer_json: str, specials_as_text: bool = False
) -> Callable[[pa.Array], RaggedArray]:
    """Build a function that encodes texts as token ids. Texts containing an added token are encoded whole."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    if not _is_plain_byte_bpe(config):
        return lambda texts: RaggedArray.from_arrow(_encode(tokenizer, texts))
    word_cache = WordCache(_build_word_encoder(tokenizer))
    added_token_regex = "|".join(
        re.escape(token["content"]) for token in config["added_tokens"]
    )

    def encode_with_cache(texts: pa.Array) -> RaggedArray:
        ids = word_cache(texts)
        if (
            added_token_regex
            and (
                has_added_token := pc.match_substring_regex(
                    texts, added_token_regex
                ).fill_null(False)
            ).true_count
        ):
            full_text_ids = _encode(tokenizer, pc.if_else(has_added_token, texts, ""))
            return RaggedArray.from_arrow(
                pc.if_else(has_added_token, full_text_ids, ids.to_lists())
            )
        return ids

    return encode_with_cache


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    tokenizer_folder: str | None = None,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
    specials_as_text: bool = False,
) -> None:
    """Encode every text with a ``tokenizers`` file, append ``end_id`` and write the ids to a new ``folder``.

    ``tokens/`` has one row per document, sorted by ascending ``doc_id`` within and across files. Token ids
    use ORC's integer run-length encoding. Each group of ``row_index_stride`` rows has an index entry with
    min/max statistics and a Bloom filter on ``doc_id``. ``parts/`` is written last and records each
    partition's start offset in the global token stream. Texts are shuffled once; token ids are never shuffled.

    By default, as in the library, a special token appearing in a text is encoded as that token's id. With
    ``specials_as_text`` it is encoded as ordinary text, so input cannot inject an end-of-document token.

    A null text produces only ``end_id``. Null document ids sort first, and ties are broken by a hash of the
    text. Duplicate rows are kept, texts are never truncated, and other columns are dropped. Empty input
    produces a folder that reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    tokenizer_json = read_vocabulary(tokenizer, tokenizer_folder).decode()
    get_encoder = broadcast_model(
        spark,
        tokenizer_json,
        partial(build_text_encoder, specials_as_text=specials_as_text),
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], CACHED_SLICE_BYTES)
        ):
            ids = get_encoder()(rows["text"])
            ids = RaggedArray(
                np.insert(ids.values, ids.bounds[1:], end_id),
                ids.bounds + np.arange(len(ids.bounds)),
            )
            columns = [
                rows["doc_id"],
                rows["part"],
                token_offset + ids.bounds[:-1],
                ids.sizes,
                ids.to_lists(),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "part", "start_in_part", "n_tokens", "ids"]
            )
            token_offset += len(ids.values)

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        docs.selectExpr("bigint(doc_id)", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 100,
        "orc.create.index": True,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokens = sorted_docs.withColumn("part", F.spark_partition_id()).mapInArrow(
        encode_partition, _ROW_SCHEMA
    )
    tokens.write.options(**options).orc(f"{folder}/tokens")

    partition_counts = summarise(
        spark.read.schema(_ROW_SCHEMA).orc(f"{folder}/tokens"),
        ["part"],
        n_tokens="sum(n_tokens)",
    )
    partition_offsets = partition_counts.selectExpr(
        "part", "sum(n_tokens) OVER (ORDER BY part) - n_tokens AS part_start"
    )
    partition_offsets.write.orc(f"{folder}/parts")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    Tasks read separate stripes. Filters on ``doc_id`` are pushed down to the scan, which skips files, stripes
    and row groups using min/max statistics and Bloom filters. Reading an incompletely written folder fails.
    """
    tokens = spark.read.schema(_ROW_SCHEMA).orc(f"{folder}/tokens")
    partition_offsets = spark.read.schema(_PART_SCHEMA).orc(f"{folder}/parts")
    return tokens.join(partition_offsets, "part").selectExpr(
        "doc_id", "part_start + start_in_part AS start", "n_tokens", "ids"
    )
