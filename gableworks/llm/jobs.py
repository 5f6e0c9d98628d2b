"""Jobs that run each corpus operator on a full table and return one row per document or vector.

Results contain counts and digests instead of text, so that runs are cheap to compare.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gableworks.llm import (
    byte_repeats,
    clustering,
    exact,
    jaccard,
    language,
    lines,
    mixing,
    sharding,
    substrings,
    token_files,
)
from gableworks.llm.arrays import RaggedArray
from gableworks.llm.bpe import Codec
from gableworks.llm.corpus import read_documents
from gableworks.sources.workspace import resolve_output_folder

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"


def _pack_token_ids(ids_col: str) -> Column:
    """Pack token ids into binary as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def pack(token_ids: pa.Array) -> pa.Array:
        values, bounds = RaggedArray.from_arrow(token_ids)
        return RaggedArray(values.astype("<u4"), bounds).to_binary()

    return pack(ids_col)


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan the standard mix: round-robin source weights 3, 1 and 2, a 150% word budget and at most two epochs."""
    return mixing.plan_mix(
        docs, mixing.round_robin_weights([3, 1, 2]), total_share=1.5, max_epochs=2
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards of roughly equal byte size, clustered by language, source and length."""
    dimensions = ["lang", "source", F.log1p(F.octet_length("text"))]
    return sharding.assign_shards(
        read_documents(spark, sf_dir), dimensions, n_shards=24
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, with its source's size and target."""
    return plan_training_mix(read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of 0.85 or more on four-word shingles."""
    components = jaccard.find_near_duplicates(
        read_documents(spark, sf_dir), width=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id")


def deduplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines of at least 40 code points found in five or more documents, except in the one with the largest id."""
    cleaned = lines.drop_common_lines(
        read_documents(spark, sf_dir).select("doc_id", "text"), 5, 40
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def deduplicate_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 35-word sequence that occurs more than once, and hash the remaining words joined by spaces."""
    cleaned = substrings.remove_repeats(
        read_documents(spark, sf_dir).select("doc_id", "text"), k=35
    )
    normalised_text = (
        r"trim(regexp_replace(coalesce(text, ''), '[ \\t-\\r]{2,}|[\\t-\\r]', ' '))"
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalised_text}, 256) AS kept_sha256"
    )


def encode_and_decode(
    spark: SparkSession, sf_dir: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Round-trip each text through the multilingual BPE tokenizer, and hash the token ids and decoded text."""
    codec = Codec(spark, MULTILINGUAL_RANKS, tokenizer_folder)
    encoded = read_documents(spark, sf_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(_pack_token_ids("ids"), 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, excluding the third marked ``held_out`` from model training."""
    docs = read_documents(spark, sf_dir).withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 3 <=> 1")
    )
    predictions = language.identify(docs, language.train(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def deduplicate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id in each group as kept."""
    return exact.find_duplicates(read_documents(spark, sf_dir)).drop("doc")


def write_token_files(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write each document's token ids, terminated by id 0, to ORC, then read the files back and summarise them."""
    folder = resolve_output_folder(spark, output, "tokens")
    token_files.write_tokens(
        read_documents(spark, sf_dir), folder, TOKENIZER, 0, tokenizer_folder
    )
    stored = token_files.read_tokens(spark, folder)
    return stored.select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32(_pack_token_ids("ids")).alias("ids_crc32"),
    )


def cluster_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group 64-dimensional embeddings into 8 clusters over 10 iterations, and report distances and inertia."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    clusters = clustering.cluster_vectors(
        embeddings, k=8, dimensions=64, rounds=10, scale=1024, seed=3
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clusters.centroids
    ]
    return clusters.members.select(
        "*",
        F.lit(clusters.inertias)
        .cast("array<bigint>")[F.col("cluster")]
        .alias("cluster_inertia"),
        F.lit(sum(clusters.inertias)).cast("bigint").alias("inertia"),
        F.lit(digests).cast("array<string>")[F.col("cluster")].alias("centroid_sha256"),
    )


def deduplicate_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 400-byte sequence that occurs more than once, and hash the remaining bytes."""
    cleaned = byte_repeats.remove_duplicate_spans(
        read_documents(spark, sf_dir).select("doc_id", "text"), length=400
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
