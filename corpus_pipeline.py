"""Pipeline that turns raw documents into token ids for a clean, deduplicated and balanced training mix.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last return the document schema,
so a run can resume from the stored output of any stage. Every stage drops extra input columns
regardless of their names, handles texts of any length without truncation, and returns an empty
table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gableworks.llm import jaccard, language, lines, mixing
from gableworks.llm.bpe import Codec
from gableworks.llm.corpus import (
    DOCUMENT_SCHEMA,
    limit_arrow_batch_size,
    read_documents,
    store,
)
from gableworks.llm.jobs import MULTILINGUAL_RANKS, plan_training_mix
from gableworks.sources.workspace import with_temp_table_cleanup


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    limit_arrow_batch_size(spark)
    return docs.select(*DOCUMENT_SCHEMA)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled texts, drop those it rejects and fill in missing labels.

    Texts that are null or contain no letters are rejected. Ties are broken by language name, ascending, and
    duplicate rows get the same result. If no text is labelled there is no training data, so all rows are kept.
    """
    docs = _select_document_columns(spark, docs)
    if not (model := language.train(docs)).languages:
        return docs
    accepted_df = language.identify(docs, model).filter("NOT rejected")
    return accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_SCHEMA
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least five documents, keeping them in the one with the largest id.

    A document is dropped if this removes all its words. Texts that were already null or empty pass through
    unchanged. Duplicate rows count as one document and get the same result.
    """
    cleaned_df = lines.drop_common_lines(_select_document_columns(spark, docs)).filter(
        r"n_dropped = 0 OR text RLIKE r'[^ \t-\r]'"
    )
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_SCHEMA
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by Jaccard similarity >= 0.8 on five-word shingles.

    Texts that are null or contain no words match nothing and are kept. Duplicate rows with words are
    reduced to one, and a row with a null id is kept only if its cluster has no other id.
    """
    return jaccard.drop_near_duplicates(
        _select_document_columns(spark, docs), width=5, threshold=0.8
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies of a document keep its id.

    Null is treated as a separate source, and a null or empty text has size 0. Duplicate rows are counted
    individually, and sampling ties go to the smaller id.
    """
    docs = _select_document_columns(spark, docs)
    return mixing.apply_mix(docs, plan_training_mix(docs)).select(*DOCUMENT_SCHEMA)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``; ``round_trip`` is true if they decode to the original text.

    Every row is encoded independently, including duplicates. A null or empty text has no token ids.
    """
    codec = Codec(spark, MULTILINGUAL_RANKS)
    encoded_df = _select_document_columns(spark, docs).withColumn(
        "ids", codec.encode("text")
    )
    round_trip_ok = codec.decode("ids") == F.expr("binary(coalesce(text, ''))")
    n_tokens = F.size("ids").cast("bigint")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        n_tokens.alias("n_tokens"),
        "ids",
        round_trip_ok.alias("round_trip"),
    )


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", tokenise),
]


@with_temp_table_cleanup
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materialising each output as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
