"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from gableworks.llm.corpus import DOCUMENT_SCHEMA, read_documents
from tests.llm import test_jaccard, test_lines
from tests.llm.corpora import row_multiset, edge_case_texts, table, split_words


def test_each_stage_processes_previous_stage_output(
    spark, corpus_dir, documents, tmp_path
):
    rows = [
        (doc["doc_id"], doc["text"], doc["lang"], doc["source"]) for doc in documents
    ] + edge_case_texts()
    docs = table(spark, rows, clashing=True).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == list(DOCUMENT_SCHEMA.items())
        assert docs.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
        stage_outputs.append(list(row_multiset(docs, "doc_id", "text").elements()))
    filtered, cleaned, deduplicated, mixed = stage_outputs

    assert len(filtered) > 0.95 * len(documents) and all(
        any(map(str.isalpha, text)) for _, text in filtered
    )
    assert Counter(cleaned) == Counter(
        row[:2] for row in test_lines.brute_force(filtered) if split_words(row[1])
    )
    components = test_jaccard.brute_force(cleaned, 5, 0.8)
    assert Counter(deduplicated) == Counter(
        {
            row
            for row, component in zip(cleaned, components)
            if component[0] == component[2]
        }
    )
    n_words = [
        sum(len(split_words(text)) for _, text in stage)
        for stage in (deduplicated, mixed)
    ]
    assert (
        set(mixed) <= set(deduplicated)
        and max(Counter(mixed).values()) == 2
        and n_words[1] > n_words[0]
    )

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert row_multiset(tokens, "doc_id", "round_trip") == Counter(
        (doc_id, True) for doc_id, _ in mixed
    )


def test_empty_input(spark, corpus_dir, tmp_path):
    read_documents(spark, corpus_dir).filter("false").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_language_filter_passes_through_unlabelled_corpus(spark):
    docs = table(spark, edge_case_texts(), clashing=True).selectExpr(
        "*", "0L AS n_chars"
    )
    assert row_multiset(
        corpus_pipeline.filter_by_language(spark, docs, ""), "doc_id", "text"
    ) == Counter(edge_case_texts())


def test_drops_only_documents_emptied_by_line_deduplication(spark):
    rows = [
        *((n, "This notice stands alone on each of these pages.") for n in range(5)),
        (7, None),
        (8, " "),
    ]
    docs = table(spark, rows).selectExpr("*", "0L AS n_chars")
    cleaned = corpus_pipeline.remove_common_lines(spark, docs, "")
    assert row_multiset(cleaned, "doc_id", "text") == Counter(rows[4:])
    assert row_multiset(
        corpus_pipeline.tokenise(spark, cleaned, "").filter("n_tokens = 0"), "doc_id"
    ) == {(7,): 1}
