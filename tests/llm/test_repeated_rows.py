"""Tests for skewed tables in which most rows are duplicates with the same id and text."""

from collections import Counter

import pyarrow as pa

from gableworks.llm.arrays import word_hashes
from gableworks.llm.corpus import DOC_KEY_EXPR, replicate_rows
from gableworks.llm.counting import with_corpus_counts
from gableworks.llm.exact import find_duplicates
from gableworks.llm.jaccard import find_near_duplicates
from gableworks.llm.mixing import apply_mix, plan_mix, weights_by_name
from gableworks.llm.substrings import find_duplicate_spans
from tests.llm import test_exact
from tests.llm.corpora import row_multiset, random_text, table

N_DUPLICATES = 5000
DUPLICATED_TEXT = random_text("story", 100)
ROWS = (
    [(None, DUPLICATED_TEXT)] * N_DUPLICATES
    + [(1, f"{DUPLICATED_TEXT} again")] * 2
    + [(2, random_text("other", 100))]
)


def test_replicated_rows_are_numbered_consecutively_across_partitions(spark):
    counts = (0, 1, 4, 5, 203)
    doc_keys = table(spark, [(count, "text") for count in counts]).selectExpr(
        DOC_KEY_EXPR, "doc_id"
    )
    replicated = (
        replicate_rows(doc_keys, "doc_id", run_rows=4)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted((row.doc_id, row.repeat) for row in replicated) == [
        (n, i) for n in counts for i in range(n)
    ]
    assert len({row.task for row in replicated if row.doc_id == 203}) > 1


def test_duplicate_rows_are_collapsed_in_blocks_but_fully_counted(spark):
    def build_counts_table(block, ngrams, counts):
        return pa.table({"n_rows": block["n_rows"], "count": counts.astype("int64")})

    docs = table(spark, [(None, "word")] * 1000 + [(1, "word")] * 2 + [(2, "other")])
    result = with_corpus_counts(
        docs,
        word_hashes,
        build_counts_table,
        "n_rows bigint, count bigint",
        block_bytes=64,
    )
    assert row_multiset(result, "*") == Counter([(1000, 1002), (2, 1002), (1, 1)])


def test_large_corpus_uses_more_partitions_than_session_default(spark, monkeypatch):
    monkeypatch.setattr("gableworks.llm.counting.TASK_BYTES", 200)
    docs = table(spark, [(n, "word") for n in range(400)])
    result = with_corpus_counts(
        docs,
        word_hashes,
        lambda *args: pa.table({"n": args[2].astype("int64")}),
        "n bigint",
    )
    assert (
        row_multiset(result, "n") == {(400,): 400}
        and result.rdd.getNumPartitions() == 40
    )


def test_exact_deduplication_reports_every_duplicate_row(spark):
    assert row_multiset(
        find_duplicates(table(spark, ROWS)).drop("doc"), "*"
    ) == test_exact.brute_force(ROWS)


def test_near_deduplication_links_every_duplicate_row(spark):
    result = find_near_duplicates(table(spark, ROWS), count_links=True)
    expected = {
        (None, 1, N_DUPLICATES + 1): N_DUPLICATES,
        (1, 1, N_DUPLICATES + 1): 2,
        (2, 2, 0): 1,
    }
    assert row_multiset(result, "doc_id", "component_id", "n_links") == expected


def test_duplicate_spans_are_reported_once_per_distinct_row(spark):
    spans = find_duplicate_spans(table(spark, ROWS))
    assert row_multiset(spans, "doc_id", "start", "n_words") == Counter(
        [(None, 0, 100), (1, 0, 100)]
    )


def test_mix_includes_every_duplicate_row(spark):
    docs = table(spark, ROWS)
    mixed = apply_mix(
        docs, plan_mix(docs, weights_by_name({}, others=1), total_share=2, max_epochs=2)
    )
    assert row_multiset(mixed, "doc_id", "text") == Counter(ROWS * 2)
