"""Tests for substring deduplication against brute-force k-gram counting."""

import random
from collections import Counter

import pytest

from gableworks.llm import counting
from gableworks.llm.substrings import find_duplicate_spans, remove_repeats
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    row_multiset,
    apply_random_edits,
    edge_case_texts,
    random_text,
    table,
    split_words,
)


def brute_force(rows, k):
    counts = Counter()
    for words in (split_words(text) for _, text in set(rows)):
        counts.update(tuple(words[pos : pos + k]) for pos in range(len(words) - k + 1))
    results = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            pos
            for pos in range(len(words) - k + 1)
            if counts[tuple(words[pos : pos + k])] > 1
        ]
        removed_positions = {start + offset for start in starts for offset in range(k)}
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id, cleaned_text, len(words), len(removed_positions)] += 1
    return results


def summarize_result(cleaned):
    rows = cleaned.collect()
    assert all(
        sum(span.n_words for span in row.removed) == row.n_removed for row in rows
    )
    return Counter(
        (row.doc_id, " ".join(split_words(row.text)), row.n_words, row.n_removed)
        for row in rows
    )


def test_removes_duplicate_spans_at_any_position(spark):
    passage = random_text("passage", 80)
    at_threshold = random_text("exactly", 35)
    below_threshold = random_text("nearly", 34)
    rows = [
        (
            n,
            f"{random_text(n, n)} {apply_random_edits(passage, n, n % 3)}\n{random_text(-n, 20)}",
        )
        for n in range(30)
    ]
    rows += [
        (40, f"a {at_threshold} b {below_threshold} c"),
        (41, f"{below_threshold}\t{at_threshold.replace(' ', ' \r\n')}"),
    ]
    rows += [
        (42, f"{random_text('self', 40)} between {random_text('self', 40)}"),
        (43, passage.upper()),
        *edge_case_texts(),
    ]
    cleaned = remove_repeats(table(spark, rows, clashing=True), k=35)
    assert summarize_result(cleaned) == brute_force(rows, 35)
    assert not row_multiset(
        cleaned.filter("n_removed = 0"), "doc_id", "text"
    ) - Counter(rows)
    assert_extra_columns_preserved(cleaned, ["n_words"])


@pytest.mark.parametrize("k", [2, 11])
def test_graph_with_branches_and_cycles_matches_brute_force(spark, k):
    rng = random.Random(k)
    alphabet = "ab" if k > 2 else [f"w{n}" for n in range(60)]
    rows = [
        (n, " ".join(rng.choices(alphabet, k=rng.randrange(60)))) for n in range(60)
    ]
    assert summarize_result(remove_repeats(table(spark, rows), k)) == brute_force(
        rows, k
    )


def test_verification_rejects_false_positives_from_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(counting, "_slots", lambda hashes, n_buckets: hashes & 0x3FF)
    rows = [
        (n, f"{random_text(n, 60)} {random_text(n % 4, 9)} {random_text(-n, 30)}")
        for n in range(4, 16)
    ]
    assert summarize_result(remove_repeats(table(spark, rows), k=6)) == brute_force(
        rows, 6
    )


def test_nonbranching_path_forms_single_unitig(spark):
    passage = random_text("passage", 500)
    rows = [(1, f"one {passage} end"), (2, f"two words {passage}")]
    spans = find_duplicate_spans(table(spark, rows), k=35)
    assert row_multiset(spans, "doc_id", "start", "n_words") == Counter(
        [(1, 1, 500), (2, 2, 500)]
    )
    assert len(row_multiset(spans, "digest")) == 1


def test_empty_input(spark):
    assert remove_repeats(table(spark, [])).collect() == []
