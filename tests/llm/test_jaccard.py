"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from gableworks.llm import jaccard
from gableworks.llm.jaccard import drop_near_duplicates, find_near_duplicates
from gableworks.llm.jobs import group_near_duplicates
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    row_multiset,
    apply_random_edits,
    lower_ascii,
    edge_case_texts,
    random_text,
    table,
    split_words,
)


def brute_force(rows, width, threshold):
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each row."""
    shingle_sets = []
    for words in (split_words(lower_ascii(text)) for _, text in rows):
        shingle_sets.append(
            {
                " ".join(words[pos : pos + width])
                for pos in range(max(len(words) - width + 1, bool(words)))
            }
        )
    min_similarity = Fraction(str(threshold))
    links = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j
            and (n := len(a & b))
            and n >= min_similarity * (len(a) + len(b) - n)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    results = []
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier := {j for node in frontier for j in links[node]} - visited:
            visited |= frontier
        ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        results.append(
            (doc_id, len(shingle_sets[i]), min(ids, default=None), len(links[i]))
        )
    return results


def near_duplicate_corpus():
    """Build a corpus with a near-duplicate cluster, an edit chain, templated pages and pairs around the threshold."""
    base_text = random_text("crowd", 150)
    template = random_text("template", 100)
    chain = [random_text("chain", 120)]
    texts = [apply_random_edits(base_text, n, n % 6) for n in range(90)]
    for n in range(25):
        chain.append(apply_random_edits(chain[-1], n, 2))
    texts += chain + [f"{template} {random_text(n, n % 20)}" for n in range(40)]
    texts += [
        f"{random_text('form', 40)} filled{n} {random_text('in', 12)}" for n in range(6)
    ]
    for n_words in (83, 84, 87, 88, 103, 104):
        words = [f"w{n_words}.{n}" for n in range(104)]
        texts += [
            " ".join(words[:n_words]),
            " ".join(words[: 104 if n_words < 85 else 103]).upper(),
        ]
    return [(n * 37 % 1009, text) for n, text in enumerate(texts)] + edge_case_texts()


def test_corpus_matches_brute_force(spark, corpus_dir, documents):
    expected = brute_force([(doc["doc_id"], doc["text"]) for doc in documents], 4, 0.85)
    assert row_multiset(group_near_duplicates(spark, corpus_dir), "*") == Counter(
        row[:3] for row in expected
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"), [(4, 0.85, 1024), (5, 0.8, 4), (2, 0.5, 1)]
)
def test_components_are_independent_of_block_size(spark, width, threshold, block_rows):
    rows = near_duplicate_corpus()
    result = find_near_duplicates(
        table(spark, rows, clashing=True), width, threshold, block_rows=block_rows
    )
    expected = Counter(row[:3] for row in brute_force(rows, width, threshold))
    assert row_multiset(result, "doc_id", "n_shingles", "component_id") == expected


def test_every_link_is_counted_once(spark):
    rows = near_duplicate_corpus()
    result = find_near_duplicates(
        table(spark, rows), 4, 0.85, count_links=True, block_rows=8
    )
    assert row_multiset(
        result, "doc_id", "n_shingles", "component_id", "n_links"
    ) == Counter(brute_force(rows, 4, 0.85))


def measure_tile_workload(spark, monkeypatch, n_pages):
    """Return the row and tile counts of each pass, for pages of five paragraphs sampled from a pool of 300."""
    rng = random.Random(0)
    pool = [random_text(n, 60) for n in range(300)]
    workload = []
    original_multiply = jaccard._multiply
    pages = {
        frozenset(page): page for page in (rng.sample(pool, 5) for _ in range(n_pages))
    }

    def multiply_spy(tile_rows, min_similarity):
        workload.append(
            tile_rows.selectExpr(
                "count(*)", "count(DISTINCT array_sort(array(block, other)))"
            ).first()
        )
        return original_multiply(tile_rows, min_similarity)

    with monkeypatch.context() as patch:
        patch.setattr(jaccard, "_multiply", multiply_spy)
        result = find_near_duplicates(
            table(spark, enumerate(map("\n".join, pages.values()))), 4, 0.85
        )
    assert result.filter("component_id != doc_id").isEmpty()
    return workload


def test_pages_with_shared_paragraphs_are_packed_into_few_tiles(spark, monkeypatch):
    (first_pass_rows, _), (n_rows, n_tiles) = measure_tile_workload(
        spark, monkeypatch, 4000
    )
    assert n_tiles <= 10 and n_rows <= 40 and first_pass_rows <= 2 * 4000


def test_finds_all_links_between_pages_with_shared_paragraphs(spark):
    rng = random.Random(1)
    pool = [random_text(n, 8 + 11 * n) for n in range(12)]
    rows = [(n, "\n".join(rng.sample(pool, rng.randint(1, 9)))) for n in range(400)]
    result = find_near_duplicates(
        table(spark, rows), 4, 0.85, count_links=True, block_rows=16
    )
    assert row_multiset(
        result, "doc_id", "n_shingles", "component_id", "n_links"
    ) == Counter(brute_force(rows, 4, 0.85))


def test_keeps_one_row_per_component(spark):
    text = random_text("story", 200)
    rows = [
        (None, text),
        (5, apply_random_edits(text, 1, 1)),
        (3, text),
        (3, text),
        (8, None),
        (9, None),
        (1, "alone"),
    ]
    deduplicated = drop_near_duplicates(table(spark, rows, clashing=True))
    assert row_multiset(deduplicated, "doc_id", "text") == Counter(
        [(3, text), (8, None), (9, None), (1, "alone")]
    )
    assert_extra_columns_preserved(deduplicated)


def test_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
