"""Tests for mixing sources according to target weights."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from gableworks.llm.jobs import mix_sources, plan_training_mix
from gableworks.llm.mixing import apply_mix, plan_mix, weights_by_name
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    row_multiset,
    edge_case_texts,
    random_text,
    table,
    split_words,
)


def reference_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    budget, targets = Fraction(3, 2) * sum(sizes.values()), {}
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name, share in shares.items() if share > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name], budget = 2 * sizes[name], budget - 2 * sizes[name]
            del weights[name]


def assert_matches_reference_mix(rows, docs):
    assert Counter((r.doc_id, r.size, r.source) for r in rows) == Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, _, source in docs
    )
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows, epochs = by_source[source], target // max(sizes[source], 1)
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 2)}


def test_corpus_mix_meets_source_targets(spark, corpus_dir, documents):
    docs = [(doc["doc_id"], doc["text"], None, doc["source"]) for doc in documents]
    assert_matches_reference_mix(mix_sources(spark, corpus_dir).collect(), docs)


def test_edge_case_mix_is_order_independent_and_matches_plan(spark):
    sources = cycle([None, "", "Z", "a", "\uffff", "🙂", "é"])
    rows = [(*row, None, source) for row, source in zip(edge_case_texts(), sources)]
    rows += [(n, random_text(n, 400), None, "hot") for n in range(200)] + [
        (300, None, None, "silent")
    ] * 2
    rows += [(301, "said twice", None, "a")] * 2
    docs = table(spark, rows, clashing=True)
    plan = plan_training_mix(docs)
    assert_matches_reference_mix(plan.collect(), rows)
    reordered_plan = plan_training_mix(table(spark, rows[::-1]).repartition(5))
    assert row_multiset(reordered_plan, "doc", "source", "copies") == row_multiset(
        plan, "doc", "source", "copies"
    )
    mixed = apply_mix(docs, plan)
    expected = Counter(
        (row.doc_id, row.source) for row in plan.collect() for _ in range(row.copies)
    )
    assert row_multiset(mixed, "doc_id", "source") == expected
    assert_extra_columns_preserved(mixed, ["epoch"])


def test_sampling_is_proportional_to_quality(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "'word' AS text", "if(id < 36000, 'web', 'junk') AS source"
    )
    quality = F.expr("array(1, 4, NULL, double('NaN'))[doc_id % 4]")
    plan = plan_mix(
        docs, weights_by_name({"web": 1}), total_share=0.05, quality=quality
    )
    sampled = Counter(
        (row.source, row.doc_id % 4) for row in plan.filter("copies = 1").collect()
    )
    assert sampled.keys() == {("web", 0), ("web", 1)} and sampled.total() == 2000
    assert 3.2 < sampled["web", 1] / sampled["web", 0] < 4.4


def test_empty_input(spark):
    docs = table(spark, [])
    assert apply_mix(docs, plan_training_mix(docs)).collect() == []


def test_sample_matches_reference_sort_by_sampling_key(spark):
    docs = table(
        spark, [(n, random_text(n, 5 + n % 50), None, "ab"[n % 2]) for n in range(300)]
    )
    weight_fn = weights_by_name({"a": 1, "b": 3})
    quality = 1 + F.col("doc_id") % 7
    plan = {
        row.doc_id: row
        for row in plan_mix(docs, weight_fn, 1.1, 2, quality=quality, seed=5).collect()
    }
    hashes = dict(
        docs.selectExpr("doc_id", "xxhash64(doc_id, xxhash64(text), 5)").collect()
    )
    keys = {
        doc_id: -math.log((doc_hash % 2**64 + 0.5) / 2**64) / (1 + doc_id % 7)
        for doc_id, doc_hash in hashes.items()
    }
    for source in "ab":
        rows = [
            plan[doc_id]
            for doc_id in sorted(keys, key=keys.get)
            if plan[doc_id].source == source
        ]
        epochs, remainder = divmod(rows[0].target, rows[0].source_size)
        n_sampled = min(
            range(len(rows) + 1),
            key=lambda count: abs(sum(row.size for row in rows[:count]) - remainder),
        )
        assert [row.copies for row in rows] == [
            epochs + (i < n_sampled) for i in range(len(rows))
        ]
