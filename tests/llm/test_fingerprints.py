"""Tests for closed syncmer fingerprints."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from gableworks.llm.arrays import mix64
from gableworks.llm.fingerprints import extract_anchors, fingerprint, match
from tests.llm.corpora import apply_random_edits, edge_case_texts, random_text, table


def closed_syncmers(data, k, s):
    smers = [
        int.from_bytes(data[i : i + s].rjust(8, b"\0"), "little")
        for i in range(len(data) - s + 1)
    ]
    smer_hashes = mix64(np.array(smers, np.uint64)).tolist()
    windows = (smer_hashes[i : i + k - s + 1] for i in range(len(data) - k + 1))
    return [
        (i, k)
        for i, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]


@pytest.mark.parametrize(("k", "s"), [(40, 6), (9, 8), (12, 2)])
def test_anchors_match_closed_syncmers_of_full_text(spark, k, s):
    docs = table(spark, edge_case_texts(), clashing=True)
    rows = docs.select("text", extract_anchors(fingerprint("text", k, s))).collect()
    assert len(rows) == len(edge_case_texts())
    kmer_hash_pairs = set()
    for text, anchors in rows:
        data = (text or "").encode()
        assert [(a.start, a.length) for a in anchors] == (
            closed_syncmers(data, k, s) or [(0, len(data))]
        )
        assert all(b.start - a.start <= k - s for a, b in pairwise(anchors))
        kmer_hash_pairs |= {
            (data[a.start : a.start + a.length], a.hash) for a in anchors
        }
    assert (
        len(kmer_hash_pairs)
        == len(dict(kmer_hash_pairs))
        == len({hash_value for _, hash_value in kmer_hash_pairs})
    )


def test_match_finds_moved_passage_and_scores_similarity(spark):
    passage = random_text(1, 200)
    prefix = random_text(2, 50)
    other_prefix = random_text(3, 120)
    pairs = [
        (prefix + passage, other_prefix + passage + prefix[::-1]),
        (passage, passage),
        ("ha" * 500, "ha" * 500),
        (None, ""),
        (passage, other_prefix),
        ("short", None),
        (passage, passage * 2),
    ]
    df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    moved_result, *other_results = (
        row[0] for row in df.select(match(fingerprint("a"), fingerprint("b"))).collect()
    )
    (matched_passage,) = moved_result.passages
    assert matched_passage.other_start - matched_passage.start == len(
        other_prefix
    ) - len(prefix)
    assert len(passage) - 2 * 34 <= matched_passage.length <= len(passage)
    assert [row.likeness for row in other_results] == [
        1,
        1,
        1,
        0,
        0,
        pytest.approx(0.5, abs=0.03),
    ]


def test_similarity_equals_jaccard_of_syncmer_multisets(spark):
    base_text = random_text("story", 150)
    texts = [
        base_text,
        apply_random_edits(base_text, 1, 3),
        apply_random_edits(base_text, 2, 20),
        base_text[:500] + random_text(3, 40),
        base_text * 3,
        "ab" * 90,
        None,
    ]
    multisets = {}
    for text in texts:
        data = (text or "").encode()
        multisets[text] = Counter(
            data[start : start + length]
            for start, length in closed_syncmers(data, 40, 6) or [(0, len(data))]
        )
    pairs = spark.createDataFrame(product(texts, texts), "a string, b string")
    for a, b, result in pairs.select(
        "a", "b", match(fingerprint("a"), fingerprint("b"))
    ).collect():
        assert (
            result.likeness
            == (multisets[a] & multisets[b]).total()
            / (multisets[a] | multisets[b]).total()
        )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        table(spark, [])
        .select(match(fingerprint("text"), fingerprint("text")))
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="syncmers"):
        fingerprint("text", k=6, s=6)
