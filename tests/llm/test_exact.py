"""Tests for exact deduplication using content-defined chunking."""

import hashlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from gableworks.llm.arrays import as_ragged_bytes
from gableworks.llm.exact import split_into_chunks, drop_duplicates, find_duplicates
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    row_multiset,
    lower_ascii,
    edge_case_texts,
    random_text,
    table,
)


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower_ascii(text)].append(doc_id)
    results = Counter()
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        results.update(
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )
    return results


@pytest.mark.parametrize(("chunk_bytes", "hash_bits"), [(1024, 64), (32, 2)])
def test_duplicate_groups_are_exact_despite_hash_collisions(
    spark, chunk_bytes, hash_bits
):
    first = random_text(1, 900)
    second = random_text(2, 900)
    texts = [
        first + second,
        second + first,
        (first + second).upper(),
        first + second + " ",
        "é",
        "É",
        *"abcdefgh",
    ]
    rows = [*enumerate(texts + [first] * 50), *edge_case_texts()]
    result = find_duplicates(
        table(spark, rows, clashing=True), chunk_bytes=chunk_bytes, hash_bits=hash_bits
    )
    assert row_multiset(result.drop("doc"), "*") == brute_force(rows)


def test_chunking_is_lossless_and_stable_under_insertion():
    text = random_text("chunks", 5000)
    texts = [text, None, "put in front " + text, "a" * 5000]
    chunks = split_into_chunks(as_ragged_bytes(pa.array(texts)), 256).to_pylist()
    assert [b"".join(parts).decode() for parts in chunks] == [
        text or "" for text in texts
    ]
    assert all(64 <= len(part) <= 1024 for parts in chunks for part in parts[:-1])
    assert len(set(chunks[0]) - set(chunks[2])) <= 2 < len(chunks[0]) / 20


def test_drop_duplicates_keeps_one_row_per_text(spark):
    rows = [(1, "Same"), (2, "same"), (2, "same"), (None, "own"), (3, None), (4, "")]
    deduplicated = drop_duplicates(table(spark, rows, clashing=True), ignore_case=False)
    assert row_multiset(deduplicated, "doc_id", "text") == Counter(
        [(1, "Same"), (2, "same"), (None, "own"), (4, "")]
    )
    assert_extra_columns_preserved(deduplicated)


def test_drop_duplicates_handles_empty_input(spark):
    assert drop_duplicates(table(spark, [])).collect() == []
