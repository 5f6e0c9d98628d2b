"""Tests for k-d tree sharding."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq

from gableworks.llm.jobs import shard_documents
from gableworks.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    row_multiset,
    edge_case_texts,
    random_text,
    table,
)


def get_shard_sizes(rows):
    """Return the size of each shard in bytes, asserting that its slots are contiguous from zero."""
    slots, shard_sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return shard_sizes


def test_shards_are_balanced_and_duplicates_are_colocated(spark, corpus_dir, documents):
    rows = shard_documents(spark, corpus_dir).collect()
    texts = {doc["doc_id"]: (doc["text"] or "").encode() for doc in documents}
    assert sorted(
        (r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in rows
    ) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )
    shard_sizes = get_shard_sizes(rows)
    group_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        group_sizes[texts[row.doc_id]] += row.size
        shards_by_text[texts[row.doc_id]].add(row.shard)
    mean_size = shard_sizes.total() / 24
    assert sorted(shard_sizes) == list(range(24))
    assert all(
        abs(size - mean_size) <= max(group_sizes.values())
        for size in shard_sizes.values()
    )
    assert all(
        len(shards_by_text[text]) == 1
        for text, size in group_sizes.items()
        if size <= mean_size
    )


def test_leaves_are_compact_and_match_target_bytes(spark):
    grid = spark.range(256).selectExpr(
        "id AS doc_id", "lpad(id, 12) AS text", "id % 16 AS x", "id DIV 16 * 1e6 AS y"
    )
    rows = assign_shards(grid, ["x", "y"], target_bytes=16 * 20).collect()
    assert get_shard_sizes(rows) == dict.fromkeys(range(16), 16 * 20)
    assert (
        len({(row.shard, row.doc_id % 16 // 4, row.doc_id // 64) for row in rows}) == 16
    )


def reference_tree_shards(
    points, first_shard, n_leaves, byte_offset, shard_bytes, extents
):
    """Recursively split ``(id, size, coordinates)`` points and return a mapping from id to shard."""
    if n_leaves == 1:
        return {point[0]: first_shard for point in points}
    widths = [
        (max(values) - min(values)) / extent
        for *values, extent in zip(*(p[2] for p in points), extents)
    ]
    points, n_left = (
        sorted(points, key=lambda point: point[2][widths.index(max(widths))]),
        n_leaves // 2,
    )
    starts = list(accumulate((point[1] for point in points), initial=byte_offset))
    split = sum(
        start + point[1] / 2 < (first_shard + n_left) * shard_bytes
        for start, point in zip(starts, points)
    )
    left = reference_tree_shards(
        points[:split], first_shard, n_left, byte_offset, shard_bytes, extents
    )
    return left | reference_tree_shards(
        points[split:],
        first_shard + n_left,
        n_leaves - n_left,
        starts[split],
        shard_bytes,
        extents,
    )


def test_shards_match_reference_kd_tree(spark):
    rng = random.Random(0)
    rows = [
        (n, random_text(n, 3 + n % 40), rng.gauss(0, 1), rng.expovariate(0.01))
        for n in range(400)
    ]
    points = [
        (doc_id, len(text) + 8, coordinates) for doc_id, text, *coordinates in rows
    ]
    extents = [
        max(values) - min(values) for values in zip(*(point[2] for point in points))
    ]
    expected = reference_tree_shards(
        points, 0, 7, 0, sum(point[1] for point in points) / 7, extents
    )
    assignment = assign_shards(
        spark.createDataFrame(rows, ["doc_id", "text", "x", "y"]),
        ["x", "y"],
        n_shards=7,
    )
    assert row_multiset(assignment, "doc_id", "shard") == Counter(expected.items())


def test_duplicate_group_spans_consecutive_shards_only_when_oversized(spark):
    rows = [
        (n, random_text(max(n, 200), 10)[:30], "en", f"source {n % 9}")
        for n in range(600)
    ]
    assignment = assign_shards(
        table(spark, rows), ["lang", "source"], n_shards=7
    ).collect()
    shard_sizes = get_shard_sizes(assignment)
    assert (
        len(shard_sizes) == 7
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 2 * 38
    )
    assert {row.shard for row in assignment if row.doc_id <= 200} == {0, 1, 2}
    assignment = assign_shards(table(spark, rows[140:]), ["lang", "source"], n_shards=7)
    assert len(row_multiset(assignment.filter("doc_id <= 200"), "shard")) == 1


def test_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    docs = table(spark, edge_case_texts(), clashing=True).selectExpr(
        "*", "if(doc_id > 0, double('NaN'), doc_id) AS x"
    )
    assignment = assign_shards(docs, ["lang", "x"], n_shards=3)
    assert get_shard_sizes(assignment.collect()).total() == sum(
        len((text or "").encode()) + 8 for _, text in edge_case_texts()
    )
    write_shards(docs, assignment, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert row_multiset(written, "doc_id", "text") == Counter(edge_case_texts())
    assert row_multiset(written, "doc_id", "shard") == row_multiset(
        assignment, "doc_id", "shard"
    )
    assert_extra_columns_preserved(written, replaced=["shard"])


def test_shard_is_written_by_multiple_tasks_in_slot_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = table(session, [(n % 50, random_text(n, 10)) for n in range(200)])
    assignment = assign_shards(docs, ["text"], n_shards=2)
    write_shards(docs, assignment, str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        checksums = [
            zlib.crc32(text.encode())
            for file in files
            for text in pq.read_table(file)["text"].to_pylist()
        ]
        expected_rows = assignment.filter(f"shard = {shard}").orderBy("slot").collect()
        assert len(files) > 1 and checksums == [row.text_crc32 for row in expected_rows]


def test_empty_input(spark):
    assert assign_shards(table(spark, []), ["lang"], n_shards=2).collect() == []
