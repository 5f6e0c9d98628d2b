"""Exact Jaccard similarity self-join on word shingles, using blocked multiplication of the incidence matrix.

With one row per document and one column per shingle, intersection sizes are the matrix times its transpose.
Size and prefix filtering (Bayardo et al. 2007; Xiao et al. 2008) determine which parts of that product
can contain a link (a pair that meets the threshold), and only those parts are computed:

1. Drop columns with a single entry, which add no overlap, and rows with too few remaining entries to link.
2. Deduplicate rows that are now identical, such as those of exact duplicates, into one *pattern*.
3. Pack patterns into blocks of bounded size, co-locating similar ones. A *tile* is the product of two
   blocks. A row is sent to a tile only if it shares one of its rarest columns with a row of the other block
   that passes the size and bitmap filters, so texts that merely share a passage are never multiplied.
4. Return a spanning forest of each tile's links instead of all pairs, then merge the forests.

An initial linear pass over small tiles connects most of each near-duplicate group, so those rows need
not be compared again. This is only an optimisation and does not affect the result.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gableworks.kernels.grids import least_connected
from gableworks.llm.arrays import RaggedArray, ngram_hashes, mix64, word_hashes
from gableworks.llm.bitmaps import may_be_within_distance, parity_bitmap
from gableworks.llm.corpus import (
    DOC_KEY_TYPE,
    replicate_rows,
    store,
    unwrap_rows,
    wrap_rows,
)
from gableworks.llm.counting import with_corpus_counts
from gableworks.llm.offsets import with_offset
from gableworks.llm.sparse import count_overlaps
from gableworks.operators.components import connected_components
from gableworks.operators.frames import (
    derive,
    top_n_per_key,
    repartition_by_keys,
    union_by_name,
    summarise,
)
from gableworks.sources.workspace import with_temp_table_cleanup

BLOCK_ROWS = 1024
# Rows with more entries than this count as multiple rows, which bounds both entries and rows per block.
_ROW_ENTRIES = 512
_SAMPLE_GROUPS_PER_BLOCK = 16
_PANEL_KEYS = ("crowd", "low", "high")


def _build_shingle_matrix(docs: DataFrame, width: int, least: Fraction) -> DataFrame:
    """Build the sparse incidence matrix, with ``n_rows`` and the shingle set ``size`` for each ``doc``.

    Documents that can link also get a ``pattern``, ``family``, ``columns`` and ``bitmap``.
    The high bits of a column id hold its log frequency, so ascending order puts the rarest first.
    The family is a MinHash of the more frequent columns; it only determines which rows share a block.
    """

    def hash_shingles(texts: pa.Array) -> RaggedArray:
        return ngram_hashes(
            word_hashes(pc.ascii_lower(texts)), width, keep_short=True
        ).as_sets()

    def build_rows(
        batch: pa.RecordBatch, shingle_sets: RaggedArray, counts: np.ndarray
    ) -> pa.Table:
        sizes = shingle_sets.sizes
        min_overlap = np.maximum(-(-sizes * least.numerator // least.denominator), 1)
        is_candidate = shingle_sets.select(counts > 1).sizes >= min_overlap
        keep_mask = (counts > 1) & np.repeat(is_candidate, sizes)
        shared = shingle_sets.select(keep_mask)
        log_freq = (2 * np.log2(counts[keep_mask])).astype(np.int64)
        columns = RaggedArray(
            log_freq << 56 | (shared.values >> 8).astype(np.int64), shared.bounds
        ).as_sets()
        patterns = [None] * len(sizes)
        minhashes = np.zeros(len(sizes), np.uint64)
        column_ids = columns.lists()
        bitmaps = [None] * len(sizes)
        for row in np.flatnonzero(is_candidate):
            bitmaps[row] = parity_bitmap(column_ids[row])
            patterns[row] = hashlib.sha256(
                sizes[row].tobytes() + column_ids[row].tobytes()
            ).digest()[:16]
            minhashes[row] = mix64(
                column_ids[row][-min_overlap[row] :].view(np.uint64)
            ).min()
        return pa.table(
            {
                "doc": batch["doc"],
                "n_rows": batch["n_rows"],
                "size": sizes,
                "pattern": pa.array(patterns, pa.binary()),
                "family": minhashes.view(np.int64),
                "columns": columns.to_lists(),
                "bitmap": pa.array(bitmaps, pa.binary()),
            }
        )

    pattern_schema = (
        "pattern binary, family bigint, columns array<bigint>, bitmap binary"
    )
    return with_corpus_counts(
        docs,
        hash_shingles,
        build_rows,
        f"doc {DOC_KEY_TYPE}, n_rows bigint, size bigint, {pattern_schema}",
    )


def _assign_pattern_blocks(matrix: DataFrame, block_rows: int) -> DataFrame:
    """Return one row per pattern, with its ``n_docs`` and assigned ``block``.

    ``load`` is the number of blocks its family fills, and ``centre`` is the family's pattern with the highest
    fraction of shared shingles. Families are packed contiguously, ordered by their rarest column, so that
    blocks are full even when families are small.
    """
    candidates = matrix.filter("pattern IS NOT NULL")
    patterns = summarise(
        candidates,
        ["pattern", "family"],
        n_docs="sum(n_rows)",
        n_entries="max(size(columns))",
        shared="max(size(columns) / size)",
        rarest="max(columns[0])",
    )
    patterns = store(patterns, "patterns")
    families = summarise(
        patterns,
        ["family"],
        weight=f"sum(greatest(n_entries, {_ROW_ENTRIES}))",
        rarest="min(rarest)",
        centre="if(count(*) > 1, max(struct(shared, rarest, pattern)).pattern, NULL)",
    )
    families = store(
        with_offset(families, [], ["rarest", "family"], "weight").drop("rarest"),
        "families",
    )
    rows = top_n_per_key(
        candidates.select("pattern", "size", "columns", "bitmap"), ["pattern"], "size"
    )
    rows = rows.join(
        patterns.drop("shared", "rarest").join(families, "family"), "pattern"
    )
    capacity = _ROW_ENTRIES * block_rows
    block_expr = f"(offset + pmod(xxhash64(pattern), weight)) DIV {capacity}"
    return derive(rows, block=block_expr, load=f"weight / {capacity}").drop(
        "offset", "weight"
    )


def _multiply(tile_assignments: DataFrame, least: Fraction) -> DataFrame:
    """Group rows into tiles by their ``block`` and ``other`` block, and compute each tile's product.

    Returns one row per tile and linked pattern ``a``, with the root pattern ``b`` of its component in
    that tile and ``n_links``, the number of documents with other patterns that it links to.
    """

    def multiply_tile(tile: pa.Table) -> pa.Table:
        block = tile["block"].to_numpy()
        other = tile["other"].to_numpy()
        left = np.flatnonzero(block <= other)
        right = np.flatnonzero(block >= other)
        columns = tile["columns"].combine_chunks()
        sizes = tile["size"].to_numpy()
        intersection = count_overlaps(
            *(RaggedArray.from_arrow(columns.take(side)) for side in (left, right))
        )
        union = sizes[left, None] + sizes[right] - intersection
        src, dst = np.nonzero(
            intersection * least.denominator >= union * least.numerator
        )
        src, dst = left[src], right[dst]
        dedup_mask = (src < dst) | (block[0] != other[0])
        src = src[dedup_mask]
        dst = dst[dedup_mask]
        n_docs = tile["n_docs"].to_numpy()
        endpoints = np.concatenate([src, dst])
        neighbours = np.concatenate([dst, src])
        n_links = np.bincount(endpoints, n_docs[neighbours], len(tile)).astype(np.int64)
        roots = tile["pattern"].take(least_connected(len(tile), src, dst))
        return pa.table({"a": tile["pattern"], "b": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    rows = tile_assignments.select(
        "block", "other", "pattern", "size", "n_docs", "columns"
    )
    tiles = derive(
        rows, low="least(block, other)", high="greatest(block, other)"
    ).groupBy("low", "high")
    return tiles.applyInArrow(multiply_tile, "a binary, b binary, n_links bigint")


def _salt_by_block(df: DataFrame, key: str, facts: DataFrame) -> DataFrame:
    """Replicate each row of ``facts`` for every block of ``df`` containing its ``key``, to salt a join on that key."""
    return df.select(key, "block").distinct().join(facts, key)


def _build_candidate_buckets(patterns: DataFrame, least: Fraction) -> DataFrame:
    """Assign each ``pattern`` to candidate buckets (``crowd``). Linked rows from different groups share a bucket.

    The overlap of two rows is at most the number of columns from their first shared column onwards.
    This bounds the size of the other row (``reach``), so only a short prefix of each row needs indexing.
    Columns whose rows have the same minimum and maximum ``group``, as is typical within one passage,
    are merged into one bucket to avoid comparing the same rows once per column.
    """
    num, denom = least.numerator, least.denominator
    prefix_expr = f"slice(columns, 1, int(n_entries - (size * {num} + {denom - 1}) DIV {denom} + 1))"
    max_size_expr = (
        f"bigint(n_entries - position) * {num + denom} DIV {num} - size AS reach"
    )
    entries = patterns.selectExpr(
        "*", f"posexplode({prefix_expr}) AS (position, shingle)"
    )
    entries = entries.selectExpr("pattern", "block", "group", "shingle", max_size_expr)
    block_ranges = store(
        summarise(entries, ["shingle", "block"], low="min(group)", high="max(group)"),
        "cells",
    )
    shingle_ranges = summarise(
        block_ranges, ["shingle"], low="min(low)", high="max(high)"
    ).filter("low != high")
    buckets = _salt_by_block(
        block_ranges,
        "shingle",
        shingle_ranges.selectExpr("shingle", "xxhash64(low, high) AS crowd"),
    )
    entries = entries.join(store(buckets, "crowds"), ["shingle", "block"])
    return summarise(
        entries, ["crowd", "pattern", "block", "group"], reach="max(reach)"
    )


def _split_into_panels(members: DataFrame, rows_per_part: int) -> DataFrame:
    """Split each bucket into parts of about ``rows_per_part`` rows, emitting each row per ``other`` part to compare.

    Rows in a bucket's largest group are already connected. They are assigned to its last parts,
    which are not compared with each other.
    """
    group_counts = summarise(members, ["crowd", "group"], n="count(*)")
    bucket_stats = summarise(
        group_counts,
        ["crowd"],
        largest="max(struct(n, group)).group",
        n_loose=f"ceil((sum(n) - max(n)) / {rows_per_part})",
        n_settled=f"ceil(max(n) / {rows_per_part})",
    )
    rows = members.join(
        _salt_by_block(members, "crowd", bucket_stats), ["crowd", "block"]
    )
    part_expr = "if(group = largest, n_loose + pmod(xxhash64(pattern), n_settled), pmod(xxhash64(pattern), n_loose))"
    other_parts_expr = "sequence(0, n_loose + if(group = largest, 0, n_settled) - 1)"
    return rows.selectExpr(
        *members.columns,
        f"{part_expr} AS part",
        f"explode({other_parts_expr}) AS other",
    )


def _find_candidate_blocks(
    patterns: DataFrame, members: DataFrame, least: Fraction, block_rows: int
) -> DataFrame:
    """Return the ``other`` blocks that each ``pattern`` must be multiplied with.

    Pairs of bucket ``members`` are filtered by size and by bitmap, which is much smaller than the column list.
    """
    num, denom = least.numerator, least.denominator

    def filter_candidates(panel: pa.Table) -> pa.Table:
        part, other, block, group, size, max_size, n_entries = (
            panel[name].to_numpy()
            for name in (
                "part",
                "other",
                "block",
                "group",
                "size",
                "reach",
                "n_entries",
            )
        )
        left = np.flatnonzero(part <= other)
        right = np.flatnonzero(part >= other)
        eligible = (group[left, None] != group[right]) & (
            size[left, None] <= max_size[right]
        )
        eligible &= max_size[left, None] >= size[right]
        min_overlap = -(-(size[left, None] + size[right]) * num // (num + denom))
        max_distance = np.where(
            eligible, n_entries[left, None] - 2 * min_overlap + n_entries[right], -1
        )
        bitmaps = panel["bitmap"].combine_chunks()
        src, dst = np.nonzero(
            may_be_within_distance(
                bitmaps.take(left), bitmaps.take(right), max_distance
            )
        )
        blocks, codes = np.unique(block, return_inverse=True)
        is_candidate = np.zeros((len(panel), len(blocks)), bool)
        is_candidate[left[src], codes[right[dst]]] = is_candidate[
            right[dst], codes[left[src]]
        ] = True
        row_idx, block_idx = np.nonzero(is_candidate)
        return pa.table(
            {"pattern": panel["pattern"].take(row_idx), "other": blocks[block_idx]}
        )

    rows = _split_into_panels(members, block_rows).join(
        patterns.select("pattern", "size", "n_entries", "bitmap"), "pattern"
    )
    panels = repartition_by_keys(
        derive(rows, low="least(part, other)", high="greatest(part, other)"),
        *_PANEL_KEYS,
    )
    return (
        panels.groupBy(*_PANEL_KEYS)
        .applyInArrow(filter_candidates, "pattern binary, other bigint")
        .distinct()
    )


def _find_sampled_links(patterns: DataFrame, least: Fraction) -> DataFrame:
    """Find links within small random sample groups of each family.

    Large families are hash-partitioned twice to connect mutual near duplicates. The family's centre is
    replicated to every sample group to connect variants that are similar only to the original.
    """
    rows = derive(
        patterns.filter("centre IS NOT NULL"),
        n_handfuls=f"ceil(load * {_SAMPLE_GROUPS_PER_BLOCK})",
    )
    group_exprs = ", ".join(
        f"xxhash64(family, {seed}, pmod(xxhash64(pattern, {seed}), n_handfuls))"
        for seed in (1, 2)
    )
    partitioned = derive(
        rows.filter("n_handfuls > 1 AND pattern != centre"),
        block=f"explode(array({group_exprs}))",
    )
    centres = rows.filter("n_handfuls > 1 AND pattern = centre").drop("block")
    replicated_centres = store(
        partitioned.select("family", "block").distinct(), "handfuls"
    ).join(centres, "family")
    small_families = derive(rows.filter("n_handfuls = 1"), block="family")
    return _multiply(
        derive(
            union_by_name(small_families, partitioned, replicated_centres),
            other="block",
        ),
        least,
    )


def _compute_links(
    patterns: DataFrame, least: Fraction, count_links: bool, block_rows: int
) -> DataFrame:
    """Compute all tiles that can contain a link. Without ``count_links``, skip those that add no connectivity."""
    sampled_links = []
    grouped = derive(patterns, group="xxhash64(pattern)")
    if not count_links:
        sampled_links.append(store(_find_sampled_links(patterns, least), "links"))
        labels = store(
            connected_components(sampled_links[0]).toDF("pattern", "component"),
            "labels",
        )
        grouped = derive(
            patterns.join(labels, "pattern", "left"),
            group="xxhash64(coalesce(component, pattern))",
        )
    members = store(_build_candidate_buckets(grouped, least), "crowd-members")
    candidate_blocks = store(
        _find_candidate_blocks(patterns, members, least, block_rows), "meetings"
    )
    return union_by_name(
        *sampled_links,
        store(_multiply(patterns.join(candidate_blocks, "pattern"), least), "links"),
    )


@with_temp_table_cleanup
def _find_components(
    docs: DataFrame, width: int, threshold: float, count_links: bool, block_rows: int
) -> DataFrame:
    """Return the result of :func:`find_near_duplicates` with one row per ``doc`` and its row count, ``n_rows``."""
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < min_similarity <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and shingles need a word"
        )
    matrix = store(_build_shingle_matrix(docs, width, min_similarity), "matrix")
    patterns = store(_assign_pattern_blocks(matrix, block_rows), "blocks")
    links = _compute_links(patterns, min_similarity, count_links, block_rows)

    labels = connected_components(links).toDF("pattern", "component")
    degrees = summarise(links, ["a"], n_links="sum(n_links)").withColumnRenamed(
        "a", "pattern"
    )
    self_link_expr = f"bigint(n_entries) * {min_similarity.denominator} >= (2 * size - n_entries) * {min_similarity.numerator}"
    linked = patterns.join(
        labels.join(degrees, "pattern"), "pattern", "left"
    ).selectExpr(
        "pattern",
        f"coalesce(component, if({self_link_expr}, pattern, NULL)) AS component",
        f"coalesce(n_links, 0) + if({self_link_expr}, n_docs - 1, 0) AS n_links",
    )
    doc_cols = ("doc", "n_rows", "size")
    members = matrix.join(store(linked, "linked"), "pattern").select(
        *doc_cols, "component", "n_links"
    )
    rows = store(
        union_by_name(members, matrix.filter("pattern IS NULL").select(*doc_cols)),
        "members",
    )
    matched = rows.filter("component IS NOT NULL")
    representatives = summarise(
        matched, ["component"], leader="min(struct(doc.doc_id IS NULL, doc)).doc"
    )
    rows = union_by_name(
        matched.join(store(representatives, "leaders"), "component"),
        rows.filter("component IS NULL"),
    )
    return derive(rows, leader="coalesce(leader, doc)").selectExpr(
        "doc",
        "doc.doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "leader",
        "n_rows",
        *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
    )


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity.

    Returns one row per input row with ``doc``, ``doc_id``, ``n_shingles``, ``component_id`` and ``leader``,
    the ``doc`` key of the component's representative.

    Each text becomes a set of ``width``-word shingles after ASCII lowercasing; a shorter text is a single
    shingle. Two rows are linked when their Jaccard similarity is at least ``threshold``, and each component
    is identified by its smallest id. Shingles are compared by hash, and results are neither sampled nor capped.

    ``count_links`` adds ``n_links``, the number of rows each row links to. This requires every tile of a
    near-duplicate group, whereas components alone need a number of tiles linear in the group's size.

    Null texts and texts without words have an empty set and no links. Repeated rows are treated like any
    other duplicate. Rows with a null id can link, but represent a component only if all its ids are null.
    Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    components = _find_components(docs, width, threshold, count_links, block_rows)
    return replicate_rows(components, "n_rows").drop("n_rows", "repeat")


@with_temp_table_cleanup
def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the row with the smallest id in each component from :func:`find_near_duplicates`."""
    components = _find_components(
        docs, width, threshold, count_links=False, block_rows=BLOCK_ROWS
    )
    representatives = components.filter("doc = leader").select("doc")
    return unwrap_rows(
        top_n_per_key(wrap_rows(docs), ["doc"], "doc").join(
            store(representatives, "kept"), "doc", "left_semi"
        )
    )
