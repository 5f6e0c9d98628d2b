"""Remove long duplicate byte strings using sharded suffix arrays (Lee et al. 2022).

A *window* is a byte string of the target length. It is repeated if its suffix shares that many bytes with a
neighbour in its shard's suffix array, so identical windows must be routed to the same shard:

1. A window's *anchor* is the minimum hash of its substrings of a fixed, shorter length. Consecutive windows
   with the same anchor form a *segment* of a text. A segment whose anchor occurs only once cannot repeat.
2. Identical segments are deduplicated before any text is shuffled. One *representative* of each is
   suffix-sorted, with a flag recording whether it has duplicates, and its results apply to every occurrence.
3. Representatives with the same anchor go to the same shard. Neighbouring anchors usually do too, and their
   adjacent segments are merged so that few bytes are sorted twice.
4. A skewed anchor with many distinct segments, e.g. at the boundary of a common passage, would overload its
   shard. Its segments are searched recursively as a separate corpus, using longer substrings as anchors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gableworks.kernels.batches import unnest
from gableworks.llm.arrays import (
    RaggedArray,
    as_ragged_bytes,
    span_mask,
    mix64,
    sliding_uint64,
    ragged_ranges,
    runs,
    sliding_min,
    iter_windows,
)
from gableworks.llm.corpus import DOC_KEY_EXPR, store, unwrap_rows, wrap_rows
from gableworks.llm.queues import ExternalPriorityQueue, SpillStorage
from gableworks.llm.suffixes import sort_suffixes
from gableworks.llm.tasks import slice_by_bytes
from gableworks.operators.frames import (
    derive,
    top_n_per_key,
    union_by_name,
    summarise,
    task_count,
)
from gableworks.sources.workspace import (
    drop_temp_tables,
    get_checkpoint_folder,
    with_temp_table_cleanup,
)

_SEGMENT_KEYS = ["anchor", "digest"]
_SPANS_TYPE = "array<struct<start: int, n_bytes: int>>"
_HASH_WINDOW_BYTES = 1 << 15
# An anchor with at most _FEW_PIECES distinct segments is routed by the text region where it first occurs.
# Each region contains about _STRETCH_ANCHORS anchors.
_FEW_PIECES, _STRETCH_ANCHORS = 16, 64
# Divisor for the number of candidate substrings per window when recursing on skewed anchors. The defaults
# leave three candidates, so segments at the boundary of a common passage differ by at most two bytes.
_NARROWING = 90
# Caps the shard count. Beyond this limit, shards get larger and their sorts spill to disk.
_SHARDS_PER_CORE = 64


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes by repeatedly combining the hashes of shorter substrings."""
    hashed_width = min(width, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - hashed_width + 1]
        << np.uint64(64 - 8 * hashed_width)
    )
    for factor in mix64(np.arange(width.bit_length(), dtype=np.uint64)) | np.uint64(1):
        if step := min(hashed_width, width - hashed_width):
            hashes = hashes[:-step] * factor + hashes[step:]
            hashed_width = hashed_width + step
    return hashes


def _anchor_changes(
    data: np.ndarray, length: int, n_substrings: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the window offsets where the anchor changes, the new anchors, and the offsets where an anchor recurs."""
    for part in iter_windows(len(data) - length + 1, 2 * _HASH_WINDOW_BYTES):
        start = max(part.start - 1, 0)
        hashes = _substring_hashes(
            data[start : part.stop + length - 1], length - n_substrings + 1
        ).view(np.int64)
        anchors = sliding_min(hashes, n_substrings)
        changes = np.append(part.start == 0, anchors[1:] != anchors[:-1])
        recurrences = np.flatnonzero(~changes & (hashes[n_substrings - 1 :] == anchors))
        yield start + np.flatnonzero(changes), anchors[changes], start + recurrences


def _build_segments(texts: DataFrame, length: int, n_substrings: int) -> DataFrame:
    """Return one row per segment: ``doc``, ``first`` window, ``n_windows``, ``anchor``, ``digest`` and ``n_anchors``.

    Each window's anchor is selected from ``n_substrings`` candidates. Periodic text produces long runs
    with the same anchor, so segments are split every ``length`` windows.
    """

    def segment_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data = as_ragged_bytes(batch["text"])
        changes, anchors, recurrences = map(
            np.concatenate, zip(*_anchor_changes(data.values, length, n_substrings))
        )
        starts = np.unique(
            np.concatenate([changes, data.bounds[:-1]]), return_counts=True
        )[0]
        row_indices = np.searchsorted(data.bounds, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data.values)),
            data.bounds[row_indices + 1] - length + 1,
        )
        splits = ragged_ranges(
            starts, np.maximum(-((starts - ends) // length), 0), length
        )
        first = splits.values
        row_indices = row_indices[splits.owners]
        ends = ends[splits.owners]
        ends = np.minimum(first + length, ends)
        raw = memoryview(data.values)
        spans = zip(first.tolist(), (ends + length - 1).tolist())
        return pa.record_batch(
            {
                "doc": batch["doc"].take(row_indices),
                "first": (first - data.bounds[row_indices]).astype(np.int32),
                "n_windows": (ends - first).astype(np.int32),
                "anchor": anchors[np.searchsorted(changes, first, "right") - 1],
                "digest": np.array(
                    [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in spans], np.uint64
                ).view(np.int64),
                "n_anchors": (
                    1
                    + np.searchsorted(recurrences, ends)
                    - np.searchsorted(recurrences, first + 1)
                ).astype(np.int32),
            }
        )

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.concat_batches(
                [
                    segment_batch(batch[part])
                    for part in slice_by_bytes(batch["text"], 32 * _HASH_WINDOW_BYTES)
                ]
            )

    schema = f"""doc {texts.schema["doc"].dataType.simpleString()}, first int, n_windows int, anchor bigint,
        digest bigint, n_anchors int"""
    return texts.mapInArrow(segment_partition, schema)


def _select_representatives(
    candidates: DataFrame, n_substrings: int, max_segments: int
) -> DataFrame:
    """Collect the first occurrence of each distinct segment into a ``wanted`` array per ``doc``.

    ``twice`` flags segments that occur more than once. ``route`` is the shard key, and is null for
    skewed anchors with more than ``max_segments`` distinct segments.
    """
    location = "struct(doc, first, n_windows)"
    distinct = summarise(
        candidates,
        _SEGMENT_KEYS,
        place=f"min({location})",
        twice=f"min({location}) != max({location})",
    )
    distinct = store(distinct, "distinct-pieces")
    anchors = summarise(distinct, ["anchor"], n_pieces="count(*)", home="min(place)")
    region_key = (
        f"xxhash64(home.doc, home.first DIV {_STRETCH_ANCHORS * n_substrings // 2})"
    )
    route = f"CASE WHEN n_pieces <= {_FEW_PIECES} THEN {region_key} ELSE anchor END"
    routes = anchors.selectExpr(
        "anchor",
        f"IF(n_pieces > {max_segments} AND {n_substrings > 1}, NULL, {route}) AS route",
    )
    routed = derive(distinct.join(store(routes, "routes"), "anchor"), doc="place.doc")
    segment = "struct(place.first, place.n_windows, route, anchor, digest, twice)"
    return summarise(routed, ["doc"], wanted=f"sort_array(collect_list({segment}))")


def _extract_excerpts(
    texts: DataFrame, representatives: DataFrame, length: int
) -> DataFrame:
    """Merge adjacent representatives with the same ``route`` into excerpts with their ``text`` and ``pieces``."""

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, (segments, row_indices) = as_ragged_bytes(batch["text"]), unnest(
            batch["wanted"]
        )
        first = data.bounds[row_indices] + segments.field("first").to_numpy()
        ends = first + segments.field("n_windows").to_numpy()
        routes = segments.field("route")
        route = routes.fill_null(0).to_numpy()
        is_skewed = routes.is_null().to_numpy(zero_copy_only=False)
        can_merge = (
            (first[1:] == ends[:-1])
            & (route[1:] == route[:-1])
            & ~is_skewed[1:]
            & ~is_skewed[:-1]
        )
        bounds = np.flatnonzero(np.r_[True, ~can_merge, True])
        spans = zip(
            first[bounds[:-1]].tolist(), (ends[bounds[1:] - 1] + length - 1).tolist()
        )
        return pa.record_batch(
            {
                "route": routes.take(bounds[:-1]),
                "text": pa.array(
                    [data.values[start:end].tobytes() for start, end in spans],
                    pa.binary(),
                ),
                "pieces": pa.ListArray.from_arrays(bounds, segments),
            }
        )

    schema = f"route bigint, text binary, pieces {representatives.schema['wanted'].dataType.simpleString()}"
    joined = (
        top_n_per_key(texts, ["doc"], "doc").join(representatives, "doc").drop("doc")
    )
    return joined.mapInArrow(
        lambda batches: map(extract_batch, filter(len, batches)), schema
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch],
    length: int,
    new_scratch: Callable[[], SpillStorage],
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort one partition's excerpts and yield the runs of repeated windows in each segment."""
    metadata = []

    def encode_blocks(storage: SpillStorage) -> Iterator[np.ndarray]:
        for rows in (
            batch[part]
            for batch in batches
            for part in slice_by_bytes(batch["text"], storage.batch_bytes // 16 + 1)
        ):
            data = as_ragged_bytes(rows["text"])
            metadata.append(
                storage.park(
                    pa.record_batch({"size": data.sizes + 1, "pieces": rows["pieces"]})
                )
            )
            yield np.insert(data.values.astype(np.uint16) + 1, data.bounds[1:], 0)

    with new_scratch() as storage:
        position_queue, offset = ExternalPriorityQueue(storage), 0
        for position, lcp_prev, lcp_next in sort_suffixes(
            encode_blocks(storage), 256, storage
        ):
            position_queue.push(
                pa.record_batch(
                    {
                        "priority": np.sort(
                            position[np.maximum(lcp_prev, lcp_next) >= length]
                        )
                    }
                )
            )
        for rows in (page for pages in metadata for page in pages):
            segments, row_indices = unnest(rows["pieces"])
            is_repeated = np.zeros(rows["size"].to_numpy().sum(), bool)
            if matches := position_queue.pop_below(offset + len(is_repeated)):
                is_repeated[matches["priority"].to_numpy() - offset] = True
            offset += len(is_repeated)
            n_windows, duplicates = segments.field(
                "n_windows"
            ).to_numpy(), np.flatnonzero(segments.field("twice"))
            bounds = np.cumulative_sum(
                n_windows, include_initial=True
            ) + length * np.append(row_indices, len(rows))
            is_repeated |= span_mask(
                bounds[duplicates],
                bounds[duplicates] + n_windows[duplicates],
                len(is_repeated),
            )
            starts, ends = runs(RaggedArray(is_repeated, bounds))
            offsets = [
                (positions - bounds[starts.owners]).astype(np.int32)
                for positions in (starts.values, ends)
            ]
            segment_runs = pa.ListArray.from_arrays(
                starts.bounds, pa.StructArray.from_arrays(offsets, ["start", "stop"])
            )
            yield pa.record_batch(
                [*map(segments.field, _SEGMENT_KEYS), segment_runs],
                [*_SEGMENT_KEYS, "runs"],
            ).filter(starts.sizes > 0)


def _merge_adjacent_runs(occurrences: DataFrame) -> DataFrame:
    """Collect and sort the segment ``runs`` for each ``doc``, merging adjacent runs."""
    absolute_runs = "transform(runs, run -> struct(first + run.start AS start, first + run.stop AS stop))"
    runs_by_doc = summarise(
        occurrences, ["doc"], runs=f"sort_array(flatten(collect_set({absolute_runs})))"
    )
    starts = "filter(runs, (run, at) -> NOT run.start <=> get(runs, at - 1).stop).start"
    stops = "filter(runs, (run, at) -> NOT run.stop <=> get(runs, at + 1).start).stop"
    return derive(
        runs_by_doc,
        runs=f"zip_with({starts}, {stops}, (start, stop) -> struct(start, stop))",
    )


@with_temp_table_cleanup
def _find_repeated_windows(
    texts: DataFrame,
    length: int,
    n_substrings: int,
    shard_bytes: int,
    max_segments: int,
    new_scratch: Callable[[], SpillStorage],
) -> DataFrame:
    """Return the maximal ``runs`` of repeated windows for each ``doc`` that has any."""
    segments = store(_build_segments(texts, length, n_substrings), "pieces")
    repeated_anchors = (
        summarise(segments, ["anchor"], n_anchors="sum(n_anchors)")
        .filter("n_anchors > 1")
        .select("anchor")
    )
    candidates = store(
        segments.drop("n_anchors").join(
            store(repeated_anchors, "anchors"), "anchor", "left_semi"
        ),
        "candidates",
    )
    drop_temp_tables(segments)
    excerpts = store(
        _extract_excerpts(
            texts,
            _select_representatives(candidates, n_substrings, max_segments),
            length,
        ),
        "excerpts",
    )
    n_bytes, n_skewed = excerpts.selectExpr(
        "coalesce(sum(length(text)), 0)", "count_if(route IS NULL)"
    ).first()

    spark = texts.sparkSession
    n_shards = task_count(
        spark,
        min(
            n_bytes / shard_bytes,
            _SHARDS_PER_CORE * spark.sparkContext.defaultParallelism,
        ),
    )
    shards = excerpts.filter("route IS NOT NULL").repartition(n_shards, "route")
    search = partial(_search_shard, length=length, new_scratch=new_scratch)
    matches = shards.mapInArrow(
        search,
        "anchor bigint, digest bigint, runs array<struct<start: int, stop: int>>",
    )
    if n_skewed:
        skewed = excerpts.filter("route IS NULL").selectExpr("text", "inline(pieces)")
        skewed = derive(skewed, copy="explode(sequence(0, int(twice)))")
        skewed = skewed.selectExpr("struct(anchor, digest, copy) AS doc", "text")
        next_n_substrings = math.ceil(n_substrings / _NARROWING)
        skewed_matches = _find_repeated_windows(
            skewed, length, next_n_substrings, shard_bytes, max_segments, new_scratch
        )
        matches = union_by_name(
            matches,
            skewed_matches.filter("doc.copy = 0").select(
                "doc.anchor", "doc.digest", "runs"
            ),
        )
    return _merge_adjacent_runs(
        candidates.join(store(matches, "repeated-pieces"), _SEGMENT_KEYS)
    )


def find_duplicate_spans(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = 1 << 20,
    memory_bytes: int = 1 << 27,
    most_pieces: int = 256,
) -> DataFrame:
    """Return ``doc``, ``doc_id`` and sorted ``spans`` for each text with duplicate strings of ``length`` bytes.

    A string is a duplicate if it also starts at another UTF-8 byte offset in the same text or in another
    text, even if the occurrences overlap. Spans may overlap too. The tuning parameters do not affect the
    result: each task sorts about ``shard_bytes`` within ``memory_bytes``, spilling its queues to shared
    storage, and an anchor with more than ``most_pieces`` distinct segments is split across shards.

    Null text is treated as empty. Rows with the same id and text count as one document, not as duplicates
    of each other. A null id is treated like any other id, and texts are never truncated.
    """
    if length < 1:
        raise ValueError("a repeated string needs at least one byte")
    texts = docs.filter(f"octet_length(text) >= {length}").selectExpr(
        DOC_KEY_EXPR, "binary(text) AS text"
    )
    new_scratch = partial(
        SpillStorage,
        f"{get_checkpoint_folder(docs.sparkSession)}/scratch",
        memory_bytes,
    )
    matches = _find_repeated_windows(
        texts, length, length - length // 3, shard_bytes, most_pieces, new_scratch
    )
    spans = f"transform(runs, run -> struct(run.start AS start, run.stop - run.start + {length - 1} AS n_bytes))"
    return matches.selectExpr("doc", "doc.doc_id", f"{spans} AS spans")


def _remove_spans(text: bytes, spans: list[dict]) -> dict:
    """Remove sorted ``spans`` from ``text`` and return the remaining content and the merged spans."""
    kept_parts, removed, offset = [], [], 0
    for span in spans:
        if span["start"] > offset or not removed:
            kept_parts.append(text[offset : span["start"]])
            removed.append(dict(span))
        offset = max(offset, span["start"] + span["n_bytes"])
        removed[-1]["n_bytes"] = offset - removed[-1]["start"]
    kept_parts.append(text[offset:])
    decoded_text = "".join(part.decode(errors="ignore") for part in kept_parts)
    return {
        "text": decoded_text,
        "kept_bytes": b"".join(kept_parts),
        "removed": removed,
    }


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return_type = pa.struct(
        {"text": pa.string(), "kept_bytes": pa.binary(), "removed": spans.type}
    )
    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [row_spans and _remove_spans(text, row_spans) for text, row_spans in rows],
        return_type,
    )


@with_temp_table_cleanup
def remove_duplicate_spans(
    docs: DataFrame, length: int = 400, **limits: int
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans` from each row, forwarding ``limits`` to it.

    Adds ``n_bytes`` (original size), ``n_removed``, ``removed`` (the merged spans) and ``kept_bytes``
    (the exact remaining bytes). Every occurrence is removed, including the first. ``text`` matches
    ``kept_bytes`` except that partial characters at span boundaries are dropped. Null text stays null and
    has empty ``kept_bytes``. Other columns pass through unless an output column has the same name.
    Empty input returns no rows.
    """
    spans = store(find_duplicate_spans(docs, length, **limits).drop("doc_id"), "spans")
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, f"text string, kept_bytes binary, removed {_SPANS_TYPE}"
    ).asNondeterministic()
    affected_text = F.expr("IF(spans IS NULL, NULL, binary(row.text))")
    rows = (
        wrap_rows(docs)
        .join(spans, "doc", "left")
        .withColumn("cut", remove_spans_udf(affected_text, "spans"))
    )
    output_exprs = {
        "text": "coalesce(cut.text, row.text)",
        "kept_bytes": "coalesce(cut.kept_bytes, binary(row.text), X'')",
        "n_bytes": "bigint(coalesce(octet_length(row.text), 0))",
        "n_removed": "bigint(coalesce(octet_length(row.text) - length(cut.kept_bytes), 0))",
        "removed": "coalesce(cut.removed, array())",
    }
    return unwrap_rows(
        rows, **{name: F.expr(value) for name, value in output_exprs.items()}
    )
