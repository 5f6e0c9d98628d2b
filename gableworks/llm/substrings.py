"""Remove long duplicate substrings by compacting the corpus's de Bruijn graph.

Each word k-gram is an edge from its first k - 1 words to its last k - 1 words, and a text is a path.
Only edges that occur at least twice matter, and a text's maximal sequences of these are its *walks*.
A node is a *junction* if walks enter or leave it in more than one way. Joining junctions to the walks
splits them into the graph's maximal nonbranching paths, the *unitigs*, in a single pass regardless of
length (Minkin et al. 2017). The k-gram hashes only generate candidates: a unitig counts as a duplicate
when the same words, compared by SHA-256 digest, occur at two distinct corpus positions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gableworks.kernels.batches import unnest
from gableworks.llm.arrays import (
    RaggedArray,
    as_ragged_bytes,
    span_mask,
    ngram_hashes,
    mix64,
    runs,
    word_hashes,
    word_spans,
)
from gableworks.llm.corpus import DOC_KEY_TYPE, store, unwrap_rows, wrap_rows
from gableworks.llm.counting import with_corpus_counts
from gableworks.llm.tasks import slice_by_bytes
from gableworks.operators.frames import summarise
from gableworks.sources.workspace import with_temp_table_cleanup

_SPANS_TYPE = "array<struct<start: int, n_words: int>>"


def _build_walks(docs: DataFrame, k: int) -> DataFrame:
    """Return one row per walk: ``doc``, ``start`` (word index), ``words`` and ``route`` (a digest of the words)."""

    def hash_edges(texts: pa.Array) -> RaggedArray:
        return ngram_hashes(word_hashes(texts), k)

    def extract_walks(
        batch: pa.RecordBatch, ngrams: RaggedArray, counts: np.ndarray
    ) -> pa.Table:
        data = as_ragged_bytes(batch["text"])
        starts, ends = word_spans(data)
        walk_starts, walk_ends = runs(RaggedArray(counts > 1, ngrams.bounds))
        row_indices = walk_starts.owners
        start = walk_starts.values - ngrams.bounds[row_indices]
        first_word = starts.bounds[row_indices] + start
        last_word = first_word + (walk_ends - walk_starts.values) + k - 2
        spans = zip(starts.values[first_word].tolist(), ends[last_word].tolist())
        words = [
            b" ".join(data.values[start_byte:end_byte].tobytes().split())
            for start_byte, end_byte in spans
        ]
        return pa.table(
            {
                "doc": batch["doc"].take(row_indices),
                "start": start.astype(np.int32),
                "route": pa.array(
                    [hashlib.sha256(text).digest()[:16] for text in words], pa.binary()
                ),
                "words": pa.array(words, pa.binary()),
            }
        )

    schema = f"doc {DOC_KEY_TYPE}, start int, route binary, words binary"
    return with_corpus_counts(docs, hash_edges, extract_walks, schema)


def _explode_node_visits(routes: DataFrame, k: int) -> DataFrame:
    """Return one row per ``route`` and ``step``, with the ``node`` and ``way`` (a hash of its in and out edges)."""

    def explode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = word_hashes(batch["words"])
        nodes = ngram_hashes(words, k - 1)
        edges = ngram_hashes(words, k)
        edge_in, edge_out = (
            np.insert(edges.values, end, 0)
            for end in (edges.bounds[:-1], edges.bounds[1:])
        )
        row_indices = nodes.owners
        return pa.record_batch(
            {
                "route": batch["route"].take(row_indices),
                "step": (
                    np.arange(len(row_indices)) - nodes.bounds[row_indices]
                ).astype(np.int32),
                "node": nodes.values.view(np.int64),
                "way": (mix64(edge_in) + edge_out).view(np.int64),
            }
        )

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            explode_batch(batch[chunk])
            for batch in batches
            for chunk in slice_by_bytes(batch["words"])
        )

    return routes.select("route", "words").mapInArrow(
        explode_partition, "route binary, step int, node bigint, way bigint"
    )


def _split_into_unitigs(routes: DataFrame, k: int) -> DataFrame:
    """Split routes at junctions, returning ``route``, ``n_places``, ``step``, ``n_words`` and ``digest`` per unitig."""
    visits = _explode_node_visits(routes, k)
    junctions = (
        summarise(visits, ["node"], branches="min(way) != max(way)")
        .filter("branches")
        .select("node")
    )
    junction_visits = visits.join(store(junctions, "junctions"), "node", "left_semi")
    split_points = store(
        summarise(junction_visits, ["route"], cuts="collect_list(step)"), "cuts"
    )

    @F.arrow_udf("array<struct<step: int, n_words: int, digest: binary>>")
    def hash_unitigs(texts: pa.Array, steps: pa.Array) -> pa.Array:
        data = as_ragged_bytes(texts)
        starts, ends = word_spans(data)
        unitigs = {"step": [], "n_words": [], "digest": []}
        bounds = [0]
        for word_starts, word_ends, split_steps in zip(
            starts.lists(),
            RaggedArray(ends, starts.bounds).lists(),
            RaggedArray.from_arrow(steps).lists(),
        ):
            for first, last in pairwise(
                sorted({0, *split_steps.tolist(), len(word_starts) - k + 1})
            ):
                unitigs["step"].append(first)
                unitigs["n_words"].append(last - first + k - 1)
                unitigs["digest"].append(
                    hashlib.sha256(
                        data.values[word_starts[first] : word_ends[last + k - 2]]
                    ).digest()
                )
            bounds.append(len(unitigs["step"]))
        fields = map(pa.array, unitigs.values(), (pa.int32(), pa.int32(), pa.binary()))
        return pa.ListArray.from_arrays(
            bounds, pa.StructArray.from_arrays(list(fields), list(unitigs))
        )

    return routes.join(split_points, "route", "left").select(
        "route", "n_places", F.inline(hash_unitigs("words", "cuts"))
    )


@with_temp_table_cleanup
def find_duplicate_spans(docs: DataFrame, k: int = 50) -> DataFrame:
    """Return each occurrence of a duplicate unitig as ``doc``, ``doc_id``, ``start``, ``n_words`` and ``digest``.

    Together these spans cover exactly the words in any ``k``-gram that also occurs at another position,
    in the same text or a different one. ``start`` is a zero-based word index. Occurrences of the same
    passage share a SHA-256 ``digest``. Identical walks are deduplicated before compaction.

    Null text has no words. Rows with the same id and text count as one document, so they do not match
    each other. A null id is treated like any other id, and texts are never truncated.
    """
    if k < 2:
        raise ValueError("an edge needs at least two words")
    walks = store(_build_walks(docs, k), "walks")
    capped_count_expr = "if(min(struct(doc, start)) = max(struct(doc, start)), 1, 2)"
    routes = store(
        summarise(
            walks, ["route"], words="any_value(words)", n_places=capped_count_expr
        ),
        "routes",
    )
    unitigs = store(_split_into_unitigs(routes, k), "unitigs")
    singletons = (
        summarise(unitigs, ["digest"], n_places="sum(n_places)")
        .filter("n_places < 2")
        .select("digest")
    )
    duplicates = unitigs.join(store(singletons, "lone"), "digest", "left_anti")
    spans = walks.join(duplicates, "route").selectExpr(
        "doc", "start + step AS start", "n_words", "digest"
    )
    return store(spans, "repeats").selectExpr(
        "doc", "doc.doc_id", "start", "n_words", "digest"
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data = as_ragged_bytes(texts)
    starts, _ = word_spans(data)
    flat_spans, rows = unnest(spans)
    first_word = starts.bounds[rows] + flat_spans.field("start").to_numpy()
    drop_mask = span_mask(
        first_word,
        first_word + flat_spans.field("n_words").to_numpy(),
        len(starts.values),
    )
    drop_starts, drop_ends = runs(RaggedArray(drop_mask, starts.bounds))
    rows = drop_starts.owners
    start_byte = starts.values[drop_starts.values]
    end_byte = np.minimum(
        np.append(starts.values, len(data.values))[drop_ends], data.bounds[rows + 1]
    )
    bounds = (
        data.bounds - np.r_[0, np.cumsum(end_byte - start_byte)][drop_starts.bounds]
    )
    cleaned = (
        RaggedArray(
            data.values[~span_mask(start_byte, end_byte, len(data.values))], bounds
        )
        .to_binary()
        .view(pa.string())
    )
    removed = [
        (drop_starts.values - starts.bounds[rows]).astype(np.int32),
        (drop_ends - drop_starts.values).astype(np.int32),
    ]
    results = {
        "text": pc.if_else(texts.is_valid(), cleaned, None),
        "n_words": starts.sizes,
        "n_removed": starts.select(drop_mask).sizes,
        "removed": pa.ListArray.from_arrays(
            drop_starts.bounds,
            pa.StructArray.from_arrays(removed, ["start", "n_words"]),
        ),
    }
    return pa.StructArray.from_arrays(list(results.values()), list(results))


def remove_repeats(docs: DataFrame, k: int = 50) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans` from each row's ``text``.

    Adds ``n_words`` (the original word count), ``n_removed`` and ``removed`` (the maximal spans of removed
    words). Every occurrence is removed, including the first, along with its trailing whitespace. The rest
    of the text is unchanged, and null text stays null. Other columns pass through unless their names
    collide with an output column. Empty input returns no rows.
    """
    spans = summarise(
        find_duplicate_spans(docs, k),
        ["doc"],
        spans="collect_list(struct(start, n_words))",
    )
    remove_udf = F.arrow_udf(
        _remove_spans_batch,
        f"text string, n_words bigint, n_removed bigint, removed {_SPANS_TYPE}",
    )
    rows = (
        wrap_rows(docs)
        .join(spans, "doc", "left")
        .withColumn("cut", remove_udf.asNondeterministic()("row.text", "spans"))
    )
    return unwrap_rows(
        rows,
        **{
            name: F.col("cut")[name]
            for name in ("text", "n_words", "n_removed", "removed")
        },
    )
