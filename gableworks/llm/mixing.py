"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis 2006)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gableworks.llm.arrays import as_ragged_bytes, is_space, word_spans
from gableworks.llm.corpus import (
    DOC_KEY_EXPR,
    replicate_rows,
    store,
    unwrap_rows,
    wrap_rows,
)
from gableworks.llm.offsets import with_offset
from gableworks.llm.tasks import map_texts
from gableworks.operators.frames import derive, top_n_per_key, summarise
from gableworks.sources.workspace import with_temp_table_cleanup

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
SourceWeighter = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str, float], others: float = 0.0
) -> SourceWeighter:
    """Return a weighter that looks up sources in ``weights``, using ``others`` for unlisted or null sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return sources.join(weights_df, "source", "left").fillna(
            {"weight": float(others)}
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> SourceWeighter:
    """Return a weighter that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_offset(
            derive(sources, unnamed="source IS NULL"), [], ["unnamed", "source"], "1"
        )
        weight = F.lit([float(weight) for weight in weights])[
            F.col("offset") % len(weights)
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def word_count(text: Column | str) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return map_texts(
        text,
        lambda texts: pa.array(word_spans(as_ragged_bytes(texts))[0].sizes),
        "bigint",
    )


def prose_ratio(text: Column | str) -> Column:
    """Score text quality as the fraction of bytes that are not ASCII digits, punctuation or control characters."""

    def compute_ratio(texts: pa.Array) -> pa.Array:
        data = as_ragged_bytes(texts)
        lowered = data.values | 0x20
        is_prose = (
            ((lowered >= ord("a")) & (lowered <= ord("z")))
            | (data.values >= 0x80)
            | is_space(data.values)
        )
        n_non_prose = data.select(~is_prose).sizes
        return pa.array((data.sizes - n_non_prose) / np.maximum(data.sizes, 1))

    return map_texts(text, compute_ratio, "double")


def _with_targets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Allocate the size budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    sources = derive(
        sources, room=f"if(weight > 0, double(source_size) * {max_epochs}, 0)"
    )
    size_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = f"room <= weight * {size_per_weight}D"
        remaining_budget, uncapped_weight, n_capped = sources.selectExpr(
            f"sum(source_size) * {total_share}D - sum(if({is_capped}, room, 0))",
            f"sum(if({is_capped}, 0, weight))",
            f"count_if({is_capped})",
        ).first()
        if not uncapped_weight or n_capped == prev_n_capped:
            return derive(sources, target=f"least(room, weight * {size_per_weight}D)")
        size_per_weight = max(size_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


@with_temp_table_cleanup
def plan_mix(
    docs: DataFrame,
    weighter: SourceWeighter,
    total_share: float = 1.0,
    max_epochs: int = 1,
    quality: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc``, ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per input row.

    A budget of ``total_share`` times the corpus size is allocated to sources by weight, with each capped
    at ``max_epochs`` times its own size. A source first contributes as many full epochs as fit its target.
    To sample the remainder, each document gets an exponentially distributed key divided by its ``quality``.
    Documents are selected in key order up to the prefix sum nearest the target, so the error is at most
    half a document.

    ``size`` defaults to the word count and ``quality`` to :func:`prose_ratio`. Null sources form their own
    group, and a null size counts as 0. Rows without a positive quality are sampled last. Keys are hashes of
    id, text and ``seed``, so the plan is deterministic. Duplicate rows are counted separately and sampled
    consecutively. Documents are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    metric_cols = [
        (word_count("text") if size is None else size).cast("bigint").alias("size"),
        (prose_ratio("text") if quality is None else quality)
        .cast("double")
        .alias("quality"),
    ]
    uniform_expr = f"(shiftrightunsigned(xxhash64(doc, {seed}), 12) + 0.5D) / {1 << 52}"
    rows = docs.select(F.expr(DOC_KEY_EXPR), "source", *metric_cols).selectExpr(
        "doc",
        "source",
        "greatest(size, 0) AS size",
        f"if(nanvl(quality, 0) > 0, -ln({uniform_expr}) / quality, double('Infinity')) AS key",
    )
    rows = store(rows, "keys")
    sources = store(summarise(rows, ["source"], source_size="sum(size)"), "sources")
    sources = store(
        derive(weighter(sources), weight="greatest(nanvl(weight, 0), 0)"), "weights"
    )
    targets = _with_targets(sources, total_share, max_epochs).selectExpr(
        "struct(source) AS named",
        "source_size",
        "target",
        "floor(target / greatest(source_size, 1)) AS epochs",
    )
    ranked = derive(
        with_offset(rows, ["source"], ["key", "doc"], "size"), named="struct(source)"
    )
    is_sampled = "offset + size / 2 < target - epochs * source_size"
    return ranked.join(targets, "named").selectExpr(
        "doc",
        "doc.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        f"epochs + int({is_sampled}) AS copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to ``plan``, numbering the copies with a zero-based ``epoch``.

    Rows with the same id, text and source are deduplicated to one row, which receives their combined copy count.
    """
    selected = derive(plan.filter("copies > 0"), named="struct(source)")
    selected = summarise(selected, ["doc", "named"], copies="sum(copies)")
    rows = top_n_per_key(
        wrap_rows(docs, "struct(source) AS named"), ["doc", "named"], "doc"
    ).join(selected, ["doc", "named"])
    return unwrap_rows(replicate_rows(rows, "copies"), epoch=F.col("repeat"))
