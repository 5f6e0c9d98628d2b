"""Lloyd's k-means with exact integer arithmetic and an incrementally updated distance matrix.

Each vector is stored along with its dot product with every centroid. When a centroid moves, only the
changed components are multiplied, so iterations get cheaper as the centroids converge. Likewise, cluster
sums are updated only for vectors that changed cluster. Integer arithmetic makes both updates exact,
so the result is independent of row order and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gableworks.functions.basics import is_finite
from gableworks.kernels.batches import matrix_to_lists
from gableworks.llm.corpus import store
from gableworks.operators.frames import derive, summarise
from gableworks.sources.workspace import drop_temp_tables, with_temp_table_cleanup

# Only centroid data is collected or broadcast. At this limit the centroid matrix takes 128 MiB.
MAX_CENTROID_CELLS = 1 << 24

_STATE_SCHEMA = "vec_id bigint, vector array<int>, dots array<bigint>, norm bigint, former int, cluster int, distance bigint"


class ClusteringResult(NamedTuple):
    """Assignments (``vec_id``, ``cluster``, squared ``distance``), plus each cluster's centroid and inertia."""

    members: DataFrame
    centroids: list[list[int]]
    inertias: list[int]


def quantise(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` for each ``embedding`` with ``dimensions`` finite components."""
    limit = math.isqrt((1 << 61) // dimensions) - 1
    overflow_error = f"raise_error('a component beyond {limit / scale:.0f} has no exact distance; lower the scale')"
    component = f"int(IF(abs(double(x) * {scale}) < {limit}, floor(double(x) * {scale}), {overflow_error}))"
    valid_embeddings = embeddings.filter(
        f"size(embedding) = {dimensions} AND forall(embedding, x -> {is_finite('x')})"
    )
    return valid_embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", f"transform(embedding, x -> {component}) AS vector"
    )


def update_dot_products(
    dots: np.ndarray, vectors: np.ndarray, moves: np.ndarray
) -> None:
    """Update the dot products in place, using only the nonzero centroid deltas in ``moves``."""
    for centroid in np.flatnonzero(moves.any(axis=1)):
        changed = np.flatnonzero(moves[centroid])
        dots[:, centroid] += vectors[:, changed] @ moves[centroid, changed]


def _reassign_clusters(
    state: DataFrame, centroids: np.ndarray, moves: np.ndarray
) -> DataFrame:
    """Reassign vectors after the centroids shift by ``moves``, recording the previous cluster in ``former``."""
    broadcast = state.sparkSession.sparkContext.broadcast(
        (moves, (centroids**2).sum(axis=1))
    )

    def reassign_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        deltas, squared_norms = broadcast.value
        for batch in filter(len, batches):
            vectors, dots = (
                batch[name].flatten().to_numpy().reshape(len(batch), -1)
                for name in ("vector", "dots")
            )
            update_dot_products(dots := dots.copy(), vectors, deltas)
            distances = batch["norm"].to_numpy()[:, None] - 2 * dots + squared_norms
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "vector": batch["vector"],
                    "dots": matrix_to_lists(dots),
                    "norm": batch["norm"],
                    "former": batch["cluster"],
                    "cluster": distances.argmin(axis=1).astype(np.int32),
                    "distance": distances.min(axis=1),
                }
            )

    return store(
        state.select("vec_id", "vector", "dots", "norm", "cluster").mapInArrow(
            reassign_partition, _STATE_SCHEMA
        ),
        "distances",
    )


def _cluster_deltas(state: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Compute the change in each cluster's component sums and count (last column) due to reassigned vectors."""
    signed_clusters = "inline(array(struct(cluster AS side, 1L AS sign), struct(former AS side, -1L AS sign)))"
    reassigned = state.filter("cluster != former").selectExpr(
        "concat(vector, array(1)) AS counted", signed_clusters
    )
    terms = reassigned.filter("side >= 0").selectExpr(
        "side", "sign", "posexplode(counted) AS (component, value)"
    )
    totals = summarise(
        terms, ["side", "component"], total="sum(sign * value)"
    ).toArrow()
    deltas = np.zeros(shape, np.int64)
    deltas[totals["side"].to_numpy(), totals["component"].to_numpy()] = totals[
        "total"
    ].to_numpy()
    return deltas


@with_temp_table_cleanup
def _run_kmeans(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> DataFrame:
    """Update ``centroids`` in place and return the final state, stopping early on convergence."""
    squared_norm = "aggregate(vector, 0L, (total, x) -> total + bigint(x) * x)"
    initial_state = derive(
        vectors,
        dots=f"array_repeat(0L, {len(centroids)})",
        norm=squared_norm,
        cluster="-1",
    )
    state = _reassign_clusters(initial_state, centroids, moves=centroids.copy())
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for _ in range(rounds):
        totals += _cluster_deltas(state, totals.shape)
        sums, counts = totals[:, :-1], totals[:, -1:]
        moves = np.where(counts > 0, sums // np.maximum(counts, 1) - centroids, 0)
        if not moves.any():
            break
        centroids += moves
        previous_state = state
        state = _reassign_clusters(state, centroids, moves)
        drop_temp_tables(previous_state)
    return state


def cluster_vectors(
    embeddings: DataFrame,
    k: int,
    dimensions: int,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 0,
) -> ClusteringResult:
    """Run k-means on the ``embedding`` column, quantising each component to ``floor(scale * x)``.

    Centroids are initialised to the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each
    iteration assigns every vector to its nearest centroid, breaking ties by lowest index, then sets each
    centroid to the floor of its cluster's mean. Empty clusters keep their centroid. Vectors are assigned
    once more after the last iteration.

    Embeddings that are null, have the wrong length or contain a null or non-finite component are dropped.
    With fewer than ``k`` vectors there are as many clusters as vectors, and none for empty input. Duplicate
    rows are each counted and returned. During initialisation, null ids sort last and rows with the same id
    are ordered by vector. Other columns are ignored. A component large enough to overflow 64-bit distances
    raises an error.
    """
    if k < 1 or not 0 < k * dimensions <= MAX_CENTROID_CELLS:
        raise ValueError(
            f"k times the dimensions must be from 1 to {MAX_CENTROID_CELLS}"
        )
    vectors = quantise(embeddings, dimensions, scale)
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    seed_rows = vectors.orderBy(sample_key.asc_nulls_last(), "vector").take(k)
    centroids = np.array([row.vector for row in seed_rows], np.int64).reshape(
        -1, dimensions
    )
    members = _run_kmeans(vectors, centroids, rounds).select(
        "vec_id", "cluster", "distance"
    )
    inertias = dict(
        summarise(
            members, ["cluster"], inertia="sum(CAST(distance AS decimal(28)))"
        ).collect()
    )
    return ClusteringResult(
        members,
        centroids.tolist(),
        [int(inertias.get(cluster, 0)) for cluster in range(len(seed_rows))],
    )
