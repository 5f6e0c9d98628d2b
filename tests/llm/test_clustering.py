"""Tests for incremental k-means against a reference that recomputes all distances in each iteration."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from gableworks.llm import clustering, jobs
from tests.llm.corpora import row_multiset

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(rows, k, dimensions, rounds, seed):
    """Return the (id, cluster, distance) assignment for each valid row, and the centroids."""
    valid_rows = [
        row
        for row in rows
        if row[1] and len(row[1]) == dimensions and None not in row[1]
    ]
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in xs])
        for vec_id, xs in valid_rows
        if all(map(math.isfinite, xs))
    ]
    candidates = [
        (
            vec_id is None,
            hashlib.sha256(f"{seed}:{vec_id}".encode()).hexdigest(),
            vector,
        )
        for vec_id, vector in vectors
    ]
    centroids = [candidate[2] for candidate in sorted(candidates)[:k]]
    for remaining in range(rounds, -1, -1):
        distances = [
            ((np.array(centroids) - vector) ** 2).sum(axis=1).tolist()
            for _, vector in vectors
        ]
        assignments = [
            (vec_id, row.index(min(row)), min(row))
            for (vec_id, _), row in zip(vectors, distances)
        ]
        for cluster in range(len(centroids) if remaining else 0):
            if cluster_vectors := [
                vector
                for (_, vector), assignment in zip(vectors, assignments)
                if assignment[1] == cluster
            ]:
                centroids[cluster] = [
                    sum(values) // len(cluster_vectors)
                    for values in zip(*cluster_vectors)
                ]
    return assignments, centroids


@pytest.mark.parametrize(("k", "rounds"), [(5, 0), (5, 2), (4, 50)])
def test_edge_cases_and_ties_match_brute_force(spark, k, rounds):
    rng = random.Random(k)
    rows = [(n, [rng.randint(-6, 6) / 2048 for _ in range(3)]) for n in range(150)]
    rows += [
        (200, None),
        (201, []),
        (202, [1.0]),
        (203, [0.0, None, 1.0]),
        (204, [math.nan, 0.0, 0.0]),
    ]
    rows += [
        (205, [-math.inf, 0.0, 0.0]),
        (None, [0.0] * 3),
        (7, [0.001] * 3),
        rows[3],
        rows[3],
    ]
    embeddings = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS cluster", "2 AS vector", "3 AS x"
    )
    result = clustering.cluster_vectors(embeddings, k, 3, rounds, seed=1)
    assignments, centroids = brute_force(rows, k, 3, rounds, seed=1)
    assert (row_multiset(result.members, "*"), result.centroids) == (
        Counter(assignments),
        centroids,
    )
    assert result.inertias == [
        sum(row[2] for row in assignments if row[1] == cluster) for cluster in range(k)
    ]


def test_handles_fewer_than_k_identical_vectors_and_empty_input(spark):
    result = clustering.cluster_vectors(
        spark.createDataFrame([(n, [0.5, -0.5]) for n in range(3)], SCHEMA), 8, 2
    )
    assert result.centroids == [[512, -512]] * 3 and row_multiset(
        result.members, "cluster", "distance"
    ) == {(0, 0): 3}
    result = clustering.cluster_vectors(spark.createDataFrame([], SCHEMA), 8, 2)
    assert (result.members.collect(), result.centroids, result.inertias) == ([], [], [])


def test_rejects_component_too_large_for_exact_distance(spark):
    with pytest.raises(Exception, match="no exact distance"):
        clustering.cluster_vectors(spark.createDataFrame([(1, [1e30])], SCHEMA), 1, 1)


def test_dot_product_update_reads_only_changed_components():
    dot_products = np.array([[10.0, 20.0]])
    vectors = np.array([[2, np.nan, 3]])
    clustering.update_dot_products(
        dot_products, vectors, np.array([[1, 0, -2], [0, 0, 0]])
    )
    assert dot_products.tolist() == [[6, 20]]


def test_cluster_embeddings_matches_brute_force(spark, corpus_dir):
    embeddings = pq.read_table(f"{corpus_dir}/embeddings.parquet").to_pylist()
    assignments, centroids = brute_force(
        [(row["vec_id"], row["embedding"]) for row in embeddings], 8, 64, 10, seed=3
    )
    inertias = [
        sum(row[2] for row in assignments if row[1] == cluster) for cluster in range(8)
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert row_multiset(jobs.cluster_embeddings(spark, corpus_dir), "*") == Counter(
        expected
    )
