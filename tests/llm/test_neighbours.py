"""Tests for the permutation index, checked against brute-force cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lexivote.llm import neighbours, permutations, queries
from lexivote.llm.neighbours import PermutationIndex
from tests.checks import measured
from tests.llm.samples import table, add_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(results: list, rows: list[tuple], every: int = 50) -> float:
    """Return recall@5 and assert that scores and ranks are valid. IDs must be consecutive from 0."""
    vectors = np.array([vector for _, vector in sorted(rows)])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query_id in range(0, len(rows), every):
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -2
        top_k = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in top_k] == [1, 2, 3, 4, 5]
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        assert [r.score for r in top_k] == pytest.approx(
            [cosines[r.vec_id] for r in top_k], abs=1e-12
        )
        hits += [row.score >= np.sort(cosines)[-5] - 1e-12 for row in top_k]
    return np.mean(hits)


def test_query_has_high_recall(spark, medium_dir):
    results = queries.nearest_embeddings(spark, medium_dir).collect()
    assert (
        recall(results, table(medium_dir, "embeddings", "vec_id", "embedding")) >= 0.95
    )


def test_reported_recall_matches_brute_force(spark, medium_dir, monkeypatch):
    # Prevent the candidate list from expanding so that there are misses to measure.
    monkeypatch.setattr(permutations, "_MARGIN", 1)
    df = queries.read(spark, medium_dir, "embeddings")
    index = PermutationIndex.build(df)
    query_df = df.where("vec_id % 50 = 0")
    results = index.search(query_df, k=5, depth=5).collect()
    expected_recall = recall(
        results, table(medium_dir, "embeddings", "vec_id", "embedding")
    )
    assert index.recall(query_df, k=5, depth=5) == expected_recall < 1


def add_dense_cluster(vectors: np.ndarray, noise: float) -> np.ndarray:
    vectors[::3] = vectors[0] + vectors[::3] * noise
    return vectors


DISTRIBUTIONS = {
    "uniform": lambda vectors: vectors,
    "300 tight clusters": lambda vectors: vectors[np.arange(len(vectors)) % 300]
    + 0.02 * vectors,
    "a third in a loose crowd": lambda vectors: add_dense_cluster(vectors, 0.05),
    "a third in a tight crowd": lambda vectors: add_dense_cluster(vectors, 0.003),
    "a third in a tighter crowd": lambda vectors: add_dense_cluster(vectors, 0.001),
    "a third equal": lambda vectors: add_dense_cluster(vectors, 0),
}


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_high_recall_when_reranking_small_fraction_of_vectors(spark, shape):
    vectors = DISTRIBUTIONS[shape](np.random.default_rng(1).normal(size=(12_000, 64)))
    rows = list(enumerate(vectors.tolist()))
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    index = PermutationIndex.build(df)
    query_df = df.where("vec_id % 50 = 0")
    results = index.search(query_df, k=5).collect()
    assert index.n_shards > 1 and index.reranked_share(query_df, k=5) < 1 / 6
    assert recall(results, rows) >= 0.95 and recall(results, rows, every=150) >= 0.95


def test_prunes_distant_shards_without_losing_recall(spark):
    noise = np.random.default_rng(4).normal(size=(6000, 16))
    rows = list(enumerate((noise[np.arange(6000) % 59] + 0.05 * noise).tolist()))
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    index = PermutationIndex.build(df, 300, 20, 100)
    query_df = df.where("vec_id % 50 = 0")
    assert (
        index.n_shards == 60
        and index.reranked_share(query_df, k=5, depth=6000) < 3 / 60
    )
    assert recall(index.search(query_df, k=5, depth=6000).collect(), rows) == 1


def test_candidate_list_expands_when_depth_is_too_small(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(2000, 64)).tolist()))
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    result_df = PermutationIndex.build(df).search(
        df.where("vec_id % 50 = 0"), k=5, depth=10
    )
    assert recall(result_df.collect(), rows) >= 0.9


def test_batching_shards_reduces_shuffle_without_changing_results(spark, monkeypatch):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(600, 16)).tolist()))
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    index = PermutationIndex.build(df, shard_rows=25)
    with measured(spark) as batched_metrics:
        results = index.search(df, k=5).collect()
    monkeypatch.setattr(neighbours, "RACK_BYTES", 1)
    with measured(spark) as per_shard_metrics:
        assert sorted(index.search(df, k=5).collect()) == sorted(results)
    assert recall(results, rows) == 1
    assert 3 * batched_metrics["bytes_shuffled"] < per_shard_metrics["bytes_shuffled"]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    duplicates = [(i, [2.0, 0.0]) for i in range(100, 500)]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (50, [1.0, 0.0]),
        (50, [1.0, 0.0]),
        *duplicates,
    ]
    df = add_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "group", "score"
    )
    results = (
        PermutationIndex.build(df)
        .search(df.where("vec_id <= 100"), 2, depth=3)
        .collect()
    )
    assert sorted(results) == [
        (50, 1, 100, 1),
        (50, 2, 101, 1),
        (100, 1, 50, 1),
        (100, 2, 101, 1),
    ]


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_handles_fewer_rows_than_k(spark, n_rows):
    df = spark.createDataFrame(
        [(i, [1.0, -float(i)]) for i in range(n_rows)], VECTORS_SCHEMA
    )
    assert PermutationIndex.build(df).search(df, k=5).count() == n_rows * (n_rows - 1)
