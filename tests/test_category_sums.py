"""Test that category centroids aggregate whole vectors. All vectors and links are synthetic."""

from __future__ import annotations

import numpy as np

from lexivote.functions import sparse
from lexivote.operators.profiles import LabelledPages, centroid_vectors
from tests.checks import measured, rows
from tests.test_search import random_vectors, table

LINKS_SCHEMA = "doc_id bigint, category string"


def test_centroids_are_correct_when_category_spans_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr(sparse, "BATCH_ENTRIES", 200)
    pages = random_vectors(1, 90)
    members = {"all": [*range(90), 3, 3], "one": [7], "third": list(range(0, 90, 3))}
    links = [
        (doc_id, category)
        for category, doc_ids in members.items()
        for doc_id in doc_ids
    ]
    labelled = LabelledPages.of(
        table(spark, pages, "doc_id"), spark.createDataFrame(links, LINKS_SCHEMA)
    )
    centroids = rows(centroid_vectors(labelled))
    assert [category for category, *_ in centroids] == list(members)
    for category, positions, weights in centroids:
        mean = pages[members[category]].mean(axis=0)
        assert positions == sorted({0, *np.flatnonzero(mean)})
        np.testing.assert_allclose(weights, mean[positions], rtol=1e-12)


def test_each_vector_is_shuffled_about_once_per_link(spark):
    vectors_df = table(spark, np.random.default_rng(1).random((40, 4000)), "doc_id")
    links = [
        (doc_id, f"category {doc_id}-{n}") for doc_id in range(40) for n in range(5)
    ]
    labelled = LabelledPages.of(vectors_df, spark.createDataFrame(links, LINKS_SCHEMA))
    with measured(spark) as metrics:
        assert centroid_vectors(labelled).toArrow().num_rows == len(links)
    assert metrics["bytes_shuffled"] < 1.5 * 12 * 4000 * len(links)
