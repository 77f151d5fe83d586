"""Cluster pages by subject using spherical k-means (Dhillon and Modha, 2001)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from lexivote.functions.sparse import SparseRows
from lexivote.operators.dictionary import DICTIONARY_SIZE
from lexivote.operators.vectors import VECTOR_COLUMNS, directions
from lexivote.plans.lineage import materialize
from lexivote.plans.partitions import sum_over_batches

N_CLUSTERS = 20
_MIN_ITERATIONS = 10
_MAX_STEPS = 100
# The fit has converged when at most this fraction of pages would be reassigned.
_CONVERGENCE_FRACTION = 0.01
_SCHEMA = "doc_id string, cluster_id int, cosine double"


def _init_centroids(pages: DataFrame, k: int, width: int) -> np.ndarray:
    """The first ``k`` distinct vectors by ``doc_id``, which makes every run give the same fit."""
    deduped = pages.groupBy(xxhash64(*VECTOR_COLUMNS)).agg(
        F.min("doc_id").alias("doc_id")
    )
    seed_ids = deduped.select("doc_id").orderBy("doc_id").limit(k)
    seeds = SparseRows.of(
        pages.join(broadcast(seed_ids), "doc_id").toArrow().sort_by("doc_id")
    )
    return seeds.combine(np.eye(seeds.n_rows), width)


def _cluster_sums(
    batch: pa.RecordBatch, state: tuple[np.ndarray, np.ndarray | None]
) -> np.ndarray:
    """Return each cluster's vector sum, with its count of reassigned pages as the last column."""
    centroids, previous = state
    k, width = centroids.shape
    pages = SparseRows.of(batch)
    labels = pages.dots(centroids).argmax(axis=0)
    sums = np.bincount(
        labels[pages.rows] * width + pages.positions, pages.weights, k * width
    )
    changed = (
        labels
        if previous is None
        else labels[labels != pages.dots(previous).argmax(axis=0)]
    )
    return np.column_stack([sums.reshape(k, width), np.bincount(changed, minlength=k)])


def cluster_pages(
    vectors: DataFrame, k: int = N_CLUSTERS, width: int = DICTIONARY_SIZE
) -> DataFrame:
    """Return ``(doc_id, cluster_id, cosine)`` for each page with a nonzero vector.

    ``cosine`` is the page's similarity to the centroid of its cluster. Each iteration is one pass
    over the pages without a shuffle; only the ``k`` centroids are sent over the network.
    """
    pages = materialize(directions(vectors))
    n_pages = pages.count()
    if not n_pages:
        return pages.sparkSession.createDataFrame([], _SCHEMA)
    previous = centroids = _init_centroids(pages, k, width)
    for iteration in range(_MAX_STEPS):
        state = (centroids, previous if iteration >= _MIN_ITERATIONS else None)
        totals = sum_over_batches(
            pages, _cluster_sums, state, (len(centroids), width + 1)
        )
        sums = totals[:, :-1]
        n_reassigned = totals[:, -1].sum()
        if n_reassigned <= _CONVERGENCE_FRACTION * n_pages:
            break
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        previous = centroids
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    else:
        raise RuntimeError(f"the clusters did not converge in {_MAX_STEPS} steps")
    centroids_bc = pages.sparkSession.sparkContext.broadcast((previous, centroids))

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prev_similarities, similarities = map(
                SparseRows.of(batch).dots, centroids_bc.value
            )
            labels = prev_similarities.argmax(axis=0).astype(np.int32)
            cosine = similarities[labels, np.arange(batch.num_rows)]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "cluster_id": labels, "cosine": cosine}
            )

    return pages.mapInArrow(assign_clusters, _SCHEMA)
