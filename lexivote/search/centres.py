"""Per-task logic for splitting a cell: spherical k-means on a sample of bounded size."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa

from lexivote.functions.sparse import SparseRows

CENTRES_SCHEMA = (
    "_cell string, _child string, positions array<int>, weights array<double>"
)
# Centres keep only their top-weighted words, so scoring one costs about as much as scoring a page.
MAX_CENTRE_WORDS = 512
_KMEANS_ITERATIONS = 6


def _normalized_cluster_sums(
    vectors: SparseRows, labels: np.ndarray, n_centres: int
) -> np.ndarray:
    """Return each cluster's L2-normalized sum as a dense row, ignoring labels >= ``n_centres``."""
    width = vectors.positions.max(initial=0) + 1
    assigned = vectors.where(labels[vectors.rows] < n_centres)
    flat_indices = labels[assigned.rows] * width + assigned.positions
    sums = np.bincount(flat_indices, assigned.weights, n_centres * width).reshape(
        n_centres, width
    )
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return sums / np.where(norms > 0, norms, 1)


def _truncate_centre(centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nonzero = np.flatnonzero(centre)
    positions = np.sort(
        nonzero[np.argsort(-np.abs(centre[nonzero]), kind="stable")[:MAX_CENTRE_WORDS]]
    )
    return positions.astype(np.int32), centre[positions] / (
        np.linalg.norm(centre[positions]) or 1
    )


def fit_centres(sample: pa.Table) -> pa.Table:
    """Split one ``_cell`` into up to ``_n_children`` clusters and return their unit-norm centres.

    The rows with the lowest ``_lot`` are the initial centres, so task retries are deterministic.
    """
    vectors = SparseRows.of(sample.sort_by("_lot")).without_zeros()
    norms = np.sqrt(np.bincount(vectors.rows, vectors.weights**2))
    vectors = replace(vectors, weights=vectors.weights / norms[vectors.rows])
    cell = sample["_cell"][0].as_py()
    n_centres = sample["_n_children"][0].as_py()
    labels = np.arange(vectors.n_rows)
    for _ in range(_KMEANS_ITERATIONS):
        labels = vectors.dots(
            _normalized_cluster_sums(vectors, labels, n_centres)
        ).argmax(axis=0)
    used_labels = np.unique(labels)
    positions, weights = zip(
        *map(
            _truncate_centre,
            _normalized_cluster_sums(vectors, labels, n_centres)[used_labels],
        )
    )
    return pa.table(
        {
            "_cell": [cell] * len(used_labels),
            "_child": [f"{cell}/{label}" for label in used_labels],
            "positions": pa.array(positions, pa.list_(pa.int32())),
            "weights": pa.array(weights, pa.list_(pa.float64())),
        }
    )
