"""Random projection of sparse vectors to dense embeddings that approximately preserve cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lexivote.functions.sparse import SparseRows, to_list_array
from lexivote.operators.dictionary import DICTIONARY_SIZE
from lexivote.operators.vectors import directions

EMBEDDING_SIZE = 256
# Each word contributes to one coordinate in each block of the embedding.
_PROJECTION_BLOCKS = 32


def _project(vectors: SparseRows, width: int, size: int, seed: int) -> np.ndarray:
    """Apply a sparse Johnson-Lindenstrauss projection (Kane and Nelson, 2014).

    Returns an array of shape ``(n_rows, size)``. The projection is deterministic given the seed, so
    every task rebuilds the same one and nothing needs to be broadcast.
    """
    rng = np.random.default_rng(seed)
    block_size = size // _PROJECTION_BLOCKS
    blocks = []
    for _ in range(_PROJECTION_BLOCKS):
        indices = (
            vectors.rows * block_size
            + rng.integers(block_size, size=width)[vectors.positions]
        )
        terms = rng.choice([-1.0, 1.0], size=width)[vectors.positions] * vectors.weights
        blocks.append(
            np.bincount(indices, terms, vectors.n_rows * block_size).reshape(
                -1, block_size
            )
        )
    return np.hstack(blocks)


def embed_vectors(
    vectors: DataFrame,
    size: int = EMBEDDING_SIZE,
    width: int = DICTIONARY_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, embedding)`` with a unit-length embedding for each non-zero vector.

    Dot products of embeddings approximate the true cosine with an error near ``1 / sqrt(size)``.
    """
    if size < _PROJECTION_BLOCKS or size % _PROJECTION_BLOCKS:
        raise ValueError(
            f"the embedding size must be a multiple of {_PROJECTION_BLOCKS}: {size}"
        )

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embeddings = _project(SparseRows.of(batch), width, size, seed)
            embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "embedding": to_list_array(embeddings)}
            )

    return directions(vectors).mapInArrow(
        embed_batches, "doc_id string, embedding array<double>"
    )
