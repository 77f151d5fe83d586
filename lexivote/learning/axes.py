"""Truncated singular value decomposition (SVD) of sparse vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, lit, posexplode
from pyspark.sql.types import ArrayType, DoubleType, StructType

from lexivote.functions.sparse import SparseRows, rebatch_by_entries, to_list_array
from lexivote.operators.dictionary import DICTIONARY_SIZE
from lexivote.operators.vectors import VECTOR_COLUMNS
from lexivote.plans.partitions import sum_over_batches

N_COMPONENTS = 20
_N_OVERSAMPLES = 10
_MAX_PASSES = 25
# Eigenvalues below this fraction of the largest one are treated as rounding noise.
_NOISE_TOLERANCE = 1e-12


def _gram_product(batch: pa.RecordBatch, block: np.ndarray) -> np.ndarray:
    chunks = map(SparseRows.of, rebatch_by_entries([batch]))
    products = (rows.combine(rows.dots(block), block.shape[1]) for rows in chunks)
    return sum(products, np.zeros_like(block))


def _orthonormalize_block(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``block`` against the orthonormal ``basis``, dropping dependent rows."""
    # Orthogonalize twice: the second pass removes the rounding errors of the first.
    for _ in range(2):
        sq_norm = np.vdot(block, block)
        block = block - (block @ basis.T) @ basis
        eigvals, eigvecs = np.linalg.eigh(block @ block.T)
        significant = eigvals > _NOISE_TOLERANCE * eigvals.max(
            initial=_NOISE_TOLERANCE * sq_norm
        )
        block = (eigvecs[:, significant] / np.sqrt(eigvals[significant])).T @ block
    return block


@dataclass(frozen=True)
class TruncatedSVD:
    """Top singular values in descending order, with right singular vectors as ``loadings`` rows."""

    singular_values: np.ndarray
    loadings: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        n_components: int = N_COMPONENTS,
        width: int = DICTIONARY_SIZE,
        tolerance: float = 0.002,
        seed: int = 0,
    ) -> TruncatedSVD:
        """Fit on materialized vectors using block Krylov iteration (Musco and Musco, 2015).

        This takes a few passes over the data, whereas single-vector iteration takes hundreds. It
        stops when the relative change in every singular value is within ``tolerance``. Fewer than
        ``n_components`` components are returned if the input has lower rank.
        """
        rows = vectors.select(*VECTOR_COLUMNS)
        basis = gram_products = loadings = np.empty((0, width))
        values = np.empty(0)
        block = np.random.default_rng(seed).standard_normal(
            (n_components + _N_OVERSAMPLES, width)
        )
        for _ in range(_MAX_PASSES):
            block = _orthonormalize_block(block, basis)
            if not len(block):
                break
            basis = np.vstack([basis, block])
            block = sum_over_batches(rows, _gram_product, block, block.shape)
            gram_products = np.vstack([gram_products, block])

            eigvals, eigvecs = np.linalg.eigh(gram_products @ basis.T)
            leading = np.flatnonzero(eigvals > _NOISE_TOLERANCE * eigvals[-1])[::-1][
                :n_components
            ]
            prev_values = values
            values = np.sqrt(eigvals[leading])
            loadings = eigvecs[:, leading].T @ basis
            if len(prev_values) == len(values) and np.allclose(
                prev_values, values, tolerance, 0
            ):
                break
        else:
            raise RuntimeError(f"the axes did not converge in {_MAX_PASSES} passes")
        signs = np.sign(
            loadings[np.arange(len(loadings)), np.abs(loadings).argmax(axis=1)]
        )
        return cls(values, loadings * signs[:, None])

    def coordinates(self, vectors: DataFrame, key: str) -> DataFrame:
        """Project each vector onto the components and return ``(key, coordinates)``."""
        loadings_bc = vectors.sparkSession.sparkContext.broadcast(self.loadings)

        def project_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_entries(batches):
                projected = SparseRows.of(batch).dots(loadings_bc.value).T
                yield pa.record_batch(
                    {key: batch[key], "coordinates": to_list_array(projected)}
                )

        schema = StructType([vectors.schema[key]]).add(
            "coordinates", ArrayType(DoubleType())
        )
        return vectors.select(key, *VECTOR_COLUMNS).mapInArrow(
            project_batches, schema.toNullable()
        )

    def word_loadings(self, dictionary: DataFrame) -> DataFrame:
        """Return ``(axis_no, word, loading, singular_value)`` per component and dictionary word."""
        one_hot = dictionary.select(
            "word", array("pos").alias("positions"), array(lit(1.0)).alias("weights")
        )
        loadings = self.coordinates(one_hot, "word").select(
            "word", posexplode("coordinates").alias("index", "loading")
        )
        values = lit(self.singular_values.tolist()).cast("array<double>")
        return loadings.select(
            (col("index") + 1).alias("axis_no"),
            "word",
            "loading",
            get(values, "index").alias("singular_value"),
        )
