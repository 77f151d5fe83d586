"""PCA whitening: transform embeddings to have uncorrelated components with unit variance.

Spark computes the mean in one pass and the Gram matrix of the centred vectors in a second, so a
large common offset causes no loss of precision. Partial sums are combined by tree aggregation, and
no vectors are shuffled. The driver receives one square matrix sized by the vector dimension, which
:mod:`lexivote.llm.eigen` decomposes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, size

from lexivote.functions.sparse import to_list_array
from lexivote.llm import eigen
from lexivote.llm.rows import Columns, with_arrow_columns
from lexivote.plans.lineage import share
from lexivote.plans.partitions import FAN_IN, sum_over_batches
from lexivote.sources import files

MAX_WIDTH = 8192

_EPSILON = np.finfo(np.float64).eps
# Summing the squares of larger values could overflow.
_MAX_ABS_VALUE = 1e140
# Variances below this fraction of the largest are indistinguishable from covariance rounding error.
_MIN_VARIANCE_RATIO = 1e-12
_MAX_AGGREGATION_BYTES = 256_000_000


def _as_double_array(column: str) -> Column:
    return col(column).cast("array<double>")


def _is_valid_vector(column: str) -> Column:
    """Check that a vector is non-empty and all its elements are within range.

    NaN fails because Spark orders it above every number. A null element makes the result null.
    """
    return (size(column) > 0) & forall(
        _as_double_array(column), lambda x: F.abs(x) <= _MAX_ABS_VALUE
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _column_sums(batch: pa.RecordBatch, _: None) -> np.ndarray:
    return _to_matrix(batch[0]).sum(axis=0)


def _centred_gram_matrix(batch: pa.RecordBatch, centre: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of the centred vectors.

    A column of ones is appended so that the result also holds the column sums and the row count.
    """
    centred = np.column_stack([_to_matrix(batch[0]) - centre, np.ones(len(batch))])
    return centred.T @ centred


def _covariance(vectors: DataFrame, centre: np.ndarray) -> np.ndarray | None:
    """Return the population covariance, corrected for any offset of ``centre`` from the mean."""
    shape = (len(centre) + 1,) * 2
    fan_in = min(max(_MAX_AGGREGATION_BYTES // (8 * math.prod(shape)), 2), FAN_IN)
    gram = sum_over_batches(vectors, _centred_gram_matrix, centre, shape, fan_in)
    if not gram[-1, -1]:
        return None
    moments = gram[:, :-1] / gram[-1, -1]
    return moments[:-1] - np.outer(moments[-1], moments[-1])


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform.

    Attributes:
        n_rows: the number of training vectors.
        total: the sum of the training vectors.
        components: unit eigenvectors of the covariance matrix as columns, by descending variance.
        variances: the eigenvalue of each component.
        explained: the explained variance ratio of each component.
    """

    n_rows: int
    total: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, n_components: int | None = None, column: str = "embedding"
    ) -> WhiteningModel:
        """Fit on the vectors in ``column``, keeping up to ``n_components`` (default: all).

        A vector is skipped if it is null, empty, not of the most common length, or has an element
        that is null, non-finite or above 1e140 in magnitude. Rows are not deduplicated.
        Zero-variance directions cannot be scaled and are dropped, so empty or constant input yields
        no components. For tied variances, the choice of orthogonal basis is arbitrary.
        """
        valid_df = df.where(_is_valid_vector(column)).select(
            _as_double_array(column).alias("vector")
        )
        width_counts = valid_df.groupBy(size("vector").alias("width")).count()
        width, n_rows = width_counts.orderBy(desc("count"), "width").first() or (0, 0)
        if not n_rows:
            return cls(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
        if width > MAX_WIDTH:
            raise ValueError(f"vectors may have at most {MAX_WIDTH} entries: {width}")
        vectors = valid_df.where(size("vector") == width)
        total = sum_over_batches(vectors, _column_sums, None, (width,))
        mean = total / n_rows
        covariance = _covariance(vectors, mean)
        eigenvalues, eigenvectors = eigen.eigendecompose(covariance)
        noise_floor = max(
            _MIN_VARIANCE_RATIO * eigenvalues[0], _EPSILON**2 * (mean @ mean)
        )
        selected = np.flatnonzero(eigenvalues > noise_floor)[:n_components]
        explained = eigenvalues[selected] / np.trace(covariance)
        return cls(
            n_rows, total, eigenvectors[:, selected], eigenvalues[selected], explained
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so the same transform can be applied to new vectors.

        The summary is written last, so a partially written model cannot be loaded.
        """
        files.validate_output_paths(spark, path)
        components = {
            "component": np.arange(1, len(self.variances) + 1),
            "direction": to_list_array(self.components.T),
            "variance": self.variances,
            "explained": self.explained,
        }
        summary = {"n_rows": [self.n_rows], "total": to_list_array(self.total[None])}
        for name, columns in {"components": components, "summary": summary}.items():
            spark.createDataFrame(pa.table(columns)).write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a model written by :meth:`save`. The round trip is bit-exact."""
        n_rows, total = spark.read.parquet(f"{path}/summary").first()
        table = spark.read.parquet(f"{path}/components").toArrow().sort_by("component")
        flat_components = table["direction"].combine_chunks().flatten().to_numpy()
        components = flat_components.reshape(len(table), len(total)).T
        variances, explained = (
            table[name].to_numpy() for name in ("variance", "explained")
        )
        return cls(n_rows, np.array(total), components, variances, explained)

    @property
    def mean(self) -> np.ndarray:
        """The mean of the training vectors."""
        return self.total / self.n_rows

    def usable(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Filter to rows whose vectors are valid and match the model's input dimension."""
        return df.where(_is_valid_vector(column) & (size(column) == len(self.mean)))

    def apply(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Return the :meth:`usable` rows with a ``whitened`` array of one value per component."""
        shared_params = share(
            df.sparkSession, (self.mean, self.components / np.sqrt(self.variances))
        )

        def project(vectors: pa.Array) -> Columns:
            mean, projection = shared_params.value
            return {
                "whitened": to_list_array((_to_matrix(vectors) - mean) @ projection)
            }

        valid_df = self.usable(df, column)
        return with_arrow_columns(
            valid_df, _as_double_array(column), project, "whitened array<double>"
        )

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        On training data this measures numerical error; on new data it measures drift. Returns 0 if
        there are no rows or no components.
        """
        width = len(self.variances)
        whitened = self.apply(df, column).select("whitened")
        covariance = _covariance(whitened, np.zeros(width)) if width else None
        return (
            0.0
            if covariance is None
            else float(np.abs(covariance - np.eye(width)).max())
        )
