"""NumPy helpers for processing Arrow batches of sparse vectors inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_ENTRIES = 1_000_000
# Shorter vectors are counted as this many entries, which also caps the rows per batch or block.
MIN_ENTRIES_PER_ROW = 40


def rebatch_by_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup vectors of any length into batches of about ``BATCH_ENTRIES`` entries."""
    buffered, remaining_capacity = [], BATCH_ENTRIES
    for batch in batches:
        sizes = np.maximum(
            pc.list_value_length(batch["positions"]).to_numpy(), MIN_ENTRIES_PER_ROW
        )
        while len(batch):
            n_rows = int(np.searchsorted(np.cumsum(sizes), remaining_capacity)) + 1
            buffered.append(batch[:n_rows])
            remaining_capacity -= sizes[:n_rows].sum()
            batch, sizes = batch[n_rows:], sizes[n_rows:]
            if remaining_capacity <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_capacity = [], BATCH_ENTRIES
    if buffered:
        yield pa.concat_batches(buffered)


def steps(lengths: np.ndarray, limit: int) -> list[slice]:
    """Return slices that split items into contiguous chunks of about ``limit`` total length."""
    chunk_ids = (np.cumsum(lengths) - lengths) // limit
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(lengths)]
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    n_rows: int
    rows: np.ndarray
    positions: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> SparseRows:
        """Build a matrix from the ``positions`` and ``weights`` columns of a batch."""
        lengths = pc.list_value_length(batch["positions"]).to_numpy()
        return cls(
            batch.num_rows,
            np.repeat(np.arange(batch.num_rows), lengths),
            pc.list_flatten(batch["positions"]).to_numpy().astype(np.int64),
            pc.list_flatten(batch["weights"]).to_numpy(),
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return np.searchsorted(self.rows, np.arange(self.n_rows + 1))

    def offsets(self) -> np.ndarray:
        """Return each row's start offset, followed by the total entry count (CSR ``indptr``)."""
        return self._offsets

    def sizes(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the number of entries in each of the given rows."""
        return self._offsets[row_indices + 1] - self._offsets[row_indices]

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Select rows in the given order, reindexed from 0."""
        sizes = self.sizes(row_indices)
        indices = concat_ranges(self._offsets[row_indices], sizes)
        rows = np.repeat(np.arange(len(row_indices)), sizes)
        return SparseRows(
            len(row_indices), rows, self.positions[indices], self.weights[indices]
        )

    def where(self, mask: np.ndarray) -> SparseRows:
        """Filter entries by ``mask``, preserving the number of rows."""
        return SparseRows(
            self.n_rows, self.rows[mask], self.positions[mask], self.weights[mask]
        )

    def without_zeros(self) -> SparseRows:
        """Drop zero-weight entries, preserving the number of rows."""
        return self.where(self.weights != 0)

    def between(self, start: int, stop: int) -> SparseRows:
        """Return the rows in ``[start, stop)``, reindexed from 0."""
        span = slice(*np.searchsorted(self.rows, [start, stop]))
        n_rows = min(stop, self.n_rows) - start
        return SparseRows(
            n_rows, self.rows[span] - start, self.positions[span], self.weights[span]
        )

    def paired_dots(self, other: SparseRows) -> np.ndarray:
        """Compute the dot product of each row with the corresponding row of ``other``."""
        left_keys, right_keys = (
            matrix.rows << 32 | matrix.positions for matrix in (self, other)
        )
        right_indices = np.searchsorted(right_keys, left_keys)
        is_match = np.append(right_keys, -1)[right_indices] == left_keys
        terms = self.weights[is_match] * other.weights[right_indices[is_match]]
        return np.bincount(self.rows[is_match], terms, self.n_rows).astype(np.float64)

    def dots(self, dense_vectors: np.ndarray) -> np.ndarray:
        """Compute the dot product of each dense vector with each row, shaped (vectors, rows)."""
        products = np.empty((len(dense_vectors), self.n_rows))
        for product, vector in zip(products, dense_vectors):
            terms = vector[self.positions] * self.weights
            product[:] = np.bincount(self.rows, terms, self.n_rows)
        return products

    def combine(self, coefficients: np.ndarray, width: int) -> np.ndarray:
        """Compute a dense linear combination of the rows for each row of ``coefficients``."""
        sums = np.empty((len(coefficients), width))
        for total, row_coeffs in zip(sums, coefficients):
            total[:] = np.bincount(
                self.positions, row_coeffs[self.rows] * self.weights, width
            )
        return sums
