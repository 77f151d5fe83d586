"""Eigendecomposition of a covariance matrix, computed in single precision and refined in double.

Uses the iterative refinement of Ogita and Aishima (2018), which needs only matrix products and
converges quadratically. It cannot separate eigenvalues whose gap is smaller than the current error.
Each such cluster is shifted to zero, which widens its relative gaps, and solved as a separate
subproblem (Ogita and Aishima, 2019).
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_MAX_STEPS = 20
# An eigenvalue gap must exceed the error by this factor for refinement to converge quickly.
_SAFETY_FACTOR = 16


def _refine_eigenvectors(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run one refinement step and return the updated vectors and the eigenvalue cluster indices.

    Vectors within a cluster are only reorthogonalized against each other, not separated.
    """
    ortho_error = np.eye(len(matrix)) - vectors.T @ vectors
    projected = vectors.T @ (matrix @ vectors)
    # Symmetrize, because small eigenvalue gaps would amplify asymmetric rounding errors.
    ortho_error = (ortho_error + ortho_error.T) / 2
    projected = (projected + projected.T) / 2
    values = np.diag(projected) / (1 - np.diag(ortho_error))
    norm = np.abs(values).max()
    error = 2 * (
        np.linalg.norm(projected - np.diag(values)) + norm * np.linalg.norm(ortho_error)
    )
    # The second bound forces every shifted cluster to split, so the recursion terminates.
    min_gap = min(_SAFETY_FACTOR * max(error, _EPSILON * norm), norm / len(matrix))
    gaps = values - values[:, None]
    correction = ortho_error / 2
    np.divide(
        projected + ortho_error * values,
        gaps,
        out=correction,
        where=np.abs(gaps) > min_gap,
    )
    order = np.argsort(values)
    clusters = np.split(order, np.flatnonzero(np.diff(values[order]) > min_gap) + 1)
    return vectors + vectors @ correction, [
        cluster for cluster in clusters if len(cluster) > 1
    ]


def _untangle(matrix: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Rotate a cluster's basis onto its eigenvectors. Any basis is valid for equal eigenvalues."""
    product = matrix @ basis
    shifted = basis.T @ (
        product - (basis * product).sum() / (basis * basis).sum() * basis
    )
    if np.abs(shifted).max() <= 4 * _EPSILON:
        return basis
    return basis @ eigendecompose((shifted + shifted.T) / 2)[1]


def eigendecompose(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues in descending order and its unit eigenvectors.

    The eigenvectors are columns, each signed so that its largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).sum(axis=0).max(initial=0)
    if not np.isfinite(scale):
        raise ValueError("the matrix is not finite")
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scaled = matrix / scale
    vectors = np.linalg.eigh(scaled.astype(np.float32)).eigenvectors.astype(np.float64)
    tolerance = 16 * _EPSILON * np.sqrt(len(scaled))
    for _ in range(_MAX_STEPS):
        vectors, clusters = _refine_eigenvectors(scaled, vectors)
        for cluster in clusters:
            vectors[:, cluster] = _untangle(scaled, vectors[:, cluster])
        product = scaled @ vectors
        values = (vectors * product).sum(axis=0)
        residuals = product - vectors * values, vectors.T @ vectors - np.eye(
            len(scaled)
        )
        if max(np.abs(residual).max() for residual in residuals) <= tolerance:
            order = np.argsort(-values, kind="stable")
            signs = np.sign(
                vectors[np.abs(vectors).argmax(axis=0), np.arange(len(scaled))]
            )
            return values[order] * scale, (vectors * signs)[:, order]
    raise ArithmeticError(f"the eigenvectors did not settle in {_MAX_STEPS} steps")
