"""Column expressions for sparse vectors stored as ascending ``positions`` and their ``weights``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exists, lit, sqrt, transform, when


def l2_normalize(weights: Column | str) -> Column:
    """Scale the weights to unit L2 norm. An all-zero vector is returned unchanged."""

    def divide_by_norm(sum_of_squares: Column) -> Column:
        norm = when(sum_of_squares > 0, sqrt(sum_of_squares)).otherwise(1.0)
        return transform(weights, lambda weight: weight / norm)

    return aggregate(weights, lit(0.0), lambda acc, x: acc + x * x, divide_by_norm)


def is_nonzero(weights: Column | str) -> Column:
    """Return whether any weight is non-zero."""
    return exists(weights, lambda weight: weight != 0)
