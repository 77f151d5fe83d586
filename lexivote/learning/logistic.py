"""One-vs-rest logistic regression for the largest categories.

All models are trained in the same passes over the pages, which avoids rescanning the whole corpus
for each model.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, col, get, isnotnull, lit, posexplode, when

from lexivote.functions.sparse import SparseRows, to_list_array
from lexivote.operators.categories import largest_categories, deduplicate_page_links
from lexivote.operators.dictionary import DICTIONARY_SIZE
from lexivote.operators.vectors import normalize_vectors
from lexivote.plans.lineage import materialize
from lexivote.plans.partitions import sum_over_batches

N_MODELS = 10
# Regularization strength: multiplies the sum of squared coefficients in the loss.
L2_PENALTY = 0.00005
# Category memberships are packed into a bitmask in one signed 64-bit integer.
_MAX_MODELS = 63
# The fit stops when every page's log odds are within roughly this distance of the exact optimum.
_LOG_ODDS_TOLERANCE = 0.005
_MAX_PASSES = 200
_LBFGS_HISTORY_SIZE = 15
# The intercept is the coefficient of a constant feature. A constant close to the norm of the mean
# page vector gives it the same curvature as the other coefficients, halving the number of passes.
_INTERCEPT_SCALING = 0.12


def _log_odds(pages: SparseRows, coefficients: np.ndarray) -> np.ndarray:
    return pages.dots(coefficients) + _INTERCEPT_SCALING * coefficients[:, -1:]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _gradient_and_loss(batch: pa.RecordBatch, coefficients: np.ndarray) -> np.ndarray:
    """Return one row per model: the gradient followed by the loss, both summed over the batch."""
    pages = SparseRows.of(batch)
    is_member = (
        batch["memberships"].to_numpy() >> np.arange(len(coefficients))[:, None] & 1
    )
    log_odds = _log_odds(pages, coefficients)
    errors = _sigmoid(log_odds) - is_member
    losses = np.logaddexp(0, log_odds) - is_member * log_odds
    word_grad = pages.combine(errors, coefficients.shape[1] - 1)
    return np.column_stack(
        [word_grad, _INTERCEPT_SCALING * errors.sum(axis=1), losses.sum(axis=1)]
    )


def _row_dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)[:, None]


def _lbfgs_direction(
    gradient: np.ndarray, history: deque, scale: np.ndarray
) -> np.ndarray:
    """Compute the L-BFGS search direction (Nocedal, 1980) independently for each model."""
    direction, alphas = -gradient, []
    for step, grad_diff, rho in reversed(history):
        alphas.append(rho * _row_dots(step, direction))
        direction -= alphas[-1] * grad_diff
    direction *= scale
    for (step, grad_diff, rho), alpha in zip(history, reversed(alphas)):
        direction += (alpha - rho * _row_dots(grad_diff, direction)) * step
    return direction


def minimize(
    objective: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    params: np.ndarray,
    initial_scale: np.ndarray,
    tolerance: float,
    max_passes: int = _MAX_PASSES,
) -> np.ndarray:
    """Minimize one convex function per row of ``params`` using L-BFGS.

    Each iteration evaluates ``objective`` once. If a trial step does not sufficiently reduce a
    row's loss, the row is left unchanged and its step size is halved for the next iteration.
    """
    loss, gradient = objective(params)
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    scale = initial_scale
    step_size = np.ones_like(loss)
    for _ in range(max_passes):
        if np.linalg.norm(gradient, axis=1).max() <= tolerance:
            return params
        step = step_size * _lbfgs_direction(gradient, history, scale)
        trial_loss, trial_gradient = objective(params + step)
        grad_diff = trial_gradient - gradient
        curvature = _row_dots(step, grad_diff)
        valid = curvature > 1e-18
        history.append(
            (step, grad_diff, np.divide(1, curvature, np.zeros_like(loss), where=valid))
        )
        scale = np.divide(
            curvature, _row_dots(grad_diff, grad_diff), scale.copy(), where=valid
        )

        accepted = trial_loss <= loss + 1e-4 * _row_dots(step, gradient)
        params = np.where(accepted, params + step, params)
        loss = np.where(accepted, trial_loss, loss)
        gradient = np.where(accepted, trial_gradient, gradient)
        step_size = np.where(accepted, 1.0, step_size / 2)
    raise RuntimeError(f"logistic regression did not converge in {max_passes} passes")


def _fit(
    train_df: DataFrame, n_pages: int, n_members: np.ndarray, penalty: float, width: int
) -> np.ndarray:
    """Fit coefficients of shape ``(n_models, width + 1)``, with the intercept term last."""
    penalties = np.append(np.full(width, penalty), 0.0)

    def objective(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shape = (len(params), width + 2)
        means = sum_over_batches(train_df, _gradient_and_loss, params, shape) / n_pages
        shrinkage = penalties * params
        return (
            means[:, -1:] + _row_dots(shrinkage, params),
            means[:, :-1] + 2 * shrinkage,
        )

    prior = n_members[:, None] / n_pages
    initial = np.hstack(
        [
            np.zeros((len(prior), width)),
            np.log(prior / (1 - prior)) / _INTERCEPT_SCALING,
        ]
    )
    if not len(initial):
        return initial
    initial_scale = 1 / (2 * _INTERCEPT_SCALING**2 * prior * (1 - prior) + 2 * penalty)
    return minimize(
        objective, initial, initial_scale, 2 * penalty * _LOG_ODDS_TOLERANCE
    )


@dataclass(frozen=True)
class LogisticModels:
    """Trained binary classifiers, one per category.

    Attributes:
        categories: the modelled categories, largest first.
        coefficients: one row of coefficients per category.
        pages: every page's unit vector and ``memberships`` bitmask, which is null for pages
            without a category link.
    """

    categories: list[str]
    coefficients: np.ndarray
    pages: DataFrame

    @classmethod
    def train(
        cls,
        vectors: DataFrame,
        links: DataFrame,
        n_models: int = N_MODELS,
        penalty: float = L2_PENALTY,
        width: int = DICTIONARY_SIZE,
    ) -> LogisticModels:
        """Train on all linked pages, skipping any category that contains all of them."""
        if not 1 <= n_models <= _MAX_MODELS:
            raise ValueError(
                f"the number of models must be from 1 to {_MAX_MODELS}: {n_models}"
            )
        pages = materialize(normalize_vectors(vectors))
        members = materialize(deduplicate_page_links(links, pages))
        n_pages = members.select("doc_id").distinct().count()
        largest = largest_categories(members, n_models, "n_members")
        selected = largest.where(col("n_members") < n_pages).orderBy("rank").collect()
        categories = [row.category for row in selected]

        bit = lit(0)
        for index, category in enumerate(categories):
            bit = when(col("category") == category, 1 << index).otherwise(bit)
        labels = members.groupBy("doc_id").agg(F.sum(bit).alias("memberships"))
        pages = materialize(pages.join(labels, "doc_id", "left"))
        train_df = pages.where(isnotnull("memberships")).drop("doc_id")
        sizes = np.array([row.n_members for row in selected])
        return cls(categories, _fit(train_df, n_pages, sizes, penalty, width), pages)

    def page_probabilities(self) -> DataFrame:
        """Return ``(doc_id, category, is_member, probability)`` for every page, linked or not."""
        coefficients_bc = self.pages.sparkSession.sparkContext.broadcast(
            self.coefficients
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                probabilities = _sigmoid(
                    _log_odds(SparseRows.of(batch), coefficients_bc.value)
                )
                passthrough = batch.select(["doc_id", "memberships"])
                yield passthrough.append_column(
                    "probabilities", to_list_array(probabilities.T)
                )

        schema = "doc_id string, memberships bigint, probabilities array<double>"
        scored = self.pages.fillna({"memberships": 0}).mapInArrow(score_batches, schema)
        exploded = scored.select(
            "*", posexplode("probabilities").alias("index", "probability")
        )
        return exploded.select(
            "doc_id",
            get(lit(self.categories).cast("array<string>"), "index").alias("category"),
            (bit_get("memberships", "index") == 1).alias("is_member"),
            "probability",
        )
