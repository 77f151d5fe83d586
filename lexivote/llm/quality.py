"""Document quality filtering with two heuristic rules and a calibrated logistic regression.

The features are the relative frequencies of word and character n-grams, hashed into a fixed number
of buckets. One model is trained per shard of the labelled rows, each within a single task, and the
weights are averaged (Mann et al., 2009). Margins are then calibrated to probabilities by Platt
scaling on a holdout set (Platt, 1999).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from lexivote.functions.sparse import SparseRows
from lexivote.learning.logistic import minimize
from lexivote.llm import texts
from lexivote.llm.rows import Columns, with_arrow_columns, iter_slices
from lexivote.llm.text_measures import compute_text_metrics
from lexivote.llm.texts import TokenizedTexts
from lexivote.plans.lineage import materialize

_BUCKET_BITS = 18
_BIAS_INDEX = 1 << _BUCKET_BITS
_WORD_ORDERS = (1, 2)
_CHARACTER_ORDERS = (1, 2, 3)
_SHARD_BYTES = 4_000_000
_BYTES_PER_ROW = 100
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a document must meet to be kept. They do not depend on the corpus being scored."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


def _hash_features(
    column: pa.Array, words: TokenizedTexts
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and the per-text n-gram counts for each n-gram type."""
    # Map every immediate repeat of a word to the same sentinel token, whatever the word.
    is_run_start = texts.run_start_mask(words.hashes) | texts.run_start_mask(
        words.owners
    )
    tokens = np.where(is_run_start, words.hashes, np.uint64(1))
    for values, offsets, orders in (
        (tokens, words.offsets, _WORD_ORDERS),
        (*texts.to_code_points(column), _CHARACTER_ORDERS),
    ):
        for order in orders:
            hashes = texts.rolling_hash(values, order)[
                texts.valid_window_mask(offsets, order)
            ]
            buckets = (hashes >> 8 * values.itemsize - _BUCKET_BITS).astype(np.intp)
            yield buckets, np.maximum(np.diff(offsets) - order + 1, 0)


def _margins(
    weights: np.ndarray, column: pa.Array, words: TokenizedTexts
) -> np.ndarray:
    margins = np.full(len(column), weights[_BIAS_INDEX])
    for buckets, counts in _hash_features(column, words):
        has_ngrams = counts > 0
        starts = texts.lengths_to_offsets(counts)[:-1][has_ngrams]
        margins[has_ngrams] += (
            np.add.reduceat(weights.take(buckets), starts) / counts[has_ngrams]
        )
    return margins


def _feature_matrix(column: pa.ChunkedArray) -> SparseRows:
    n_rows, row_offset = len(column), 0
    keys = [np.arange(n_rows) << 32 | _BIAS_INDEX]
    frequencies = [np.ones(n_rows)]
    for batch in iter_slices(column.chunks):
        for buckets, counts in _hash_features(batch, TokenizedTexts.of(batch)):
            row_indices = np.repeat(np.arange(len(batch)), counts)
            cell_keys, cell_counts = np.unique(
                row_indices << 32 | buckets, return_counts=True
            )
            keys.append(cell_keys + (row_offset << 32))
            frequencies.append(cell_counts / counts[cell_keys >> 32])
        row_offset += len(batch)
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    return SparseRows(
        n_rows, *np.divmod(keys[order], 2**32), np.concatenate(frequencies)[order]
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _fit_logistic_regression(
    features: SparseRows, targets: np.ndarray, width: int, penalty: float
) -> np.ndarray:
    """Return the weights that minimise the mean log loss plus an L2 ``penalty``."""

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        margins = features.dots(weights)
        loss = (np.logaddexp(0, margins) - targets * margins).mean(
            axis=1, keepdims=True
        )
        gradient = features.combine((_sigmoid(margins) - targets) / len(targets), width)
        return loss + penalty / 2 * (weights**2).sum(), gradient + penalty * weights

    initial_weights = np.zeros((1, width))
    return minimize(
        compute_loss_and_gradient,
        initial_weights,
        np.ones((1, 1)),
        tolerance=5e-5,
        max_passes=2000,
    )[0]


def _fit_averaged_weights(train_df: DataFrame, penalty: float) -> np.ndarray:
    """Fit one model per size-bounded shard and average the weights.

    At most one row per bucket is collected to the driver.
    """
    total_bytes = F.sum(octet_length("text") + _BYTES_PER_ROW)
    n_rows, n_bytes = train_df.agg(count("*"), total_bytes).first()
    weights = np.zeros(_BIAS_INDEX + 1)
    if not n_rows:
        return weights

    def fit_shard(shard: pa.Table) -> pa.Table:
        features = _feature_matrix(shard["text"])
        shard_weights = _fit_logistic_regression(
            features, shard["quality"].to_numpy(), _BIAS_INDEX + 1, penalty
        )
        nonzero = np.flatnonzero(shard_weights)
        return pa.table(
            {"bucket": nonzero, "weight": shard_weights[nonzero] * len(shard) / n_rows}
        )

    n_shards = math.ceil(n_bytes / _SHARD_BYTES)
    averaged = (
        train_df.withColumn("shard", pmod(F.hash("doc_id"), lit(n_shards)))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "bucket bigint, weight double")
        .groupBy("bucket")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    weights[averaged["bucket"].to_numpy()] = averaged["weight"].to_numpy()
    return weights


def _fit_platt_scaling(
    holdout_df: DataFrame, weights: np.ndarray
) -> tuple[float, float]:
    """Return the slope and intercept that fit the holdout margins to their smoothed labels."""

    def score_batch(column: pa.Array) -> Columns:
        return {"margin": _margins(weights, column, TokenizedTexts.of(column))}

    scored = with_arrow_columns(
        holdout_df, "text", score_batch, "margin double"
    ).select("margin", "quality")
    margins, labels = (column.to_numpy() for column in scored.toArrow().columns)
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    if not n_positive or not n_negative:
        return 1.0, 0.0
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    values = np.column_stack([margins, np.ones_like(margins)]).ravel()
    features = SparseRows(len(margins), *np.divmod(np.arange(len(values)), 2), values)
    slope, intercept = _fit_logistic_regression(
        features, targets, width=2, penalty=1e-9
    )
    return slope, intercept


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample one labelled text per id for up to ``max_rows`` ids, which caps the broadcast size."""
    sampled_labels = (
        labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_labels), "doc_id")
    )
    return materialize(
        labelled.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    )


@dataclass(frozen=True)
class QualityModel:
    """A linear quality classifier: bucket weights, a bias and Platt scaling parameters."""

    weights: np.ndarray
    slope: float
    shift: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 10_000,
        penalty: float = 1e-5,
    ) -> QualityModel:
        """Train on the 0/1 ``quality`` labels of at most ``max_rows`` documents, sampled by hash.

        Null or invalid labels are skipped, as are null ids and texts. Multiple labels for an id are
        averaged. A fifth of the texts, including their duplicates, is held out for calibration,
        which is skipped unless the holdout has both classes. With no labels, every probability is
        0.5.
        """
        sample = _sample_labelled_texts(docs, labels, max_rows)
        is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
        weights = _fit_averaged_weights(sample.where(~is_holdout), penalty)
        return cls(weights, *_fit_platt_scaling(sample.where(is_holdout), weights))

    def _score(self, column: pa.Array) -> Columns:
        words = TokenizedTexts.of(column)
        margins = _margins(self.weights, column, words)
        return {
            **compute_text_metrics(words),
            "probability": _sigmoid(self.slope * margins + self.shift),
        }

    def judge(
        self, docs: DataFrame, thresholds: Thresholds = Thresholds()
    ) -> DataFrame:
        """Add the ``compute_text_metrics`` counts, ``probability`` and the filter flags.

        ``base_failed`` is true if a document is too short or too repetitive. ``kept`` is true if it
        passes both rules and its quality probability meets the threshold. Null text is treated as
        empty and so fails. Scoring depends only on the text, so duplicate rows get the same result.
        """
        schema = (
            "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
            "n_repeat_words bigint, probability double"
        )
        n_words = col("n_words")
        is_repetitive = (
            100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
        )
        fails_rules = (n_words < thresholds.min_words) | is_repetitive
        is_kept = ~fails_rules & (col("probability") >= thresholds.min_probability)
        scored = with_arrow_columns(docs, "text", self._score, schema)
        return scored.withColumns({"base_failed": fails_rules, "kept": is_kept})
