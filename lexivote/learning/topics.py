"""Topic modelling with latent Dirichlet allocation (LDA), fitted by variational Bayes.

Initialization, updates and the stopping criterion follow Spark ML's online LDA (Hoffman, Blei and
Bach, 2010), which runs inference one page at a time. Here each task vectorizes inference over pages
of similar length and accelerates it with SQUAREM extrapolation (Varadhan and Roland, 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit, posexplode

from lexivote.functions import sparse
from lexivote.functions.sparse import (
    SparseRows,
    rebatch_by_entries,
    to_list_array,
    concat_ranges,
)
from lexivote.operators.tfidf import TfidfModel
from lexivote.plans.lineage import materialize, share
from lexivote.plans.partitions import sum_over_batches

N_TOPICS = 20
WORDS_PER_TOPIC = 5
_N_ITERATIONS = 20
# Sparser priors would lock pages into topics while the topics are still random.
_DOC_TOPIC_PRIOR = 1.0
_TOPIC_WORD_PRIOR = 0.2
# The learning rate decays with this power of the iteration number.
_LEARNING_DECAY = 0.51
# A page has converged when the mean absolute change in its topic counts is below this.
_CONVERGENCE_TOLERANCE = 1e-3
# Entries per group, chosen so that their topic weights fit in the CPU cache.
_GROUP_ENTRIES = 1 << 14
# Limits on the extrapolation step length (in pairs of updates) and the number of extrapolations.
# Once the latter is reached, inference falls back to plain updates.
_MAX_EXTRAPOLATION_STEP = 16
_MAX_EXTRAPOLATIONS = 100
_SCHEMA = "doc_id string, topic_id int, share double, words array<string>"


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` for positive ``x``, to about six digits."""
    inverse = 1 / (x + 3.5)
    shifted = x + 3.5 + inverse * (1 / 24 - 37 / 5760 * inverse * inverse)
    outer = x * (x + 3)
    return shifted * np.exp(-(2 * x + 3) * (1 / outer + 1 / (outer + 2)))


def _update_mixtures(
    weights: np.ndarray, counts: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    doc_weights = _exp_digamma(mixtures)
    return (
        _DOC_TOPIC_PRIOR
        + doc_weights
        * (_normalized_counts(weights, counts, doc_weights)[:, None] @ weights)[:, 0]
    )


def _extrapolate_mixtures(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    """Extrapolate each page's topic mixture from three successive iterates (SQUAREM)."""
    diff1 = second - first
    diff2 = third - 2 * second + first
    norm1, norm2 = (
        np.linalg.norm(diff, axis=1, keepdims=True) for diff in (diff1, diff2)
    )
    step_size = np.clip(norm1 / np.maximum(norm2, 1e-12), 1, _MAX_EXTRAPOLATION_STEP)
    return np.maximum(
        first + step_size * (2 * diff1 + step_size * diff2), _DOC_TOPIC_PRIOR
    )


def _infer_group_mixtures(weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Infer topic mixtures of shape ``(n_pages, n_topics)`` for a group of padded pages.

    ``counts`` has shape ``(n_pages, n_entries)``. ``weights`` holds the topic weights of each
    entry's word and has shape ``(n_pages, n_entries, n_topics)``.
    """
    n_pages, _, n_topics = weights.shape
    result = np.empty((n_pages, n_topics), weights.dtype)
    pages = np.arange(n_pages)
    mixtures = np.ones_like(result)
    active, n_extrapolations = np.ones(n_pages, bool), 0
    # Loosen the tolerance for very long pages, whose rounding errors would prevent convergence.
    tolerances = np.maximum(
        n_topics * _CONVERGENCE_TOLERANCE,
        32 * np.finfo(weights.dtype).eps * counts.sum(axis=1),
    )
    while len(pages):
        first = _update_mixtures(weights, counts, mixtures)
        second = _update_mixtures(weights, counts, first)
        third = _update_mixtures(weights, counts, second)
        converged = active & ~(np.abs(third - second).sum(axis=1) > tolerances)
        result[pages[converged]] = third[converged]
        active &= ~converged
        mixtures = (
            _extrapolate_mixtures(first, second, third)
            if n_extrapolations < _MAX_EXTRAPOLATIONS
            else third
        )
        n_extrapolations += 1
        if active.sum() < 0.7 * len(pages):
            state = pages, weights, counts, tolerances, mixtures, active
            pages, weights, counts, tolerances, mixtures, active = [
                arr[active] for arr in state
            ]
    return result


def _normalized_counts(
    weights: np.ndarray, counts: np.ndarray, doc_weights: np.ndarray
) -> np.ndarray:
    """Divide each entry's count by its word's total weight under the page's topic mixture."""
    return counts / (weights @ doc_weights[:, :, None])[:, :, 0]


def _e_step(pages: SparseRows, by_word: np.ndarray) -> tuple[np.ndarray, SparseRows]:
    """Return each page's topic counts, including the prior, and its :func:`_normalized_counts`."""
    sizes = np.diff(pages.offsets())
    order = np.argsort(sizes, kind="stable")
    mixtures = np.empty((pages.n_rows, by_word.shape[1]))
    ratios = np.empty(len(pages.weights))
    # Bucket pages by length, so padding to the longest in a group less than doubles any page.
    for bucket in np.split(
        order, np.flatnonzero(np.diff(np.frexp(sizes[order])[1])) + 1
    ):
        for chunk in sparse.steps(sizes[bucket], _GROUP_ENTRIES):
            group = bucket[chunk]
            entries = concat_ranges(pages.offsets()[group], sizes[group])
            is_entry = np.arange(sizes[group[-1]]) < sizes[group, None]
            positions, counts = (
                np.zeros(is_entry.shape, dtype) for dtype in (int, by_word.dtype)
            )
            positions[is_entry], counts[is_entry] = (
                pages.positions[entries],
                pages.weights[entries],
            )
            weights = by_word.take(positions, axis=0)
            mixtures[group] = inferred = _infer_group_mixtures(weights, counts)
            ratios[entries] = _normalized_counts(
                weights, counts, _exp_digamma(inferred)
            )[is_entry]
    return mixtures, replace(pages, weights=ratios)


def _word_topic_weights(topics: np.ndarray) -> np.ndarray:
    """Return topic weights of shape ``(n_words, n_topics)``.

    Only the proportions within a word matter, so each row is scaled to a maximum of 1.
    """
    weights = _exp_digamma(topics) / _exp_digamma(topics.sum(axis=1, keepdims=True))
    return np.ascontiguousarray((weights / weights.max(axis=0)).T, np.float32)


def _topic_counts(batch: pa.RecordBatch, by_word: np.ndarray) -> np.ndarray:
    """Return the expected count of each word in each topic, with shape ``(n_topics, n_words)``."""
    total = np.zeros(by_word.T.shape)
    for chunk in rebatch_by_entries([batch]):
        mixtures, ratios = _e_step(SparseRows.of(chunk), by_word)
        total += ratios.combine(
            np.ascontiguousarray(_exp_digamma(mixtures).T), len(by_word)
        )
    return total * by_word.T


def _infer_topic_mixtures(pages: DataFrame, topics: np.ndarray) -> DataFrame:
    """Return each page's topic distribution under the fitted ``topics`` as ``(doc_id, shares)``."""
    weights_bc = share(pages.sparkSession, _word_topic_weights(topics))

    def infer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_entries(batches):
            mixtures, _ = _e_step(SparseRows.of(batch), weights_bc.value)
            shares = mixtures / mixtures.sum(axis=1, keepdims=True)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shares": to_list_array(shares)}
            )

    return pages.mapInArrow(
        infer_batches, f"doc_id {dict(pages.dtypes)['doc_id']}, shares array<double>"
    )


def compute_page_topics(
    corpus: TfidfModel,
    n_topics: int = N_TOPICS,
    steps: int = _N_ITERATIONS,
    seed: int = 0,
) -> DataFrame:
    """Fit LDA and return ``(doc_id, topic_id, share, words)`` per vectorized page and topic.

    Each iteration scans the raw word counts of every page. A page's shares sum to 1. ``words``
    holds the topic's top words by weight times IDF, since common words would otherwise dominate
    every topic.
    """
    if corpus.counts.isEmpty():
        return corpus.counts.sparkSession.createDataFrame([], _SCHEMA)
    # With maxIter=0, Spark only initializes random topics and uses the row for the vocabulary size.
    lda = LDA(featuresCol="counts", k=n_topics, maxIter=0, seed=seed).fit(
        corpus.counts.limit(1)
    )
    topics = lda.topicsMatrix().toArray().T
    pages = materialize(corpus.count_vectors())
    for step in range(steps):
        counts = sum_over_batches(
            pages, _topic_counts, _word_topic_weights(topics), topics.shape
        )
        topics = topics + (step + 2) ** -_LEARNING_DECAY * (
            counts + _TOPIC_WORD_PRIOR - topics
        )
    idf = corpus.vectorizer.entries["idf"].to_numpy()
    top_indices = np.argsort(-topics * idf)[:, :WORDS_PER_TOPIC]
    top_words = [
        corpus.vectorizer.entries["word"].take(topic).to_pylist()
        for topic in top_indices
    ]
    shares = posexplode("shares").alias("topic_id", "share")
    mixtures = _infer_topic_mixtures(pages, topics).select("doc_id", shares)
    return mixtures.withColumn("words", get(lit(top_words), "topic_id"))
