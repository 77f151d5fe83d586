"""Word embeddings from co-occurrence counts.

Builds a word-context matrix of positive pointwise mutual information (PPMI) and reduces it with
truncated SVD (Levy and Goldberg, 2014). Unlike gradient-based training, this scans the corpus once,
as a plain aggregation, and produces the same vectors on any cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    explode,
    lit,
    log,
    transform,
)

from lexivote.functions.scalars import COSINE_DECIMALS
from lexivote.functions.text import words
from lexivote.learning.axes import TruncatedSVD
from lexivote.operators.tfidf import Vectorizer
from lexivote.operators.vectors import directions, pack_vectors
from lexivote.plans.lineage import materialize
from lexivote.search.corpus import match_within
from lexivote.search.spec import SearchSpec

EMBEDDING_DIM = 40
WINDOW = 2
# Smoothing the context distribution reduces PMI's bias towards rare contexts.
_CONTEXT_SMOOTHING_EXPONENT = 0.75


def count_cooccurrences(
    pages: DataFrame, dictionary: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Count pairs of dictionary positions within ``window`` tokens, as ``(centre, pos, n)``.

    Out-of-vocabulary words are dropped before windowing, so a word surrounded by them still has
    a context.
    """
    vocabulary = Vectorizer.of(dictionary).entries["word"].combine_chunks()

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_ids = pc.index_in(batch["words"].flatten(), vocabulary)
            rows = (
                pc.list_parent_indices(batch["words"])
                .filter(word_ids.is_valid())
                .to_numpy()
            )
            pos = word_ids.drop_null().to_numpy().astype(np.int64)
            for lag in range(1, window + 1):
                a, b = (
                    side[rows[lag:] == rows[:-lag]] for side in (pos[lag:], pos[:-lag])
                )
                pairs, n = np.unique(
                    np.minimum(a, b) << 32 | np.maximum(a, b), return_counts=True
                )
                low, high = (half.astype(np.int32) for half in np.divmod(pairs, 2**32))
                yield pa.record_batch({"low": low, "high": high, "n": n})

    pairs = (
        pages.select(words("body").alias("words"))
        .mapInArrow(count_pairs, "low int, high int, n bigint")
        .groupBy("low", "high")
        .agg(F.sum("n").alias("n"))
    )
    centre_pos = explode(array_distinct(array("low", "high")))
    context_pos = (col("low") + col("high") - col("centre")).alias("pos")
    return pairs.withColumn("centre", centre_pos).select("centre", context_pos, "n")


def _compute_ppmi(cooccurrences: DataFrame) -> DataFrame:
    """Compute PPMI ``(centre, pos, weight)`` from materialized :func:`count_cooccurrences` rows."""
    totals = materialize(cooccurrences.groupBy("pos").agg(F.sum("n").alias("total")))
    smoothed = F.pow("total", _CONTEXT_SMOOTHING_EXPONENT)
    smoothed_total = totals.agg(F.sum(smoothed)).first()[0]
    centre_totals = totals.withColumnRenamed("pos", "centre")
    context_probs = totals.select(
        "pos", (smoothed / lit(smoothed_total)).alias("chance")
    )
    return (
        cooccurrences.join(broadcast(centre_totals), "centre")
        .join(broadcast(context_probs), "pos")
        .withColumn("weight", log(col("n") / col("total") / col("chance")))
        .where(col("weight") > 0)
    )


def word_vectors(
    pages: DataFrame,
    dictionary: DataFrame,
    n_components: int = EMBEDDING_DIM,
    window: int = WINDOW,
) -> DataFrame:
    """Return a unit vector ``(word, positions, weights)`` per dictionary word with a context."""
    cooccurrences = materialize(count_cooccurrences(pages, dictionary, window))
    ppmi_vectors = materialize(
        directions(pack_vectors(_compute_ppmi(cooccurrences), "centre"))
    )
    svd = TruncatedSVD.fit(
        ppmi_vectors, n_components, max(dictionary.count(), 1), tolerance=0.05
    )
    word_lookup = broadcast(dictionary.select("word", col("pos").alias("centre")))
    embeddings = svd.coordinates(ppmi_vectors, "centre").join(word_lookup, "centre")
    positions = transform("coordinates", lambda _, index: index).alias("positions")
    return directions(
        embeddings.select("word", positions, col("coordinates").alias("weights"))
    )


def nearest_words(vectors: DataFrame, dictionary: DataFrame, k: int = 10) -> DataFrame:
    """Return each dictionary word's ``k`` nearest neighbours: ``(word, rank, neighbour, cosine)``.

    A word is never its own neighbour. A word with no context or no similar word gets one row in
    which every column except ``word`` is null.
    """
    vectors = materialize(vectors)
    spec = SearchSpec("word", "neighbour", k, COSINE_DECIMALS, skip_self=True)
    matches = match_within(vectors.withColumnRenamed("word", "neighbour"), spec)
    all_words = dictionary.select("word").join(matches, "word", "left")
    return all_words.select("word", "rank", "neighbour", col("score").alias("cosine"))
