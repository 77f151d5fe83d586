"""Spelling correction: match unknown words to the closest dictionary word by edit distance.

Two words within ``d`` edits of each other become equal when at most ``d`` letters are deleted from
each, and so do their prefixes (symmetric delete). Each word is therefore indexed by its prefix with
every combination of ``d`` positions deleted, and only words that share a key are compared in full.
No match is missed, and the number of keys per word is bounded regardless of its length.
"""

from __future__ import annotations

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    explode,
    levenshtein,
    min_by,
    substring,
)

from lexivote.plans.joins import HotKeys, is_broadcastable
from lexivote.plans.lineage import materialize
from lexivote.plans.ranking import top_n_per_group

MAX_DISTANCE = 2
_PREFIX_LENGTH = 6


def _deletion_keys(word_col: str, n_deleted: int) -> Column:
    """Generate a join key for each distinct way to delete ``n_deleted`` positions from the prefix.

    Deleting a position past the end of the word is a no-op, which covers the smaller distances.
    """
    max_position = _PREFIX_LENGTH + n_deleted

    def delete_positions(positions: tuple[int, ...]) -> Column:
        bounds = pairwise((0, *positions, max_position + 1))
        return concat(
            *(substring(word_col, left + 1, right - left - 1) for left, right in bounds)
        )

    deletions = combinations(range(1, max_position + 1), n_deleted)
    return explode(array_distinct(array(*map(delete_positions, deletions)))).alias(
        "key"
    )


def _find_correction_candidates(
    unknown_words: DataFrame, dictionary: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``(word, correction, pos, distance)`` for dictionary words within ``max_distance``."""
    entries = dictionary.select(col("word").alias("correction"), "pos")
    dictionary_keys = materialize(
        entries.select("*", _deletion_keys("correction", max_distance))
    )
    query_keys = unknown_words.select("word", _deletion_keys("word", max_distance))
    if is_broadcastable(dictionary_keys):
        pairs = query_keys.join(broadcast(dictionary_keys), "key")
    else:
        pairs = HotKeys.of(query_keys, "key").join_many(query_keys, dictionary_keys)
    distance = levenshtein("word", "correction", max_distance).alias("distance")
    candidates = pairs.select("word", "correction", "pos", distance)
    return candidates.where(col("distance") >= 0).distinct()


def correct_spelling(
    unknown_words: DataFrame, dictionary: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``(correction, distance, n_candidates)`` to rows with distinct values of ``word``.

    ``correction`` is the most frequent of the ``n_candidates`` dictionary words tied for the
    smallest Levenshtein distance. If no word is within ``max_distance``, ``correction`` and
    ``distance`` are null and ``n_candidates`` is 0.
    """
    if max_distance < 0:
        raise ValueError(f"max_distance must not be negative: {max_distance}")
    unknown_words = materialize(unknown_words)
    by_distance = _find_correction_candidates(
        unknown_words, dictionary, max_distance
    ).groupBy("word", "distance")
    best_per_distance = by_distance.agg(
        min_by("correction", "pos").alias("correction"),
        count("*").alias("n_candidates"),
    )
    corrected = unknown_words.join(
        top_n_per_group(best_per_distance, ["word"], ["distance"], 1), "word", "left"
    )
    added_cols = "correction", "distance", "n_candidates"
    return corrected.select(*unknown_words.columns, *added_cols).fillna(
        {"n_candidates": 0}
    )
