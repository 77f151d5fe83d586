"""Collocation extraction: find bigrams that occur more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    log,
    size,
    substring_index,
    zip_with,
)

from lexivote.functions.text import words
from lexivote.plans.counting import item_counts
from lexivote.plans.joins import is_broadcastable, skew_join
from lexivote.plans.lineage import materialize, store

MIN_PAGES = 5
MIN_LIFT = 2

_BIGRAM_COLUMNS = ("first_word", "second_word")


def count_bigrams(pages: DataFrame) -> DataFrame:
    """Return ``(first_word, second_word, cnt, n_pages)`` for every bigram in the page bodies.

    Bigrams overlap, and never span two rows of the same page. They are counted per page on the map
    side, so only their totals are shuffled.
    """
    tokenized = pages.select("doc_id", words("body").alias("words"))
    n_bigrams = greatest(size("words") - 1, lit(0))
    first_words, second_words = (F.slice("words", start, n_bigrams) for start in (1, 2))
    bigrams = zip_with(
        first_words, second_words, lambda first, second: concat_ws(" ", first, second)
    )
    by_bigram = item_counts(tokenized, "doc_id", bigrams, "pair").groupBy("pair")
    totals = by_bigram.agg(F.sum("n").alias("cnt"), count("*").alias("n_pages"))
    word_cols = (
        substring_index("pair", " ", end).alias(name)
        for name, end in zip(_BIGRAM_COLUMNS, (1, -1))
    )
    return totals.select(*word_cols, "cnt", "n_pages")


def _with_word_total(
    df: DataFrame, counts: DataFrame, word_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the total count of all bigrams with the same value in ``word_col``."""
    totals = counts.groupBy(word_col).agg(
        F.sum("cnt").alias(output_col), bool_or("wanted").alias("wanted")
    )
    lookup = materialize(totals.where("wanted").drop("wanted"))
    return (
        df.join(broadcast(lookup), word_col)
        if is_broadcastable(lookup)
        else skew_join(df, lookup, word_col)
    )


def _exact_product(left: Column, right: Column) -> Column:
    """Multiply as decimals, because 64-bit integers would overflow at a few billion words."""
    return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")


def extract_phrases(
    counts: DataFrame, min_pages: int = MIN_PAGES, min_lift: int = MIN_LIFT
) -> DataFrame:
    """Keep the :func:`count_bigrams` rows on at least ``min_pages`` with lift above ``min_lift``.

    Expected counts are based on all bigrams, including rare ones. Adds ``pmi`` (pointwise mutual
    information), the natural logarithm of the observed count divided by the expected count.
    """
    flagged = store(counts).withColumn("wanted", col("n_pages") >= min_pages)
    total_count = flagged.agg(F.sum("cnt")).first()[0] or 0
    bigrams = _with_word_total(
        flagged.where("wanted"), flagged, "first_word", "n_first"
    )
    bigrams = _with_word_total(bigrams, flagged, "second_word", "n_second")
    observed = _exact_product(col("cnt"), lit(total_count))
    expected = _exact_product(col("n_first"), col("n_second"))
    pmi = log(observed.cast("double") / expected.cast("double")).alias("pmi")
    return bigrams.where(observed > expected * min_lift).select(*counts.columns, pmi)
