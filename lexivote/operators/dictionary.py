"""Word counting and dictionary selection.

A dictionary has at most ``MAX_DICTIONARY_SIZE`` rows regardless of corpus size, so it is safe to
broadcast. Joins against it therefore never shuffle on ``word``, a heavily skewed key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    log,
    lower,
    sort_array,
    struct,
    transform,
)

from lexivote.functions.text import extract_words, words
from lexivote.plans.counting import item_counts
from lexivote.plans.lineage import materialize
from lexivote.plans.ranking import number_rows, top_n, top_n_per_group

DICTIONARY_SIZE = 20_000
MAX_DICTIONARY_SIZE = 1_000_000


def occurrences(texts: DataFrame, *keep_cols: str, text: str = "body") -> DataFrame:
    """Explode texts into one ``(*keep_cols, word)`` row per word occurrence."""
    exploded = texts.select(*keep_cols, explode(extract_words(text)).alias("word"))
    return exploded.withColumn("word", lower("word"))


def word_counts(texts: DataFrame, text: str = "body") -> DataFrame:
    """Return ``(word, cnt)``: the total count of each word across all texts."""
    return occurrences(texts, text=text).groupBy("word").agg(count("*").alias("cnt"))


def term_counts(texts: DataFrame, key: str = "doc_id", text: str = "body") -> DataFrame:
    """Return ``(key, word, n)``: term frequencies per text. Rows with the same key are merged."""
    return item_counts(texts, key, words(text), "word").drop("total")


def word_statistics(counts: DataFrame) -> DataFrame:
    """Aggregate term counts into ``(word, cnt, df)``: total count and document frequency."""
    return counts.groupBy("word").agg(F.sum("n").alias("cnt"), count("*").alias("df"))


def validate_dictionary_size(size: int) -> None:
    """Raise ``ValueError`` unless ``size`` is positive and small enough to broadcast safely."""
    if not 1 <= size <= MAX_DICTIONARY_SIZE:
        raise ValueError(
            f"the dictionary size must be from 1 to {MAX_DICTIONARY_SIZE}: {size}"
        )


def _frequency_order() -> list[Column]:
    return [desc("cnt"), asc("word")]


def select_dictionary(vocabulary: DataFrame, size: int = DICTIONARY_SIZE) -> DataFrame:
    """Select the top ``size`` words by ``cnt``, then alphabetically, with a zero-based ``pos``."""
    validate_dictionary_size(size)
    return top_n(vocabulary, _frequency_order(), size, "pos").withColumn(
        "pos", col("pos") - 1
    )


def build_dictionary(pages: DataFrame, size: int = DICTIONARY_SIZE) -> DataFrame:
    """Return a materialised ``(word, pos, cnt)`` table of the most frequent words in ``pages``."""
    return materialize(
        select_dictionary(word_counts(pages), size).select("word", "pos", "cnt")
    )


def with_idf(word_stats: DataFrame, n_lines: int) -> DataFrame:
    """Add ``idf``, the unsmoothed inverse document frequency. Column ``df`` must be positive."""
    return word_stats.withColumn("idf", log(n_lines / col("df")))


def rank_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Add a one-based frequency ``rank`` to each word. Scales to vocabularies of any size."""
    return number_rows(vocabulary, [], _frequency_order(), "rank").withColumn(
        "rank", col("rank") + 1
    )


def most_frequent_entries(dictionary: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most frequent dictionary words; ``rank`` 1 is the most frequent."""
    return top_n(dictionary, [asc("pos")], n)


def least_frequent_entries(dictionary: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` least frequent dictionary words; ``rank`` 1 is the least frequent."""
    return top_n(dictionary, [desc("pos")], n)


def join_dictionary(
    df: DataFrame, dictionary: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join the given dictionary columns on ``word``. Unknown words are dropped by default."""
    return df.join(broadcast(dictionary.select("word", *columns)), "word", how)


def with_words(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the dictionary ``word`` for each ``pos``."""
    return df.join(broadcast(dictionary.select("pos", "word")), "pos")


def encode(
    texts: DataFrame, dictionary: DataFrame, key: str = "doc_id", text: str = "body"
) -> DataFrame:
    """Encode each text as ``(key, pos, n)`` rows: its term counts by dictionary position."""
    known_words = join_dictionary(occurrences(texts, key, text=text), dictionary, "pos")
    return known_words.groupBy(key, "pos").agg(count("*").alias("n"))


def keys_with_known_words(
    texts: DataFrame, dictionary: DataFrame, key: str = "doc_id", text: str = "body"
) -> DataFrame:
    """Return the distinct keys whose text contains a dictionary word and so can be vectorised."""
    return (
        join_dictionary(occurrences(texts, key, text=text), dictionary)
        .select(key)
        .distinct()
    )


def build_position_lists(encoded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return ``(key, positions)`` with one dictionary position per occurrence, in ascending order.

    Only counts are shuffled and aggregated; they are expanded into repeated positions at the end.
    """
    counts = sort_array(collect_list(struct("pos", "n")))
    repeated_positions = transform(
        counts, lambda entry: array_repeat(entry["pos"], entry["n"].cast("int"))
    )
    return encoded.groupBy(key).agg(flatten(repeated_positions).alias("positions"))


def top_terms(encoded: DataFrame, key: str) -> DataFrame:
    """Return ``(key, pos, n)`` for each text's most frequent word, ties broken by lower ``pos``."""
    return top_n_per_group(encoded, [key], [desc("n"), "pos"], 1).drop("rank")
