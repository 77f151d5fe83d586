"""Approximate aggregates from mergeable sketches, where exact results need a large shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    count,
    explode_outer,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from lexivote.functions.text import word_count, words
from lexivote.operators.dictionary import (
    DICTIONARY_SIZE,
    join_dictionary,
    occurrences,
    select_dictionary,
    with_idf,
)
from lexivote.plans.joins import skew_join
from lexivote.plans.partitions import FAN_IN, count_partitions

# Frequent-item sketches: words are hashed into groups, each with its own counters.
WORD_GROUPS = 16
COUNTERS_PER_GROUP = 90_000
# HyperLogLog with 2 ** 13 registers has a standard error of about 1.2%.
_LOG_REGISTERS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def estimate_dictionary(
    pages: DataFrame, size: int = DICTIONARY_SIZE, counters: int = COUNTERS_PER_GROUP
) -> DataFrame:
    """Estimate ``(word, pos, est_cnt)`` in one pass, using memory independent of vocabulary size.

    Each task keeps a fixed number of counters (Misra and Gries, 1982). The sketches are merged by
    tree aggregation, so no task ever merges more than ``FAN_IN`` of them for a group of words.
    """
    max_tracked = lit(max(size, counters))
    group = pmod(F.hash("word"), lit(WORD_GROUPS)).alias("group")
    sketches = (
        occurrences(pages)
        .select("word", group, spark_partition_id().alias("branch"))
        .groupBy("group", floor(col("branch") / FAN_IN).alias("branch"))
        .agg(
            call_function("approx_top_k_accumulate", col("word"), max_tracked).alias(
                "summary"
            )
        )
    )
    n_branches = math.ceil(count_partitions(pages) / FAN_IN)
    while n_branches > 1:
        n_branches = math.ceil(n_branches / FAN_IN)
        merged = call_function("approx_top_k_combine", col("summary"), max_tracked)
        by_parent = sketches.groupBy(
            "group", floor(col("branch") / FAN_IN).alias("branch")
        )
        sketches = by_parent.agg(merged.alias("summary"))
    top_words = call_function("approx_top_k_estimate", col("summary"), lit(size))
    counts = sketches.select(inline(top_words).alias("word", "cnt"))
    return select_dictionary(counts, size).select(
        "word", "pos", col("cnt").alias("est_cnt")
    )


def _distinct_sketch(value: Column) -> Column:
    return hll_sketch_agg(value, _LOG_REGISTERS)


def _merged_estimate(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def build_word_summaries(pages: DataFrame) -> DataFrame:
    """Return ``(word, cnt, pages)``: each word's count and a HyperLogLog sketch of its page ids.

    All words are kept, because additional files can bring any of them into the dictionary.
    """
    # Hash the ids, because sketches ignore empty strings and a page id may be empty.
    hashed = pages.withColumn("page", xxhash64("doc_id"))
    return (
        occurrences(hashed, "page")
        .groupBy("word")
        .agg(count("*").alias("cnt"), _distinct_sketch(col("page")).alias("pages"))
    )


def merge_summaries(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge two results of :func:`build_word_summaries` into one summary per word."""
    by_word = first.unionByName(second).groupBy("word")
    return by_word.agg(F.sum("cnt").alias("cnt"), hll_union_agg("pages").alias("pages"))


def estimate_idf(
    summaries: DataFrame, n_lines: int, size: int = DICTIONARY_SIZE
) -> DataFrame:
    """Estimate ``(word, pos, est_df, est_idf)`` from one summary per word; ``pos`` is exact."""
    doc_freq = least(hll_sketch_estimate("pages"), "cnt", lit(n_lines)).alias("df")
    dictionary = with_idf(
        select_dictionary(summaries.select("word", "cnt", doc_freq), size), n_lines
    )
    return dictionary.select("word", "pos", "df", "idf").toDF(
        "word", "pos", "est_df", "est_idf"
    )


def estimate_category_vocabulary(
    pages: DataFrame, links: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Estimate the number of distinct words and out-of-vocabulary words in each category.

    Returns ``(category, n_pages, est_words, est_unknown)``. Each page is sketched once, so the join
    shuffles two small sketches per link rather than all of the page's words.
    """
    distinct_words = array_distinct(words("body"))
    page_words = pages.select("doc_id", explode_outer(distinct_words).alias("word"))
    by_page = join_dictionary(page_words, dictionary, "pos", how="left").groupBy(
        "doc_id"
    )
    sketches = by_page.agg(
        _distinct_sketch(col("word")).alias("words"),
        _distinct_sketch(when(isnull("pos"), col("word"))).alias("unknown"),
    )
    return (
        skew_join(links.distinct(), sketches, "doc_id")
        .groupBy("category")
        .agg(
            count("*").alias("n_pages"),
            _merged_estimate("words").alias("est_words"),
            _merged_estimate("unknown").alias("est_unknown"),
        )
    )


def page_length_quantiles(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Estimate quantiles of page length in words as ``(category, n_pages, p10, p50, p90)``."""
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    lengths = pages.groupBy("doc_id").agg(F.sum(word_count("body")).alias("length"))
    quantiles = percentile_approx(
        "length", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(probabilities)
    )
    members = skew_join(links.distinct(), lengths, "doc_id")
    return members.groupBy("category").agg(count("*").alias("n_pages"), *quantile_cols)
