"""Checks of the inputs, and of the dictionary size, to run before trusting a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    isnull,
    lit,
    try_divide,
    when,
)

from lexivote.functions import markup
from lexivote.functions.text import has_words
from lexivote.operators.dictionary import (
    join_dictionary,
    occurrences,
    select_dictionary,
    term_counts,
    keys_with_known_words,
    word_statistics,
)
from lexivote.plans.joins import skew_join
from lexivote.plans.lineage import materialize
from lexivote.sources.links import DIALECTS, is_valid_link, parse_link_lines


def dump_report(lines: DataFrame) -> DataFrame:
    """Count the non-page, malformed, truncated, wordless and duplicate-id lines per ``dump_file``.

    ``passed`` is true if the file has no malformed lines.
    """
    line, kind = col("line"), col("kind")
    is_page = kind == markup.PAGE
    conditions = {
        "n_lines": lit(True),
        "n_not_page": kind == markup.NOT_PAGE,
        "n_malformed": kind == markup.MALFORMED,
        "n_page_lines": is_page,
        "n_unclosed": is_page & ~line.endswith(markup.CLOSING_TAG),
        "n_wordless": is_page & ~has_words(markup.page_body(line)),
    }
    counts_by_id = materialize(
        lines.withColumn("kind", markup.line_kind(line))
        .groupBy("dump_file", when(is_page, markup.page_id(line)).alias("doc_id"))
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    duplicate_flags = counts_by_id.groupBy("doc_id").agg(
        (F.sum("n_page_lines") > 1).alias("is_shared")
    )
    n_duplicates = when(col("is_shared"), col("n_page_lines")).otherwise(0)
    return (
        skew_join(counts_by_id, duplicate_flags.where("is_shared"), "doc_id", "left")
        .groupBy("dump_file")
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            F.sum(n_duplicates).alias("n_shared_id"),
        )
        .withColumn("passed", col("n_malformed") == 0)
    )


def compare_link_dialects(link_lines: DataFrame) -> DataFrame:
    """Return ``(csv_category, split_category, n_lines)`` where the two link dialects disagree.

    A category is null if its dialect rejects the line.
    """
    category_cols = [f"{dialect}_category" for dialect in DIALECTS]
    for dialect, col_name in zip(DIALECTS, category_cols):
        category = when(is_valid_link(), col("category"))
        link_lines = parse_link_lines(link_lines, dialect).withColumn(
            col_name, category
        )
    mismatches = link_lines.where(~equal_null(*category_cols))
    return mismatches.groupBy(*category_cols).agg(count("*").alias("n_lines"))


def audit_link_coverage(
    pages: DataFrame, links: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return ``(doc_id, n_lines, n_links, n_categories, status)`` for each id in the dump or links.

    Only ids with status ``usable`` can vote. The other statuses are ``orphan`` (no page line),
    ``no_vector`` (no dictionary word) and ``unlabelled`` (no link).
    """
    line_counts = pages.groupBy("doc_id").agg(count("*").alias("n_lines"))
    vectorised_ids = keys_with_known_words(pages, dictionary).withColumn(
        "has_vector", lit(True)
    )
    link_counts = links.groupBy("doc_id").agg(
        count("*").alias("n_links"), count_distinct("category").alias("n_categories")
    )
    status = (
        when(isnull("n_lines"), "orphan")
        .when(isnull("has_vector"), "no_vector")
        .when(isnull("n_links"), "unlabelled")
        .otherwise("usable")
    )
    return (
        line_counts.join(vectorised_ids, "doc_id", "left")
        .join(link_counts, "doc_id", "full")
        .select("doc_id", "n_lines", "n_links", "n_categories", status.alias("status"))
        .fillna(0)
    )


def sweep_dictionary_sizes(
    pages: DataFrame, queries: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Compute corpus and query coverage for each dictionary size.

    Every smaller dictionary is a prefix of the largest, so the corpus is counted only once. A page
    or query is covered by any dictionary large enough to include its highest-ranked word.
    """
    counts = materialize(term_counts(pages))
    largest_dictionary = materialize(
        select_dictionary(word_statistics(counts), max(sizes))
    )
    size_col = explode(lit(list(sizes))).alias("dictionary_size")

    def explode_by_size(df: DataFrame) -> DataFrame:
        return df.select("*", size_col).where(col("pos") < col("dictionary_size"))

    def count_covered(df: DataFrame, key: str, output_col: str) -> DataFrame:
        min_positions = (
            join_dictionary(df, largest_dictionary, "pos")
            .groupBy(key)
            .agg(F.min("pos").alias("pos"))
        )
        return (
            explode_by_size(min_positions)
            .groupBy("dictionary_size")
            .agg(count("*").alias(output_col))
        )

    words_by_size = explode_by_size(largest_dictionary).groupBy("dictionary_size")
    metric_dfs = [
        words_by_size.agg(
            count("*").alias("n_words"),
            F.min("cnt").alias("min_cnt"),
            F.sum("cnt").alias("n_known"),
            F.sum("df").alias("n_entries"),
        ),
        count_covered(counts, "doc_id", "n_pages"),
        count_covered(
            occurrences(queries, "query_id", text="query_text"),
            "query_id",
            "n_answerable",
        ),
    ]
    sweep = counts.agg(F.sum("n").alias("n_all")).select(size_col, "n_all")
    for metric_df in metric_dfs:
        sweep = sweep.join(metric_df, "dictionary_size", "left")
    count_cols = ["n_pages", "n_entries", "n_answerable"]
    coverage = try_divide("n_known", "n_all").alias("coverage")
    filled = sweep.fillna(0, ["n_words", "n_known", *count_cols])
    return filled.select("dictionary_size", "n_words", "min_cnt", coverage, *count_cols)
