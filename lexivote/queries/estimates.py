"""Queries that approximate corpus statistics using sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexivote.jobs.summaries import FileSummaries
from lexivote.operators import sketches
from lexivote.plans.lineage import create_scratch_dir
from lexivote.queries.inputs import Inputs


def approx_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the dictionary with a fixed number of counters, regardless of vocabulary size.

    Returns ``(word, pos, est_cnt)``.
    """
    return sketches.estimate_dictionary(Inputs(spark, data_dir).pages())


def approx_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate IDF from stored sketches, so adding a dump file does not rescan existing files.

    Returns ``(word, pos, est_df, est_idf)``.
    """
    summaries = FileSummaries(spark, create_scratch_dir(spark))
    summaries.add(Inputs(spark, data_dir).table("page_lines"))
    return summaries.estimate()


def approx_category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct and out-of-vocabulary words per category to find poor dictionary coverage.

    Returns ``(category, n_pages, est_words, est_unknown)``.
    """
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_category_vocabulary(
        inputs.pages(), inputs.links(), inputs.fit_dictionary()
    )


def approx_page_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate page length quantiles per category, since the dot product favours short pages.

    Returns ``(category, n_pages, p10, p50, p90)``, with lengths measured in words.
    """
    inputs = Inputs(spark, data_dir)
    return sketches.page_length_quantiles(inputs.pages(), inputs.links())
