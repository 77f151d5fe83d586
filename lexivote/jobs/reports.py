"""Small text reports for manually inspecting a dictionary and its vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexivote.operators.dictionary import (
    DICTIONARY_SIZE,
    build_dictionary,
    most_frequent_entries,
    least_frequent_entries,
)
from lexivote.operators.tfidf import TfidfModel
from lexivote.sources import files
from lexivote.sources.dump import Dump
from lexivote.sources.sinks import write_report

# Number of words, TF vectors and TF-IDF vectors shown in the reports.
REPORT_WORDS = 20
TF_PREVIEWS = 3
TFIDF_PREVIEWS = 2


def report_dictionary(
    spark: SparkSession,
    dump: str,
    top_output: str,
    tail_output: str,
    size: int = DICTIONARY_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Build a dump's dictionary and write its 20 most frequent and 20 least frequent entries.

    Returns both written reports, each with columns ``(rank, word, pos, cnt)``.
    """
    files.validate_output_paths(spark, top_output, tail_output)
    dictionary_df = build_dictionary(Dump.read(spark, dump).pages(), size)

    def write_entries(entries_df: DataFrame, path: str) -> DataFrame:
        return write_report(
            entries_df.select("rank", "word", "pos", "cnt"), path, ["rank"]
        )

    return (
        write_entries(most_frequent_entries(dictionary_df, REPORT_WORDS), top_output),
        write_entries(least_frequent_entries(dictionary_df, REPORT_WORDS), tail_output),
    )


def preview_vectors(
    spark: SparkSession,
    dump: str,
    tf_output: str,
    tfidf_output: str,
    size: int = DICTIONARY_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Fit on a full dump and write the first three TF vectors and the first two TF-IDF vectors.

    Returns both written previews, each with columns ``(doc_id, pos, word, weight)``.
    """
    files.validate_output_paths(spark, tf_output, tfidf_output)
    model = TfidfModel.fit_dump(Dump.read(spark, dump), size)

    def save(n_docs: int, weight_col: str, path: str) -> DataFrame:
        entries_df = model.vectorizer.spell_out(
            model.counts.orderBy("doc_id").limit(n_docs)
        )
        preview_df = entries_df.select(
            "doc_id", "pos", "word", col(weight_col).alias("weight")
        )
        return write_report(preview_df, path, ["doc_id", "pos"])

    return save(TF_PREVIEWS, "tf", tf_output), save(
        TFIDF_PREVIEWS, "weight", tfidf_output
    )
