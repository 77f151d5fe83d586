"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Intermediate results are written to Parquet on shared
storage, so losing an executor only loses its running tasks. Every stage accepts an empty table.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from lexivote.llm import queries
from lexivote.llm.language import drop_unknown_languages
from lexivote.llm.near_duplicates import drop_near_duplicates
from lexivote.llm.packing import write_buckets
from lexivote.llm.personal_data import replace_personal_data
from lexivote.llm.substrings import remove_duplicate_substrings
from lexivote.plans.lineage import store
from lexivote.session import build_session
from lexivote.sources import files


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct so that operator output cannot overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _unwrap_with_updated_text(wrapped_df: DataFrame) -> DataFrame:
    """Restore the original rows with the new ``text``, updating ``n_chars`` if the text changed."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in wrapped_df.schema["row"].dataType.names:
        is_unchanged = col("text").eqNullSafe(col("row.text"))
        length = when(is_unchanged, col("row.n_chars")).otherwise(F.length("text"))
        row = row.withField("n_chars", length)
    return wrapped_df.select(row.alias("row")).select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the ``lang`` labels and drop texts in unknown languages.

    Null texts and texts with no letters are also dropped. A missing, incorrect or very rare label
    does not cause a text to be dropped. Entirely unlabelled input raises an error rather than
    having every row dropped.
    """
    return drop_unknown_languages(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group (80% 5-word shingle overlap)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 20 or more words, and drop texts left with no words.

    Texts that had no words to begin with, including nulls, pass through unchanged.
    """
    deduped_df = remove_duplicate_substrings(_wrap_rows(docs))
    all_words_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_words"))
    return _unwrap_with_updated_text(deduped_df.where(~all_words_removed))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped; texts without PII are unchanged."""
    return _unwrap_with_updated_text(
        replace_personal_data(_wrap_rows(docs), queries.surrogate_key(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into token id sequences. A null text yields only the end-of-document id."""
    return queries.pack(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory and return the sequences."""
    docs = queries.read(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline on a data directory and write the sequences, partitioned by length."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.add_argument(
        "--key-file", required=True, help="holds the secret behind the surrogates"
    )
    args = parser.parse_args(arguments)
    spark = build_session("lexivote corpus pipeline")
    queries.load_surrogate_key(spark, args.key_file)
    files.validate_output_paths(spark, args.output)
    write_buckets(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
