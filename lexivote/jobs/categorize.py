"""Jobs that fit the classifier on raw files, save it, and categorise texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexivote.operators.dictionary import DICTIONARY_SIZE
from lexivote.operators.labelling import vote_on_pages
from lexivote.operators.tfidf import TfidfModel, Vectorizer
from lexivote.operators.voting import N_NEIGHBOURS, Classifier
from lexivote.plans.lineage import materialize
from lexivote.plans.lineage import released
from lexivote.search.cells import TARGET_RECALL
from lexivote.sources import files
from lexivote.sources.dump import Dump
from lexivote.sources.links import CSV, SPLIT, read_links
from lexivote.sources.models import SavedModel
from lexivote.sources.sinks import write_report, write_table
from lexivote.sources.tables import read_with_schema, texts_from_list

# Default texts for sanity-checking a new dump.
SAMPLE_TEXTS = (
    "Sport Basketball Volleyball Soccer",
    "What is the capital city of Australia?",
    "How many goals Vancouver score last year?",
)

_RANKED_VOTES = ("query_id", "category", "votes", "rank")


def _train(
    spark: SparkSession, links: str, dump: str, dialect: str, size: int, k: int
) -> Classifier:
    valid_links_df = read_links(spark, links, dialect)
    return Classifier.train(
        TfidfModel.fit_dump(Dump.read(spark, dump), size), valid_links_df, k
    )


def categorize_texts(
    spark: SparkSession,
    links: str,
    dump: str,
    outputs: Sequence[str],
    samples: Sequence[str] = SAMPLE_TEXTS,
    dialect: str = SPLIT,
    size: int = DICTIONARY_SIZE,
    k: int = N_NEIGHBOURS,
) -> list[DataFrame]:
    """Fit on raw files, categorise a few sample texts, and write one report per text.

    Returns the written reports, each with columns ``(query_id, category, votes, rank)``.
    """
    if len(outputs) != len(samples):
        raise ValueError(
            f"the texts need {len(samples)} output paths, not {len(outputs)}"
        )
    files.validate_output_paths(spark, *outputs)
    classifier = _train(spark, links, dump, dialect, size, k)
    queries_df = texts_from_list(spark, samples)
    votes_df = materialize(classifier.categorize(queries_df).select(*_RANKED_VOTES))
    return [
        write_report(votes_df.where(col("query_id") == query_id), output, ["rank"])
        for query_id, output in enumerate(outputs, start=1)
    ]


def categorize_table(
    spark: SparkSession,
    links: str,
    dump: str,
    texts: str,
    output: str,
    dialect: str = CSV,
    size: int = DICTIONARY_SIZE,
    k: int = N_NEIGHBOURS,
) -> DataFrame:
    """Fit on raw files, categorise a Parquet table of texts, and write the ranked votes.

    Returns the written table, with columns ``(query_id, category, votes, rank)``.
    """
    files.validate_output_paths(spark, output)
    queries_df = read_with_schema(spark, texts, "query_texts")
    votes_df = _train(spark, links, dump, dialect, size, k).categorize(queries_df)
    return write_table(votes_df.select(*_RANKED_VOTES), output)


def save_model(
    dump: Dump, links: DataFrame, model: str, size: int = DICTIONARY_SIZE
) -> None:
    """Fit a TF-IDF model on a dump and save it, along with the valid links, to ``model``."""
    tfidf = TfidfModel.fit_dump(dump, size)
    SavedModel(tfidf.dictionary, tfidf.vectors(), links, tfidf.n_lines).save(model)


def fit_model(
    spark: SparkSession,
    links: str,
    dump: str,
    model: str,
    dialect: str = CSV,
    size: int = DICTIONARY_SIZE,
) -> None:
    """Fit on raw files and save a model that later runs can use without the dump."""
    save_model(Dump.read(spark, dump), read_links(spark, links, dialect), model, size)


def load_classifier(
    spark: SparkSession, model: str, k: int = N_NEIGHBOURS
) -> Classifier:
    """Load a classifier from a saved model."""
    saved_model = SavedModel.load(spark, model)
    return Classifier(
        Vectorizer.of(saved_model.dictionary), saved_model.vectors, saved_model.links, k
    )


def predict(
    spark: SparkSession, model: str, texts: str, output: str, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Predict the top category for each text in a Parquet table, using only a saved model.

    Returns the written table, with columns ``(query_id, category, votes, best_score)``.
    """
    files.validate_output_paths(spark, output)
    queries_df = read_with_schema(spark, texts, "query_texts")
    return write_table(load_classifier(spark, model, k).predict(queries_df), output)


def categorize_pages(
    spark: SparkSession,
    model: str,
    output: str,
    k: int = N_NEIGHBOURS,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Write leave-one-out category votes for every page in a saved model.

    Returns the written table, with columns ``(doc_id, category, votes, rank, is_linked)``.
    """
    files.validate_output_paths(spark, output)
    with released():
        return write_table(
            vote_on_pages(load_classifier(spark, model, k), recall), output
        )
