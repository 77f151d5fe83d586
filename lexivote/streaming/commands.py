"""Path-based streaming job entry points. Each job resumes from its checkpoint under ``output``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexivote.jobs.answers import StandingAnswers
from lexivote.jobs.categorize import load_classifier
from lexivote.jobs.daily import read_predictions
from lexivote.jobs.related import RelatedGraph
from lexivote.jobs.upkeep import current_links, current_pages
from lexivote.operators.dictionary import DICTIONARY_SIZE
from lexivote.operators.profiles import LabelledPages, centroid_vectors
from lexivote.operators.tfidf import Vectorizer
from lexivote.sources import files
from lexivote.sources.models import SavedModel
from lexivote.sources.replay import read_parquet_stream
from lexivote.sources.sinks import write_table
from lexivote.streaming.corpus import (
    IncrementalCentroidsJob,
    IncrementalVectorsJob,
    IncrementalDictionaryJob,
)
from lexivote.streaming.requests import (
    CategoryDemandJob,
    RequestClassificationJob,
    UnknownWordRateJob,
)

TABLE_READERS = {
    "predictions": read_predictions,
    "pages": current_pages,
    "links": current_links,
    "related": lambda spark, path: RelatedGraph(spark, path).read(),
    "voters": lambda spark, path: StandingAnswers(spark, path).neighbours(),
    "corrections": lambda spark, path: StandingAnswers(spark, path).corrections(),
    "dictionary": IncrementalDictionaryJob.read,
    "vectors": IncrementalVectorsJob.read,
    "centroids": IncrementalCentroidsJob.read,
    "answers": RequestClassificationJob.read,
    "demand": CategoryDemandJob.read,
    "unknown-words": UnknownWordRateJob.read,
}


def follow_dump(
    spark: SparkSession,
    dump: str,
    output: str,
    size: int = DICTIONARY_SIZE,
    interval: str | None = None,
) -> None:
    """Incrementally update the dictionary and its IDF as dump files arrive."""
    lines_df = spark.readStream.text(dump).toDF("line")
    IncrementalDictionaryJob(spark, output, size).run(lines_df, interval)


def answer_requests(
    spark: SparkSession,
    model: str,
    requests: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Classify each incoming request exactly once with a saved model."""
    job = RequestClassificationJob(load_classifier(spark, model), output)
    job.run(read_parquet_stream(spark, requests, "query_requests"), interval)


def count_demand(
    spark: SparkSession,
    model: str,
    requests: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Count incoming requests by day and nearest category."""
    saved_model = SavedModel.load(spark, model)
    centroids_df = centroid_vectors(
        LabelledPages.of(saved_model.vectors, saved_model.links)
    )
    job = CategoryDemandJob(Vectorizer.of(saved_model.dictionary), centroids_df, output)
    job.run(read_parquet_stream(spark, requests, "query_requests"), interval)


def watch_unknown_words(
    spark: SparkSession,
    model: str,
    requests: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Track the out-of-vocabulary rate of incoming requests against a saved model's dictionary."""
    job = UnknownWordRateJob(SavedModel.load(spark, model).dictionary, output)
    job.run(read_parquet_stream(spark, requests, "query_requests"), interval)


def follow_page_edits(
    spark: SparkSession,
    model: str,
    edits: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Apply incoming page edits to a copy of a saved model's page vectors."""
    saved_model = SavedModel.load(spark, model)
    job = IncrementalVectorsJob(
        Vectorizer.of(saved_model.dictionary), saved_model.vectors, output
    )
    job.run(read_parquet_stream(spark, edits, "page_edits"), interval)


def follow_link_edits(
    spark: SparkSession,
    model: str,
    edits: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Incrementally update a saved model's category centroids from incoming link edits."""
    saved_model = SavedModel.load(spark, model)
    job = IncrementalCentroidsJob(saved_model.vectors, saved_model.links, output)
    job.run(read_parquet_stream(spark, edits, "link_edits"), interval)


def export_table(spark: SparkSession, kind: str, table: str, output: str) -> DataFrame:
    """Export the current snapshot of a streaming or update job's table as plain Parquet."""
    if not files.exists(spark, table):
        raise FileNotFoundError(f"no table at {table}")
    return write_table(TABLE_READERS[kind](spark, table), output)
