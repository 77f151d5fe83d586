"""Queries that train machine learning models on the full corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexivote.learning.axes import TruncatedSVD
from lexivote.learning.bayes import NaiveBayes
from lexivote.learning.clusters import cluster_pages
from lexivote.learning.embeddings import nearest_words, word_vectors
from lexivote.learning.logistic import LogisticModels
from lexivote.learning.topics import compute_page_topics
from lexivote.operators.vectors import directions
from lexivote.plans.lineage import materialize
from lexivote.queries import definitions as sql
from lexivote.queries.inputs import Inputs


def page_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the pages into 20 clusters using only their text.

    Returns ``(doc_id, cluster_id, cosine)``.
    """
    return cluster_pages(Inputs(spark, data_dir).fit_model().vectors())


def latent_word_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word loadings of the top 20 truncated SVD components of the corpus.

    Returns ``(axis_no, word, loading, singular_value)``.
    """
    model = Inputs(spark, data_dir).fit_model()
    return TruncatedSVD.fit(materialize(directions(model.vectors()))).word_loadings(
        model.dictionary
    )


def latent_page_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each page onto the top 20 truncated SVD components.

    Returns ``(doc_id, coordinates)``.
    """
    unit_vectors = materialize(
        directions(Inputs(spark, data_dir).fit_model().vectors())
    )
    return TruncatedSVD.fit(unit_vectors).coordinates(unit_vectors, "doc_id")


def naive_bayes_categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify texts with naive Bayes, which predicts from per-category word counts, not pages.

    Returns ``(query_id, rank, category, log_score)``: the top three categories for each text.
    """
    inputs = Inputs(spark, data_dir)
    return NaiveBayes.train(inputs.fit_model(), inputs.links()).categorize(
        inputs.texts()
    )


NAIVE_BAYES_PREDICTIONS_SQL = f"""
WITH {sql.MODEL}, {sql.LINKS}, {sql.MEMBERS}, {sql.QUERY_WEIGHTS}, {sql.NAIVE_BAYES}
SELECT query_id, rank, category, log_score FROM likeliest WHERE rank <= 3"""


def logistic_categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict membership probabilities for the ten largest categories with logistic regression.

    Returns ``(doc_id, category, is_member, probability)`` for labelled and unlabelled pages.
    """
    inputs = Inputs(spark, data_dir)
    return LogisticModels.train(
        inputs.fit_model().vectors(), inputs.links()
    ).page_probabilities()


def page_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each page as a mixture of 20 topics, since a page may cover several subjects.

    Returns ``(doc_id, topic_id, share, words)``.
    """
    return compute_page_topics(Inputs(spark, data_dir).fit_model())


def word_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dictionary word's ten nearest embedding neighbours, for expanding short queries.

    Returns ``(word, rank, neighbour, cosine)``; ``neighbour`` is null if no word is similar.
    """
    inputs = Inputs(spark, data_dir)
    dictionary = inputs.fit_dictionary()
    return nearest_words(word_vectors(inputs.pages(), dictionary), dictionary)
