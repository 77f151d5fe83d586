"""Alternatives to the standard k-nearest-neighbour voting rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from lexivote.functions.scalars import SCORE_DECIMALS, rounded_sort_key
from lexivote.operators.dictionary import top_terms
from lexivote.operators.tfidf import TfidfModel
from lexivote.operators.voting import N_NEIGHBOURS, Classifier
from lexivote.plans.joins import HotKeys
from lexivote.plans.lineage import materialize
from lexivote.plans.ranking import number_rows
from lexivote.search.matches import match_texts
from lexivote.search.spec import SearchSpec


def categorize_by_top_term(classifier: Classifier, texts: DataFrame) -> DataFrame:
    """Tally each text's votes using only ``word``, its most frequent dictionary word."""
    vectorizer = classifier.vectorizer
    terms = vectorizer.spell_out(vectorizer.count(texts, "query_id", "query_text"))
    top = top_terms(terms, "query_id").select(
        struct("query_id", "word").alias("term"), "word"
    )
    return classifier.categorize(top, "term", "word").select(
        "term.*", "category", "votes", "rank"
    )


def weighted_page_vote(
    model: TfidfModel, links: DataFrame, texts: DataFrame, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Rank categories by summing the scores of each text's top ``k`` linked pages per category.

    Returns ``(query_id, category, n_pages, score, rank)``. A page may have any number of
    categories, so a text's ranking is not assumed to fit in one task.
    """
    linked_pages = model.vectors().join(links.select("doc_id").distinct(), "doc_id")
    queries = model.vectorizer.vectorize(texts)
    matches = materialize(
        match_texts(queries, linked_pages, SearchSpec("query_id", k=k))
    )
    scores = (
        HotKeys.of(matches, "doc_id")
        .join_many(matches, links.distinct())
        .groupBy("query_id", "category")
        .agg(count("*").alias("n_pages"), F.sum("score").alias("score"))
    )
    order_by = [rounded_sort_key("score", SCORE_DECIMALS).desc(), "category"]
    ranked = number_rows(scores, ["query_id"], order_by, "rank")
    return ranked.withColumn("rank", (col("rank") + 1).cast("int"))
