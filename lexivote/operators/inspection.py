"""Prediction diagnostics: word-level explanations, voter influence and prediction diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    equal_null,
    explode,
    size,
    struct,
)

from lexivote.functions.scalars import SCORE_DECIMALS, rounded_sort_key
from lexivote.operators.dictionary import with_words
from lexivote.operators.vectors import explode_vectors
from lexivote.operators.voting import Classifier
from lexivote.plans.joins import lookup_join
from lexivote.plans.ranking import rank_per_group, top_n_per_group


def explain_predictions(classifier: Classifier, texts: DataFrame) -> DataFrame:
    """Break down the score of each predicted category by word.

    Returns ``(query_id, word, category, contribution, rank)``.
    """
    query_vectors = classifier.vectorizer.vectorize(texts)
    neighbours = classifier.vector_neighbours(query_vectors)
    votes = neighbours.groupBy("query_id", "category").agg(
        collect_list("doc_id").alias("pages"), F.min("rank").alias("best_rank")
    )
    winners = top_n_per_group(
        votes, ["query_id"], [size("pages").desc(), "best_rank"], 1
    )
    voters = winners.select("query_id", "category", explode("pages").alias("doc_id"))

    voter_vectors = lookup_join(voters, classifier.pages, "doc_id")
    query_entries = explode_vectors(query_vectors).withColumnRenamed("weight", "asked")
    contributions = (
        explode_vectors(voter_vectors)
        .join(query_entries, ["query_id", "pos"])
        .groupBy("query_id", "category", "pos")
        .agg(F.sum(col("asked") * col("weight")).alias("contribution"))
        .where(col("contribution") > 0)
    )
    order = [rounded_sort_key("contribution", SCORE_DECIMALS).desc(), "word"]
    word_contributions = with_words(contributions, classifier.vectorizer.dictionary)
    ranked = rank_per_group(word_contributions, ["query_id"], order)
    return ranked.select("query_id", "word", "category", "contribution", "rank")


def compute_voter_influence(classifier: Classifier, requests: DataFrame) -> DataFrame:
    """Count the distinct requests each page votes on and the total number of votes it casts.

    Returns ``(doc_id, n_requests, n_seats)``. The dot product favours very short pages, so a few of
    them can determine the predictions for much of the traffic.
    """
    distinct_texts = requests.groupBy("query_text").agg(
        struct(F.min("request_id").alias("first"), count("*").alias("n")).alias("asked")
    )
    vote_counts = (
        classifier.neighbours(distinct_texts, "asked")
        .groupBy("asked", "doc_id")
        .count()
    )
    return vote_counts.groupBy("doc_id").agg(
        F.sum("asked.n").alias("n_requests"),
        F.sum(col("asked.n") * col("count")).alias("n_seats"),
    )


def compare_predictions(
    old: DataFrame, new: DataFrame, key: str = "query_id"
) -> DataFrame:
    """Join two results of :meth:`Classifier.predict` and flag rows whose category changed."""

    def prefix_columns(predictions: DataFrame, prefix: str) -> DataFrame:
        selected = predictions.select(key, "category", "votes")
        return selected.toDF(key, f"{prefix}_category", f"{prefix}_votes")

    joined = prefix_columns(old, "old").join(prefix_columns(new, "new"), key)
    return joined.withColumn("changed", ~equal_null("old_category", "new_category"))
