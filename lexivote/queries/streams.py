"""Queries that run each streaming job against a stored table replayed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexivote.operators.profiles import LabelledPages, centroid_vectors
from lexivote.plans.lineage import create_scratch_dir
from lexivote.queries import definitions as sql
from lexivote.queries.inputs import Inputs
from lexivote.sources.replay import replay_as_stream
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

_REQUEST_CTES = (
    f"{sql.MODEL}, {sql.LINKS}, {sql.REQUESTS}, {sql.query_weights_cte('requests')}"
)


def stream_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dictionary incrementally, so it is usable before the dump is fully ingested.

    Returns the final ``(word, pos, cnt, df, idf)``.
    """
    job = IncrementalDictionaryJob(spark, create_scratch_dir(spark))
    return job.catch_up(replay_as_stream(spark, data_dir, "page_lines"))


FINAL_DICTIONARY_SQL = f"WITH {sql.MODEL} SELECT * FROM dictionary"


def stream_categorize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify requests in micro-batches, deduplicating redelivered requests.

    Returns ``(request_id, category, votes)``.
    """
    job = RequestClassificationJob(
        Inputs(spark, data_dir).fit_classifier(), create_scratch_dir(spark)
    )
    return job.catch_up(replay_as_stream(spark, data_dir, "query_requests"))


REQUEST_PREDICTIONS_SQL = f"""
WITH {_REQUEST_CTES}, {sql.knn_vote_ctes()}
SELECT query_id AS request_id, category, coalesce(votes, 0) AS votes
FROM requests LEFT JOIN (SELECT * FROM votes WHERE rank = 1) USING (query_id)"""


def stream_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests by day and predicted category; late data updates its event-time day.

    Returns ``(asked_day, category, n_requests, mean_score)``.
    """
    inputs = Inputs(spark, data_dir)
    model = inputs.fit_model()
    centroids = centroid_vectors(
        LabelledPages.of(model.vectors(), inputs.links(), model.counts)
    )
    job = CategoryDemandJob(model.vectorizer, centroids, create_scratch_dir(spark))
    return job.catch_up(replay_as_stream(spark, data_dir, "query_requests"))


CATEGORY_DEMAND_SQL = f"""
WITH {_REQUEST_CTES}, {sql.CENTROIDS}, {sql.NEAREST_CENTROIDS}
SELECT make_timestamp(epoch_us(asked_at))::DATE AS asked_day, category, count(*) AS n_requests,
       avg(score) AS mean_score
FROM requests JOIN nearest USING (query_id) WHERE rank = 1 AND asked_at IS NOT NULL GROUP BY ALL"""


def stream_unknown_word_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the out-of-vocabulary rate of request words to detect when the model needs refitting.

    Returns counts and ``unknown_share`` for 24-hour windows that slide every six hours.
    """
    job = UnknownWordRateJob(
        Inputs(spark, data_dir).fit_dictionary(), create_scratch_dir(spark)
    )
    return job.catch_up(replay_as_stream(spark, data_dir, "query_requests"))


UNKNOWN_WORD_RATE_SQL = f"""
WITH {_REQUEST_CTES},
counted AS (
    SELECT len({sql.tokenize("query_text")}) AS n_all, coalesce(n_known, 0) AS n_known,
           to_timestamp((floor(epoch(asked_at) / 21600) - unnest([0, 1, 2, 3])) * 21600)
               AS window_start
    FROM requests
    LEFT JOIN (SELECT query_id, sum(n) AS n_known FROM asked GROUP BY ALL) USING (query_id)
    WHERE epoch_us(received_at) - epoch_us(asked_at) <= 86400000000)
SELECT window_start, count(*) AS n_requests, sum(n_all)::BIGINT AS n_words,
       sum(n_all - n_known)::BIGINT AS n_unknown, count(*) FILTER (n_known = 0) AS n_unanswerable,
       n_unknown / nullif(n_words, 0) AS unknown_share
FROM counted GROUP BY window_start"""


def stream_vector_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert page vectors as edits arrive, keeping search results current between refits.

    Returns the final ``(doc_id, pos, weight, edit_id)``.
    """
    model = Inputs(spark, data_dir).fit_model()
    job = IncrementalVectorsJob(
        model.vectorizer, model.vectors(), create_scratch_dir(spark)
    )
    return job.catch_up(replay_as_stream(spark, data_dir, "page_edits"))


EDITED_VECTORS_SQL = f"""
WITH {sql.MODEL}, {sql.EDITED_PAGES},
{sql.query_weights_cte("(SELECT doc_id AS query_id, body AS query_text FROM edited)")}
SELECT doc_id, pos, weight, edit_id
FROM asked JOIN (SELECT DISTINCT doc_id, edit_id FROM edited) ON doc_id = query_id"""


def stream_category_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update category centroids incrementally as link edits arrive, without a full recompute.

    Returns the final ``(category, pos, weight, n_members)``.
    """
    inputs = Inputs(spark, data_dir)
    job = IncrementalCentroidsJob(
        inputs.fit_model().vectors(), inputs.links(), create_scratch_dir(spark)
    )
    return job.catch_up(replay_as_stream(spark, data_dir, "link_edits"))


EDITED_CENTROIDS_SQL = f"""
WITH {sql.MODEL}, {sql.EDITED_LINKS}, {sql.valid_links_cte("edited_links")}, {sql.CENTROIDS}
SELECT category, pos, weight, n_links AS n_members FROM centroids"""
