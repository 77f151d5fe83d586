"""Queries that classify texts by a k-nearest-neighbour (kNN) vote over page-category links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexivote.jobs import categorize as jobs
from lexivote.jobs.daily import append_predictions, read_predictions
from lexivote.operators.categories import drop_broad_categories
from lexivote.operators.inspection import explain_predictions, compute_voter_influence
from lexivote.operators.requests import distinct_requests
from lexivote.operators.tfidf import TfidfModel
from lexivote.operators.vote_rules import categorize_by_top_term, weighted_page_vote
from lexivote.operators.voting import Classifier
from lexivote.plans.lineage import create_scratch_dir
from lexivote.plans.partitions import ensure_min_partitions
from lexivote.queries import definitions as sql
from lexivote.queries.inputs import Inputs
from lexivote.sources.links import links_from_columns
from lexivote.sources.replay import export_text_files
from lexivote.sources.tables import table_path

_FITTED_CTES = f"{sql.MODEL}, {sql.LINKS}"
_VOTE_CTES = f"{_FITTED_CTES}, {sql.QUERY_WEIGHTS}, {sql.knn_vote_ctes()}"


def knn_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest links used to classify each text.

    Returns ``(query_id, rank, doc_id, category, score)``.
    """
    inputs = Inputs(spark, data_dir)
    return inputs.fit_classifier().neighbours(inputs.texts())


NEIGHBOURS_SQL = (
    f"WITH {_VOTE_CTES} SELECT query_id, rank, doc_id, category, score FROM neighbours"
)


def knn_categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each text by a vote of its ten nearest links. This is the library's main query.

    Returns ``(query_id, category, votes, best_rank, rank)``.
    """
    inputs = Inputs(spark, data_dir)
    return inputs.fit_classifier().categorize(inputs.texts()).drop("best_score")


VOTES_SQL = (
    f"WITH {_VOTE_CTES} SELECT query_id, category, votes, best_rank, rank FROM votes"
)


def knn_cosine_categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify texts by cosine similarity, avoiding the dot product's bias towards short pages.

    Returns ``(query_id, category, votes, best_cosine, rank)``.
    """
    inputs = Inputs(spark, data_dir)
    classifier = Classifier.train(inputs.fit_model(), inputs.links(), cosine=True)
    votes = classifier.categorize(inputs.texts())
    return votes.drop("best_rank").withColumnRenamed("best_score", "best_cosine")


COSINE_VOTES_SQL = f"""
WITH {_FITTED_CTES}, {sql.QUERY_WEIGHTS},
{sql.knn_vote_ctes(sql.unit("asked", "query_id"), sql.unit("weights", "doc_id"), decimals=9)}
SELECT query_id, category, votes, best_score AS best_cosine, rank FROM votes"""


def knn_weighted_page_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each text by a score-weighted vote of its ten nearest distinct pages.

    A page counts as one neighbour regardless of how many categories it has.

    Returns ``(query_id, category, n_pages, score, rank)``.
    """
    inputs = Inputs(spark, data_dir)
    return weighted_page_vote(inputs.fit_model(), inputs.links(), inputs.texts())


WEIGHTED_VOTES_SQL = f"""
WITH {_FITTED_CTES}, {sql.QUERY_WEIGHTS}, {sql.MEMBERS},
best AS (
    SELECT * FROM {sql.scores("asked", "weights")} WHERE doc_id IN (SELECT doc_id FROM members)
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, doc_id) <= 10)
SELECT *, row_number() OVER (
           PARTITION BY query_id ORDER BY round(score, 12) DESC, category)::INT AS rank
FROM (SELECT query_id, category, count(*) AS n_pages, sum(score) AS score
      FROM best JOIN members USING (doc_id) GROUP BY ALL)"""


def knn_specific_categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify texts, excluding uninformative categories that cover over 20% of the pages.

    Returns ``(query_id, category, votes, rank)``.
    """
    inputs = Inputs(spark, data_dir)
    model = inputs.fit_model()
    links = drop_broad_categories(inputs.links(), model.counts)
    votes = Classifier.train(model, links).categorize(inputs.texts())
    return votes.select("query_id", "category", "votes", "rank")


SPECIFIC_VOTES_SQL = f"""
WITH {_FITTED_CTES}, {sql.QUERY_WEIGHTS},
specific AS (
    SELECT * FROM links
    QUALIFY 5 * count(DISTINCT doc_id) OVER (PARTITION BY category)
            <= count(DISTINCT doc_id) OVER ()),
{sql.knn_vote_ctes(links="specific")}
SELECT query_id, category, votes, rank FROM votes"""


def knn_top_term_categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each text using only its most frequent dictionary word, as a simple baseline.

    Returns ``(query_id, category, word, votes, rank)``.
    """
    inputs = Inputs(spark, data_dir)
    votes = categorize_by_top_term(inputs.fit_classifier(), inputs.texts())
    return votes.select("query_id", "category", "word", "votes", "rank")


TOP_TERM_VOTES_SQL = f"""
WITH {_FITTED_CTES}, {sql.QUERY_WEIGHTS},
top AS (
    SELECT query_id, pos, word, idf AS weight FROM asked JOIN dictionary USING (pos, word)
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY n DESC, pos) = 1),
{sql.knn_vote_ctes("top")}
SELECT query_id, category, word, votes, rank FROM votes JOIN top USING (query_id)"""


def prediction_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each prediction by splitting the top category's score into per-word contributions.

    Returns ``(query_id, word, category, contribution, rank)``.
    """
    inputs = Inputs(spark, data_dir)
    return explain_predictions(inputs.fit_classifier(), inputs.texts())


WORD_CONTRIBUTIONS_SQL = f"""
WITH {_VOTE_CTES}
SELECT *, row_number() OVER (
           PARTITION BY query_id ORDER BY round(contribution, 12) DESC, word)::INT AS rank
FROM (SELECT query_id, word, category, sum(q.weight * d.weight) AS contribution
      FROM votes JOIN neighbours USING (query_id, category)
      JOIN asked q USING (query_id) JOIN weights d USING (doc_id, word)
      WHERE votes.rank = 1 GROUP BY ALL HAVING contribution > 0)"""


def voter_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's votes across the request log to find pages that dominate predictions.

    Returns ``(doc_id, n_requests, n_seats)``.
    """
    inputs = Inputs(spark, data_dir)
    requests = distinct_requests(inputs.table("query_requests"))
    return compute_voter_influence(inputs.fit_classifier(), requests)


VOTER_INFLUENCE_SQL = f"""
WITH {_FITTED_CTES}, {sql.REQUESTS}, {sql.query_weights_cte("requests")}, {sql.knn_vote_ctes()}
SELECT doc_id, count(DISTINCT query_id) AS n_requests, count(*) AS n_seats
FROM neighbours GROUP BY doc_id"""


def document_table_categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the ``documents`` table, labelled by ``lang`` and ``source``, instead of a dump.

    Returns ``(item_id, category, votes, rank)`` for the texts in the ``benchmark`` table.
    """
    inputs = Inputs(spark, data_dir)
    documents = inputs.table("documents")
    pages = ensure_min_partitions(documents.select("doc_id", col("text").alias("body")))
    model = TfidfModel.fit(pages)
    classifier = Classifier.train(
        model, links_from_columns(documents, "lang", "source")
    )
    votes = classifier.categorize(inputs.table("benchmark"), "item_id", "text")
    return votes.select("item_id", "category", "votes", "rank")


DOCUMENT_VOTES_SQL = f"""
WITH {sql.tfidf_ctes("(SELECT doc_id, text AS body FROM documents)", "SELECT count(*) FROM documents")},
{sql.query_weights_cte("(SELECT item_id AS query_id, text AS query_text FROM benchmark)")},
links AS (
    SELECT * FROM (
        SELECT doc_id, unnest(['lang:' || lang, 'source:' || source]) AS category FROM documents)
    WHERE category IS NOT NULL AND doc_id IN (SELECT doc_id FROM weights)),
{sql.knn_vote_ctes()}
SELECT query_id AS item_id, category, votes, rank FROM votes"""


def categorize_three_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the three sample texts from raw page and link files, writing a report for each.

    Returns the saved ``(query_id, category, votes, rank)`` rows.
    """
    links_path = export_text_files(spark, data_dir, "link_lines")
    dump_path = export_text_files(spark, data_dir, "page_lines")
    scratch_dir = create_scratch_dir(spark)
    output_paths = [
        f"{scratch_dir}/text_{index + 1}" for index in range(len(jobs.SAMPLE_TEXTS))
    ]
    return reduce(
        DataFrame.union,
        jobs.categorize_texts(spark, links_path, dump_path, output_paths),
    )


SAMPLE_VOTES_SQL = f"""
WITH {sql.MODEL}, {sql.SPLIT_LINKS}, {sql.valid_links_cte("split_links")},
samples AS (
    SELECT generate_subscripts(texts, 1)::BIGINT AS query_id, unnest(texts) AS query_text
    FROM (SELECT {list(jobs.SAMPLE_TEXTS)} AS texts)),
{sql.query_weights_cte("samples")}, {sql.knn_vote_ctes()}
SELECT query_id, category, votes, rank FROM votes"""


def categorize_text_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job: fit on a raw dump and CSV links, classify all texts, save the votes.

    Returns the saved ``(query_id, category, votes, rank)`` rows.
    """
    return jobs.categorize_table(
        spark,
        export_text_files(spark, data_dir, "link_lines"),
        export_text_files(spark, data_dir, "page_lines"),
        table_path(data_dir, "query_texts"),
        f"{create_scratch_dir(spark)}/votes",
    )


CSV_LINK_VOTES_SQL = f"""
WITH {sql.MODEL}, {sql.CSV_LINKS}, {sql.valid_links_cte("csv_links")}, {sql.QUERY_WEIGHTS}, {sql.knn_vote_ctes()}
SELECT query_id, category, votes, rank FROM votes"""


def saved_model_categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted model, then predict using only the saved files, as in production.

    Returns ``(query_id, category, votes, best_score)`` for every text.
    """
    inputs = Inputs(spark, data_dir)
    scratch_dir = create_scratch_dir(spark)
    jobs.save_model(inputs.dump(), inputs.links(), f"{scratch_dir}/model")
    texts_path = table_path(data_dir, "query_texts")
    return jobs.predict(
        spark, f"{scratch_dir}/model", texts_path, f"{scratch_dir}/winners"
    )


WINNERS_SQL = f"""
WITH {_VOTE_CTES}
SELECT query_id, category, coalesce(votes, 0) AS votes, best_score
FROM query_texts LEFT JOIN (SELECT * FROM votes WHERE rank = 1) USING (query_id)"""


def daily_prediction_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load of the prediction table for every day in the request log.

    Returns the table: ``(request_id, category, received_day, votes, rank)``.
    """
    inputs = Inputs(spark, data_dir)
    output_path = f"{create_scratch_dir(spark)}/predictions"
    append_predictions(
        inputs.fit_classifier(), inputs.table("query_requests"), output_path
    )
    return read_predictions(spark, output_path)


DAILY_VOTES_SQL = f"""
WITH {_FITTED_CTES}, {sql.REQUESTS}, {sql.query_weights_cte("requests")}, {sql.knn_vote_ctes()}
SELECT query_id AS request_id, category,
       make_timestamp(epoch_us(received_at))::DATE AS received_day, votes, rank
FROM votes JOIN requests USING (query_id)"""
