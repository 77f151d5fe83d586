"""Queries for tokenization, word counts and the dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode, size

from lexivote.functions.text import words
from lexivote.jobs.reports import report_dictionary
from lexivote.operators.audits import sweep_dictionary_sizes
from lexivote.operators.dictionary import (
    encode,
    build_position_lists,
    rank_vocabulary,
    select_dictionary,
    top_terms,
    with_words,
    word_counts,
)
from lexivote.operators.phrases import count_bigrams, extract_phrases
from lexivote.operators.requests import distinct_requests, missing_words, unknown_words
from lexivote.operators.spelling import correct_spelling
from lexivote.plans.lineage import materialize, create_scratch_dir
from lexivote.queries import definitions as sql
from lexivote.queries.inputs import Inputs
from lexivote.sources.replay import export_text_files

SWEEP_SIZES = [1_000, 5_000, 10_000, 20_000, 50_000]


def page_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each page line the same way as model fitting does.

    Returns ``(line_id, doc_id, words, n_words)``.
    """
    pages = Inputs(spark, data_dir).dump().pages("line_id")
    tokenized = pages.select("line_id", "doc_id", words("body").alias("words"))
    return tokenized.withColumn("n_words", size("words"))


PAGE_TOKENS_SQL = f"""
WITH {sql.PAGES}
SELECT line_id, doc_id, {sql.tokenize("body")} AS words, len(words)::INT AS n_words FROM parsed"""


def word_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the corpus into one row per token, for analyses that depend on word order.

    Returns ``(line_id, word_index, doc_id, word)``.
    """
    pages = Inputs(spark, data_dir).dump().pages("line_id")
    exploded = pages.select("*", posexplode(words("body")).alias("word_index", "word"))
    return exploded.select("line_id", "word_index", "doc_id", "word")


WORD_OCCURRENCES_SQL = f"""
SELECT line_id, (generate_subscripts(words, 1) - 1)::INT AS word_index, doc_id,
       unnest(words) AS word
FROM ({PAGE_TOKENS_SQL})"""


def word_counts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all distinct words by frequency, including those beyond the dictionary size limit.

    Returns ``(word, cnt, rank)``.
    """
    return rank_vocabulary(word_counts(Inputs(spark, data_dir).pages()))


RANKED_VOCABULARY_SQL = f"""
WITH {sql.MODEL} SELECT word, cnt, pos::BIGINT + 1 AS rank FROM vocabulary"""


def dictionary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 20,000 most frequent words and assign each a vector position.

    Returns ``(word, pos, cnt)``, with the most frequent word at position 0.
    """
    counts = word_counts(Inputs(spark, data_dir).pages())
    return select_dictionary(counts).select("word", "pos", "cnt")


DICTIONARY_SQL = f"WITH {sql.MODEL} SELECT word, pos, cnt FROM dictionary"


def dictionary_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the most and least frequent dictionary words as text reports for manual inspection.

    Returns the written rows: ``(report, rank, word, pos, cnt)``, where ``report`` is ``top`` or
    ``tail``.
    """
    dump_path = export_text_files(spark, data_dir, "page_lines")
    output_dir = create_scratch_dir(spark)
    top, tail = report_dictionary(
        spark, dump_path, f"{output_dir}/top", f"{output_dir}/tail"
    )
    return top.select(lit("top").alias("report"), "*").union(
        tail.select(lit("tail"), "*")
    )


DICTIONARY_REPORT_SQL = f"""
WITH {sql.MODEL}
SELECT 'top' AS report, pos + 1 AS rank, word, pos, cnt FROM dictionary WHERE pos < 20
UNION ALL
SELECT 'tail', row_number() OVER (ORDER BY pos DESC)::INT AS rank, word, pos, cnt
FROM dictionary QUALIFY rank <= 20"""


def dictionary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each page as raw counts of its dictionary words, for models that use no weighting.

    Returns ``(doc_id, pos, n)``.
    """
    inputs = Inputs(spark, data_dir)
    return encode(inputs.pages(), inputs.fit_dictionary())


ENCODED_PAGES_SQL = f"WITH {sql.MODEL} SELECT doc_id, pos, n FROM weights"


def page_position_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each page as a sorted list of dictionary positions, for bag-of-words tools.

    Returns ``(doc_id, positions, n_positions)``. A position appears once per word occurrence.
    """
    position_lists = build_position_lists(dictionary_encode(spark, data_dir))
    return position_lists.withColumn("n_positions", size("positions"))


POSITION_LISTS_SQL = f"""
WITH {sql.MODEL}
SELECT doc_id, list(pos ORDER BY pos) AS positions, count(*)::INT AS n_positions
FROM (SELECT doc_id, unnest({sql.tokenize("body")}) AS word FROM parsed)
JOIN dictionary USING (word) GROUP BY doc_id"""


def query_top_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent dictionary word in each query text.

    Returns ``(query_id, word, pos, n)``.
    """
    inputs = Inputs(spark, data_dir)
    dictionary = inputs.fit_dictionary()
    top = top_terms(
        encode(inputs.texts(), dictionary, "query_id", "query_text"), "query_id"
    )
    return with_words(top, dictionary).select("query_id", "word", "pos", "n")


TOP_TERMS_SQL = f"""
WITH {sql.MODEL}, {sql.QUERY_WEIGHTS}
SELECT query_id, word, pos, n FROM asked
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY n DESC, pos) = 1"""


def dictionary_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh what five dictionary sizes cover against how many vector entries they cost.

    Returns one row of figures for each ``dictionary_size``.
    """
    inputs = Inputs(spark, data_dir)
    return sweep_dictionary_sizes(inputs.pages(), inputs.texts(), SWEEP_SIZES)


DICTIONARY_SWEEP_SQL = f"""
WITH {sql.MODEL},
text_words AS (SELECT query_id, unnest({sql.tokenize("query_text")}) AS word FROM query_texts)
SELECT size AS dictionary_size,
       (SELECT count(*) FROM vocabulary WHERE pos < size) AS n_words,
       (SELECT min(cnt) FROM vocabulary WHERE pos < size) AS min_cnt,
       (SELECT sum(cnt) FROM vocabulary WHERE pos < size) / (SELECT sum(n) FROM terms) AS coverage,
       (SELECT count(DISTINCT doc_id) FROM terms JOIN vocabulary USING (word)
        WHERE pos < size) AS n_pages,
       (SELECT count(*) FROM terms JOIN vocabulary USING (word) WHERE pos < size) AS n_entries,
       (SELECT count(DISTINCT query_id) FROM text_words JOIN vocabulary USING (word)
        WHERE pos < size) AS n_answerable
FROM (SELECT unnest({SWEEP_SIZES}) AS size)"""


def missing_dictionary_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-vocabulary words in requests, to show whether a larger dictionary would help.

    Returns ``(word, n_requests, n_unanswerable, corpus_cnt)``.
    """
    inputs = Inputs(spark, data_dir)
    counts = materialize(word_counts(inputs.pages()))
    requests = distinct_requests(inputs.table("query_requests"))
    return missing_words(requests, select_dictionary(counts), counts)


MISSING_WORDS_SQL = f"""
WITH {sql.MODEL}, {sql.REQUESTS}, {sql.query_weights_cte("requests")}
SELECT word, count(*) AS n_requests,
       count(*) FILTER (query_id NOT IN (SELECT query_id FROM asked)) AS n_unanswerable,
       coalesce(max(cnt), 0) AS corpus_cnt
FROM (SELECT DISTINCT query_id, unnest({sql.tokenize("query_text")}) AS word FROM requests)
LEFT JOIN vocabulary USING (word)
WHERE word NOT IN (SELECT word FROM dictionary) GROUP BY word"""


def request_spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a dictionary word within edit distance 2 for each out-of-vocabulary request word.

    Returns ``(word, n_requests, correction, distance, n_candidates)``.
    """
    inputs = Inputs(spark, data_dir)
    dictionary = inputs.fit_dictionary()
    oov_words = unknown_words(
        distinct_requests(inputs.table("query_requests")), dictionary
    )
    return correct_spelling(oov_words, dictionary)


SPELLING_CORRECTIONS_SQL = f"""
WITH {sql.MODEL}, {sql.REQUESTS},
unknown AS MATERIALIZED (
    SELECT word, count(*) AS n_requests
    FROM (SELECT DISTINCT query_id, unnest({sql.tokenize("query_text")}) AS word FROM requests)
    ANTI JOIN dictionary USING (word) GROUP BY word),
closest AS (
    SELECT u.word, d.word AS entry, pos, levenshtein(u.word, d.word)::INT AS distance
    FROM unknown u JOIN dictionary d ON abs(length(u.word) - length(d.word)) <= 2
    WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY u.word))
SELECT word, n_requests, arg_min(entry, pos) AS correction, distance, count(pos) AS n_candidates
FROM unknown LEFT JOIN closest USING (word) GROUP BY ALL"""


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bigrams that occur on at least five pages and over twice as often as by chance.

    Returns ``(first_word, second_word, cnt, n_pages, pmi)``.
    """
    return extract_phrases(count_bigrams(Inputs(spark, data_dir).pages()))


PHRASES_SQL = f"""
WITH {sql.PAGES},
pairs AS (
    SELECT first_word, second_word, count(*) AS cnt, count(DISTINCT doc_id) AS n_pages
    FROM (SELECT doc_id, unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word
          FROM (SELECT doc_id, {sql.tokenize("body")} AS words FROM parsed))
    GROUP BY ALL)
SELECT first_word, second_word, cnt, n_pages, ln(seen / by_chance) AS pmi
FROM (SELECT *, cnt * sum(cnt) OVER () AS seen,
             sum(cnt) OVER (PARTITION BY first_word)
             * sum(cnt) OVER (PARTITION BY second_word) AS by_chance
      FROM pairs)
WHERE n_pages >= 5 AND seen > 2 * by_chance"""
