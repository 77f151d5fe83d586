"""Queries that build and export TF-IDF vectors for pages and query texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lexivote.jobs.exports import write_dense, write_index, write_sparse
from lexivote.jobs.reports import preview_vectors
from lexivote.operators.dictionary import (
    select_dictionary,
    term_counts,
    with_idf,
    word_statistics,
)
from lexivote.operators.profiles import top_keywords, labelled_entries
from lexivote.operators.projection import embed_vectors
from lexivote.operators.tfidf import hashed_tfidf_entries
from lexivote.operators.vectors import dense_checksums
from lexivote.plans.lineage import create_scratch_dir
from lexivote.queries import definitions as sql
from lexivote.queries.inputs import Inputs
from lexivote.sources.replay import export_text_files


def idf_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse document frequency (IDF) of each dictionary word.

    Returns ``(word, pos, df, n_lines, idf)``.
    """
    dump = Inputs(spark, data_dir).dump()
    n_lines = dump.count_lines()
    idf_df = with_idf(
        select_dictionary(word_statistics(term_counts(dump.pages()))), n_lines
    )
    return idf_df.select(
        "word", "pos", "df", lit(n_lines).cast("long").alias("n_lines"), "idf"
    )


IDF_SQL = f"""
WITH {sql.MODEL}
SELECT word, pos, df, (SELECT count(*) FROM page_lines) AS n_lines, idf FROM dictionary"""


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sparse TF-IDF vector of every page.

    Returns the written rows: ``(doc_id, pos, word, tf, weight)``.
    """
    return write_sparse(
        Inputs(spark, data_dir).fit_model(), f"{create_scratch_dir(spark)}/vectors"
    )


PAGE_WEIGHTS_SQL = f"WITH {sql.MODEL} SELECT doc_id, pos, word, tf, weight FROM weights"


def vector_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first few vectors as text reports for manual inspection.

    Returns the written rows: ``(report, doc_id, pos, word, weight)``, where ``report`` is ``tf`` or
    ``tfidf``.
    """
    dump_path = export_text_files(spark, data_dir, "page_lines")
    output_dir = create_scratch_dir(spark)
    tf, tfidf = preview_vectors(
        spark, dump_path, f"{output_dir}/tf", f"{output_dir}/tfidf"
    )
    return tf.select(lit("tf").alias("report"), "*").union(
        tfidf.select(lit("tfidf"), "*")
    )


VECTOR_PREVIEWS_SQL = f"""
WITH {sql.MODEL},
placed AS (SELECT *, dense_rank() OVER (ORDER BY doc_id) AS place FROM weights)
SELECT 'tf' AS report, doc_id, pos, word, tf AS weight FROM placed WHERE place <= 3
UNION ALL
SELECT 'tfidf', doc_id, pos, word, weight FROM placed WHERE place <= 2"""


def dense_vector_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each vector as a dense array, for tools that cannot read sparse vectors.

    Returns checksums read back from the written arrays: ``(doc_id, width, n_nonzero, weight_sum,
    index_sum)``.
    """
    model = Inputs(spark, data_dir).fit_model()
    return dense_checksums(write_dense(model, f"{create_scratch_dir(spark)}/dense"))


DENSE_CHECKSUMS_SQL = f"""
WITH {sql.MODEL}
SELECT doc_id, 20000 AS width, (count(*) FILTER (weight <> 0))::INT AS n_nonzero,
       sum(weight) AS weight_sum, sum(weight * (pos + 1)) AS index_sum
FROM weights GROUP BY doc_id"""


def labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join category links to their pages' TF-IDF weights to build classifier training data.

    Returns ``(doc_id, category, pos, weight)``.
    """
    inputs = Inputs(spark, data_dir)
    return labelled_entries(inputs.fit_model().vectors(), inputs.links())


LINK_WEIGHTS_SQL = f"""
WITH {sql.MODEL}, {sql.LINKS}
SELECT doc_id, category, pos, weight FROM links JOIN weights USING (doc_id)"""


def query_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each query text using the fitted model.

    Returns ``(query_id, pos, word, n, tf, weight)``.
    """
    inputs = Inputs(spark, data_dir)
    vectorizer = inputs.fit_model().vectorizer
    return vectorizer.spell_out(
        vectorizer.count(inputs.texts(), "query_id", "query_text")
    )


TEXT_WEIGHTS_SQL = f"WITH {sql.MODEL}, {sql.QUERY_WEIGHTS} SELECT * FROM asked"


def page_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top ten keywords of each page by TF-IDF weight.

    Returns ``(doc_id, rank, word, weight)``.
    """
    entries = Inputs(spark, data_dir).fit_model().entries()
    return top_keywords(entries, "doc_id").select("doc_id", "rank", "word", "weight")


PAGE_KEYWORDS_SQL = f"""
WITH {sql.MODEL}
SELECT doc_id,
       row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 12) DESC, word)::INT AS rank,
       word, weight
FROM weights WHERE weight > 0 QUALIFY rank <= 10"""


def inverted_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index of the weights, so that searches can avoid a full scan.

    Returns the written posting blocks, of up to 128 pages each: ``(word, block_no, doc_ids,
    weights, max_weight)``.
    """
    return write_index(
        Inputs(spark, data_dir).fit_model(), f"{create_scratch_dir(spark)}/index"
    )


POSTING_BLOCKS_SQL = f"""
WITH {sql.MODEL}
SELECT word, block_no, list(doc_id ORDER BY doc_id) AS doc_ids,
       list(weight ORDER BY doc_id) AS weights, max(weight) AS max_weight
FROM (SELECT *, ((row_number() OVER (PARTITION BY word ORDER BY doc_id) - 1) // 128)::INT
                AS block_no
      FROM weights)
GROUP BY word, block_no"""


def hashed_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights with feature hashing, which needs no dictionary and drops no words.

    Returns ``(doc_id, pos, tf, weight)``.
    """
    dump = Inputs(spark, data_dir).dump()
    return hashed_tfidf_entries(dump.pages(), dump.count_lines())


def compact_page_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project page vectors onto 256 dimensions, small enough for a vector store.

    Returns ``(doc_id, embedding)``. Embedding dot products approximate page cosine similarities.
    """
    return embed_vectors(Inputs(spark, data_dir).fit_model().vectors())
