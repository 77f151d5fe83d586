"""Build and search an inverted index that stores each word's posting list in blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    floor,
    inline,
    sort_array,
    struct,
)

from lexivote.operators.similarity import dot_products
from lexivote.operators.tfidf import Vectorizer
from lexivote.plans.joins import isin_strings
from lexivote.plans.lineage import materialize
from lexivote.plans.partitions import plan_task_count
from lexivote.plans.ranking import number_rows
from lexivote.search.spec import SearchSpec

BLOCK_SIZE = 128


def build_posting_blocks(entries: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Group ``(word, doc_id, weight)`` entries into posting blocks.

    Returns ``(word, block_no, doc_ids, weights, max_weight)``, sorted by word and block number.
    A common word appears on nearly every page, so its postings are numbered across many tasks and
    only ever aggregated one block at a time.
    """
    block_key = ["word", "block_no"]
    block = sort_array(collect_list(struct("doc_id", "weight"))).alias("block")
    postings = entries.select("word", "doc_id", "weight")
    n_tasks = plan_task_count(postings, postings.count())
    return (
        number_rows(postings, ["word"], ["doc_id"], "place", n_tasks)
        .withColumn("block_no", floor(col("place") / block_size).cast("int"))
        .repartitionByRange(n_tasks, *block_key)
        .groupBy(*block_key)
        .agg(block, F.max("weight").alias("max_weight"))
        .select(*block_key, "block.doc_id", "block.weight", "max_weight")
        .toDF(*block_key, "doc_ids", "weights", "max_weight")
        .sortWithinPartitions(*block_key)
    )


def search_index(
    index: DataFrame, vectorizer: Vectorizer, texts: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` pages by positive dot product as ``(query_id, doc_id, score, rank)``.

    The query words, whose number is bounded by the dictionary size, are pushed down as a scan
    filter. This skips every row group of the persisted index that has no block for those words.
    """
    query_entries = materialize(
        vectorizer.spell_out(vectorizer.count(texts, "query_id", "query_text"))
    )
    query_words = query_entries.select("word", "pos").distinct()
    collected_words = query_words.toArrow()
    word_lookup = index.sparkSession.createDataFrame(
        collected_words, query_words.schema
    )
    index = index.where(isin_strings("word", collected_words["word"].to_pylist()))
    postings = index.join(broadcast(word_lookup), "word").select(
        "pos", inline(arrays_zip("doc_ids", "weights")).alias("doc_id", "weight")
    )
    return SearchSpec("query_id", k=k).best(dot_products(query_entries, postings))
