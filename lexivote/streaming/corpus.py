"""Streaming jobs that apply corpus changes: new dump files, page edits and link edits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    explode,
    lit,
    lower,
    split,
)

from lexivote.functions.text import extract_words
from lexivote.jobs.upkeep import EDITED_VECTORS, LINKS, vectorized_news
from lexivote.operators.dictionary import DICTIONARY_SIZE, select_dictionary, with_idf
from lexivote.operators.edits import (
    LINK_EDITS,
    PAGE_EDITS,
    check_link_edits,
    check_page_edits,
    present,
)
from lexivote.operators.profiles import LINKS_PER_SALT_BUCKET
from lexivote.operators.sums import SUM_SCHEMA, category_sums
from lexivote.operators.tfidf import Vectorizer
from lexivote.operators.vectors import explode_vectors
from lexivote.plans.joins import HotKeys, broadcast_if_small
from lexivote.plans.lineage import store
from lexivote.sources.batches import BatchStore, BatchTable, read_folder, write_folder
from lexivote.sources.dump import Dump
from lexivote.sources.models import DICTIONARY, VECTORS
from lexivote.streaming.base import StreamQuerySpec, StreamJob

# Sentinel word counted once per line, so the line count is stored alongside the word totals.
_LINE_COUNT_KEY = ""


class IncrementalDictionaryJob(StreamJob):
    """Incrementally updates the dictionary and its IDF as dump lines arrive.

    Each batch commits its tokenized pages, the cumulative word totals and the dictionary. Words
    of a ``doc_id`` that occurs only once are deduplicated without a shuffle. Only words of
    duplicate IDs are shuffled, to exclude those already counted for that ID.
    """

    _PAGES = "doc_id string, words string"
    _TOTALS = "word string, cnt bigint, df bigint"

    def __init__(
        self, spark: SparkSession, path: str, size: int = DICTIONARY_SIZE
    ) -> None:
        super().__init__(spark, path)
        self.size = size
        self.editions = BatchStore(spark, f"{path}/dictionary")

    def _newly_shown(self, pages_df: DataFrame) -> DataFrame:
        """Return one ``word`` row per ``(doc_id, word)`` pair not seen in an earlier batch."""

        def explode_words(df: DataFrame, join_type: str) -> DataFrame:
            word = explode(array_distinct(split("words", " "))).alias("word")
            return df.join(duplicate_ids_df, "doc_id", join_type).select("doc_id", word)

        folders = (f"{folder}/pages" for folder in self.editions.folders())
        history_df = read_folder(self.spark, self._PAGES, *folders)
        ids_df = pages_df.select("doc_id")
        seen_ids_df = history_df.select("doc_id").join(
            broadcast_if_small(ids_df), "doc_id", "semi"
        )
        id_counts_df = ids_df.union(seen_ids_df).groupBy("doc_id").count()
        duplicate_ids_df = broadcast_if_small(
            store(id_counts_df.where(col("count") > 1).select("doc_id"))
        )
        new_pairs_df = (
            explode_words(pages_df, "semi")
            .distinct()
            .subtract(explode_words(history_df, "semi").distinct())
        )
        return explode_words(pages_df, "anti").union(new_pairs_df).select("word")

    def _publish(self, lines_df: DataFrame, batch_id: int) -> None:
        def write_batch(folder: str) -> None:
            words = lower(array_join(extract_words("body"), " "))
            tokenized_df = Dump(lines_df).pages().withColumn("words", words)
            pages_df = write_folder(tokenized_df, self._PAGES, f"{folder}/pages").where(
                "words != ''"
            )
            partial_counts = [
                self._read_last(self.editions, "totals", self._TOTALS),
                pages_df.select(explode(split("words", " ")), lit(1), lit(0)),
                self._newly_shown(pages_df).select("word", lit(0), lit(1)),
                lines_df.select(lit(_LINE_COUNT_KEY), lit(1), lit(0)),
            ]
            by_word = reduce(DataFrame.union, partial_counts).groupBy("word")
            totals_df = by_word.agg(F.sum("cnt").alias("cnt"), F.sum("df").alias("df"))
            totals_df = write_folder(totals_df, self._TOTALS, f"{folder}/totals")
            is_line_count = col("word") == _LINE_COUNT_KEY
            dictionary_df = select_dictionary(
                totals_df.where(~is_line_count), self.size
            )
            n_lines = totals_df.where(is_line_count).first().cnt
            write_folder(
                with_idf(dictionary_df, n_lines), DICTIONARY, f"{folder}/words"
            )

        if not lines_df.isEmpty():
            self.editions.commit(batch_id, write_batch)

    def flows(self, stream_df: DataFrame) -> list[StreamQuerySpec]:
        return [StreamQuerySpec("dictionary", stream_df.select("line"), self._publish)]

    @staticmethod
    def _read_last(batch_store: BatchStore, table: str, schema: str) -> DataFrame:
        folders = (
            [f"{batch_store.last_folder()}/{table}"] if batch_store.exists() else []
        )
        return read_folder(batch_store.spark, schema, *folders)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> DataFrame:
        """Read the latest dictionary as ``(word, pos, cnt, df, idf)``."""
        return cls._read_last(
            BatchStore(spark, f"{path}/dictionary"), "words", DICTIONARY
        )


class IncrementalVectorsJob(StreamJob):
    """Incrementally updates page vectors from page edits, using a fixed dictionary and IDF.

    Each batch vectorizes only its edited pages and copies the other vectors into a new snapshot.
    """

    def __init__(self, vectorizer: Vectorizer, vectors: DataFrame, path: str) -> None:
        """Write ``vectors`` as the initial snapshot, unless one already exists."""
        super().__init__(vectors.sparkSession, path)
        self.vectorizer = vectorizer
        self.table = self._table(self.spark, path)
        self.table.write(0, PAGE_EDITS.unedited(vectors))

    @staticmethod
    def _table(spark: SparkSession, path: str) -> BatchTable:
        return BatchTable(spark, f"{path}/vectors", EDITED_VECTORS)

    def _merge(self, edits_df: DataFrame, batch_id: int) -> None:
        current_df = self.table.require_last()
        changes_df = PAGE_EDITS.news(current_df, edits_df)
        if not changes_df.isEmpty():
            self.table.write(
                batch_id,
                PAGE_EDITS.apply(
                    current_df, vectorized_news(changes_df, self.vectorizer)
                ),
            )

    def flows(self, stream_df: DataFrame) -> list[StreamQuerySpec]:
        return [
            StreamQuerySpec("vectors", check_page_edits(stream_df).valid, self._merge)
        ]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> DataFrame:
        """Read ``(doc_id, pos, weight, edit_id)`` rows; ``edit_id`` is null for unedited pages."""
        vectors_df = present(cls._table(spark, path).require_last())
        return explode_vectors(vectors_df).select("doc_id", "pos", "weight", "edit_id")


class IncrementalCentroidsJob(StreamJob):
    """Incrementally updates category sizes and centroids as links are added and removed.

    Each batch commits the updated links together with one row of vector sums per category. Vectors
    of pages whose links changed are added or subtracted; other categories' sums are copied as is.
    """

    _SUMS = f"category string, {SUM_SCHEMA}"

    def __init__(self, vectors: DataFrame, links: DataFrame, path: str) -> None:
        """Write the vectors and the initial links and centroids, unless they already exist."""
        super().__init__(vectors.sparkSession, path)
        # Snapshot the vectors so a removal subtracts exactly what was added, even after a refit.
        vectors_snapshot = BatchTable(self.spark, f"{path}/vectors", VECTORS)
        vectors_snapshot.write(0, vectors)
        self.vectors = vectors_snapshot.read()
        self.editions = BatchStore(self.spark, f"{path}/centroids")

        def write_initial_batch(folder: str) -> None:
            links_df = write_folder(
                LINK_EDITS.unedited(links.distinct()), LINKS, f"{folder}/links"
            )
            deltas_df = links_df.withColumn("times", lit(1))
            write_folder(
                self._summed(deltas_df, self.vectors), self._SUMS, f"{folder}/totals"
            )

        self.editions.commit(0, write_initial_batch)

    @staticmethod
    def _summed(
        deltas_df: DataFrame, vectors: DataFrame, base_sums_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the category sums after applying link inserts (``times`` 1) and deletes (-1)."""
        return category_sums(
            deltas_df,
            vectors,
            HotKeys.of(deltas_df, "doc_id", LINKS_PER_SALT_BUCKET),
            base_sums_df,
        )

    def _moved(self, sums_df: DataFrame, link_diff_df: DataFrame) -> DataFrame:
        net_df = link_diff_df.groupBy(*LINK_EDITS.key).agg(F.sum("sign").alias("times"))
        deltas_df = store(net_df.where(col("times") != 0))
        doc_ids_df, categories_df = (
            broadcast_if_small(deltas_df.select(k).distinct()) for k in LINK_EDITS.key
        )
        affected_vectors_df = store(
            self.vectors.join(doc_ids_df, "doc_id", "left_semi")
        )
        updated_sums_df = self._summed(
            deltas_df,
            affected_vectors_df,
            sums_df.join(categories_df, "category", "left_semi"),
        )
        return sums_df.join(categories_df, "category", "left_anti").unionByName(
            updated_sums_df
        )

    def _merge(self, edits_df: DataFrame, batch_id: int) -> None:
        latest_folder = self.editions.last_folder()
        links_df = read_folder(self.spark, LINKS, f"{latest_folder}/links")
        sums_df = read_folder(self.spark, self._SUMS, f"{latest_folder}/totals")
        changes_df = LINK_EDITS.news(links_df, edits_df)

        def write_batch(folder: str) -> None:
            updated_sums_df = self._moved(
                sums_df, LINK_EDITS.difference(links_df, changes_df)
            )
            write_folder(updated_sums_df, self._SUMS, f"{folder}/totals")
            write_folder(
                LINK_EDITS.apply(links_df, changes_df), LINKS, f"{folder}/links"
            )

        if not changes_df.isEmpty():
            self.editions.commit(batch_id, write_batch)

    def flows(self, stream_df: DataFrame) -> list[StreamQuerySpec]:
        return [
            StreamQuerySpec("centroids", check_link_edits(stream_df).valid, self._merge)
        ]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> DataFrame:
        """Read the latest centroids as ``(category, pos, weight, n_members)``."""
        latest_folder = BatchStore(spark, f"{path}/centroids").last_folder()
        sums_df = explode_vectors(
            read_folder(spark, cls._SUMS, f"{latest_folder}/totals").drop("counts")
        )
        mean_weight = (col("weight") / col("size")).alias("weight")
        return sums_df.select(
            "category", "pos", mean_weight, col("size").alias("n_members")
        )
