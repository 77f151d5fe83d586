"""Incremental refresh of the dictionary and IDF that avoids re-tokenising unchanged pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lexivote.jobs.upkeep import PAGES, set_aside
from lexivote.operators.dictionary import (
    DICTIONARY_SIZE,
    join_dictionary,
    occurrences,
    select_dictionary,
    with_idf,
)
from lexivote.operators.edits import PAGE_EDITS, check_page_edits
from lexivote.plans.lineage import released
from lexivote.sources.batches import BatchStore, read_folder, write_folder
from lexivote.sources.dump import Dump, parse_pages
from lexivote.sources.models import DICTIONARY
from lexivote.sources.tables import read_with_schema

_SCHEMAS = {
    "pages": PAGES,
    "words": "word string, cnt bigint, df bigint",
    "summary": "n_lines bigint",
    "dictionary": DICTIONARY,
}


def _word_count_deltas(signed_pages: DataFrame) -> DataFrame:
    """Compute ``(word, cnt, df)`` deltas, adding pages with ``sign`` 1 and subtracting -1."""
    counts = (
        occurrences(signed_pages, "doc_id", "sign")
        .groupBy("doc_id", "sign", "word")
        .count()
    )
    return counts.groupBy("word").agg(
        F.sum(col("sign") * col("count")).alias("cnt"), F.sum("sign").alias("df")
    )


class IncrementalCorpus:
    """A versioned store of pages, their word counts, and the dictionary derived from those counts.

    Counts are kept for every word, because any word may enter the dictionary later. Each refresh
    writes all tables to a single new snapshot directory, so they are always consistent.
    """

    def __init__(
        self, spark: SparkSession, path: str, size: int = DICTIONARY_SIZE
    ) -> None:
        self.spark = spark
        self.size = size
        self.editions = BatchStore(spark, path)

    def _read(self, snapshot_dir: str, name: str) -> DataFrame:
        return read_folder(self.spark, _SCHEMAS[name], f"{snapshot_dir}/{name}")

    def _write(
        self, snapshot_dir: str, pages: DataFrame, words: DataFrame, n_lines: int
    ) -> None:
        def save(name: str, df: DataFrame) -> DataFrame:
            return write_folder(df, _SCHEMAS[name], f"{snapshot_dir}/{name}")

        save("pages", pages)
        save(
            "summary",
            self.spark.range(0, 1, 1, 1).select(lit(n_lines).alias("n_lines")),
        )
        save(
            "dictionary",
            with_idf(select_dictionary(save("words", words), self.size), n_lines),
        )

    def start(self, dump: Dump) -> None:
        """Write the initial snapshot of the dump's pages and word counts, unless it exists."""
        pages = PAGE_EDITS.unedited(parse_pages(dump.lines))
        words = _word_count_deltas(dump.pages().withColumn("sign", lit(1)))
        self.editions.commit(
            0, lambda path: self._write(path, pages, words, dump.count_lines())
        )

    def _apply(self, snapshot_dir: str, new_edits: DataFrame) -> None:
        pages = self._read(snapshot_dir, "pages")
        page_deltas = PAGE_EDITS.difference(pages, new_edits)
        n_lines = self._read(snapshot_dir, "summary").first().n_lines
        n_lines += page_deltas.agg(F.sum("sign")).first()[0] or 0
        words = (
            self._read(snapshot_dir, "words")
            .unionByName(_word_count_deltas(page_deltas))
            .groupBy("word")
            .agg(F.sum("cnt").alias("cnt"), F.sum("df").alias("df"))
            .where(col("cnt") > 0)
        )
        merged_pages = PAGE_EDITS.apply(pages, new_edits)
        version = self.editions.last_number() + 1
        self.editions.commit(
            version, lambda path: self._write(path, merged_pages, words, n_lines)
        )

    def refresh(self, edits: DataFrame) -> None:
        """Merge page edits and publish the same dictionary that a full refit would produce.

        Only the old and new texts of edited pages are tokenised. Invalid edits are quarantined,
        and replaying previously merged edits is a no-op.
        """
        snapshot_dir = self.editions.last_folder()
        checked_edits = check_page_edits(edits)
        with released():
            new_edits = PAGE_EDITS.news(
                self._read(snapshot_dir, "pages"), checked_edits.valid
            )
            if not new_edits.isEmpty():
                self._apply(snapshot_dir, new_edits)
            set_aside(checked_edits.invalid, self.editions.path, "page_edits")

    def dictionary(self) -> DataFrame:
        """Return the current dictionary as ``(word, pos, cnt, df, idf)``."""
        return self._read(self.editions.last_folder(), "dictionary")

    def movements(self, previous_dictionary: DataFrame) -> DataFrame:
        """Compare word positions between a previous dictionary and the current one.

        Returns ``(word, old_pos, new_pos, cnt, df, idf)``. A position is null if the word is absent
        from that dictionary. The statistics come from the current snapshot.
        """
        snapshot_dir = self.editions.last_folder()
        old = previous_dictionary.select("word", col("pos").alias("old_pos"))
        new = self._read(snapshot_dir, "dictionary").select(
            "word", col("pos").alias("new_pos"), "idf"
        )
        positions = old.join(new, "word", "full")
        word_stats = join_dictionary(
            self._read(snapshot_dir, "words"), positions, how="left_semi"
        )
        comparison = positions.join(word_stats, "word", "left").fillna(0, ["cnt", "df"])
        return comparison.select("word", "old_pos", "new_pos", "cnt", "df", "idf")


def refresh_dictionary(
    spark: SparkSession,
    store: str,
    edits: str,
    dump: str | None = None,
    size: int = DICTIONARY_SIZE,
) -> None:
    """Update a stored dictionary and IDF from page edits, bootstrapping a new store from a dump."""
    corpus = IncrementalCorpus(spark, store, size)
    if dump:
        corpus.start(Dump.read(spark, dump))
    corpus.refresh(read_with_schema(spark, edits, "page_edits"))
