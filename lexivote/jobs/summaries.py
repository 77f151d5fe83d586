"""Per-word summaries, updated incrementally as dump files arrive and used to estimate IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lexivote.operators.dictionary import DICTIONARY_SIZE
from lexivote.operators.sketches import (
    estimate_idf,
    merge_summaries,
    build_word_summaries,
)
from lexivote.plans.joins import broadcast_if_small
from lexivote.plans.partitions import ensure_min_partitions
from lexivote.sources.batches import BatchStore, read_folder
from lexivote.sources.dump import parse_pages, read_lines
from lexivote.sources.sinks import write_table

_SCHEMAS = {
    "words": "word string, cnt bigint, pages binary",
    "files": "dump_file string, n_lines bigint",
}


class FileSummaries:
    """A store of per-word summaries and a manifest of the dump files already processed.

    Each load merges its summaries into the stored ones and commits both tables together.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.loads = BatchStore(spark, path)

    def read(self, name: str) -> DataFrame:
        """Read the ``words`` or ``files`` table as of the latest load."""
        paths = [f"{self.loads.last_folder()}/{name}"] if self.loads.exists() else []
        return read_folder(self.loads.spark, _SCHEMAS[name], *paths)

    def add(self, lines: DataFrame) -> None:
        """Summarise and merge ``(dump_file, line)`` rows, skipping files already processed."""
        processed = broadcast_if_small(self.read("files").select("dump_file"))
        new_pages = parse_pages(
            ensure_min_partitions(lines).join(processed, "dump_file", "left_anti")
        )
        line_counts = lines.groupBy("dump_file").agg(count("*").alias("n_lines"))
        word_summaries = merge_summaries(
            self.read("words"), build_word_summaries(new_pages)
        )
        manifest = self.read("files").unionByName(
            line_counts.join(processed, "dump_file", "left_anti")
        )

        def write_snapshot(snapshot_dir: str) -> None:
            write_table(word_summaries, f"{snapshot_dir}/words")
            write_table(manifest, f"{snapshot_dir}/files")

        self.loads.commit(self.loads.last_number() + 1, write_snapshot)

    def estimate(self, size: int = DICTIONARY_SIZE) -> DataFrame:
        """Return ``(word, pos, est_df, est_idf)`` estimated over all files added so far."""
        n_lines = self.read("files").agg(F.sum("n_lines")).first()[0] or 0
        return estimate_idf(self.read("words"), n_lines, size)


def summarize_dump(
    spark: SparkSession, dump: str, store: str, output: str, size: int = DICTIONARY_SIZE
) -> DataFrame:
    """Merge new dump files into the stored word summaries and write the updated IDF estimate."""
    summaries = FileSummaries(spark, store)
    summaries.add(read_lines(spark, dump))
    return write_table(summaries.estimate(size), output)
