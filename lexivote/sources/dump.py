"""Read and parse page dumps: UTF-8 text files with one page per line."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lexivote.functions import markup
from lexivote.plans.partitions import ensure_min_partitions


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as ``(dump_file, line)`` rows, including blank lines."""
    return spark.read.text(path).select(
        col("_metadata.file_path").alias("dump_file"), col("value").alias("line")
    )


def parse_pages(lines_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse page lines into ``(*keep_cols, doc_id, body)`` rows, dropping all other lines."""
    line = col("line")
    return lines_df.where(markup.is_page(line)).select(
        *keep_cols,
        markup.page_id(line).alias("doc_id"),
        markup.page_body(line).alias("body"),
    )


@dataclass(frozen=True)
class Dump:
    """Raw dump lines, read from text files or from any table with a ``line`` column."""

    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Dump:
        """Read a dump from the text files at ``path``."""
        return cls(read_lines(spark, path))

    def pages(self, *keep_cols: str) -> DataFrame:
        """Return pages as ``(*keep_cols, doc_id, body)``, partitioned to use all cores."""
        return parse_pages(ensure_min_partitions(self.lines), *keep_cols)

    def documents(self) -> DataFrame:
        """Return ``(doc_id, body)`` for every line; both are null if the line is not a page."""
        line = col("line")
        exprs = {"doc_id": markup.page_id(line), "body": markup.page_body(line)}
        return ensure_min_partitions(self.lines).select(
            *(
                when(markup.is_page(line), expr).alias(name)
                for name, expr in exprs.items()
            )
        )

    def rejected(self) -> DataFrame:
        """Return the rejected lines with a ``reason`` of ``not_page`` or ``malformed``."""
        line = col("line")
        return self.lines.where(~markup.is_page(line)).withColumn(
            "reason", markup.line_kind(line)
        )

    def count_lines(self) -> int:
        """Return the corpus size used for IDF, including rejected and duplicate lines."""
        return self.lines.count()
