"""Read and parse page-to-category links: headerless lines of the form ``"ID","CATEGORY"``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, concat, explode, lit, when

from lexivote.functions import fields
from lexivote.sources.dump import read_lines

CSV = "csv"
SPLIT = "split"
DIALECTS = (CSV, SPLIT)


def is_valid_link() -> Column:
    """Return a null-safe check that ``doc_id`` and ``category`` are non-null and non-empty."""
    doc_id = col("doc_id")
    category = col("category")
    return doc_id.isNotNull() & (doc_id != "") & category.isNotNull() & (category != "")


def filter_valid_links(df: DataFrame) -> DataFrame:
    """Return the valid ``(doc_id, category)`` pairs, without trimming or deduplicating them."""
    return df.where(is_valid_link()).select("doc_id", "category")


def links_from_columns(documents_df: DataFrame, *label_cols: str) -> DataFrame:
    """Unpivot non-null label columns into links with the category ``<column>:<value>``."""
    labels = array(*(concat(lit(f"{col_name}:"), col_name) for col_name in label_cols))
    return documents_df.select(
        "doc_id", explode(array_compact(labels)).alias("category")
    )


def parse_link_lines(lines_df: DataFrame, dialect: str = CSV) -> DataFrame:
    """Add ``doc_id`` and ``category`` columns, which are null or empty where parsing fails.

    ``csv`` handles quoted commas and doubled quotes and rejects any malformed line. Spark's CSV
    reader would parse such lines leniently, producing spurious categories from broken quoting.
    ``split`` splits on every comma and strips all quotes, which truncates names containing a comma.
    """
    line = col("line")
    if dialect == CSV:
        values = [
            when(fields.is_csv_record(line), fields.csv_field(line, i)) for i in (0, 1)
        ]
    elif dialect == SPLIT:
        values = [fields.naive_csv_field(line, i) for i in (0, 1)]
    else:
        raise ValueError(f"dialect must be one of {DIALECTS}, not {dialect!r}")
    return lines_df.withColumns(dict(zip(("doc_id", "category"), values)))


def read_links(spark: SparkSession, path: str, dialect: str = CSV) -> DataFrame:
    """Read links from the text files at ``path``, skipping invalid lines."""
    return filter_valid_links(parse_link_lines(read_lines(spark, path), dialect))
