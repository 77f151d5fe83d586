"""Schemas and readers for the library's Parquet input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode

SCHEMAS = {
    "page_lines": "line_id bigint, dump_file string, line string",
    "category_links": "doc_id string, category string",
    "link_lines": "line_id bigint, line string",
    "query_texts": "query_id bigint, query_text string",
    "query_requests": (
        "request_id bigint, asked_at timestamp, received_at timestamp, query_text string"
    ),
    "page_edits": (
        "edit_id bigint, edited_at timestamp, received_at timestamp, doc_id string, "
        "edit_kind string, body string"
    ),
    "link_edits": (
        "link_edit_id bigint, edited_at timestamp, received_at timestamp, doc_id string, "
        "category string, edit_kind string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string",
    "benchmark": "item_id bigint, text string",
}


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``, which may be a file or a folder."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` from ``data_dir`` with its declared schema."""
    return read_with_schema(spark, table_path(data_dir, table), table)


def texts_from_list(spark: SparkSession, texts: Sequence[str]) -> DataFrame:
    """Build a ``(query_id, query_text)`` DataFrame from ``texts``, with IDs starting at 1."""
    literals = array(*map(lit, texts)).cast("array<string>")
    indexed_df = spark.range(0, 1, 1, 1).select(
        posexplode(literals).alias("index", "query_text")
    )
    return indexed_df.select(
        (col("index") + 1).cast("bigint").alias("query_id"), "query_text"
    )
