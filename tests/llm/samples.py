"""Sample corpora and plain-Python helpers for the LLM tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 34",
    "\x00 \x00\x00 a\x1cb",
    "no break here 😀 é ﬁ İ",
    "w" * 5000,
]
# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "doc tie key count first anchor position spans hub half place row kind part".split()
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with the internal columns and with ``output_columns``."""
    return df.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *output_columns)}
    )


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))
