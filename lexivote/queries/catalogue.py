"""Discover and run the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lexivote.queries import (
    categories,
    categorize,
    estimates,
    evaluation,
    ingest,
    labelling,
    learning,
    search,
    streams,
    upkeep,
    vectors,
    words,
)
from lexivote.sources import files
from lexivote.sources.sinks import write_table

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    words,
    vectors,
    categorize,
    search,
    labelling,
    categories,
    evaluation,
    upkeep,
    streams,
    learning,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a built-in query on a directory of Parquet tables and write the result to ``output``."""
    files.validate_output_paths(spark, output)
    return write_table(all_queries()[name](spark, data_dir), output)
