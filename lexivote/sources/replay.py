"""Replay stored tables as text files or streams for use as job input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexivote.plans.lineage import create_scratch_dir
from lexivote.plans.partitions import count_partitions
from lexivote.sources.tables import SCHEMAS, read_table, table_path

REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving at ``path`` as a stream with the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def export_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write a table's ``line`` column as text files on shared storage and return their folder."""
    path = f"{create_scratch_dir(spark)}/{table}"
    read_table(spark, data_dir, table).select("line").write.text(path)
    return path


def replay_as_stream(
    spark: SparkSession, data_dir: str, table: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a table as a stream of about ``n_batches`` micro-batches, in no particular order.

    Micro-batches consist of whole files, so a table with too few files is first repartitioned
    into a scratch copy.
    """
    path = table_path(data_dir, table)
    df = read_table(spark, data_dir, table)
    files_per_batch = len(df.inputFiles()) // n_batches
    if not files_per_batch:
        path = f"{create_scratch_dir(spark)}/{table}"
        files_per_batch = max(1, count_partitions(df) // n_batches)
        df.repartition(files_per_batch * n_batches).write.parquet(path)
    return read_parquet_stream(spark, path, table, files_per_batch)
