"""Writing results. Nothing here replaces a folder that already exists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

KEYED_ROW_GROUP_SIZE = 20_000


def write_table(
    df: DataFrame, path: str, rows_per_group: int | None = None
) -> DataFrame:
    """Write a Parquet table and read it back.

    Readers decode up to a whole row group at once, so set ``rows_per_group`` for very wide rows.
    """
    options = (
        {"parquet.block.row.count.limit": rows_per_group} if rows_per_group else {}
    )
    df.write.options(**options).parquet(path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_bloom_filter(
    df: DataFrame, path: str, key_col: str, rows_per_group: int | None = None
) -> DataFrame:
    """Write ``df``, already sorted by ``key_col``, for fast key lookups and read it back.

    Row groups are small and each has a Bloom filter on the key, so a scan for a list of keys skips
    the row groups that contain none of them, regardless of how the keys are distributed.
    """
    rows_per_group = rows_per_group or KEYED_ROW_GROUP_SIZE
    options = {
        "parquet.block.row.count.limit": rows_per_group,
        "parquet.block.size": 4 << 20,
        f"parquet.enable.dictionary#{key_col}": False,
        f"parquet.bloom.filter.enabled#{key_col}": True,
        f"parquet.bloom.filter.expected.ndv#{key_col}": rows_per_group,
        f"parquet.bloom.filter.fpp#{key_col}": 1e-6,
    }
    df.write.options(**options).parquet(path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, path: str, sort_cols: Sequence[str]) -> DataFrame:
    """Write a report of bounded size as a single sorted JSON Lines file and read it back.

    JSON preserves arbitrary strings and full numeric precision.
    """
    df.repartition(1).sortWithinPartitions(*sort_cols).write.json(
        path, mode="errorifexists"
    )
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")
