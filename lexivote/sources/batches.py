"""Append-only storage of numbered, atomically committed batches. Partial writes stay invisible."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lexivote.sources import files
from lexivote.sources.sinks import write_table

MARKERS_PER_FOLDER = 1000

_ATTEMPT_PATTERN = re.compile(r"batch-(\d+)-[0-9a-f]+")


def read_folder(spark: SparkSession, schema: str, *folders: str) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if none are given."""
    if folders:
        return spark.read.schema(schema).parquet(*folders)
    fields = StructType.fromDDL(schema)
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(0).select(*null_cols).limit(0)


def write_folder(df: DataFrame, schema: str, folder: str) -> DataFrame:
    """Select and cast the ``schema`` columns, write them to a new Parquet folder and read back."""
    cast_cols = (
        col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)
    )
    return write_table(df.select(*cast_cols), folder)


class BatchStore:
    """A single-writer store of numbered batches under one path.

    Each write attempt uses its own folder and becomes visible only once an empty commit marker of
    the same name exists under ``_committed``. Nothing is renamed, overwritten or deleted, so this
    is safe on object stores and readers see immutable data. Markers are sharded into numbered
    subfolders, so committing a batch or finding the latest one does not list every marker.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def _shelves(self) -> list[int]:
        names = files.list_child_names(self.spark, f"{self.path}/_committed")
        return sorted(map(int, filter(str.isdigit, names)))

    def _finished(self, shard: int) -> dict[int, str]:
        names = files.list_child_names(self.spark, f"{self.path}/_committed/{shard}")
        matches = filter(None, map(_ATTEMPT_PATTERN.fullmatch, names))
        return {int(match[1]): f"{self.path}/{match[0]}" for match in matches}

    def _last(self) -> tuple[int, str | None]:
        batches = next(
            filter(None, map(self._finished, reversed(self._shelves()))), {-1: None}
        )
        return max(batches.items())

    def folders(self) -> list[str]:
        """Return the folders of all committed batches."""
        return [
            folder
            for shard in self._shelves()
            for folder in self._finished(shard).values()
        ]

    def last_number(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return self._last()[0]

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.last_number() >= 0

    def first_folder(self) -> str:
        """Return the folder of batch 0, raising if it has not been committed."""
        if folder := self._finished(0).get(0):
            return folder
        raise FileNotFoundError(f"no table at {self.path}")

    def last_folder(self) -> str:
        """Return the folder of the latest committed batch, raising if there is none."""
        if folder := self._last()[1]:
            return folder
        raise FileNotFoundError(f"no table at {self.path}")

    def commit(self, batch_id: int, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` on a new folder and commit it, unless ``batch_id`` is committed."""
        shard = batch_id // MARKERS_PER_FOLDER
        if batch_id not in self._finished(shard):
            attempt = f"batch-{batch_id:06d}-{uuid.uuid4().hex[:12]}"
            write_fn(f"{self.path}/{attempt}")
            files.create_marker(self.spark, f"{self.path}/_committed/{shard}/{attempt}")


class BatchTable(BatchStore):
    """Parquet batches with a fixed schema, read as either increments or full snapshots."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path)
        self.schema = schema

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as batch ``batch_id``. A no-op if that batch is already committed."""
        self.commit(batch_id, lambda folder: write_folder(df, self.schema, folder))

    def write_next(self, df: DataFrame) -> None:
        """Write ``df`` under the next batch ID."""
        self.write(self.last_number() + 1, df)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return read_folder(self.spark, self.schema, *self.folders())

    def read_last(self) -> DataFrame:
        """Read the latest batch, or return an empty DataFrame if there is none."""
        return (
            self.require_last()
            if self.exists()
            else read_folder(self.spark, self.schema)
        )

    def require_last(self) -> DataFrame:
        """Read the latest batch, raising if there is none."""
        return read_folder(self.spark, self.schema, self.last_folder())
