"""File system helpers built on the Hadoop FileSystem API, to support any storage Spark can read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def create_folder(spark: SparkSession, path: str) -> str:
    """Create the folder at ``path`` if it does not exist, and return the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def create_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a new folder ``name`` under ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{name}"
    validate_output_paths(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def passing_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a new temporary folder ``name`` under ``parent`` and delete it on context exit."""
    path = create_temporary_folder(spark, parent, name)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def validate_output_paths(spark: SparkSession, *paths: str) -> None:
    """Fail fast if any output path is empty, already exists or duplicates another."""
    seen = set()
    for path in paths:
        if not path:
            raise ValueError("an output path is empty")
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        if fs.exists(hadoop_path):
            raise FileExistsError(f"output path already exists: {path}")
        seen.add(fs.makeQualified(hadoop_path).toString())
    if len(seen) < len(paths):
        raise ValueError(f"output paths must differ: {', '.join(paths)}")
