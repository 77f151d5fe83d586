"""Reference implementations and assertion helpers for verifying results."""

from __future__ import annotations

import contextlib
import functools
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from lexivote.sources import files


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def list_file_mtimes(directory: Path) -> list[tuple[Path, int]]:
    """Recursively list the files in a directory with their modification times."""
    return sorted(
        (path, path.stat().st_mtime_ns)
        for path in directory.rglob("*")
        if path.is_file()
    )


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextlib.contextmanager
def stop_before_commit(pattern: str) -> Iterator[None]:
    """Simulate a crash between writing and committing a batch whose path matches ``pattern``."""
    create_marker = files.create_marker

    def create_marker_or_raise(spark, path):
        if re.search(pattern, path):
            raise Stopped(path)
        create_marker(spark, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "create_marker", create_marker_or_raise)
        yield


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextlib.contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Collect ``rows_read`` (from files) and ``bytes_shuffled`` metrics for the jobs in the block.

    ``largest_task_bytes`` is the maximum shuffle read size of any single task.
    """
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )
        if stage.shuffleReadBytes() > metrics["largest_task_bytes"]:
            task_summary = (
                jvm_sc.statusStore()
                .taskSummary(stage_id, stage.attemptId(), quantiles)
                .get()
            )
            metrics |= Counter(
                largest_task_bytes=task_summary.shuffleReadMetrics()
                .readBytes()
                .apply(0)
            )


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            assert left.value_lengths().equals(right.value_lengths()), name
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        if pa.types.is_floating(left.type):
            arrays = (column.to_numpy(zero_copy_only=False) for column in (left, right))
            np.testing.assert_allclose(*arrays, rtol=1e-9, atol=1e-13, err_msg=name)
        else:
            assert left.to_pylist() == right.to_pylist(), name


class DenseCorpus:
    """In-memory reference TF-IDF model of a small dataset, using dicts and a dense matrix."""

    def __init__(self, data_dir: str) -> None:
        lines = pq.read_table(f"{data_dir}/page_lines.parquet")["line"].to_pylist()
        self.n_lines = len(lines)
        self.counts: dict[str, Counter] = {}
        self.totals = Counter()
        for line in lines:
            header = re.search(r'id="(.*?)" url=', line)
            if header and '">' in line:
                tokens = [
                    w.lower()
                    for w in re.findall("[A-Za-z]+", line.partition('">')[2][:-6])
                ]
                self.counts.setdefault(header[1], Counter()).update(tokens)
                self.totals.update(tokens)
        self.df = Counter(word for counts in self.counts.values() for word in counts)
        self.words = sorted(self.totals, key=lambda word: (-self.totals[word], word))[
            :20_000
        ]
        self.pos = {word: pos for pos, word in enumerate(self.words)}
        self.ids = sorted(
            i for i, counts in self.counts.items() if counts.keys() & self.pos.keys()
        )

        self.members = defaultdict(set)
        for link in pq.read_table(f"{data_dir}/category_links.parquet").to_pylist():
            if link["doc_id"] and link["category"] and link["doc_id"] in self.counts:
                self.members[link["category"]].add(link["doc_id"])

    @functools.cached_property
    def unit(self) -> np.ndarray:
        """The L2-normalised TF-IDF vectors of ``ids``; zero vectors are left unchanged."""
        matrix = np.zeros((len(self.ids), len(self.words)))
        for row, doc_id in zip(matrix, self.ids):
            for word in self.counts[doc_id].keys() & self.pos.keys():
                idf = np.log(self.n_lines / self.df[word])
                row[self.pos[word]] = self.counts[doc_id][word] * idf
            row /= np.linalg.norm(row) or 1
        return matrix

    def directions(self) -> tuple[list[str], np.ndarray]:
        """Return the ids and unit vectors of the pages with a non-zero vector."""
        nonzero_mask = self.unit.any(axis=1)
        return [
            doc_id for doc_id, is_nonzero in zip(self.ids, nonzero_mask) if is_nonzero
        ], self.unit[nonzero_mask]


dense_corpus = functools.cache(DenseCorpus)
