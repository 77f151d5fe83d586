"""Partition sizing and tree aggregation of per-partition results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

State = TypeVar("State")

FAN_IN = 16
ROWS_PER_TASK = 1_000_000
_TOTAL_SCHEMA = "total binary"


def count_partitions(df: DataFrame) -> int:
    """Return the partition count of a file scan or checkpoint. Other plans would be executed."""
    return df.rdd.getNumPartitions()


def ensure_min_partitions(scan: DataFrame) -> DataFrame:
    """Repartition a file scan only if it has fewer splits than there are cores."""
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(n_cores) if count_partitions(scan) < n_cores else scan


def plan_task_count(df: DataFrame, n_rows: float) -> int:
    """Return a task count that uses all cores, with at most about ``ROWS_PER_TASK`` rows per task.

    Spark sizes tasks by input bytes, so it cannot account for the fan-out of ``df``.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, math.ceil(n_rows / ROWS_PER_TASK))


def repartition_if_large(df: DataFrame, n_rows: float, *cols: str) -> DataFrame:
    """Repartition by ``cols`` for a step that processes ``n_rows``, unless they fit in one task."""
    return (
        df.repartition(plan_task_count(df, n_rows), *cols)
        if n_rows > ROWS_PER_TASK
        else df
    )


def _sum_to_batch(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for array in arrays:
        total = array if total is None else total + array
    if total is not None:
        yield pa.record_batch({"total": [np.asarray(total, np.float64).tobytes()]})


def _decode_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(total.as_buffer())
        for batch in batches
        for total in batch["total"]
    )


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch, State], np.ndarray],
    state: State,
    shape: tuple[int, ...],
    fan_in: int = FAN_IN,
) -> np.ndarray:
    """Sum ``batch_fn(batch, state)`` over all record batches, as one pass of an iterative fit.

    ``state`` and ``shape`` must scale with the dictionary, not the corpus. Partial sums are
    tree-aggregated, so neither a task nor the driver receives more than about ``fan_in`` of them.
    """
    sc = df.sparkSession.sparkContext
    broadcast_state = sc.broadcast(state)
    # When partitions far outnumber cores, coalesce so that each task sums several of them.
    n_partitions = count_partitions(df)
    n_partials = max(
        min(n_partitions, 4 * sc.defaultParallelism), n_partitions // fan_in, 1
    )
    partials = df.coalesce(n_partials).mapInArrow(
        lambda batches: _sum_to_batch(
            batch_fn(batch, broadcast_state.value) for batch in batches
        ),
        _TOTAL_SCHEMA,
    )
    while n_partials > fan_in:
        n_partials = math.ceil(n_partials / fan_in)
        partials = partials.repartition(n_partials).mapInArrow(
            lambda batches: _sum_to_batch(_decode_totals(batches)), _TOTAL_SCHEMA
        )
    try:
        collected = _decode_totals(partials.toArrow().to_batches())
        return sum((partial.reshape(shape) for partial in collected), np.zeros(shape))
    finally:
        broadcast_state.destroy()
