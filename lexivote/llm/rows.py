"""Helpers for adding computed columns to a corpus while preserving its existing columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lexivote.plans.ranking import top_n_per_group

Columns = Mapping[str, pa.Array | np.ndarray | list]

# Small enough that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 19
_MAX_ID = 2**63 - 1
_NUM_SALTS = 1024


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def case_when(cases: Iterable[tuple[Column, Column]]) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs. The first match wins."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def doc_key() -> Column:
    """Return the ``(id, tie)`` key that identifies and orders documents.

    A null ``doc_id`` sorts last. Different texts with the same ID are separate documents, ordered
    by hash. Rows with the same ID and text are the same document.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))
    return struct(doc_id.alias("id"), xxhash64(doc_id, "text").alias("tie"))


def join_on_doc_key(
    docs: DataFrame, attributes: DataFrame, output_col: str, how: str = "left"
) -> DataFrame:
    """Join ``attributes`` on its ``doc`` key, adding its other columns as struct ``output_col``.

    ``attributes`` grows with the corpus, so it is never broadcast, however well it compresses.
    """
    key_col = temp_column_name()
    packed = attributes.select(
        col("doc").alias(key_col), struct("*").dropFields("doc").alias(output_col)
    )
    return docs.join(packed.hint("merge"), doc_key() == col(key_col), how).drop(key_col)


def filter_by_doc_keys(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each key in the ``doc`` column of ``selected``.

    Rows with the same ID and text are deduplicated using a hash of their other columns as the
    tiebreaker. Each task also does this map-side, before the shuffle.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    tiebreaker = xxhash64(struct("*").dropFields("text").cast("string"))
    deduplicated = top_n_per_group(
        docs.withColumn(key_col, doc_key()), [key_col], [tiebreaker], 1, rank_col
    )
    selected_keys = selected.select("doc").toDF(key_col).distinct()
    return deduplicated.join(selected_keys.hint("merge"), key_col, "left_semi").drop(
        key_col, rank_col
    )


def with_salted_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    salt_source: Column,
    **aggregates: tuple[Column, Callable[[str], Column]],
) -> DataFrame:
    """Add per-group aggregates to each row of a materialized DataFrame, salting to handle skew.

    Each group is split into up to ``_NUM_SALTS`` buckets by hashing ``salt_source``, which should
    distinguish the rows within a group. Each entry in ``aggregates`` pairs a per-bucket aggregate
    with the function that merges the partial results.
    """
    salt_col = temp_column_name()
    salted = df.withColumn(salt_col, pmod(xxhash64(salt_source), lit(_NUM_SALTS)))
    partials = salted.groupBy(*group_keys, salt_col).agg(
        *(agg.alias(name) for name, (agg, _) in aggregates.items())
    )
    window = Window.partitionBy(*group_keys)
    combined = {
        name: combine(name).over(window) for name, (_, combine) in aggregates.items()
    }
    return salted.join(
        partials.withColumns(combined).hint("merge"), [*group_keys, salt_col]
    ).drop(salt_col)


def salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join a materialized DataFrame to ``lookup``, using up to ``_NUM_SALTS`` salts per key.

    ``lookup`` is expected to have one row per key.
    """
    salt_col = temp_column_name()
    salted = df.withColumn(salt_col, pmod(xxhash64(*df.columns), lit(_NUM_SALTS)))
    replicated = (
        salted.select(*join_keys, salt_col).distinct().join(lookup, list(join_keys))
    )
    return salted.join(replicated, [*join_keys, salt_col]).drop(salt_col)


def _byte_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_byte_sizes, values.flatten()))
    if pa.types.is_list(values.type):
        return 4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_primitive(values.type):
        return np.full(len(values), 8)
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def iter_slices(
    arrays: Iterable[pa.Array], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``n_bytes``. A row larger than that is never split."""
    for values in arrays:
        sizes = _byte_sizes(values)
        slice_starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // n_bytes, prepend=-1)
        )
        for start, stop in pairwise([*slice_starts.tolist(), len(values)]):
            yield values[start:stop]


def _release_unused_memory() -> None:
    """Return freed memory to the OS, since reused workers would otherwise hold it across tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_task_slices(
    arrays: Iterable[pa.Array], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Run :func:`iter_slices` on a task's whole input, releasing unused memory before and after."""
    _release_unused_memory()
    yield from iter_slices(arrays, n_bytes)
    _release_unused_memory()


def _as_struct(columns: Columns, struct_type: pa.StructType) -> pa.StructArray:
    arrays = [pa.array(columns[field.name], field.type) for field in struct_type]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))


def with_arrow_columns(
    df: DataFrame,
    source: Column | str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    n_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to Arrow slices of ``source``.

    Only ``source`` is serialized to Python, and Spark can still prune the other columns.
    """
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _as_struct(func(array_slice), arrow_type)
            for array_slice in iter_task_slices(arrays, n_bytes)
        )

    # Mark the UDF nondeterministic, or a filter on its result makes Spark evaluate it twice.
    udf = arrow_udf(run, spark_type).asNondeterministic()
    result_col = temp_column_name()
    computed = df.withColumn(result_col, udf(source))
    return computed.withColumns(
        {name: col(result_col)[name] for name in spark_type.names}
    ).drop(result_col)


def flat_map_arrow(
    df: DataFrame,
    func: Callable[[pa.StructArray], Columns],
    schema: str,
    n_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow slices of ``df``. Each slice may produce any number of rows."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for array_slice in iter_task_slices(
            (batch.to_struct_array() for batch in batches), n_bytes
        ):
            yield pa.RecordBatch.from_struct_array(
                _as_struct(func(array_slice), arrow_type)
            )

    return df.mapInArrow(run, schema)
