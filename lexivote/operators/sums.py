"""Sum page vectors by category without shuffling a row for each word.

Vectors are pre-aggregated on the map side, and the partial sums are then shuffled by category.
A category that holds most pages therefore produces one shuffled row per batch, not one per page.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from lexivote.functions.sparse import SparseRows, rebatch_by_entries
from lexivote.operators.vectors import VECTOR_COLUMNS
from lexivote.plans.joins import HotKeys
from lexivote.plans.partitions import plan_task_count
from lexivote.search.blocks import count_vectors_and_entries

SUM_SCHEMA = (
    "size bigint, positions array<int>, weights array<double>, counts array<bigint>"
)
# This many vector entries take about as much memory in a sort as one plain row.
_ENTRIES_PER_ROW = 3

Batches = Iterator[pa.RecordBatch]


def _summed(batch: pa.RecordBatch, whole: bool = False) -> pa.RecordBatch:
    """Sum page vectors or partial sums by category.

    If ``whole`` is set, the sums are final and words without a positive page count are dropped.
    """
    categories = pc.dictionary_encode(batch["category"])
    vectors = SparseRows.of(batch)
    codes = categories.indices.to_numpy().astype(np.int64)
    sizes = batch["size"].to_numpy()
    keys, inverse = np.unique(
        codes[vectors.rows] << 32 | vectors.positions, return_inverse=True
    )
    if "counts" in batch.column_names:
        counts, weights = pc.list_flatten(batch["counts"]).to_numpy(), vectors.weights
    else:
        counts = sizes[vectors.rows]
        weights = counts * vectors.weights
    counts = np.bincount(inverse, counts).astype(np.int64)
    weights = np.bincount(inverse, weights).astype(np.float64)
    if whole:
        keys, weights, counts = (
            values[counts > 0] for values in (keys, weights, counts)
        )
    offsets = np.searchsorted(keys >> 32, np.arange(codes.max() + 2)).astype(np.int32)
    list_columns = {
        "positions": keys.astype(np.int32),
        "weights": weights,
        "counts": counts,
    }
    return pa.record_batch(
        {
            "category": categories.dictionary,
            "size": np.bincount(codes, sizes).astype(np.int64),
        }
        | {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in list_columns.items()
        }
    )


def _partial_sums(batches: Batches) -> Batches:
    yield from map(_summed, rebatch_by_entries(batches))


def _merge_partial_sums(batches: Batches) -> Batches:
    """Merge partial sums sorted by category. A batch's last category may continue in the next."""
    carryover = []
    for batch in rebatch_by_entries(batches):
        batch = pa.concat_batches([*carryover, batch])
        n_complete = pc.index(batch["category"], batch["category"][-1]).as_py()
        if n_complete:
            yield _summed(batch[:n_complete], whole=True)
        carryover = [_summed(batch[n_complete:]).cast(batch.schema)]
    yield from (_summed(last, whole=True) for last in carryover)


def category_sums(
    links: DataFrame,
    vectors: DataFrame,
    hot_keys: HotKeys,
    start: DataFrame | None = None,
) -> DataFrame:
    """Sum page vectors by category, given distinct ``(doc_id, category, times)`` links.

    Returns ``category`` and the ``SUM_SCHEMA`` columns. A page is weighted by ``times`` in
    ``size``, ``weights`` and the ``counts`` of its words; -1 subtracts it from the previous sums in
    ``start``. Categories left empty are dropped. Categories must not be null, and all inputs are
    read twice.
    """
    links = links.select(
        "doc_id", "category", col("times").cast("bigint").alias("size")
    )
    lengths = vectors.select("doc_id", size("positions").alias("length"))
    n_entries = hot_keys.join(links, lengths).agg(F.sum("length")).first()[0] or 0
    schema = f"category {dict(links.dtypes)['category']}, {SUM_SCHEMA}"
    members = hot_keys.join(links, vectors).select("category", "size", *VECTOR_COLUMNS)
    partials = members.mapInArrow(_partial_sums, schema)
    if start is not None:
        partials = partials.unionByName(start)
        n_entries = n_entries + count_vectors_and_entries(start)[1]
    shuffled = partials.repartition(
        plan_task_count(partials, n_entries / _ENTRIES_PER_ROW), "category"
    )
    return (
        shuffled.sortWithinPartitions("category")
        .mapInArrow(_merge_partial_sums, schema)
        .where("size > 0")
    )
