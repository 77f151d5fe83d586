"""Test that peak task memory does not scale with vector length. All vectors are synthetic."""

from __future__ import annotations

import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

from lexivote.functions import sparse
from lexivote.functions.sparse import to_list_array
from lexivote.operators.vectors import score_pairs
from lexivote.search import blocks
from lexivote.search.spec import SearchSpec


def make_long_vectors(n_rows, id_col, n_features=5000):
    positions = np.tile(np.arange(n_features, dtype=np.int32), (n_rows, 1))
    weights = np.random.default_rng(1).random((n_rows, n_features))
    columns = [np.arange(n_rows), to_list_array(positions), to_list_array(weights)]
    return pa.record_batch(columns, [id_col, "positions", "weights"]), weights


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_search_indexes_long_targets_in_small_batches(monkeypatch):
    monkeypatch.setattr(sparse, "BATCH_ENTRIES", 50_000, raising=False)
    (probes, probe_weights), (targets, target_weights) = make_long_vectors(
        2, "probe"
    ), make_long_vectors(400, "target")
    spec = SearchSpec("probe", "target", k=1)
    (candidates,), peak_bytes = measure_peak_memory(
        lambda: list(blocks._candidates([probes], [targets], spec))
    )
    assert (
        candidates["target"].to_pylist()
        == (probe_weights @ target_weights.T).argmax(axis=1).tolist()
    )
    assert peak_bytes < targets.nbytes / 2


def test_long_vector_pairs_are_scored_in_small_batches():
    vectors, weights = make_long_vectors(400, "id")
    vector_structs = vectors.drop_columns("id").to_struct_array()
    batch = pa.record_batch(
        {"id": vectors["id"], "a": vector_structs, "b": vector_structs}
    )
    mock_pairs_df = mock.Mock()
    mock_pairs_df.drop.return_value.schema = StructType()
    score_pairs(mock_pairs_df, "a", "b", "score")
    scored_batches, peak_bytes = measure_peak_memory(
        lambda: list(mock_pairs_df.mapInArrow.call_args.args[0]([batch]))
    )
    np.testing.assert_allclose(
        pa.concat_batches(scored_batches)["score"], (weights**2).sum(axis=1)
    )
    assert peak_bytes < vectors.nbytes / 2
