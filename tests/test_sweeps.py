"""Large searches shuffle each vector once and prune pairs that cannot reach the top k.

All vectors are synthetic.
"""

from __future__ import annotations

import weakref
from itertools import repeat

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexivote.functions import sparse as sparse_rows
from lexivote.search import blocks, corpus, kernel, sieve, sweeps
from lexivote.search.spec import SearchSpec
from tests.checks import measured, physical_plan, rows
from tests.test_search import brute_force_matches, random_vectors, to_sparse_rows, table


def to_record_batch(matrix, key):
    nonzero_positions = [np.flatnonzero(row) for row in matrix]
    weights = [row[positions] for row, positions in zip(matrix, nonzero_positions)]
    return pa.record_batch(
        {
            key: np.arange(len(matrix)),
            "positions": pa.array(nonzero_positions, pa.list_(pa.int64())).cast(
                pa.list_(pa.int32())
            ),
            "weights": pa.array(weights, pa.list_(pa.float64())),
        }
    )


def force_prefix_filter(patch):
    patch.setattr(kernel, "_MIN_SIFTED", 0)
    patch.setattr(sieve, "_MAX_POSTINGS", 3)
    patch.setattr(sieve, "_MAX_PAIRS", 0.7)
    patch.setattr(sparse_rows, "BATCH_ENTRIES", 800)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    width=st.sampled_from([1, 40, 300]),
    k=st.integers(1, 12),
    positive_only=st.booleans(),
    signed=st.booleans(),
)
def test_task_returns_only_top_k_across_batches(seed, width, k, positive_only, signed):
    probes, targets = (random_vectors(seed + n, n, width, signed) for n in (15, 150))
    spec = SearchSpec("probe", "target", k, positive_only=positive_only)
    shuffled = to_record_batch(targets, "target").take(
        np.random.default_rng(seed).permutation(150)
    )
    with pytest.MonkeyPatch.context() as patch:
        force_prefix_filter(patch)
        target_batches = zip(sparse_rows.rebatch_by_entries([shuffled]), repeat(None))
        (actual,) = blocks.top_k_candidates(
            to_record_batch(probes, "probe"), target_batches, spec
        )
    expected = [
        (probe_id, *match)
        for probe_id, _, *match in brute_force_matches(
            probes, targets, k, positive_only
        )
    ]
    assert sorted(zip(*actual.to_pydict().values())) == sorted(expected)


def test_prefix_filter_prunes_pairs_sharing_only_low_weight_common_words():
    pages = np.hstack([np.full((500, 10), 0.1), np.eye(500)])
    thresholds = np.full(500, 0.5)
    error_bounds = np.full(500, 1e-6)
    is_filtered, probe, target = sieve.PrefixFilterIndex(
        to_sparse_rows(pages), 510
    ).pairs(to_sparse_rows(pages), thresholds, error_bounds)
    assert is_filtered.all() and probe.tolist() == target.tolist() == list(range(500))


@pytest.mark.parametrize(("positive_only", "skip_self"), [(True, True), (False, False)])
def test_nested_loop_search_matches_brute_force(
    spark, monkeypatch, positive_only, skip_self
):
    force_prefix_filter(monkeypatch)
    pages = np.vstack([random_vectors(5, 120), np.zeros((6, 40))])
    spec = SearchSpec(
        "probe", "target", 4, positive_only=positive_only, skip_self=skip_self
    )
    input_dfs = table(spark, pages, "probe"), table(spark, pages, "target")
    actual = rows(
        sweeps.nested_loop_matches(*input_dfs, spec, (3, 2)),
        "probe",
        "rank",
        "target",
        "score",
    )
    assert actual == brute_force_matches(pages, pages, 4, positive_only, skip_self)


def test_handles_empty_blocks_and_shards(spark):
    input_dfs = table(spark, np.ones((1, 2)), "probe"), table(
        spark, np.ones((1, 2)), "target"
    )
    assert rows(
        sweeps.nested_loop_matches(*input_dfs, SearchSpec("probe", "target"), (2, 2))
    ) == [(0, 0, 2.0, 1)]


def test_vectors_are_not_replicated_per_block(spark, monkeypatch):
    """With long vectors and few matches, vectors account for nearly all shuffled bytes."""
    n_rows, width = 300, 1000
    monkeypatch.setattr(blocks, "BLOCK_ENTRIES", n_rows * width // 8)
    targets = table(spark, np.random.default_rng(1).random((n_rows, width)), "target")
    with measured(spark) as metrics:
        assert (
            len(rows(corpus.match_within(targets, SearchSpec("probe", "target", k=1))))
            == n_rows
        )
    assert metrics["bytes_shuffled"] < 3.5 * 12 * n_rows * width


def test_search_task_holds_one_block_in_one_python_worker(spark):
    probes, targets = (table(spark, np.eye(60), key) for key in ("probe", "target"))
    plan = physical_plan(
        sweeps.nested_loop_matches(
            probes, targets, SearchSpec("probe", "target"), (7, 2)
        )
    )
    block_side_plan = plan.split("CartesianProduct")[1].split("Scan ExistingRDD")[1]
    assert (
        block_side_plan.count("Exchange") == 1
        and "InArrow" not in block_side_plan.split("Exchange")[0]
    )
    assert (
        sweeps.partition_into_blocks(probes, 7, "probe").rdd.glom().map(len).collect()
        == [1] * 7
    )


def test_buffered_candidates_do_not_copy_probe_keys():
    def iter_target_batches():
        for start in range(0, 60, 20):
            yield targets[start : start + 20], None
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)

    pages = np.random.default_rng(1).random((60, 5))
    keys = [f"{n:01000}" for n in range(60)]
    probes = to_record_batch(pages, "probe").set_column(0, "probe", pa.array(keys))
    targets = to_record_batch(pages, "target")
    allocated_bytes = []
    baseline_bytes = pa.total_allocated_bytes()
    (actual,) = blocks.top_k_candidates(
        probes, iter_target_batches(), SearchSpec("probe", "target", k=10)
    )
    assert sorted(actual["probe"].to_pylist()) == sorted(keys * 10)
    assert max(allocated_bytes) < 2 * probes["probe"].nbytes


def test_task_releases_processed_batches(spark, monkeypatch):
    def spy_map_in_arrow(df, func, schema):
        calls.append((df, func))
        return map_in_arrow(df, func, schema)

    def iter_tracked_batches(arrow_table):
        for row in range(len(arrow_table)):
            batch = arrow_table.take([row]).to_batches()[0]
            batch_refs.append(weakref.ref(batch))
            yield batch

    def count_live_batches(block, shard):
        return (
            (len(block), sum(ref() is not None for ref in batch_refs)) for _ in shard
        )

    pages = table(spark, np.eye(60), "page")
    calls = []
    batch_refs = []
    map_in_arrow = type(pages).mapInArrow
    monkeypatch.setattr(type(pages), "mapInArrow", spy_map_in_arrow)
    sweeps.block_nested_loop_join(
        sweeps.partition_into_blocks(pages, 1, "page"),
        pages,
        "page",
        1,
        count_live_batches,
        "n int",
    )
    joined_df, task = calls[-1]
    assert list(task(iter_tracked_batches(joined_df.toArrow()))) == [(60, 1)] * 3
