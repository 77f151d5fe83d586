"""Check every search strategy against a brute-force ranking of all dot products."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexivote.functions.sparse import SparseRows
from lexivote.plans.lineage import materialize
from lexivote.search import blocks, corpus, kernel, matches
from lexivote.search.kernel import ProbeBlock
from lexivote.search.shortlists import shortlist_matches
from lexivote.search.spec import SearchSpec
from tests.checks import measured, rows


def random_vectors(seed, n_rows, width=40, signed=False):
    """Generate vectors with skewed term frequencies, tied weights, duplicates and all-zero rows."""
    rng = np.random.default_rng(seed)
    nonzero_mask = rng.random((n_rows, width)) < 0.9 / np.arange(1, width + 1)
    choices = [
        0.25,
        0.5,
        1.0,
        1e-7,
        1 + 1e-9,
        *rng.random(3),
        *([-0.5, -30] if signed else []),
    ]
    matrix = nonzero_mask * rng.choice(choices, (n_rows, width))
    matrix[rng.random(n_rows) < 1 / 3] = matrix[0]
    return matrix


def brute_force_matches(
    probes, targets, k, positive_only, skip_self=False, decimals=12
):
    results = []
    for probe, scores in enumerate(
        np.cumsum(probes[:, None] * targets, axis=2)[:, :, -1]
    ):
        ranked = np.argsort(-np.rint(scores * 10.0**decimals), kind="stable")
        candidates = [t for t in ranked if scores[t] > 0 or not positive_only]
        candidates = [t for t in candidates if t != probe or not skip_self]
        results += [
            (probe, rank + 1, t, scores[t]) for rank, t in enumerate(candidates[:k])
        ]
    return results


def to_sparse_rows(matrix):
    row, position = np.nonzero(matrix)
    return SparseRows(len(matrix), row, position, matrix[row, position])


def table(spark, matrix, id_col):
    """Build a sparse vector DataFrame, always storing position 0 to exercise explicit zeros."""
    positions_by_row = [sorted({0, *np.flatnonzero(row).tolist()}) for row in matrix]
    data = [
        (i, positions, matrix[i, positions].tolist())
        for i, positions in enumerate(positions_by_row)
    ]
    schema = f"{id_col} bigint, positions array<int>, weights array<double>"
    return materialize(spark.createDataFrame(data[::-1], schema))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    n_targets=st.sampled_from([1, 2, 9, 60, 700]),
    width=st.sampled_from([1, 40, 300]),
    k=st.integers(1, 12),
    n_batches=st.integers(1, 3),
    positive_only=st.booleans(),
    signed=st.booleans(),
)
def test_probe_block_finds_exact_top_k_targets(
    seed, n_targets, width, k, n_batches, positive_only, signed
):
    probes = random_vectors(seed, 15, width, signed)
    targets = random_vectors(seed + 1, n_targets, width, signed)
    block = ProbeBlock(to_sparse_rows(probes), k, 12, positive_only)
    actual = {}
    for offset in reversed(range(min(n_batches, n_targets))):
        batch = np.arange(offset, n_targets, n_batches)
        probe, target, score = block.best(to_sparse_rows(targets[batch]))
        assert np.bincount(probe, minlength=1).max() <= k
        actual.update(zip(zip(probe, batch[target]), score))
    for probe, _, target, score in brute_force_matches(
        probes, targets, k, positive_only
    ):
        assert actual[probe, target] == score


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    sizes=st.tuples(*[st.sampled_from([1, 9, 60, 200])] * 2),
    width=st.sampled_from([1, 40]),
    k=st.integers(1, 12),
    limit=st.sampled_from([1, 500, 10**6]),
    positive_only=st.booleans(),
    signed=st.booleans(),
)
def test_single_tile_pass_finds_top_k_in_both_directions(
    seed, sizes, width, k, limit, positive_only, signed
):
    left, right = (
        random_vectors(seed + n, size, width, signed) for n, size in enumerate(sizes)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(kernel, "_SCORE_CELLS", limit)
        patch.setattr(kernel, "_WAITING_PAIRS", 2 * limit)
        results = ProbeBlock(to_sparse_rows(left), k, 12, positive_only).best_both_ways(
            to_sparse_rows(right)
        )
    for actual, inputs in zip(results, [(left, right), (right, left)]):
        expected = [
            (probe, *match)
            for probe, _, *match in brute_force_matches(*inputs, k, positive_only)
        ]
        assert sorted(zip(*actual)) == sorted(expected)


STRATEGIES = {
    "broadcast": matches.match_texts,
    "tiles": lambda *args: blocks.tiled_matches(*args, grid=(3, 2)),
    "distinct vectors": corpus.match_corpus,
    "shortlists": lambda *args: matches.match_query_log(*args, length=8),
}


@pytest.fixture
def tiny_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.usefixtures("tiny_arrow_batches")
@pytest.mark.parametrize("strategy", STRATEGIES)
@pytest.mark.parametrize(("positive_only", "skip_self"), [(True, False), (False, True)])
def test_all_strategies_match_brute_force(spark, strategy, positive_only, skip_self):
    targets = random_vectors(3, 120)
    probes = np.vstack([targets[:50], np.eye(40), np.zeros(40)])
    spec = SearchSpec(
        "probe", "target", 4, positive_only=positive_only, skip_self=skip_self
    )
    input_dfs = table(spark, probes, "probe"), table(spark, targets, "target")
    actual = rows(
        STRATEGIES[strategy](*input_dfs, spec), "probe", "rank", "target", "score"
    )
    expected = brute_force_matches(probes, targets, 4, positive_only, skip_self)
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_shortlists_split_probes_into_resolved_and_unresolved(spark):
    probes_df = table(spark, np.eye(40), "probe")
    targets_df = table(spark, random_vectors(3, 120), "target")
    resolved_df, unresolved_df = shortlist_matches(
        probes_df, targets_df, SearchSpec("probe", "target", 4), length=8
    )
    resolved_ids = set(rows(resolved_df, "probe"))
    unresolved_ids = set(rows(unresolved_df, "probe"))
    assert resolved_ids and unresolved_ids
    assert sorted([*resolved_ids, *unresolved_ids]) == rows(probes_df, "probe")


@pytest.mark.usefixtures("tiny_arrow_batches")
@pytest.mark.parametrize("max_tasks", [4, 1000])
@pytest.mark.parametrize(("positive_only", "skip_self"), [(True, True), (False, False)])
def test_triangular_and_rectangular_tiling_match_brute_force(
    spark, monkeypatch, max_tasks, positive_only, skip_self
):
    for name, value in {
        "BLOCK_ENTRIES": 700,
        "SHARD_ENTRIES": 900,
        "MAX_TASKS": max_tasks,
    }.items():
        monkeypatch.setattr(blocks, name, value)
    pages = np.vstack([random_vectors(5, 120), np.zeros((6, 40))])
    spec = SearchSpec(
        "probe", "target", 4, positive_only=positive_only, skip_self=skip_self
    )
    probes_df = table(spark, pages, "probe")
    targets_df = table(spark, pages, "target")
    expected = brute_force_matches(pages, pages, 4, positive_only, skip_self)
    for matches_df in corpus.match_within(targets_df, spec), corpus.match_corpus(
        probes_df, targets_df, spec
    ):
        actual = rows(matches_df, "probe", "rank", "target", "score")
        np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_max_task_size_stays_bounded_as_row_count_grows(spark, monkeypatch):
    """Use long vectors and few matches so that the tile tasks are the largest ones."""
    block_entries, width = 50_000, 1000
    monkeypatch.setattr(blocks, "BLOCK_ENTRIES", block_entries)
    monkeypatch.setattr(blocks, "SHARD_ENTRIES", block_entries)
    spec = SearchSpec("probe", "target", k=1)
    for n_rows in (100, 500):
        targets_df = table(
            spark, np.random.default_rng(1).random((n_rows, width)), "target"
        )
        vectors_df = targets_df.withColumn("probe", targets_df.target)
        size = blocks.count_vectors_and_entries(targets_df)
        with measured(spark) as triangle_metrics:
            triangle_rows = rows(
                blocks.triangle_matches(vectors_df, spec, blocks.plan_triangle(size, 1))
            )
        with measured(spark) as grid_metrics:
            grid = blocks.plan_grid(size, size, 1)
            grid_rows = rows(blocks.tiled_matches(vectors_df, targets_df, spec, grid))
        assert triangle_rows == grid_rows and len(triangle_rows) == n_rows
        assert (
            triangle_metrics["bytes_shuffled"] < 0.55 * grid_metrics["bytes_shuffled"]
        )
        # A tile holds two blocks, and hash partitioning makes some slightly larger than average.
        for metrics in triangle_metrics, grid_metrics:
            assert 0 < metrics["largest_task_bytes"] < 2.5 * 12 * block_entries


def test_tiled_matches_handles_tiles_without_probes_or_targets(spark):
    input_dfs = table(spark, np.ones((1, 2)), "probe"), table(
        spark, np.ones((1, 2)), "target"
    )
    matches_df = blocks.tiled_matches(*input_dfs, SearchSpec("probe", "target"), (2, 2))
    assert rows(matches_df) == [(0, 0, 2.0, 1)]


def test_tiling_plans_bound_tile_size_and_use_available_cores():
    large_size = (10**9, 10**11)
    n_blocks, n_shards = blocks.plan_grid(large_size, large_size, cores=8)
    assert large_size[1] / n_blocks <= blocks.BLOCK_ENTRIES
    assert large_size[1] / n_shards <= blocks.SHARD_ENTRIES
    assert np.prod(blocks.plan_grid((10**4, 10**6), (10**4, 10**6), cores=8)) == 8
    assert blocks.plan_grid((0, 0), (10, 100), cores=8) == (1, 1)
    assert (
        large_size[1] / blocks.plan_triangle(large_size, cores=8)
        <= blocks.BLOCK_ENTRIES
    )
    assert 10**9 / blocks.plan_triangle((10**9, 10**9), cores=8) <= 100_000
    assert blocks.plan_triangle((10**4, 10**6), cores=8) == 5
    assert blocks.plan_triangle((0, 0), cores=8) == 1


@pytest.mark.parametrize("options", [{"k": 0}, {"target_key": "probe"}])
def test_search_spec_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        SearchSpec("probe", **options)
