"""Test cell-based approximate search against brute force. All vectors are synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from lexivote.plans import joins
from lexivote.search import blocks, cells, matches
from lexivote.search.cells import CellTree, BeamSearchParams, match_approximate
from lexivote.search.spec import SearchSpec
from tests.checks import rows
from tests.test_search import brute_force_matches, random_vectors, table
from tests.test_voting import LINKS_SCHEMA


def make_topic_vectors(n_rows, rows_per_topic=25, n_features=2000):
    """Generate unit vectors, each with 12 of its topic's 20 words plus 3 random words."""
    rng = np.random.default_rng(n_rows)
    topics = [
        rng.choice(n_features, 20, replace=False)
        for _ in range(n_rows // rows_per_topic)
    ]
    matrix = np.zeros((n_rows, n_features))
    for i, row in enumerate(matrix):
        topic_words = rng.choice(topics[i % len(topics)], 12, replace=False)
        row[[*topic_words, *rng.choice(n_features, 3)]] = 0.5 + rng.random(15)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_recall(results, vectors, k):
    """Assert that the ``(probe, rank, target, score)`` rows are valid and return recall@k."""
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, 0)
    top_scores = -np.sort(-scores)[:, :k]
    probe, rank, target, score = map(np.array, zip(*sorted(results)))
    np.testing.assert_allclose(score, scores[probe, target], rtol=1e-9)
    np.testing.assert_array_equal(
        np.column_stack([probe, rank - 1]), np.argwhere(top_scores > 0)
    )
    assert (np.diff(score)[rank[1:] > 1] < 1e-9).all()
    assert len({*zip(probe, target)}) == len(results)
    return (score > top_scores[probe, -1] - 1e-9).mean()


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(cells, "CELL_ROWS", 100)


@pytest.fixture
def no_full_search(monkeypatch):
    monkeypatch.setattr(cells.corpus, "match_within", None)
    monkeypatch.setattr(cells.corpus, "match_corpus", None)


@pytest.mark.usefixtures("small_cells")
def test_scanned_fraction_decreases_as_corpus_grows(spark):
    spec = SearchSpec("probe", "target", k=5, skip_self=True)
    scanned_fraction = {}
    for n_rows in (1000, 4000):
        pages = make_topic_vectors(n_rows)
        targets_df = table(spark, pages, "target")
        probes_df = targets_df.withColumnRenamed("target", "probe")
        tree = CellTree.build(targets_df, "target")
        cell_by_target = dict(rows(tree.residents, "target", "_cell"))
        cell_sizes = Counter(cell_by_target.values())
        assert (
            len(cell_by_target) == tree.residents.count() == n_rows
            and max(cell_sizes.values()) <= 100
        )

        params = tree.reach_for(probes_df, spec, 0.95)
        actual = rows(
            tree.matches(probes_df, spec, params), "probe", "rank", "target", "score"
        )
        assert params.recall >= 0.95
        assert compute_recall(actual, pages, 5) == pytest.approx(
            params.recall, abs=0.02
        )
        routes_df = tree.route(probes_df, "probe", params.beam).where(
            f"place <= {params.n_leaves}"
        )
        scanned_fraction[n_rows] = (
            sum(cell_sizes[cell] for (cell,) in rows(routes_df, "_cell")) / n_rows**2
        )
    assert len(tree.levels) > 1
    assert (
        scanned_fraction[1000] < 0.05
        and scanned_fraction[4000] < 0.6 * scanned_fraction[1000]
    )


@pytest.mark.usefixtures("small_cells", "no_full_search")
@pytest.mark.parametrize("noise", [0, 1e-3])
def test_recall_stays_high_with_duplicate_or_near_duplicate_pages(spark, noise):
    pages = make_topic_vectors(450)
    pages[::3] = pages[0] * (
        1 + noise * np.random.default_rng(1).normal(size=pages[::3].shape)
    )
    pages /= np.linalg.norm(pages, axis=1, keepdims=True)
    spec = SearchSpec("probe", "target", k=5, skip_self=True)
    result_df = match_approximate(None, table(spark, pages, "target"), spec)
    assert (
        compute_recall(rows(result_df, "probe", "rank", "target", "score"), pages, 5)
        >= 0.9
    )


def test_searching_all_leaves_is_exact_with_large_data_plans(spark, monkeypatch):
    """Duplicates form one leaf spanning several tiles, and zero vectors require exhaustive search."""
    for name, value in {"CELL_ROWS": 25, "FAN_OUT": 6, "SAMPLE_ENTRIES": 2000}.items():
        monkeypatch.setattr(cells, name, value)
    monkeypatch.setattr(blocks, "BLOCK_ENTRIES", 900)
    monkeypatch.setattr(blocks, "MAX_TASKS", 3)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 25)
    monkeypatch.setattr(matches, "MAX_BROADCAST_PROBES", 0)
    pages = np.vstack([random_vectors(5, 90), np.zeros((3, 40))])
    spec = SearchSpec("probe", "target", 4, positive_only=False, skip_self=True)
    tree = CellTree.build(table(spark, pages, "target"), "target")
    assert max(Counter(rows(tree.residents, "_cell")).values()) > 25
    result_df = tree.matches(
        table(spark, pages, "probe"), spec, BeamSearchParams(64, 1000, 1.0)
    )
    expected = brute_force_matches(pages, pages, 4, positive_only=False, skip_self=True)
    assert rows(result_df, "probe", "rank", "target", "score") == expected


@pytest.mark.usefixtures("small_cells")
def test_unclustered_vectors_fall_back_to_exhaustive_search(spark, monkeypatch):
    monkeypatch.setattr(cells, "BEAMS", (1,))
    pages = np.random.default_rng(1).normal(size=(200, 40))
    result_df = match_approximate(
        None, table(spark, pages, "target"), SearchSpec("probe", "target", 4)
    )
    assert rows(result_df, "probe", "rank", "target", "score") == brute_force_matches(
        pages, pages, 4, True
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_handles_empty_input_and_all_zero_vectors(spark, n_rows):
    targets_df = table(spark, np.zeros((n_rows, 5)), "target")
    result_df = match_approximate(
        None, targets_df, SearchSpec("probe", "target", 1, positive_only=False)
    )
    assert rows(result_df, "probe", "target", "score") == [
        (probe, 0, 0) for probe in range(n_rows)
    ]
