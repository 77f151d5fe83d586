"""Test that probes routed to many cells are not replicated per cell. All vectors are synthetic."""

from __future__ import annotations

import numpy as np

from lexivote.search import blocks, cells
from lexivote.search.cells import CellTree, BeamSearchParams
from lexivote.search.spec import SearchSpec
from tests.checks import measured, rows
from tests.test_search import brute_force_matches, table


def test_searching_all_leaves_has_bounded_shuffle_size(spark, monkeypatch):
    n_rows, n_features = 120, 2000
    pages = np.random.default_rng(1).normal(size=(n_rows, n_features))
    monkeypatch.setattr(cells, "CELL_ROWS", 24)
    tree = CellTree.build(table(spark, pages, "target"), "target")
    assert len(set(rows(tree.residents, "_cell"))) >= 15
    monkeypatch.setattr(blocks, "BLOCK_ENTRIES", n_rows * n_features * 2 // 3)
    probes_df = table(spark, pages, "probe")
    spec = SearchSpec("probe", "target", k=2)
    with measured(spark) as metrics:
        result_df = tree.matches(probes_df, spec, BeamSearchParams(64, 1000, 1.0))
        actual = rows(result_df, "probe", "rank", "target", "score")
    assert actual == brute_force_matches(pages, pages, 2, positive_only=True)
    assert metrics["bytes_shuffled"] < 5 * 12 * n_rows * n_features
