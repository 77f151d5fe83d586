"""Check category outlier scores against a dense leave-one-out centroid, using synthetic vectors."""

from __future__ import annotations

import numpy as np
import pytest

from lexivote.operators import profiles
from lexivote.operators.profiles import LabelledPages
from tests.checks import measured, rows
from tests.test_search import table
from tests.test_voting import LINKS_SCHEMA


def test_fit_is_exact_for_split_and_unsplit_categories_with_bounded_shuffle(
    spark, monkeypatch
):
    n_rows, width = 60, 1000
    monkeypatch.setattr(profiles, "ENTRIES_PER_PIECE", 12 * width, raising=False)
    pages = np.random.default_rng(1).random((n_rows, width))
    members = {"all": range(n_rows)} | {
        f"from {n}": range(n, n + 6) for n in range(0, 54, 2)
    }
    links = [(doc_id, category) for category, ids in members.items() for doc_id in ids]
    labelled = LabelledPages.of(
        table(spark, pages, "doc_id"), spark.createDataFrame(links, LINKS_SCHEMA)
    )
    with measured(spark) as metrics:
        actual = rows(
            profiles.find_outlier_pages(labelled, n_rows), "doc_id", "category", "fit"
        )
    assert [row[:2] for row in actual] == sorted(links)
    for doc_id, category, fit in actual:
        others_sum = pages[members[category]].sum(axis=0) - pages[doc_id]
        cosine = (
            pages[doc_id]
            @ others_sum
            / np.linalg.norm(pages[doc_id])
            / np.linalg.norm(others_sum)
        )
        assert fit == pytest.approx(cosine, abs=1e-9)
    assert metrics["bytes_shuffled"] < 12 * width * (len(links) + 3 * n_rows)
