"""Every neighbour selection strategy must match a brute-force ranking of all links.

All pages are synthetic.
"""

from __future__ import annotations

import numpy as np
import pytest

from lexivote.operators.voting import Classifier
from lexivote.plans import joins
from lexivote.plans.lineage import materialize
from lexivote.search import blocks, matches
from tests.checks import measured, rows
from tests.test_search import random_vectors, table

LINKS_SCHEMA = "doc_id bigint, category string"
K = 4


def ranked_links(probes, pages, links, skip_self=False):
    ranked = []
    for probe, scores in enumerate(
        np.cumsum(probes[:, None] * pages, axis=2)[:, :, -1]
    ):
        candidates = [link for link in links if link[0] < len(pages)]
        candidates = [link for link in candidates if link[0] != probe or not skip_self]
        candidates.sort(key=lambda link: (-np.rint(scores[link[0]] * 1e12), *link))
        ranked += [(probe, rank, *link) for rank, link in enumerate(candidates[:K], 1)]
    return ranked


def collect_neighbours(neighbours, key):
    return rows(neighbours, key, "rank", "doc_id", "category")


@pytest.fixture(scope="module")
def pages():
    return random_vectors(7, 150)


def make_links(step):
    """Build links for every `step`-th page, with duplicates, a skewed page and an orphan link."""
    links = [
        (page, category)
        for page in range(0, 150, step)
        for category in "bab"[: 1 + page % 3]
    ]
    return [*links, *((40, f"c{n}") for n in range(60)), (999, "orphan")]


@pytest.mark.parametrize("every", [1, 21])
@pytest.mark.parametrize("is_large", [False, True])
def test_query_neighbours_match_brute_force_at_any_link_density(
    spark, monkeypatch, pages, every, is_large
):
    if is_large:
        monkeypatch.setattr(matches, "MAX_BROADCAST_PROBES", 0)
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
        monkeypatch.setattr(joins, "ROWS_PER_PIECE", 5)
    probes = random_vectors(8, 40)
    links = make_links(every)
    vectors = table(spark, pages, "doc_id")
    classifier = Classifier(
        None, vectors, spark.createDataFrame(links, LINKS_SCHEMA), K
    )
    actual = classifier.vector_neighbours(table(spark, probes, "query_id"))
    assert collect_neighbours(actual, "query_id") == ranked_links(probes, pages, links)


def test_page_neighbours_match_brute_force_excluding_self(spark, monkeypatch, pages):
    monkeypatch.setattr(blocks, "BLOCK_ENTRIES", 700)
    links = make_links(2)
    vectors = table(spark, pages, "doc_id")
    classifier = Classifier(
        None, vectors, spark.createDataFrame(links, LINKS_SCHEMA), K
    )
    expected = ranked_links(pages, pages, links, skip_self=True)
    assert (
        collect_neighbours(classifier.page_neighbours(vectors), "page_id") == expected
    )
    expected_for_voters = [row for row in expected if row[0] % 2 == 0]
    assert (
        collect_neighbours(classifier.own_neighbours(), "page_id")
        == expected_for_voters
    )


def test_small_batch_does_not_shuffle_vectors_or_unmatched_links(spark):
    rng = np.random.default_rng(1)
    vectors = table(spark, rng.random((3000, 40)), "doc_id")
    links = vectors.selectExpr("doc_id", "md5(string(doc_id)) AS category")
    probes = table(spark, rng.random((3, 40)), "query_id")
    with measured(spark) as metrics:
        assert (
            len(Classifier(None, vectors, links, K).vector_neighbours(probes).collect())
            == 3 * K
        )
    assert metrics["bytes_shuffled"] < 3 * 3000


def test_incremental_voter_refresh_is_exact_and_recomputes_few_queries(
    spark, monkeypatch
):
    def build_classifier():
        links_df = spark.createDataFrame(links, LINKS_SCHEMA)
        return Classifier(None, table(spark, pages, "doc_id"), links_df, K)

    def spy_best_voters(self, queries_df, *args):
        pair_counts.append(queries_df.count() * self.voters.count())
        return best_voters(self, queries_df, *args)

    pages, queries, links, n_spare = (
        random_vectors(7, 150),
        random_vectors(8, 60),
        make_links(2),
        2,
    )
    probes = table(spark, queries, "query_id")
    best_voters = Classifier.best_voters
    top_voters_df = materialize(build_classifier().best_voters(probes, n_spare))
    monkeypatch.setattr(Classifier, "best_voters", spy_best_voters)
    # Each round links three pages. The second also unlinks more of one query's top voters
    # than its spare candidates can replace.
    for seed, n_unlinked in ((10, 0), (12, n_spare + 1)):
        edited_ids = (
            np.random.default_rng(seed).choice(len(pages), 6, replace=False).tolist()
        )
        pages[edited_ids] = random_vectors(seed, 6)
        linked_ids = [seed + 1, seed + 21, seed + 41]
        unlinked_ids = [
            row[2] for row in rows(top_voters_df.where("query_id = 59"))[:n_unlinked]
        ]
        links = [*links, *((page, "new") for page in linked_ids)]
        links = [link for link in links if link[0] not in unlinked_ids]
        changed_ids = [(page,) for page in {*edited_ids, *linked_ids, *unlinked_ids}]
        changed_df, classifier, pair_counts = (
            spark.createDataFrame(changed_ids, "doc_id bigint"),
            build_classifier(),
            [],
        )
        top_voters_df = materialize(
            classifier.refresh_voters(top_voters_df, probes, changed_df, n_spare)
        )
        actual = collect_neighbours(
            classifier.seat(top_voters_df, "query_id"), "query_id"
        )
        assert actual == ranked_links(queries, pages, links)
        assert pair_counts[0] <= len(queries) * len(changed_ids)
        assert sum(pair_counts[1:]) < len(queries) * classifier.voters.count() * (
            1 if unlinked_ids else 0.1
        )
    assert len(pair_counts) == 2
