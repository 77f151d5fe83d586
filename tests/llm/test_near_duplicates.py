"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from contextlib import nullcontext
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from lexivote.llm import near_duplicates, queries
from lexivote.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from lexivote.llm.shingles import SimilarityRule
from lexivote.plans import joins
from lexivote.plans.lineage import store
from tests.checks import measured
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    corpus,
    preserves_conflicting_columns,
    random_text,
    table,
    add_conflicting_columns,
    words,
)


def shingles(text: str | None, n: int) -> set[tuple]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, 1))} - {()}


def groups(rows: list[tuple], n: int) -> set[tuple]:
    hashes = {doc_id: set(map(hash, shingles(text, n))) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in hashes}
    for a, b in combinations(hashes, 2):
        sizes = len(hashes[a]), len(hashes[b])
        if 5 * min(sizes) >= 4 * max(sizes) > 0 and 9 * len(
            hashes[a] & hashes[b]
        ) >= 4 * sum(sizes):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        (i, len(hashes[i]), min(components[i]), i == min(components[i])) for i in hashes
    }


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = random_text(rng, 1)
    return " ".join(tokens)


def test_query_matches_brute_force(spark, medium_dir):
    actual = queries.near_duplicate_components(spark, medium_dir).collect()
    assert set(map(tuple, actual)) == groups(
        table(medium_dir, "documents", "doc_id", "text"), 4
    )


@pytest.mark.parametrize(
    ("block_bytes", "is_thinned"), [(200_000, False), (60_000, True)]
)
def test_groups_edit_chain_and_dense_cluster_near_threshold(
    spark, monkeypatch, block_bytes, is_thinned
):
    tiles_spy = mock.Mock(wraps=near_duplicates._tiles)
    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block_bytes)
    rng = random.Random(2)
    base_text = random_text(rng, 120)
    chain = [random_text(rng, 100)]
    while len(chain) < 40:
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(250)
    ] + chain
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = groups(rows, 5)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 200
    assert (
        set(map(tuple, near_duplicate_groups(corpus(spark, rows)).collect()))
        == expected
    )
    assert (tiles_spy.call_count > 1) == is_thinned


def test_templated_pages_of_varying_length_match_brute_force(spark, monkeypatch):
    """Short pages match on the shared template alone; long pages only match their own revisions."""
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 100_000)
    monkeypatch.setattr(near_duplicates, "_TEXTS_PER_PIECE", 20)
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 20)
    rng = random.Random(5)
    template, bodies = random_text(rng, 150), [
        random_text(rng, rng.randint(12, 70)) for _ in range(300)
    ]
    bodies += [apply_random_edits(rng, body, rng.randint(2, 7)) for body in bodies]
    rows = [(doc_id, f"{template} {body}") for doc_id, body in enumerate(bodies)]
    expected = groups(rows, 5)
    assert 200 < sum(is_kept for *_, is_kept in expected) < 400
    assert (
        set(map(tuple, near_duplicate_groups(corpus(spark, rows)).collect()))
        == expected
    )


def test_pages_sharing_only_a_template_are_pruned_before_tile_comparison(
    spark, monkeypatch
):
    tile_links_spy = mock.Mock(wraps=near_duplicates._tile_links)
    monkeypatch.setattr(near_duplicates, "_tile_links", tile_links_spy)
    monkeypatch.setattr(near_duplicates, "stored", lambda df: nullcontext(store(df)))
    rng, shuffle_bytes = random.Random(6), []
    template = random_text(rng, 150)
    for n_pages in (2000, 8000):
        docs = corpus(
            spark, ((n, f"{template} {random_text(rng, 50)}") for n in range(n_pages))
        )
        with measured(spark) as metrics:
            assert near_duplicate_groups(docs).where("kept").count() == n_pages
        shuffle_bytes.append(metrics["bytes_shuffled"])
    assert (
        shuffle_bytes[1] < 5 * shuffle_bytes[0]
        and tile_links_spy.call_args.args[0].count() < n_pages / 2
    )


def test_handles_edge_case_texts_long_texts_and_exact_threshold(spark):
    rng = random.Random(3)
    long_text = random_text(rng, 100_000)
    tokens_a = random_text(rng, 104).split()
    tokens_b = random_text(rng, 104).split()
    at_threshold = [" ".join(tokens_a), " ".join(tokens_a[:84])]
    below_threshold = [" ".join(tokens_b), " ".join(tokens_b[:83])]
    short_texts = ["Two words", "two\n WORDS", "words two", "É", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 50),
        *at_threshold,
        *below_threshold,
        *short_texts,
    ]
    rows = list(enumerate(texts))
    actual = near_duplicate_groups(
        add_conflicting_columns(corpus(spark, rows), "kept", "n_shingles")
    ).collect()
    assert set(map(tuple, actual)) == groups(rows, 5)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "a b"),
        (None, "c"),
        (2, "d"),
        (2, "A B"),
        (3, None),
    ]
    docs = add_conflicting_columns(corpus(spark, rows))
    actual = [
        (r.doc_id, r.component_id, r.kept)
        for r in near_duplicate_groups(docs).collect()
    ]
    expected = [(1, 1, True), (1, 1, True), (None, 1, False), (None, None, True)]
    expected += [(2, 2, True), (2, 1, False), (3, 3, True)]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    deduplicated = drop_near_duplicates(docs).collect()
    assert sorted((row[:2] for row in deduplicated), key=str) == [
        (1, "a b"),
        (2, "d"),
        (3, None),
        rows[3],
    ]
    assert preserves_conflicting_columns(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(corpus(spark, [])).collect() == []


def test_half_key_collision_rate_matches_theory():
    rng, rule = random.Random(4), SimilarityRule()
    token_lists = [random_text(rng, 104).split() for _ in range(2000)]
    text_columns = [
        pa.array([" ".join(tokens[:n]) for tokens in token_lists]) for n in (104, 84)
    ]
    full_keys, prefix_keys = (
        np.array(rule.sign(column)["halves"].tolist()) for column in text_columns
    )
    collisions = (full_keys == prefix_keys).sum(axis=1)
    probability = 0.8**rule.half_size
    assert collisions.mean() == pytest.approx(rule.n_halves * probability, rel=0.02)
    assert collisions.var() == pytest.approx(
        rule.n_halves * probability * (1 - probability), rel=0.15
    )
    assert collisions.min() >= 2 and rule.miss_chance(0.8) < 1e-5
