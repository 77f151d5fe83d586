"""Test that per-page word counts shuffle only pages with duplicate IDs. All pages are synthetic."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from lexivote.operators.dictionary import term_counts
from lexivote.operators.phrases import count_bigrams
from lexivote.operators.tfidf import hashed_tfidf_entries
from tests.checks import measured, rows

LETTERS = np.random.default_rng(1).choice(
    list("abcdefghijklmnopqrstuvwxyz"), (1004, 80)
)
LINES = [
    *zip([*map(str, range(1000)), "7", "7", None, None], LETTERS.tolist()),
    ("bare", []),
]


@pytest.fixture
def pages(spark):
    lines = [
        *((doc_id, " ".join(words).upper()) for doc_id, words in LINES),
        ("null", None),
    ]
    return spark.createDataFrame(lines, "doc_id string, body string")


def test_term_counts_shuffle_only_duplicate_ids(spark, pages):
    expected = Counter((doc_id, word) for doc_id, words in LINES for word in words)
    with measured(spark) as metrics:
        actual = rows(term_counts(pages))
    assert Counter(actual) == Counter((*key, n) for key, n in expected.items())
    assert metrics["bytes_shuffled"] < len(expected)


def test_hashed_entries_shuffle_only_duplicate_ids(spark, pages):
    hashed = [
        (doc_id, zlib.crc32(word.encode()) % 99)
        for doc_id, words in LINES
        for word in words
    ]
    totals = Counter(doc_id for doc_id, _ in hashed)
    expected = [
        (doc_id, pos, n / totals[doc_id])
        for (doc_id, pos), n in Counter(hashed).items()
    ]
    with measured(spark) as metrics:
        actual = rows(
            hashed_tfidf_entries(pages, len(LINES) + 1, 99), "doc_id", "pos", "tf"
        )
    assert Counter(actual) == Counter(expected)
    assert metrics["bytes_shuffled"] < len(expected)


def test_bigrams_are_not_shuffled_per_page(spark, pages):
    occurrences = [
        (doc_id, bigram) for doc_id, words in LINES for bigram in pairwise(words)
    ]
    counts, doc_freqs = (
        Counter(bigram for _, bigram in items)
        for items in (occurrences, set(occurrences))
    )
    with measured(spark) as metrics:
        actual = rows(count_bigrams(pages))
    assert actual == sorted(
        (*bigram, n, doc_freqs[bigram]) for bigram, n in counts.items()
    )
    assert metrics["bytes_shuffled"] < len(occurrences)
