"""Check spelling correction and phrase extraction against plain Python, using synthetic words."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from lexivote.operators.phrases import count_bigrams, extract_phrases
from lexivote.operators.spelling import correct_spelling
from tests.checks import rows


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        curr_row = [i]
        for j, right_char in enumerate(right):
            curr_row.append(
                min(
                    curr_row[-1],
                    prev_row[j + 1],
                    prev_row[j] - (left_char == right_char),
                )
                + 1
            )
        prev_row = curr_row
    return prev_row[-1]


def add_typo(rng: random.Random, word: str) -> str:
    for _ in range(rng.randint(1, 3)):
        index = rng.randint(0, len(word))
        word = (
            word[:index] + rng.choice(["", *"abcd"]) + word[index + rng.randint(0, 1) :]
        )
    return word


def corrections(spark, unknown_words, vocabulary, *args):
    dictionary_df = spark.createDataFrame(
        list(enumerate(vocabulary)), "pos int, word string"
    )
    unknown_df = spark.createDataFrame(
        [(word,) for word in unknown_words], "word string"
    )
    return rows(correct_spelling(unknown_df, dictionary_df, *args))


@pytest.mark.parametrize("limit", [1, 2])
def test_corrections_match_brute_force(spark, limit):
    rng = random.Random(limit)
    random_words = (
        "".join(rng.choices("abcd", k=rng.randint(1, 12))) for _ in range(150)
    )
    vocabulary = list(dict.fromkeys(random_words))
    unknown_words = sorted(
        {add_typo(rng, word) for word in vocabulary * 3} - {"", *vocabulary}
    )
    expected = []
    for word in unknown_words:
        distances = [edit_distance(word, candidate) for candidate in vocabulary]
        min_distance = min(distances)
        best_match = (
            vocabulary[distances.index(min_distance)],
            min_distance,
            distances.count(min_distance),
        )
        expected.append(
            (word, *(best_match if min_distance <= limit else (None, None, 0)))
        )
    assert corrections(spark, unknown_words, vocabulary, limit) == expected


def test_transposition_costs_two_edits_and_long_words_are_not_truncated(spark):
    long_word = "xy" * 1500
    assert corrections(
        spark, ["form", long_word[1:], f"{long_word}zzz"], ["from", long_word]
    ) == [
        ("form", "from", 2, 1),
        (f"{long_word}zzz", None, None, 0),
        (long_word[1:], long_word, 1, 1),
    ]


def test_phrases_match_reference_implementation(spark):
    rng = random.Random(3)
    fragments = ["new york", "ha ha ha", *"abcdefgh"]
    lines = [
        (str(n % 40), " ".join(rng.choices(fragments, k=n % 9))) for n in range(90)
    ]
    bigrams = [
        (doc_id, pair) for doc_id, body in lines for pair in pairwise(body.split())
    ]
    counts, doc_freq = (
        Counter(pair for _, pair in records) for records in (bigrams, set(bigrams))
    )
    first_counts, second_counts = (
        Counter(pair[i] for _, pair in bigrams) for i in (0, 1)
    )
    lifts = {
        (a, b): n * len(bigrams) / (first_counts[a] * second_counts[b])
        for (a, b), n in counts.items()
    }
    expected = [
        (*pair, counts[pair], doc_freq[pair], pytest.approx(math.log(lift)))
        for pair, lift in sorted(lifts.items())
        if doc_freq[pair] >= 5 and lift > 2
    ]
    assert {("new", "york"), ("ha", "ha")} <= {row[:2] for row in expected}
    pages_df = spark.createDataFrame(
        [*lines, ("1", None)], "doc_id string, body string"
    )
    assert rows(extract_phrases(count_bigrams(pages_df))) == expected


@pytest.mark.parametrize(("more", "kept"), [(0, []), (1, [("a", "b")])])
def test_lift_threshold_is_exact_for_very_large_counts(spark, more, kept):
    counts_df = spark.createDataFrame(
        [("a", "b", 10**16, 5), ("c", "d", 10**16 + more, 5)],
        "first_word string, second_word string, cnt bigint, n_pages bigint",
    )
    assert rows(extract_phrases(counts_df), "first_word", "second_word") == kept
