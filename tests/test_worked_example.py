"""An example small enough to verify by hand: seven lines, six dictionary words, three voters."""

from __future__ import annotations

import zlib
from collections import Counter
from math import log

import pytest
from pytest import approx

from lexivote.operators.profiles import LabelledPages, nearest_centroids
from lexivote.operators.tfidf import TfidfModel
from lexivote.operators.voting import Classifier
from lexivote.plans import joins
from lexivote.queries.vectors import hashed_tfidf_vectors
from lexivote.sources.dump import Dump
from lexivote.sources.tables import texts_from_list
from tests.checks import dense_corpus, physical_plan, rows
from tests.corpora import EXAMPLE_LINES, EXAMPLE_LINKS, EXAMPLE_TEXTS


@pytest.fixture(scope="module")
def dump(spark):
    return Dump(
        spark.createDataFrame([(line,) for line in EXAMPLE_LINES], "line string")
    )


@pytest.fixture(scope="module")
def model(dump):
    return TfidfModel.fit_dump(dump, size=6)


@pytest.fixture(scope="module")
def links(spark):
    return spark.createDataFrame(EXAMPLE_LINKS, "doc_id string, category string")


@pytest.fixture(scope="module")
def texts(spark):
    return texts_from_list(spark, EXAMPLE_TEXTS)


def test_dictionary_breaks_ties_alphabetically_and_counts_malformed_line(model):
    assert model.n_lines == 7
    assert rows(model.dictionary, "pos", "word", "cnt", "df", "idf") == [
        (0, "city", 4, 2, approx(log(7 / 2))),
        (1, "the", 4, 4, approx(log(7 / 4))),
        (2, "team", 3, 2, approx(log(7 / 2))),
        (3, "ball", 2, 1, approx(log(7))),
        (4, "goal", 2, 2, approx(log(7 / 2))),
        (5, "capital", 1, 1, approx(log(7))),
    ]


def test_pages_without_a_dictionary_word_get_no_vector(model):
    assert rows(model.dense_vectors(7)) == [
        ("1", approx([0, 0.139903947, 0, 0.972955075, 0.313190742, 0, 0])),
        ("2", approx([0, 0.139903947, 0.626381484, 0, 0.313190742, 0, 0])),
        ("3", approx([0.751657781, 0.111923158, 0, 0, 0, 0.389182030, 0])),
        ("4", approx([0.417587656, 0.186538596, 0.417587656, 0, 0, 0, 0])),
    ]


@pytest.mark.parametrize("limit", [None, "MAX_LISTED_KEYS", "MAX_BROADCAST_KEYS"])
def test_lines_with_same_id_are_merged_under_every_join_strategy(
    spark, monkeypatch, limit
):
    if limit:
        monkeypatch.setattr(joins, limit, 0)
    lines = [("1", "a b"), ("1", "a"), ("1", ""), ("2", "b a"), (None, None)]
    fitted = TfidfModel.fit(spark.createDataFrame(lines, "doc_id string, body string"))
    assert rows(fitted.count_vectors()) == [
        ("1", [0, 1], [2, 1]),
        ("2", [0, 1], [1, 1]),
    ]
    assert fitted.n_lines == 5


def test_neighbours_rank_each_link_and_pad_with_zero_scores(model, links, texts):
    assert rows(Classifier.train(model, links, k=3).neighbours(texts)) == [
        (1, 1, "1", "Games", approx(1.142818458953)),
        (1, 2, "1", "Sports", approx(1.142818458953)),
        (1, 3, "2", "Sports", approx(0.196176881904)),
        (2, 1, "3", "Places", approx(0.849481147390)),
        (2, 2, "1", "Games", 0),
        (2, 3, "1", "Sports", 0),
        (4, 1, "1", "Games", approx(0.631094384699)),
        (4, 2, "1", "Sports", approx(0.631094384699)),
        (4, 3, "2", "Sports", approx(0.523138351744)),
    ]


def test_vote_ties_are_broken_by_highest_ranked_link(model, links, texts):
    predictions = Classifier.train(model, links, k=3).predict(texts)
    assert rows(predictions, "query_id", "category", "votes") == [
        (1, "Sports", 2),
        (2, "Places", 1),
        (3, None, 0),
        (4, "Sports", 2),
    ]


def test_centroids_count_absent_words_as_zero(model, links, texts):
    labelled = LabelledPages.of(model.vectors(), links)
    actual = nearest_centroids(model.vectorizer.vectorize(texts), labelled)
    assert rows(actual.where("query_id <= 2")) == [
        (1, "Games", approx(1.142818459), 1),
        (1, "Sports", approx(0.669497670), 2),
        (2, "Places", approx(0.849481147), 1),
    ]


def test_vectorize_plan_has_no_shuffle_or_python_udf(model, texts):
    plan = physical_plan(model.vectorizer.vectorize(texts))
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


@pytest.mark.parametrize("size", [0, 1_000_001])
def test_rejects_dictionary_sizes_that_cannot_be_broadcast(dump, size):
    with pytest.raises(ValueError, match="dictionary size"):
        TfidfModel.fit_dump(dump, size)


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_hashed_vectors_match_plain_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    corpus = dense_corpus(data_dir)
    hashed_counts = {
        doc_id: Counter(
            zlib.crc32(word.encode()) % 20_000 for word in counts.elements()
        )
        for doc_id, counts in corpus.counts.items()
    }
    doc_freq = Counter(pos for counts in hashed_counts.values() for pos in counts)
    actual = rows(hashed_tfidf_vectors(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (i, pos) for i in hashed_counts for pos in hashed_counts[i]
    )
    for doc_id, pos, tf, weight in actual:
        assert tf == hashed_counts[doc_id][pos] / hashed_counts[doc_id].total()
        assert weight == approx(tf * log(corpus.n_lines / doc_freq[pos]))
