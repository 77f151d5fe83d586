"""Test trained models against dense NumPy references and synthetic pages with known topics."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest

from lexivote.learning import axes as latent_axes
from lexivote.learning import clusters
from lexivote.queries import learning
from tests.checks import dense_corpus, rows
from tests.corpora import make_page_line_rows, make_page_line, write_tables

N_TOPICS = 6
PAGES_PER_TOPIC = 450


@pytest.fixture(params=["odd_dir", "weightless_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write synthetic pages where the ID and most words start with the page's topic letter."""
    rng = random.Random(3)
    lines = ["stray", make_page_line("wordless", "123")]
    for topic, i in product(ascii_lowercase[:N_TOPICS], range(PAGES_PER_TOPIC)):
        vocabulary = [topic + letter for letter in ascii_lowercase] + ["the", "of"] * 3
        lines.append(
            make_page_line(f"{topic}{i}", " ".join(rng.choices(vocabulary, k=60)))
        )
    return write_tables(
        tmp_path_factory.mktemp("planted"), {"page_lines": make_page_line_rows(lines)}
    )


def centroid_similarities(vectors, labels):
    sums = np.array(
        [vectors[labels == cluster_id].sum(axis=0) for cluster_id in range(20)]
    )
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return vectors @ (sums / np.where(norms > 0, norms, 1)).T


def test_clusters_converge_and_match_baseline_k_means_quality(spark, data_dir):
    ids, vectors = dense_corpus(data_dir).directions()
    actual_ids, labels, cosine = map(
        np.array, zip(*rows(learning.page_clusters(spark, data_dir)))
    )
    assert actual_ids.tolist() == ids

    similarities = centroid_similarities(vectors, labels)
    np.testing.assert_allclose(
        cosine, similarities[np.arange(len(ids)), labels], atol=1e-9
    )
    assert np.mean(similarities.max(axis=1) - cosine <= 0.001) >= 0.98
    first_index_by_vector = {}
    for i, vector in enumerate(vectors):
        assert (
            labels[first_index_by_vector.setdefault(vector.tobytes(), i)] == labels[i]
        )

    baseline = vectors @ vectors[list(first_index_by_vector.values())[:20]].T
    for _ in range(10):
        baseline = centroid_similarities(vectors, baseline.argmax(axis=1))
    assert cosine.mean() >= 0.99 * baseline.max(axis=1).mean()


def test_axes_are_the_leading_singular_vectors(spark, data_dir):
    corpus = dense_corpus(data_dir)
    eigenvalues = np.linalg.eigvalsh(corpus.unit @ corpus.unit.T)[::-1][:20]
    expected_values = np.sqrt(eigenvalues[eigenvalues > 1e-9])

    actual = learning.latent_word_axes(spark, data_dir).toArrow().to_pandas()
    axes = actual.pivot(index="axis_no", columns="word", values="loading")[corpus.words]
    singular_values = actual.groupby("axis_no").singular_value.first().to_numpy()
    assert axes.index.tolist() == list(range(1, len(expected_values) + 1))
    axes = axes.to_numpy()
    np.testing.assert_allclose(singular_values, expected_values, rtol=0.005)
    np.testing.assert_allclose(
        np.linalg.norm(corpus.unit @ axes.T, axis=0), singular_values, rtol=1e-6
    )
    np.testing.assert_allclose(axes @ axes.T, np.eye(len(axes)), atol=1e-6)


def test_page_coordinates_match_rank_20_truncated_svd(spark, odd_dir):
    ids, vectors = dense_corpus(odd_dir).directions()
    actual_ids, coordinates = zip(
        *rows(learning.latent_page_coordinates(spark, odd_dir))
    )
    left_vectors, singular_values, _ = np.linalg.svd(vectors, full_matrices=False)
    expected = left_vectors[:, :20] * singular_values[:20]
    assert list(actual_ids) == ids
    np.testing.assert_allclose(
        np.inner(coordinates, coordinates), np.inner(expected, expected), atol=1e-6
    )


def exact_probabilities(vectors, is_training, is_member):
    """Yield reference probabilities for each category from L2-regularised logistic regression.

    Each model is fitted with Newton's method in the span of the training vectors.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.inner(vectors[is_training], vectors[is_training])
    )
    nonzero = eigenvalues > 1e-10
    projected = np.inner(vectors, vectors[is_training]) @ (
        eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero])
    )
    features = np.column_stack([projected, np.ones(len(vectors))])
    train_features = features[is_training]
    l2_penalty = np.append(np.full(nonzero.sum(), 0.0001 * len(train_features)), 0)
    for labels in is_member:
        coefficients = np.zeros(features.shape[1])
        for _ in range(15):
            probs = 1 / (1 + np.exp(-train_features @ coefficients))
            gradient = (
                train_features.T @ (probs - labels[is_training])
                + l2_penalty * coefficients
            )
            hessian = (
                train_features.T * probs * (1 - probs)
            ) @ train_features + np.diag(l2_penalty)
            coefficients -= np.linalg.solve(hessian, gradient)
        yield 1 / (1 + np.exp(-features @ coefficients))


def test_logistic_probabilities_match_exact_solution(spark, data_dir):
    corpus = dense_corpus(data_dir)
    members = {
        name: pages.intersection(corpus.ids) for name, pages in corpus.members.items()
    }
    training_ids = set().union(*members.values())
    top_categories = sorted(members, key=lambda name: (-len(members[name]), name))[:10]
    categories = sorted(
        name for name in top_categories if members[name] != training_ids
    )
    is_member = np.array(
        [[i in members[name] for i in corpus.ids] for name in categories]
    )
    is_training = np.array([doc_id in training_ids for doc_id in corpus.ids])

    result_df = learning.logistic_categorize(spark, data_dir)
    actual = rows(result_df, "category", "doc_id", "is_member", "probability")
    assert [row[:2] for row in actual] == list(product(categories, corpus.ids))
    assert [row[2] for row in actual] == is_member.ravel().tolist()
    expected = np.concatenate(
        list(exact_probabilities(corpus.unit, is_training, is_member))
    )
    np.testing.assert_allclose([row[3] for row in actual], expected, rtol=0.01)


def test_topic_model_recovers_ground_truth_topics(spark, planted_dir):
    actual = learning.page_topic_model(spark, planted_dir).toArrow().to_pandas()
    shares = actual.pivot(index="doc_id", columns="topic_id", values="share")
    assert shares.shape == (N_TOPICS * PAGES_PER_TOPIC, 20)
    np.testing.assert_allclose(shares.sum(axis=1), 1)
    dominant_topics = actual.loc[actual.groupby("doc_id").share.idxmax()]
    predicted_topics = [
        Counter(word[0] for word in words).most_common(1)[0][0]
        for words in dominant_topics.words
    ]
    assert np.mean(dominant_topics.doc_id.str[0] == predicted_topics) >= 0.95


def test_word_neighbours_share_ground_truth_topic(spark, planted_dir):
    actual = rows(learning.word_embedding_neighbours(spark, planted_dir))
    words = sorted(dense_corpus(planted_dir).words)
    assert [row[:2] for row in actual] == list(product(words, range(1, 11)))
    assert all(
        word != neighbour and 0 < cosine <= 1 + 1e-9
        for word, _, neighbour, cosine in actual
    )
    same_topic = [
        word[0] == neighbour[0]
        for word, _, neighbour, _ in actual
        if word not in ("the", "of")
    ]
    assert np.mean(same_topic) >= 0.95


@pytest.mark.parametrize("data_dir", ["weightless_dir", "medium_dir"], indirect=True)
def test_word_neighbours_cover_every_dictionary_word(spark, data_dir):
    words_df = (
        learning.word_embedding_neighbours(spark, data_dir).select("word").distinct()
    )
    assert [word for (word,) in rows(words_df)] == sorted(dense_corpus(data_dir).words)


def test_word_without_cooccurrences_has_null_neighbour(spark, tmp_path):
    lines = make_page_line_rows(
        [make_page_line(1, "hermit"), make_page_line(2, "a b c a d c e b")]
    )
    result_df = learning.word_embedding_neighbours(
        spark, write_tables(tmp_path, {"page_lines": lines})
    )
    assert rows(result_df.where("word = 'hermit'")) == [("hermit", None, None, None)]


@pytest.mark.parametrize(
    ("query", "module", "limit"),
    [
        (learning.page_clusters, clusters, "_MAX_STEPS"),
        (learning.latent_word_axes, latent_axes, "_MAX_PASSES"),
    ],
)
def test_raises_when_model_does_not_converge(
    spark, planted_dir, monkeypatch, query, module, limit
):
    monkeypatch.setattr(module, limit, 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        query(spark, planted_dir)


@pytest.mark.parametrize(
    "query",
    [
        learning.page_clusters,
        learning.latent_word_axes,
        learning.logistic_categorize,
        learning.naive_bayes_categorize,
        learning.page_topic_model,
        learning.word_embedding_neighbours,
    ],
)
def test_returns_no_rows_for_corpus_without_words(spark, wordless_dir, query):
    assert rows(query(spark, wordless_dir)) == []
