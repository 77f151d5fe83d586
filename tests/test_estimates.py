"""Test approximate queries against exact results."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col, translate

from lexivote.jobs.summaries import FileSummaries
from lexivote.operators import sketches
from lexivote.operators.sketches import estimate_dictionary
from lexivote.plans.lineage import materialize
from lexivote.queries import estimates
from lexivote.queries.inputs import Inputs
from lexivote.queries.vectors import compact_page_vectors
from tests.checks import dense_corpus, physical_plan, rows
from tests.corpora import make_page_line_rows, make_page_line, write_tables


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def borderline_dir(tmp_path_factory):
    """Write synthetic page pairs just above the similarity threshold, including one-word pages."""
    rng = random.Random(5)
    vocabulary = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)]
    lines = []
    for i in range(300):
        n_shared = rng.randint(3, 25)
        shared_words = rng.sample(vocabulary, n_shared)
        for suffix in "ab":
            extra_words = rng.sample(vocabulary, round(0.75 * n_shared))
            lines.append(
                make_page_line(f"{i}{suffix}", " ".join(shared_words + extra_words))
            )
        first, *others = rng.sample(vocabulary, 3)
        lines += [
            make_page_line(f"{i}c", first),
            make_page_line(f"{i}d", " ".join([first, *others])),
        ]
    return write_tables(
        tmp_path_factory.mktemp("pairs"), {"page_lines": make_page_line_rows(lines)}
    )


def assert_close_counts(estimated, exact):
    estimated = np.array(estimated)
    exact = np.array(exact)
    error = np.abs(estimated - exact)
    assert np.mean(error <= np.maximum(2, 0.05 * exact)) >= 0.95
    assert np.all(error <= np.maximum(5, 0.2 * exact))
    assert np.array_equal(estimated == 0, exact == 0)


def test_approx_dictionary_is_exact_within_sketch_capacity(spark, data_dir):
    corpus = dense_corpus(data_dir)
    expected = [
        (pos, word, corpus.totals[word]) for pos, word in enumerate(corpus.words)
    ]
    assert (
        rows(estimates.approx_dictionary(spark, data_dir), "pos", "word", "est_cnt")
        == expected
    )


def test_undersized_sketch_retains_most_frequent_words(spark, medium_dir):
    corpus = dense_corpus(medium_dir)
    estimated = estimate_dictionary(
        Inputs(spark, medium_dir).pages(), size=50, counters=90
    )
    actual = dict(rows(estimated, "word", "est_cnt"))
    max_error = 2 * corpus.totals.total() / (16 * 90)
    assert all(
        abs(count - corpus.totals[word]) <= max_error for word, count in actual.items()
    )
    cutoff = corpus.totals[corpus.words[49]]
    assert actual.keys() >= {
        word for word, n in corpus.totals.items() if n > cutoff + 2 * max_error
    }


def test_tree_merge_of_saturated_sketches_bounds_error_to_one_in_500_000(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "FAN_IN", 2)
    n_singletons = 3_000_000
    frequent_counts = {f"z{'x' * n}": 10 * n for n in range(1, 41)}
    assert n_singletons > 2 * sketches.WORD_GROUPS * sketches.COUNTERS_PER_GROUP
    id_as_word = translate(col("id").cast("string"), "0123456789", "abcdefghij").alias(
        "body"
    )
    frequent_df = spark.createDataFrame(
        [(word,) for word in Counter(frequent_counts).elements()], "body string"
    )
    estimated = estimate_dictionary(
        spark.range(0, n_singletons, 1, 4).select(id_as_word).union(frequent_df)
    )
    assert "approx_top_k_combine" in physical_plan(estimated)
    actual = dict(rows(estimated, "word", "est_cnt"))
    max_error = math.ceil((n_singletons + sum(frequent_counts.values())) / 500_000)
    assert all(
        abs(count - frequent_counts.get(word, 1)) <= max_error
        for word, count in actual.items()
    )
    assert actual.keys() >= {
        word for word, count in frequent_counts.items() if count > 1 + 2 * max_error
    }


def test_incremental_loads_merge_into_one_summary_per_word(spark, odd_dir, tmp_path):
    lines_df = Inputs(spark, odd_dir).table("page_lines")
    totals = dense_corpus(odd_dir).totals
    summaries = FileSummaries(spark, str(tmp_path))
    summaries.add(lines_df.where(lines_df.dump_file == lines_df.first().dump_file))
    summaries.add(lines_df)
    assert rows(summaries.read("words"), "word", "cnt") == sorted(totals.items())
    assert rows(summaries.read("files")) == rows(lines_df.groupBy("dump_file").count())


def test_document_frequencies(spark, data_dir):
    corpus = dense_corpus(data_dir)
    actual = rows(
        estimates.approx_idf(spark, data_dir), "pos", "word", "est_df", "est_idf"
    )
    _, words, est_df, est_idf = zip(*actual)
    assert list(words) == corpus.words
    assert_close_counts(est_df, [corpus.df[word] for word in words])
    np.testing.assert_allclose(est_idf, np.log(corpus.n_lines / np.array(est_df)))


def test_category_vocabularies(spark, data_dir):
    corpus = dense_corpus(data_dir)
    actual = rows(estimates.approx_category_vocabulary(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (c, len(ids)) for c, ids in corpus.members.items()
    )
    vocabularies = [
        set().union(*(corpus.counts[i] for i in corpus.members[row[0]]))
        for row in actual
    ]
    assert_close_counts([row[2] for row in actual], list(map(len, vocabularies)))
    oov_counts = [
        sum(word not in corpus.pos for word in words) for words in vocabularies
    ]
    assert_close_counts([row[3] for row in actual], oov_counts)


def test_page_length_quantiles(spark, data_dir):
    corpus = dense_corpus(data_dir)
    actual = rows(estimates.approx_page_length_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (c, len(ids)) for c, ids in corpus.members.items()
    )
    for category, _, *quantiles in actual:
        lengths = np.array(
            [corpus.counts[doc_id].total() for doc_id in corpus.members[category]]
        )
        for probability, quantile in zip([0.1, 0.5, 0.9], quantiles):
            assert quantile in lengths
            assert np.mean(lengths < quantile) <= probability + 0.01
            assert np.mean(lengths <= quantile) >= probability - 0.01


def test_compact_vectors_preserve_cosine_similarity(spark, data_dir):
    ids, vectors = dense_corpus(data_dir).directions()
    actual_ids, compact_vectors = zip(*rows(compact_page_vectors(spark, data_dir)))
    assert list(actual_ids) == ids
    assert np.shape(compact_vectors) == (len(ids), 256)
    exact_cosines = np.inner(vectors, vectors)
    approx_cosines = np.inner(compact_vectors, compact_vectors)
    np.testing.assert_allclose(approx_cosines[exact_cosines > 1 - 1e-12], 1)
    pairs = np.triu_indices(len(ids), 1)
    within_tolerance = np.abs(exact_cosines - approx_cosines)[pairs] <= 0.2
    assert within_tolerance.mean() >= 0.99
    assert within_tolerance[exact_cosines[pairs] >= 0.3].mean() >= 0.95


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (estimates.approx_dictionary, []),
        (estimates.approx_idf, []),
        (estimates.approx_category_vocabulary, [("Numbers", 1, 0, 0)]),
        (estimates.approx_page_length_quantiles, [("Numbers", 1, 0, 0, 0)]),
        (compact_page_vectors, []),
    ],
)
def test_handles_corpus_without_words(spark, wordless_dir, query, expected):
    assert rows(query(spark, wordless_dir)) == expected
