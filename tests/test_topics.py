"""Batched topic fitting matches a page-by-page fit. All pages are synthetic."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import LDA

from lexivote.learning import topics
from lexivote.operators.tfidf import TfidfModel
from tests.checks import rows


def test_digamma_matches_numerical_derivative_of_log_gamma():
    points = np.array([0.2, 0.5, 1, 2.5, 40, 1e4])
    derivatives = [
        (math.lgamma(x * 1.0001) - math.lgamma(x * 0.9999)) / (x * 0.0002)
        for x in points
    ]
    np.testing.assert_allclose(
        topics._exp_digamma(points), np.exp(derivatives), rtol=1e-5
    )


def test_topic_distributions_match_spark_ml(spark):
    rng, pages = np.random.default_rng(1), []
    for page_id in range(60):
        suffixes = rng.choice(list("abcdefghij"), 5000 if page_id == 0 else 3 * page_id)
        pages.append(
            (
                f"{page_id:02}",
                " ".join("xyz"[page_id % 3] + suffix for suffix in suffixes),
            )
        )
    corpus = TfidfModel.fit(spark.createDataFrame(pages, "doc_id string, body string"))
    model = LDA(
        featuresCol="counts",
        k=3,
        maxIter=4,
        subsamplingRate=1.0,
        learningOffset=1.0,
        docConcentration=[1.0],
        optimizeDocConcentration=False,
        topicConcentration=0.2,
        seed=0,
    ).fit(corpus.counts)
    expected = [row[1] for row in rows(model.transform(corpus.counts).drop("counts"))]
    actual = [
        row[2] for row in rows(topics.compute_page_topics(corpus, n_topics=3, steps=4))
    ]
    np.testing.assert_allclose(actual, np.ravel(expected), atol=0.005)
