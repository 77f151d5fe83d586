"""Compare query results with plain Python reference implementations that use no SQL."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from lexivote.queries.catalogue import all_queries
from tests.checks import dense_corpus, rows


def rank_by_score(
    scores: dict, decimals: int = 12, n: int | None = None
) -> list[tuple]:
    """Return ``(rank, name, score)`` tuples ordered by descending rounded score, then by name."""
    names = sorted(scores, key=lambda name: (-round(scores[name], decimals), name))[:n]
    return [(rank, name, scores[name]) for rank, name in enumerate(names, 1)]


def roughly(value):
    return pytest.approx(value) if isinstance(value, float) else value


def filter_positive(scores: dict) -> dict:
    return {name: score for name, score in scores.items() if score > 0}


def unit(vector: np.ndarray) -> np.ndarray:
    return vector / (np.linalg.norm(vector) or 1)


def tally_votes(neighbours: list[tuple]) -> list[tuple]:
    """Return ``(category, votes, rank)`` tuples, breaking ties by first occurrence."""
    counts = Counter(category for _, category, _ in neighbours).most_common()
    return [(category, votes, rank) for rank, (category, votes) in enumerate(counts, 1)]


def pool_adjacent_violators(levels: list[tuple[int, int]]) -> list[float]:
    """Pool adjacent ``(n_pages, n_hits)`` levels until their hit rates are non-decreasing."""
    pools: list[np.ndarray] = []
    for n_pages, n_hits in levels:
        pools.append(np.array([n_pages, n_hits, 1]))
        while (
            len(pools) > 1 and pools[-2][1] / pools[-2][0] > pools[-1][1] / pools[-1][0]
        ):
            pools.append(pools.pop() + pools.pop())
    return [
        n_hits / n_pages for n_pages, n_hits, n_levels in pools for _ in range(n_levels)
    ]


class ReferenceQueries:
    """Each public method computes the expected rows for the query of the same name."""

    def __init__(self, data_dir: str) -> None:
        def read_rows(name: str) -> list[dict]:
            return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

        self.corpus = corpus = dense_corpus(data_dir)
        self.idf = np.log(
            corpus.n_lines / np.array([corpus.df[word] for word in corpus.words])
        )
        self.counts = {
            doc_id: self._count(corpus.counts[doc_id]) for doc_id in corpus.ids
        }
        self.pages = {
            doc_id: self._weigh(counts) for doc_id, counts in self.counts.items()
        }
        self.units = {doc_id: unit(vector) for doc_id, vector in self.pages.items()}
        pairs = (
            (link["doc_id"], link["category"]) for link in read_rows("category_links")
        )
        self.links = sorted(
            link for link in pairs if all(link) and link[0] in self.pages
        )
        self.held = {
            i: {c for doc_id, c in self.links if doc_id == i} for i, _ in self.links
        }
        self.members = {
            c: {i for i, name in self.links if name == c} for _, c in self.links
        }
        self.classes = {
            name: pages for name, pages in self.members.items() if len(pages) >= 5
        }
        self.text_counts = self._known(read_rows("query_texts"), "query_id")
        self.texts = {
            key: self._weigh(counts) for key, counts in self.text_counts.items()
        }
        self.request_counts = self._known(read_rows("query_requests"), "request_id")

    def _count(self, word_counts: Counter) -> np.ndarray:
        return np.array([word_counts[word] for word in self.corpus.words])

    def _weigh(self, counts: np.ndarray) -> np.ndarray:
        return counts / counts.sum() * self.idf

    def _known(self, texts: list[dict], id_col: str) -> dict:
        tokens_by_id = {
            row[id_col]: re.findall("[A-Za-z]+", row["query_text"] or "")
            for row in texts
        }
        counts_by_id = {
            key: self._count(Counter(map(str.lower, tokens)))
            for key, tokens in tokens_by_id.items()
        }
        return {key: counts for key, counts in counts_by_id.items() if counts.any()}

    def _seats(self, vector, links=None, k=10, cosine=False) -> list[tuple]:
        pages, vector = (self.units, unit(vector)) if cosine else (self.pages, vector)
        scored = [
            (i, c, pages[i] @ vector)
            for i, c in (self.links if links is None else links)
        ]
        return sorted(scored, key=lambda row: -round(row[2], 9 if cosine else 12))[:k]

    def _closest(self, vector, n=10, but=None) -> list[tuple]:
        cosines = {i: page @ unit(vector) for i, page in self.units.items() if i != but}
        return rank_by_score(filter_positive(cosines), 9, n)

    def _left_out(self, k=10) -> dict[str, list[tuple]]:
        train_links = {
            i: [link for link in self.links if link[0] != i] for i in self.held
        }
        return {
            i: tally_votes(self._seats(self.pages[i], train_links[i], k))
            for i in self.held
        }

    def word_counts_sorted(self):
        return [
            (word, count, rank)
            for rank, word, count in rank_by_score(self.corpus.totals)
        ]

    def dictionary_encode(self):
        return [
            (i, pos, counts[pos])
            for i, counts in self.counts.items()
            for pos in counts.nonzero()[0]
        ]

    def page_position_lists(self):
        for doc_id, counts in self.counts.items():
            yield doc_id, np.repeat(
                np.arange(len(counts)), counts
            ).tolist(), counts.sum()

    def query_top_term(self):
        for key, counts in self.text_counts.items():
            yield key, self.corpus.words[counts.argmax()], counts.argmax(), counts.max()

    def labelled_vectors(self):
        for doc_id, category in self.links:
            for pos in self.counts[doc_id].nonzero()[0]:
                yield doc_id, category, pos, self.pages[doc_id][pos]

    def query_page_scores(self):
        for doc_id, n_links in Counter(doc_id for doc_id, _ in self.links).items():
            scores = {
                key: text @ self.pages[doc_id] for key, text in self.texts.items()
            }
            yield from (
                (key, doc_id, score, n_links)
                for key, score in filter_positive(scores).items()
            )

    def largest_categories(self):
        return rank_by_score(Counter(category for _, category in self.links), n=5)

    def knn_cosine_categorize(self):
        for key, text in self.texts.items():
            neighbours = self._seats(text, cosine=True)
            for category, votes, rank in tally_votes(neighbours):
                yield key, category, votes, max(
                    s for _, c, s in neighbours if c == category
                ), rank

    def knn_weighted_page_vote(self):
        for key, text in self.texts.items():
            category_scores = defaultdict(list)
            for _, i, score in rank_by_score(
                filter_positive({i: self.pages[i] @ text for i in self.held}), n=10
            ):
                for category in self.held[i]:
                    category_scores[category].append(score)
            for rank, category, total in rank_by_score(
                {c: sum(scores) for c, scores in category_scores.items()}
            ):
                yield key, category, len(category_scores[category]), total, rank

    def knn_specific_categorize(self):
        specific_links = [
            link
            for link in self.links
            if 5 * len(self.members[link[1]]) <= len(self.held)
        ]
        for key, text in self.texts.items():
            yield from (
                (key, *vote) for vote in tally_votes(self._seats(text, specific_links))
            )

    def knn_top_term_categorize(self):
        for key, word, pos, _ in self.query_top_term():
            term_vector = self.idf * (np.arange(len(self.idf)) == pos)
            yield from (
                (key, c, word, votes, rank)
                for c, votes, rank in tally_votes(self._seats(term_vector))
            )

    def prediction_explanation(self):
        for key, text in self.texts.items():
            neighbours = self._seats(text)
            predicted = tally_votes(neighbours)[0][0]
            contributions = text * sum(
                self.pages[i] for i, category, _ in neighbours if category == predicted
            )
            for rank, word, contribution in rank_by_score(
                filter_positive(dict(zip(self.corpus.words, contributions)))
            ):
                yield key, word, predicted, contribution, rank

    def voter_influence(self):
        n_requests, n_votes = Counter(), Counter()
        for counts in self.request_counts.values():
            neighbour_ids = [
                doc_id for doc_id, _, _ in self._seats(self._weigh(counts))
            ]
            n_votes.update(neighbour_ids)
            n_requests.update(set(neighbour_ids))
        return [(doc_id, n_requests[doc_id], n_votes[doc_id]) for doc_id in n_votes]

    def feedback_search(self):
        for key, text in self.texts.items():
            expanded_query = unit(text)
            for _ in range(3):
                top_vectors = [
                    self.units[doc_id]
                    for _, doc_id, _ in self._closest(expanded_query, 5)
                ]
                expanded_query = unit(text) + 0.75 * sum(top_vectors) / max(
                    len(top_vectors), 1
                )
            yield from ((key, *match) for match in self._closest(expanded_query))

    def categorize_unlabelled_pages(self):
        for doc_id in self.pages.keys() - self.held.keys():
            yield from (
                (doc_id, *vote) for vote in tally_votes(self._seats(self.pages[doc_id]))
            )

    def suggest_missing_categories(self):
        for doc_id, labels in self.held.items():
            neighbours = self._closest(self.pages[doc_id], but=doc_id)
            for category in self.members.keys() - labels:
                cosines = [
                    cosine for _, i, cosine in neighbours if i in self.members[category]
                ]
                if len(cosines) >= 5:
                    yield doc_id, category, len(cosines), np.mean(cosines)

    def category_propagation(self):
        categories = sorted(self.members)
        scores = {
            i: np.isin(categories, list(labels)) / len(labels)
            for i, labels in self.held.items()
        }
        knn_graph = {
            i: self._closest(self.pages[i], but=i)
            for i in self.pages
            if i not in self.held
        }
        zeros = np.zeros(len(categories))
        for _ in range(10):
            scores |= {
                doc_id: np.average(
                    [scores.get(n[1], zeros) for n in neighbours],
                    0,
                    [n[2] for n in neighbours],
                )
                for doc_id, neighbours in knn_graph.items()
                if neighbours
            }
        for doc_id in knn_graph:
            category_scores = filter_positive(
                dict(zip(categories, scores.get(doc_id, zeros)))
            )
            yield from ((doc_id, *row) for row in rank_by_score(category_scores, 9, 3))

    def knn_accuracy_by_k(self):
        for k in (1, 3, 5, 10, 20):
            hit_flags = [
                [c in self.held[i] for c, _, _ in tally]
                for i, tally in self._left_out(k).items()
            ]
            n_hits = sum(flags[0] for flags in hit_flags)
            yield k, len(hit_flags), n_hits, sum(map(any, hit_flags)), n_hits / len(
                hit_flags
            )

    def category_precision_recall(self):
        tallies = self._left_out()
        for category, actual in self.members.items():
            predicted = {
                i
                for i, tally in tallies.items()
                if category in (vote[0] for vote in tally)
            }
            n_correct = len(actual & predicted)
            precision = n_correct / len(predicted) if predicted else None
            yield category, len(actual), len(
                predicted
            ), n_correct, precision, n_correct / len(actual)

    def category_confusions(self):
        predictions = {
            doc_id: tally[0][0] for doc_id, tally in self._left_out().items()
        }
        misclassified = {
            i: predicted
            for i, predicted in predictions.items()
            if predicted not in self.held[i]
        }
        pair_counts = Counter(
            (category, misclassified[i])
            for i in misclassified
            for category in self.held[i]
        )
        return [(*pair, n_pages) for pair, n_pages in pair_counts.items()]

    def vote_confidence_calibration(self):
        hits = defaultdict(list)
        for doc_id, ((predicted, votes, _), *_) in self._left_out().items():
            hits[votes].append(predicted in self.held[doc_id])
        levels = [(votes, len(hits[votes]), sum(hits[votes])) for votes in sorted(hits)]
        rates = pool_adjacent_violators([level[1:] for level in levels])
        return [(*level, rate) for level, rate in zip(levels, rates)]

    def category_word_association(self):
        total = len(self.held)
        doc_freq = sum(self.counts[i] > 0 for i in self.held)
        for category, pages in self.classes.items():
            size, category_doc_freq = len(pages), sum(self.counts[i] > 0 for i in pages)
            chi2 = {
                word: total
                * (a * total - size * d) ** 2
                / size
                / (total - size)
                / d
                / (total - d)
                for word, a, d in zip(self.corpus.words, category_doc_freq, doc_freq)
                if a * total > size * d
            }
            for rank, word, value in rank_by_score(chi2, 6, 10):
                yield category, rank, word, category_doc_freq[
                    self.corpus.pos[word]
                ], value

    def category_misfit_pages(self):
        for category, pages in self.classes.items():
            leave_one_out_centroids = {
                i: unit(sum(self.pages[other] for other in pages - {i})) for i in pages
            }
            outlier_scores = {
                i: -round(self.units[i] @ leave_one_out_centroids[i], 9) for i in pages
            }
            yield from (
                (category, r, i, -score, len(pages))
                for r, i, score in rank_by_score(outlier_scores, 9, 3)
            )

    def naive_bayes_categorize(self):
        n_members = sum(map(len, self.classes.values()))
        for key, counts in self.text_counts.items():
            scores = {}
            for category, pages in self.classes.items():
                smoothed = 1 + sum(self.counts[doc_id] for doc_id in pages)
                log_prior = math.log(len(pages) / n_members)
                scores[category] = log_prior + counts @ np.log(
                    smoothed / smoothed.sum()
                )
            yield from ((key, *row) for row in rank_by_score(scores, 6, 3))


QUERY_NAMES = [name for name in vars(ReferenceQueries) if not name.startswith("_")]


@pytest.fixture(scope="module")
def rules(odd_dir):
    return ReferenceQueries(odd_dir)


@pytest.fixture(scope="module")
def results(spark, odd_dir):
    """Run the queries concurrently, since each spends most of its time in query planning."""

    def run_query(name):
        return rows(all_queries()[name](spark, odd_dir))

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in QUERY_NAMES}


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_implementation(rules, results, name):
    expected = sorted(getattr(rules, name)())
    assert expected and results[name].result() == [
        tuple(map(roughly, row)) for row in expected
    ]
