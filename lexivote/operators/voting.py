"""Text classification by k-nearest-neighbour voting over page-category links.

The neighbours of a text are *links*, not pages: a page with ten categories can supply all ten
neighbours, and a duplicate link votes twice. Links of pages that share no word with the text
score 0 and pad the result up to ``k``.

Each page vector is scored once, without its links. Only the top pages are then joined to links.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, count, desc, explode

from lexivote.functions.scalars import COSINE_DECIMALS, SCORE_DECIMALS
from lexivote.operators.tfidf import TfidfModel, Vectorizer
from lexivote.operators.vectors import VECTOR_COLUMNS, normalize_vectors
from lexivote.plans.joins import (
    broadcast_if_small,
    can_broadcast,
    semi_join_wide_table,
    measure_size,
    skew_join,
    filter_by_keys,
)
from lexivote.plans.lineage import keeping_only_result, materialize, create_scratch_dir
from lexivote.plans.partitions import repartition_if_large
from lexivote.plans.ranking import rank_per_group, top_n_per_group
from lexivote.search.blocks import broadcast_matches, count_vectors_and_entries
from lexivote.search.cells import match_approximate
from lexivote.search.matches import fit_broadcast, match_query_log, match_texts
from lexivote.search.refresh import merge_matches
from lexivote.search.shortlists import build_shortlists
from lexivote.search.spec import SearchSpec
from lexivote.sources.sinks import write_with_bloom_filter

N_NEIGHBOURS = 10
# Over-fetch by this many when searching all pages, in case some top matches have no link.
EXTRA_CANDIDATE_PAGES = 10


def top_links_per_page(links: DataFrame, k: int) -> DataFrame:
    """Return each page's first ``k`` links. Ties break by category, so later links never vote."""
    return top_n_per_group(links, ["doc_id"], ["category"], k).select(
        "doc_id", "category"
    )


def _collect_top_categories(links: DataFrame, k: int) -> DataFrame:
    return (
        top_links_per_page(links, k)
        .groupBy("doc_id")
        .agg(collect_list("category").alias("_ballots"))
    )


def tally_votes(neighbours: DataFrame, key: str) -> DataFrame:
    """Return ``(key, category, votes, best_rank, best_score, rank)``, ranked by votes, then best rank."""
    votes = neighbours.groupBy(key, "category").agg(
        count("*").alias("votes"),
        F.min("rank").alias("best_rank"),
        F.max("score").alias("best_score"),
    )
    return rank_per_group(votes, [key], [desc("votes"), "best_rank"])


def select_winners(votes: DataFrame, key: str) -> DataFrame:
    """Return ``(key, category, votes, best_score)`` for the top-ranked category of each key."""
    return votes.where(col("rank") == 1).select(key, "category", "votes", "best_score")


@dataclass(frozen=True)
class Classifier:
    """A k-nearest-neighbour text classifier.

    Attributes:
        vectorizer: converts texts to vectors.
        pages: the page vectors of the corpus.
        links: the valid ``(doc_id, category)`` links of the corpus.
        k: the number of links that vote.
        cosine: use cosine similarity. The plain dot product favours very short pages.
        all_linked: whether the pages are materialized and each is known to have a link.
        shortlists: the highest-weighted linked pages per word, set by :meth:`prepared`.
    """

    vectorizer: Vectorizer
    pages: DataFrame
    links: DataFrame
    k: int = N_NEIGHBOURS
    cosine: bool = False
    all_linked: bool = False
    shortlists: DataFrame | None = None

    @classmethod
    def train(
        cls,
        model: TfidfModel,
        links: DataFrame,
        k: int = N_NEIGHBOURS,
        cosine: bool = False,
    ) -> Classifier:
        """Build a classifier from a fitted TF-IDF model and valid category links."""
        return cls(model.vectorizer, model.vectors(), links, k, cosine)

    @property
    def voters(self) -> DataFrame:
        """The vectors of the pages that have at least one link."""
        if self.all_linked:
            return self.pages
        return semi_join_wide_table(
            self.pages, self.links.select("doc_id").distinct(), "doc_id"
        )

    def materialized(self) -> Classifier:
        """Return this classifier with its linked pages materialized for reuse."""
        if self.all_linked:
            return self
        return replace(self, pages=materialize(self.voters), all_linked=True)

    def prepared(self) -> Classifier:
        """Return a copy optimized for many small batches, with shortlists and tables sorted by id."""
        scratch_dir = create_scratch_dir(self.pages.sparkSession)
        pages, links = (
            write_with_bloom_filter(
                df.sortWithinPartitions("doc_id"), f"{scratch_dir}/{name}", "doc_id"
            )
            for name, df in {
                "pages": self.voters,
                "links": top_links_per_page(self.links, self.k),
            }.items()
        )
        shortlists = materialize(
            build_shortlists(self._scaled(pages), self._search("query_id"))
        )
        return replace(
            self, pages=pages, links=links, all_linked=True, shortlists=shortlists
        )

    def _search(self, key: str, skip_self: bool = False) -> SearchSpec:
        decimals = COSINE_DECIMALS if self.cosine else SCORE_DECIMALS
        return SearchSpec(
            key, k=self.k, decimals=decimals, positive_only=False, skip_self=skip_self
        )

    def _scaled(self, vectors: DataFrame) -> DataFrame:
        return normalize_vectors(vectors) if self.cosine else vectors

    def _with_ballots(self, top_pages: DataFrame, use_broadcast: bool) -> DataFrame:
        """Join materialized matches to their categories. Broadcasting avoids shuffling other links."""
        if not use_broadcast:
            return skew_join(
                top_pages, _collect_top_categories(self.links, self.k), "doc_id"
            )
        if self.shortlists is None:
            matched_links = self.links.join(
                broadcast(top_pages.select("doc_id")), "doc_id", "left_semi"
            )
        else:
            matched_links = filter_by_keys(self.links, top_pages, "doc_id")
        return _collect_top_categories(matched_links, self.k).join(
            broadcast(top_pages), "doc_id"
        )

    def seat(self, matches: DataFrame, key: str) -> DataFrame:
        """Expand page matches into the top ``k`` links per key, ordered by page rank and category.

        A page's categories are joined as one array and exploded only in tasks sized for the fan-out.
        """
        top_pages = materialize(matches.withColumnRenamed("rank", "page_rank"))
        n_matches, n_bytes = measure_size(top_pages)
        with_categories = self._with_ballots(
            top_pages, can_broadcast(n_matches, n_bytes)
        )
        repartitioned = repartition_if_large(with_categories, n_matches * self.k, key)
        links = repartitioned.withColumn("category", explode("_ballots")).drop(
            "_ballots"
        )
        top_links = top_n_per_group(links, [key], ["page_rank", "category"], self.k)
        return top_links.select(key, "rank", "doc_id", "category", "score")

    def _seat_few(self, queries: DataFrame, n_queries: int, key: str) -> DataFrame:
        """Broadcast a small batch against all pages, since filtering to linked ones would shuffle.

        Only queries whose top pages have too few links are retried, against the linked pages.
        """
        spec = self._search(key)
        if self.all_linked:
            return self.seat(
                broadcast_matches(queries, self._scaled(self.pages), spec), key
            )
        overfetch_spec = replace(spec, k=self.k + EXTRA_CANDIDATE_PAGES)
        matches = broadcast_matches(queries, self._scaled(self.pages), overfetch_spec)
        top_links = materialize(self.seat(matches, key))
        complete_keys = top_links.where(col("rank") == self.k).select(key)
        if complete_keys.count() == n_queries:
            return top_links
        retry_queries = queries.join(complete_keys, key, "left_anti")
        retry_matches = broadcast_matches(
            retry_queries, self._scaled(self.voters), spec
        )
        return top_links.join(complete_keys, key, "left_semi").unionByName(
            self.seat(retry_matches, key)
        )

    def vector_neighbours(self, queries: DataFrame, key: str = "query_id") -> DataFrame:
        """Return each query vector's nearest links as ``(key, rank, doc_id, category, score)``.

        A small batch is broadcast. A large one uses the shortlists, falling back to a tiled search.
        """
        queries = materialize(self._scaled(queries))
        n_queries, n_entries = count_vectors_and_entries(queries)
        if self.shortlists is None and fit_broadcast(n_queries, n_entries):
            return self._seat_few(queries, n_queries, key)
        linked_pages = self._scaled(self.materialized().pages)
        matches = match_query_log(
            queries, linked_pages, self._search(key), shortlists=self.shortlists
        )
        return self.seat(matches, key)

    def best_voters(
        self, queries: DataFrame, n_extra: int = 0, key: str = "query_id"
    ) -> DataFrame:
        """Return each query's top ``k + n_extra`` linked pages as ``(key, rank, doc_id, score)``."""
        spec = replace(self._search(key), k=self.k + n_extra)
        matches = match_texts(self._scaled(queries), self._scaled(self.voters), spec)
        return matches.select(key, "rank", "doc_id", "score")

    def refresh_voters(
        self,
        previous_matches: DataFrame,
        queries: DataFrame,
        changed: DataFrame,
        n_extra: int = 0,
        key: str = "query_id",
    ) -> DataFrame:
        """Incrementally update stored :meth:`best_voters` results to match this classifier exactly.

        ``changed`` is a stored table with the id of each page that has since been upserted or
        deleted, or gained its first link or lost its last. The stored ``queries`` are scored against
        those pages only. A query is recomputed only if fewer than ``k`` guaranteed matches remain.
        """
        changed_ids = broadcast_if_small(changed.select("doc_id"))
        pages, links = (
            df.join(changed_ids, "doc_id", "left_semi")
            for df in (self.pages, self.links)
        )
        new_matches = replace(self, pages=pages, links=links).best_voters(
            queries, n_extra, key
        )
        spec = replace(self._search(key), k=self.k + n_extra)
        merged = materialize(
            merge_matches(previous_matches, new_matches, changed, spec, self.k)
        )
        unresolved = queries.join(merged.where(col("rank") == 1), key, "left_anti")
        if unresolved.isEmpty():
            return merged
        return merged.unionByName(self.best_voters(unresolved, n_extra, key))

    def page_neighbours(self, vectors: DataFrame, recall: float = 1.0) -> DataFrame:
        """Return the nearest links for materialized page vectors, keyed by ``page_id``.

        A page's own links are excluded. With ``recall`` below 1, a page is compared only to linked
        pages in nearby cells, which contain about that fraction of its true nearest neighbours.
        """
        queries = self._scaled(
            vectors.select(col("doc_id").alias("page_id"), *VECTOR_COLUMNS)
        )
        spec = self._search("page_id", skip_self=True)
        return self.seat(
            match_approximate(queries, self._scaled(self.voters), spec, recall),
            "page_id",
        )

    @keeping_only_result
    def own_neighbours(self, recall: float = 1.0) -> DataFrame:
        """Return :meth:`page_neighbours` for all linked pages. An exact self-join costs half as much."""
        linked_pages = self._scaled(self.materialized().pages)
        spec = self._search("page_id", skip_self=True)
        return self.seat(match_approximate(None, linked_pages, spec, recall), "page_id")

    def neighbours(
        self, texts: DataFrame, key: str = "query_id", text: str = "query_text"
    ) -> DataFrame:
        """Return the nearest links for each text. Texts without a dictionary word produce no rows."""
        return self.vector_neighbours(self.vectorizer.vectorize(texts, key, text), key)

    def categorize(
        self, texts: DataFrame, key: str = "query_id", text: str = "query_text"
    ) -> DataFrame:
        """Rank categories for each text by applying :func:`tally_votes` to its neighbours."""
        return tally_votes(self.neighbours(texts, key, text), key)

    def predict(
        self, texts: DataFrame, key: str = "query_id", text: str = "query_text"
    ) -> DataFrame:
        """Return exactly one row per text: its top category, or a null category with 0 votes."""
        predictions = select_winners(self.categorize(texts, key, text), key)
        return texts.select(key).join(predictions, key, "left").fillna({"votes": 0})
