"""Category profiles built from page vectors: centroids, keywords, similarity and outliers."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from lexivote.functions.scalars import (
    COSINE_DECIMALS,
    SCORE_DECIMALS,
    STATISTIC_DECIMALS,
    rounded_sort_key,
)
from lexivote.functions.sparse import SparseRows
from lexivote.operators.categories import (
    category_sizes,
    deduplicate_page_links,
    category_size_aggregates,
)
from lexivote.operators.dictionary import with_words
from lexivote.operators.sums import category_sums
from lexivote.operators.vectors import (
    VECTOR_COLUMNS,
    directions,
    pack_vectors,
    explode_vectors,
)
from lexivote.plans.joins import (
    HotKeys,
    salt_bucket_count,
    skew_join,
    with_group_totals,
)
from lexivote.plans.lineage import materialize, store
from lexivote.plans.partitions import plan_task_count
from lexivote.plans.ranking import top_n_per_group
from lexivote.search.blocks import hash_bucket
from lexivote.search.corpus import match_within
from lexivote.search.matches import match_texts
from lexivote.search.spec import SearchSpec

# Smaller categories are too noisy to compare or to learn from.
MIN_CATEGORY_SIZE = 5
# Each link fans out into a full vector, so pages with many links are salted at a low threshold.
LINKS_PER_SALT_BUCKET = 50
# A category whose members have more vector entries than this is split across several tasks.
ENTRIES_PER_PIECE = 500_000

_MEMBER_COLUMNS = ("category", "n_members", "doc_id")
_FIT_TERM_COLUMNS = ("dot", "own_square", "square_lost", "square")


@dataclass(frozen=True)
class LabelledPages:
    """Page vectors together with their category links.

    Attributes:
        vectors: ``(doc_id, positions, weights)``.
        links: ``(doc_id, category, copies)``, one materialized row per distinct link.
        hot: the pages with enough links to require salted joins.
    """

    vectors: DataFrame
    links: DataFrame
    hot: HotKeys

    @classmethod
    def of(
        cls, vectors: DataFrame, links: DataFrame, ids: DataFrame | None = None
    ) -> LabelledPages:
        """Match valid links with vectors, dropping links to pages without a vector.

        ``ids`` may be a table with the same ``doc_id`` values that is cheaper to read.
        """
        hot_keys = HotKeys.of(links, "doc_id", LINKS_PER_SALT_BUCKET)
        distinct_links = deduplicate_page_links(
            links, vectors if ids is None else ids, hot_keys
        )
        return cls(vectors, materialize(distinct_links), hot_keys)

    @cached_property
    def members(self) -> DataFrame:
        """The links with their category's ``n_members`` and ``n_links`` (including duplicates)."""
        if "n_members" in self.links.columns:
            return self.links
        return materialize(
            with_group_totals(self.links, "category", **category_size_aggregates())
        )

    def at_least(self, size: int, by: str = "n_members") -> LabelledPages:
        """Keep only the categories whose ``by`` column is at least ``size``."""
        return replace(self, links=self.members.where(col(by) >= size))

    def entries(self) -> DataFrame:
        """Join each row of ``members`` with every ``(pos, weight)`` entry of its page."""
        return explode_vectors(self.hot.join(self.members, self.vectors))

    def sums(self, multiplier: Column) -> DataFrame:
        """Compute :func:`~lexivote.operators.sums.category_sums`, weighted by ``multiplier``."""
        return category_sums(
            self.links.withColumn("times", multiplier), self.vectors, self.hot
        )


def labelled_entries(vectors: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(doc_id, category, pos, weight)``, repeating a page's entries for each link."""
    # The row id distinguishes duplicate links so that they can be salted.
    links_with_id = materialize(links.withColumn("row", monotonically_increasing_id()))
    joined = skew_join(
        links_with_id, vectors, "doc_id", rows_per_piece=LINKS_PER_SALT_BUCKET
    )
    return explode_vectors(joined.drop("row"))


def centroids(labelled: LabelledPages, positions: DataFrame | None = None) -> DataFrame:
    """Compute each category's mean vector, optionally restricted to ``positions``.

    Returns ``(category, pos, weight, n_pages, n_links)``. A page that lacks a word counts as 0 and
    a page linked twice counts twice. ``n_pages`` is the number of distinct pages with the word.
    Category sizes are joined after aggregation rather than to every link.
    """
    entries = explode_vectors(labelled.hot.join(labelled.links, labelled.vectors))
    if positions is not None:
        entries = entries.join(broadcast(positions), "pos")
    sums = entries.groupBy("category", "pos").agg(
        F.sum(col("copies") * col("weight")).alias("weight"),
        count("*").alias("n_pages"),
    )
    sums_with_sizes = sums.join(
        category_sizes(labelled.links).drop("n_members"), "category"
    )
    return sums_with_sizes.withColumn("weight", col("weight") / col("n_links"))


def centroid_vectors(labelled: LabelledPages) -> DataFrame:
    """Return each category's mean vector as ``(category, positions, weights)``."""
    means = transform("weights", lambda weight: weight / col("size")).alias("weights")
    return labelled.sums(col("copies")).select("category", "positions", means)


def nearest_centroids(
    query_vectors: DataFrame, labelled: LabelledPages, k: int = 10
) -> DataFrame:
    """Find the top ``k`` categories for each query by positive dot product with their centroids.

    Returns ``(query_id, category, score, rank)``. Only the words used by the queries are averaged;
    their number is bounded by the dictionary size.
    """
    query_vectors = materialize(query_vectors)
    query_positions = query_vectors.select(explode("positions").alias("pos")).distinct()
    means = pack_vectors(centroids(labelled, query_positions), "category")
    return match_texts(query_vectors, means, SearchSpec("query_id", "category", k))


def top_keywords(entries: DataFrame, key: str, n: int = 10) -> DataFrame:
    """Keep the ``n`` words with the highest positive ``weight`` per key and add their ``rank``."""
    order = [rounded_sort_key("weight", SCORE_DECIMALS).desc(), "word"]
    return top_n_per_group(entries.where(col("weight") > 0), [key], order, n)


def similar_categories(labelled: LabelledPages, k: int = 5) -> DataFrame:
    """Return ``(category, rank, other_category, cosine)`` for the ``k`` most similar centroids."""
    unit_centroids = store(directions(centroid_vectors(labelled)))
    spec = SearchSpec("category", "other_category", k, COSINE_DECIMALS, skip_self=True)
    matches = match_within(
        unit_centroids.withColumnRenamed("category", "other_category"), spec
    )
    return matches.select(
        "category", "rank", "other_category", col("score").alias("cosine")
    )


def top_chi_square_words(
    labelled: LabelledPages,
    dictionary: DataFrame,
    n: int = 10,
    min_size: int = MIN_CATEGORY_SIZE,
) -> DataFrame:
    """Return each category's most distinctive words as ``(category, rank, word, n_pages, chi2)``.

    Chi-square compares a word's presence on the category's pages with its presence on all linked
    pages. Only words that are overrepresented in the category qualify.
    """
    linked_ids = labelled.members.select("doc_id").distinct()
    positions = labelled.vectors.join(linked_ids, "doc_id").select(
        explode("positions").alias("pos")
    )
    doc_freqs = with_words(
        positions.groupBy("pos").agg(count("*").alias("df")), dictionary
    )
    by_category_word = (
        labelled.at_least(min_size).entries().groupBy("category", "n_members", "pos")
    )

    total = lit(float(linked_ids.count()))
    observed, size, df = (
        col(name).cast("double") for name in ("n_pages", "n_members", "df")
    )
    excess = observed * total - size * df
    scored = (
        by_category_word.agg(count("*").alias("n_pages"))
        .join(broadcast(doc_freqs), "pos")
        .where(excess > 0)
        .withColumn(
            "chi2",
            total * excess * excess / (size * (total - size) * df * (total - df)),
        )
    )
    order = [rounded_sort_key("chi2", STATISTIC_DECIMALS).desc(), "word"]
    top_words = top_n_per_group(scored, ["category"], order, n)
    return top_words.select("category", "rank", "word", "n_pages", "chi2")


def _compute_fit_terms(members: pa.Table, given: pa.Table) -> pa.Table:
    """Compute the terms of each member's leave-one-out cosine with its category's vector sum.

    ``given`` holds precomputed sums for categories split across buckets. The other categories are
    summed locally.
    """
    categories = pc.unique(members["category"])
    given = given.filter(pc.is_in(given["category"], categories))
    pages = SparseRows.of(members)
    sums = SparseRows.of(given)
    page_codes, sum_codes = (
        pc.index_in(table["category"], categories).to_numpy().astype(np.int64)
        for table in (members, given)
    )
    keys = (
        page_codes[pages.rows] << 32 | pages.positions,
        sum_codes[sums.rows] << 32 | sums.positions,
    )
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    local_weights = np.where(
        np.isin(page_codes, sum_codes)[pages.rows], 0, pages.weights
    )
    totals = np.bincount(inverse, np.append(local_weights, sums.weights))
    entry_totals = totals[inverse[: len(pages.weights)]]
    leave_one_out = entry_totals - pages.weights
    factors = leave_one_out, pages.weights, entry_totals + leave_one_out
    terms = [
        np.bincount(pages.rows, pages.weights * factor, pages.n_rows)
        for factor in factors
    ]
    terms.append(np.bincount(unique_keys >> 32, totals**2, len(categories))[page_codes])
    columns = [
        *members.select(_MEMBER_COLUMNS).columns,
        *(term.astype(np.float64) for term in terms),
    ]
    return pa.table(columns, [*_MEMBER_COLUMNS, *_FIT_TERM_COLUMNS])


def _with_fit_terms(labelled: LabelledPages) -> DataFrame:
    """Compute each member's fit terms, hashing whole vectors into balanced buckets by category.

    A large category is salted across consecutive buckets.
    """
    lengths = labelled.vectors.select("doc_id", F.size("positions").alias("load"))
    loads = materialize(
        labelled.hot.join(labelled.members.select(*_MEMBER_COLUMNS), lengths)
    )
    n_buckets = plan_task_count(loads, loads.agg(F.sum("load")).first()[0] or 0)
    n_salts = salt_bucket_count("total_load", ENTRIES_PER_PIECE).alias("pieces")
    with_totals = with_group_totals(loads, "category", total_load=F.sum("load"))
    members = materialize(with_totals.select(*_MEMBER_COLUMNS, n_salts))
    n_salts = greatest(least("pieces", lit(n_buckets)), lit(1))

    def group_by_bucket(df: DataFrame, salt: Column, *extra_cols: str) -> GroupedData:
        bucket = (
            (hash_bucket("category", n_buckets) + col("piece")) % n_buckets
        ).alias("lot")
        bucketed = df.withColumn("piece", salt).select(
            bucket, *extra_cols, *VECTOR_COLUMNS
        )
        return bucketed.repartition(n_buckets, "lot").groupBy("lot")

    skewed_entries = explode_vectors(
        labelled.hot.join(members.where(n_salts > 1), labelled.vectors)
    )
    word_sums = skewed_entries.groupBy("category", "pieces", "pos").agg(
        F.sum("weight").alias("weight")
    )
    sums = pack_vectors(
        word_sums.withColumn("split", struct("category", "pieces")), "split"
    )
    sums = materialize(sums.select("split.*", *VECTOR_COLUMNS))
    page_groups = group_by_bucket(
        labelled.hot.join(members, labelled.vectors),
        hash_bucket("doc_id", n_salts),
        *_MEMBER_COLUMNS,
    )
    sum_groups = group_by_bucket(
        sums, explode(sequence(lit(0), n_salts - 1)), "category"
    )
    template = members.select(
        *_MEMBER_COLUMNS, *(lit(0.0).alias(name) for name in _FIT_TERM_COLUMNS)
    )
    return page_groups.cogroup(sum_groups).applyInArrow(
        _compute_fit_terms, template.schema.toNullable()
    )


def find_outlier_pages(labelled: LabelledPages, n: int = 3) -> DataFrame:
    """Find the ``n`` members of each category that are least similar to the others.

    Returns ``(category, rank, doc_id, fit, n_members)``, where ``fit`` is a member's cosine with
    the mean of the other members. That mean has the same direction as the category's sum minus the
    member, so no pairwise comparison is needed.
    """
    norm_product = sqrt(col("own_square") * (col("square") - col("square_lost")))
    cosine = when(col("dot") > 0, least(try_divide("dot", norm_product), lit(1.0)))
    fit = F.round(cosine.otherwise(0.0), COSINE_DECIMALS)
    scored = _with_fit_terms(labelled).withColumn("fit", fit)
    outliers = top_n_per_group(scored, ["category"], ["fit", "doc_id"], n)
    return outliers.select("category", "rank", "doc_id", "fit", "n_members")
