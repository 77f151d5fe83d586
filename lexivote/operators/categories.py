"""Category sizes, overlaps, clusters and hierarchies derived from page links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    greatest,
    isnotnull,
    isnull,
    least,
    size,
    struct,
    when,
)

from lexivote.operators.graph import connected_components
from lexivote.plans.joins import (
    HotKeys,
    broadcast_if_small,
    salt_bucket_count,
    salted_join,
    skew_join,
    with_group_totals,
)
from lexivote.plans.lineage import materialize
from lexivote.plans.ranking import top_n, top_n_per_group

# Number of a page's categories that one task pairs with the page's other categories.
CATEGORIES_PER_SALT_BUCKET = 500


def deduplicate_page_links(
    links: DataFrame, pages: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return ``(doc_id, category, copies)``: each distinct link to ``pages`` and its row count."""
    link_counts = links.groupBy("doc_id", "category").agg(count("*").alias("copies"))
    hot_keys = HotKeys.of(links, "doc_id") if hot_keys is None else hot_keys
    return hot_keys.join(link_counts, pages.select("doc_id"))


def category_size_aggregates() -> dict[str, Column]:
    """Return the distinct and total link count aggregates for :func:`deduplicate_page_links`."""
    return {"n_members": count("*"), "n_links": F.sum("copies")}


def category_sizes(members: DataFrame) -> DataFrame:
    """Aggregate :func:`deduplicate_page_links` output into ``(category, n_members, n_links)``."""
    agg_exprs = (expr.alias(name) for name, expr in category_size_aggregates().items())
    return members.groupBy("category").agg(*agg_exprs)


def largest_categories(members: DataFrame, n: int, by: str = "n_links") -> DataFrame:
    """Return the :func:`category_sizes` of the ``n`` largest categories, with their ``rank``."""
    return top_n(category_sizes(members), [desc(by), "category"], n)


def drop_broad_categories(
    links: DataFrame, pages: DataFrame, share_denominator: int = 5
) -> DataFrame:
    """Drop links to categories containing over ``1 / share_denominator`` of the linked pages."""
    members = materialize(deduplicate_page_links(links, pages))
    n_linked_pages = members.select("doc_id").distinct().count()
    broad_categories = category_sizes(members).where(
        col("n_members") * share_denominator > n_linked_pages
    )
    broad_names = broadcast_if_small(materialize(broad_categories.select("category")))
    return links.join(broad_names, "category", "left_anti")


def compute_category_overlaps(
    links: DataFrame, categories_per_piece: int = CATEGORIES_PER_SALT_BUCKET
) -> DataFrame:
    """Return ``(category_a, category_b, n_a, n_b, n_shared, jaccard)`` for pairs sharing 2+ pages.

    A naive self-join would let one page with a million categories produce half a trillion pairs
    that share nothing else. Prefix filtering avoids this: each category excludes its highest-degree
    page (``busiest``), the one with the most categories, from the self-join. Two categories that
    share two pages still match on the lower-degree one, and a single lookup adds back the one
    shared page that may have been excluded.
    """
    members = materialize(
        with_group_totals(links.distinct(), "doc_id", degree=count("*"))
    )
    max_degree_page = F.max(struct("degree", "doc_id"))
    prefix_members = materialize(
        with_group_totals(members, "category", n=count("*"), busiest=max_degree_page)
        .where((col("doc_id") != col("busiest.doc_id")) & (col("degree") > 1))
        .select("doc_id", "degree", "category", "n", "busiest")
    )
    a, b = (
        prefix_members.toDF(
            "doc_id", "degree", f"category_{s}", f"n_{s}", f"busiest_{s}"
        )
        for s in "ab"
    )
    # Of the two excluded pages, only the lower-degree one can belong to both categories.
    excluded_link = when(
        col("busiest_a") <= col("busiest_b"),
        struct("busiest_a.doc_id", col("category_b").alias("category")),
    ).otherwise(struct("busiest_b.doc_id", col("category_a").alias("category")))
    pair_cols = ["category_a", "category_b", "n_a", "n_b"]
    candidate_pairs = (
        salted_join(
            a,
            b,
            ["doc_id", "degree"],
            salt_bucket_count("degree", categories_per_piece),
        )
        .where(col("category_a") < col("category_b"))
        .groupBy(*pair_cols, excluded_link.alias("left_out"))
        .agg(count("*").alias("n_met"))
        .select(*pair_cols, "n_met", "left_out.*")
    )
    n_excluded_shared = col("degree").isNotNull().cast("int")
    n_shared = col("n_shared")
    return (
        candidate_pairs.join(members, ["doc_id", "category"], "left")
        .select(*pair_cols, (col("n_met") + n_excluded_shared).alias("n_shared"))
        .where(n_shared >= 2)
        .withColumn("jaccard", n_shared / (col("n_a") + col("n_b") - n_shared))
    )


def cluster_categories(links: DataFrame, jaccard_denominator: int = 10) -> DataFrame:
    """Cluster categories by overlap and return ``(category, family, family_size)``.

    A family is a connected component of the overlaps with a Jaccard similarity of at least
    ``1 / jaccard_denominator``. It is labelled with its lexicographically smallest category name.
    """
    union_size = col("n_a") + col("n_b") - col("n_shared")
    similar_pairs = compute_category_overlaps(links).where(
        col("n_shared") * jaccard_denominator >= union_size
    )
    components = connected_components(similar_pairs.select("category_a", "category_b"))
    families = materialize(
        links.select("category")
        .distinct()
        .join(components.toDF("category", "first"), "category", "left")
        .select("category", coalesce("first", "category").alias("family"))
    )
    return with_group_totals(families, "family", family_size=count("*"))


def find_parent_categories(
    links: DataFrame, min_overlap_percent: int = 80
) -> DataFrame:
    """Return ``(category, parent, n_shared)`` for each category contained in a broader one.

    A candidate parent has more pages than the child, and shares at least two pages and at least
    ``min_overlap_percent`` percent of the child's pages. The smallest candidate is chosen, with
    ties broken by most shared pages, then by name.
    """
    a, b = (
        struct(col(f"n_{side}").alias("n"), col(f"category_{side}").alias("name"))
        for side in "ab"
    )
    pairs = compute_category_overlaps(links).select(
        least(a, b).alias("own"), greatest(a, b).alias("other"), "*"
    )
    is_contained = 100 * col("n_shared") >= min_overlap_percent * col("own.n")
    contained_pairs = pairs.where((col("own.n") < col("other.n")) & is_contained)
    flattened = contained_pairs.select("own.name", "other.name", "other.n", "n_shared")
    candidates = flattened.toDF("category", "parent", "size", "n_shared")
    parents = top_n_per_group(
        candidates, ["category"], ["size", desc("n_shared"), "parent"], 1
    )
    return parents.select("category", "parent", "n_shared")


def build_category_hierarchy(
    links: DataFrame, min_overlap_percent: int = 80
) -> DataFrame:
    """Return the category hierarchy as ``(category, n_pages, parent, n_shared, depth, path)``.

    Parents come from :func:`find_parent_categories`, and ``path`` runs from the root to the
    category. Paths are built by pointer jumping: each iteration prefixes an incomplete path with
    the path of the ancestor in ``above``, so the iteration count is logarithmic in the depth.
    """
    sizes = links.distinct().groupBy("category").agg(count("*").alias("n_pages"))
    nodes = sizes.join(
        find_parent_categories(links, min_overlap_percent), "category", "left"
    )
    paths = materialize(
        nodes.withColumns({"path": array("category"), "above": col("parent")})
    )
    while not (incomplete := paths.where(isnotnull("above"))).isEmpty():
        ancestors = paths.select("category", "path", "above").toDF(
            "above", "start", "next"
        )
        updates = {"path": concat("start", "path"), "above": col("next")}
        extended = (
            skew_join(incomplete, ancestors, "above")
            .withColumns(updates)
            .drop("start", "next")
        )
        paths = materialize(paths.where(isnull("above")).unionByName(extended))
    return paths.select(*nodes.columns, (size("path") - 1).alias("depth"), "path")
