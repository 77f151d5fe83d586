"""Queries for category profiles and relationships between categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexivote.operators import categories, profiles
from lexivote.operators.dictionary import keys_with_known_words, with_words
from lexivote.operators.profiles import MIN_CATEGORY_SIZE, LabelledPages
from lexivote.queries import definitions as sql
from lexivote.queries.inputs import Inputs

_CENTROIDS_CTES = f"{sql.MODEL}, {sql.LINKS}, {sql.CENTROIDS}"
_MEMBERS_CTES = f"{sql.MODEL}, {sql.LINKS}, {sql.MEMBERS}"


def largest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five categories with the most voting links, which a kNN vote tends to favour.

    Returns ``(rank, category, n_links)``.
    """
    inputs = Inputs(spark, data_dir)
    vectorized_ids = keys_with_known_words(inputs.pages(), inputs.fit_dictionary())
    members = categories.deduplicate_page_links(inputs.links(), vectorized_ids)
    return categories.largest_categories(members, 5).select(
        "rank", "category", "n_links"
    )


LARGEST_CATEGORIES_SQL = f"""
WITH {sql.MODEL}, {sql.LINKS}
SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INT AS rank, category,
       count(*) AS n_links
FROM links GROUP BY category QUALIFY rank <= 5"""


def category_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's centroid as the mean of its page vectors.

    Returns ``(category, pos, weight, n_links)``.
    """
    centroids = profiles.centroids(Inputs(spark, data_dir).fit_labelled())
    return centroids.select("category", "pos", "weight", "n_links")


CENTROIDS_SQL = (
    f"WITH {_CENTROIDS_CTES} SELECT category, pos, weight, n_links FROM centroids"
)


def nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify texts by nearest category centroid, which is less sensitive to outliers than kNN.

    Returns ``(query_id, rank, category, score)``: the top ten categories for each text.
    """
    inputs = Inputs(spark, data_dir)
    model = inputs.fit_model()
    labelled = LabelledPages.of(model.vectors(), inputs.links(), model.counts)
    nearest = profiles.nearest_centroids(
        model.vectorizer.vectorize(inputs.texts()), labelled
    )
    return nearest.select("query_id", "rank", "category", "score")


NEAREST_CENTROIDS_SQL = f"""
WITH {_CENTROIDS_CTES}, {sql.QUERY_WEIGHTS}, {sql.NEAREST_CENTROIDS}
SELECT query_id, rank, category, score FROM nearest WHERE rank <= 10"""


def category_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-weighted words in each category's centroid.

    Returns ``(category, rank, word, weight, n_pages)``.
    """
    inputs = Inputs(spark, data_dir)
    model = inputs.fit_model()
    labelled = LabelledPages.of(model.vectors(), inputs.links(), model.counts)
    centroids = profiles.centroids(labelled)
    keywords = profiles.top_keywords(
        with_words(centroids, model.dictionary), "category"
    )
    return keywords.select("category", "rank", "word", "weight", "n_pages")


CATEGORY_KEYWORDS_SQL = f"""
WITH {_CENTROIDS_CTES}
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY round(weight, 12) DESC, word)::INT AS rank,
       word, weight, n_pages
FROM centroids WHERE weight > 0 QUALIFY rank <= 10"""


def category_word_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top ten words by chi-square association of presence and membership.

    Returns ``(category, rank, word, n_pages, chi2)``.
    """
    inputs = Inputs(spark, data_dir)
    model = inputs.fit_model()
    labelled = LabelledPages.of(model.vectors(), inputs.links(), model.counts)
    return profiles.top_chi_square_words(labelled, model.dictionary)


WORD_ASSOCIATION_SQL = f"""
WITH {_MEMBERS_CTES},
overall AS (
    SELECT word, count(*) AS d, (SELECT count(DISTINCT doc_id) FROM members)::HUGEINT AS t
    FROM weights SEMI JOIN members USING (doc_id) GROUP BY word),
scored AS (
    SELECT category, word, a,
           t * (a * t - m * d) * (a * t - m * d) / ((t - m) * m * d * (t - d)) AS chi2
    FROM (SELECT category, word, n_members AS m, count(*) AS a
          FROM members JOIN weights USING (doc_id) WHERE n_members >= 5 GROUP BY ALL)
    JOIN overall USING (word) WHERE a * t > m * d)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY round(chi2, 6) DESC, word)::INT AS rank,
       word, a AS n_pages, chi2
FROM scored QUALIFY rank <= 10"""


def similar_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top five merge candidates by centroid cosine similarity.

    Returns ``(category, rank, other_category, cosine)``.
    """
    labelled = Inputs(spark, data_dir).fit_labelled()
    return profiles.similar_categories(labelled.at_least(MIN_CATEGORY_SIZE, "n_links"))


SIMILAR_CATEGORIES_SQL = f"""
WITH {_CENTROIDS_CTES},
scaled AS {sql.unit("(SELECT * FROM centroids WHERE n_links >= 5)", "category")}
SELECT category,
       row_number() OVER (
           PARTITION BY category ORDER BY round(cosine, 9) DESC, other_category)::INT AS rank,
       other_category, cosine
FROM (SELECT a.category, b.category AS other_category, sum(a.weight * b.weight) AS cosine
      FROM scaled a JOIN scaled b USING (pos) WHERE a.category <> b.category GROUP BY ALL)
QUALIFY rank <= 5"""


def category_misfit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three pages least similar to the rest of each category, for manual link review.

    Returns ``(category, rank, doc_id, fit, n_members)``.
    """
    return profiles.find_outlier_pages(
        Inputs(spark, data_dir).fit_labelled().at_least(MIN_CATEGORY_SIZE)
    )


MISFIT_PAGES_SQL = f"""
WITH {_MEMBERS_CTES},
sums AS (
    SELECT category, pos, sum(weight) AS total
    FROM members JOIN weights USING (doc_id) WHERE n_members >= 5 GROUP BY ALL),
fits AS (
    SELECT category, doc_id, n_members,
           round(coalesce(sum(own * rest) / nullif(sqrt(sum(own * own) * sum(rest * rest)), 0), 0),
                 9) AS fit
    FROM (SELECT category, doc_id, n_members, coalesce(weight, 0) AS own, total - own AS rest
          FROM members JOIN sums USING (category) LEFT JOIN weights USING (doc_id, pos))
    GROUP BY ALL)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY fit, doc_id)::INT AS rank,
       doc_id, fit, n_members
FROM fits QUALIFY rank <= 3"""


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of categories that share pages and so compete for votes.

    Returns ``(category_a, category_b, n_a, n_b, n_shared, jaccard)``.
    """
    return categories.compute_category_overlaps(Inputs(spark, data_dir).links())


OVERLAPS_SQL = """
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS n
    FROM (SELECT DISTINCT * FROM category_links WHERE doc_id <> '' AND category <> ''))
SELECT *, n_shared / (n_a + n_b - n_shared) AS jaccard
FROM (SELECT a.category AS category_a, b.category AS category_b, a.n AS n_a, b.n AS n_b,
             count(*) AS n_shared
      FROM held a JOIN held b USING (doc_id) WHERE a.category < b.category GROUP BY ALL)
WHERE n_shared >= 2"""


def category_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping categories into connected components to produce coarser labels.

    Returns ``(category, family, family_size)``.
    """
    return categories.cluster_categories(Inputs(spark, data_dir).links())


FAMILIES_SQL = f"""
WITH RECURSIVE
strong AS (SELECT * FROM ({OVERLAPS_SQL}) WHERE 10 * n_shared >= n_a + n_b - n_shared),
edges AS MATERIALIZED (
    SELECT category_a AS category, category_b AS other FROM strong
    UNION ALL SELECT category_b, category_a FROM strong),
reached AS (
    SELECT category, category AS origin FROM category_links WHERE doc_id <> '' AND category <> ''
    UNION
    SELECT other, origin FROM reached JOIN edges USING (category) WHERE origin < other)
SELECT *, count(*) OVER (PARTITION BY family) AS family_size
FROM (SELECT category, min(origin) AS family FROM reached GROUP BY ALL)"""


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a category hierarchy from shared pages, so a prediction can be shown with its path.

    Returns ``(category, n_pages, parent, n_shared, depth, path)``; ``parent`` is null for roots.
    """
    return categories.build_category_hierarchy(Inputs(spark, data_dir).links())


CATEGORY_HIERARCHY_SQL = """
WITH RECURSIVE
held AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY category) AS n_pages
    FROM (SELECT DISTINCT * FROM category_links WHERE doc_id <> '' AND category <> '')),
broader AS (
    SELECT a.category, b.category AS parent, b.n_pages AS size, count(*) AS n_shared
    FROM held a JOIN held b USING (doc_id) WHERE a.n_pages < b.n_pages
    GROUP BY ALL HAVING n_shared >= 2 AND 5 * n_shared >= 4 * max(a.n_pages)),
placed AS MATERIALIZED (
    SELECT category, n_pages, parent, n_shared
    FROM (SELECT DISTINCT category, n_pages FROM held) LEFT JOIN broader USING (category)
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY size, n_shared DESC, parent) = 1),
paths AS (
    SELECT *, 0 AS depth, [category] AS path FROM placed WHERE parent IS NULL
    UNION ALL
    SELECT placed.*, depth + 1, list_append(path, placed.category)
    FROM placed JOIN paths ON placed.parent = paths.category)
SELECT * FROM paths"""
