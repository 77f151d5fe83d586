"""CTEs and subqueries shared by the ``*_SQL`` statements."""

from __future__ import annotations


def tokenize(text_expr: str) -> str:
    """Build an expression that splits text into lowercase tokens; null gives an empty list."""
    tokens_expr = f"regexp_extract_all(coalesce({text_expr}, ''), '[A-Za-z]+')"
    return f"list_transform({tokens_expr}, lambda w: lower(w))"


def tfidf_ctes(pages: str, line_count_sql: str, prefix: str = "") -> str:
    """Build the TF-IDF CTEs for ``(doc_id, body)`` rows.

    Defines ``terms``, ``vocabulary``, ``dictionary`` and ``weights``.
    """
    return f"""
{prefix}terms AS MATERIALIZED (
    SELECT doc_id, word, count(*) AS n
    FROM (SELECT doc_id, unnest({tokenize("body")}) AS word FROM {pages})
    GROUP BY ALL),
{prefix}vocabulary AS MATERIALIZED (
    SELECT word, (row_number() OVER (ORDER BY sum(n) DESC, word) - 1)::INT AS pos,
           sum(n)::BIGINT AS cnt, count(*) AS df, ln(({line_count_sql}) / count(*)) AS idf
    FROM {prefix}terms GROUP BY word),
{prefix}dictionary AS (SELECT * FROM {prefix}vocabulary WHERE pos < 20000),
{prefix}weights AS MATERIALIZED (
    SELECT doc_id, pos, word, n, n / sum(n) OVER (PARTITION BY doc_id) AS tf, tf * idf AS weight
    FROM {prefix}terms JOIN {prefix}dictionary USING (word))"""


def query_weights_cte(texts: str, prefix: str = "") -> str:
    """Build the ``asked`` CTE: the TF-IDF weights of ``(query_id, query_text)`` rows."""
    return f"""
{prefix}asked AS MATERIALIZED (
    SELECT query_id, pos, word, n, n / sum(n) OVER (PARTITION BY query_id) AS tf,
           tf * idf AS weight
    FROM (SELECT query_id, word, count(*) AS n
          FROM (SELECT query_id, unnest({tokenize("query_text")}) AS word FROM {texts})
          GROUP BY ALL)
    JOIN {prefix}dictionary USING (word))"""


def valid_links_cte(raw_links: str, prefix: str = "") -> str:
    """Build the ``links`` CTE: non-empty ``(doc_id, category)`` rows whose page has a vector."""
    return f"""
{prefix}links AS MATERIALIZED (
    SELECT doc_id, category FROM {raw_links}
    WHERE doc_id <> '' AND category <> '' AND doc_id IN (SELECT doc_id FROM {prefix}weights))"""


def unit(vectors: str, key_col: str) -> str:
    """Build a subquery that L2-normalises ``(key_col, pos, weight)`` rows.

    All-zero vectors are kept unchanged.
    """
    norm_expr = f"nullif(sqrt(sum(weight * weight) OVER (PARTITION BY {key_col})), 0)"
    return f"(SELECT {key_col}, pos, coalesce(weight / {norm_expr}, 0) AS weight FROM {vectors})"


def scores(query_vectors: str, doc_vectors: str) -> str:
    """Build a subquery of ``(query_id, doc_id, score)`` for all positive dot products."""
    return f"""(
    SELECT q.query_id, d.doc_id, sum(q.weight * d.weight) AS score
    FROM {query_vectors} q JOIN {doc_vectors} d USING (pos)
    GROUP BY ALL HAVING score > 0)"""


def knn_vote_ctes(
    query_vectors: str = "asked",
    doc_vectors: str = "weights",
    links: str = "links",
    *,
    k: int = 10,
    decimals: int = 12,
    allowed: str = "true",
    prefix: str = "",
) -> str:
    """Build the ``neighbours`` and ``votes`` CTEs by ranking every link for every query."""
    return f"""
{prefix}neighbours AS MATERIALIZED (
    SELECT query_id, doc_id, category, coalesce(s.score, 0) AS score,
           row_number() OVER (
               PARTITION BY query_id
               ORDER BY round(coalesce(s.score, 0), {decimals}) DESC, doc_id, category
           )::INT AS rank
    FROM (SELECT DISTINCT query_id FROM {query_vectors}) JOIN {links} ON {allowed}
    LEFT JOIN {scores(query_vectors, doc_vectors)} s USING (query_id, doc_id)
    QUALIFY rank <= {k}),
{prefix}votes AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, best_rank)::INT AS rank
    FROM (SELECT query_id, category, count(*) AS votes, min(rank) AS best_rank,
                 max(score) AS best_score
          FROM {prefix}neighbours GROUP BY ALL))"""


def top_k_cosine_subquery(
    query_vectors: str, k: int = 10, allowed: str = "true", doc_vectors: str = "weights"
) -> str:
    """Build a subquery of ``(query_id, rank, doc_id, cosine)`` for each query's top ``k`` pages."""
    return f"""(
    SELECT query_id,
           row_number() OVER (
               PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id)::INT AS rank,
           doc_id, score AS cosine
    FROM {scores(unit(query_vectors, "query_id"), unit(doc_vectors, "doc_id"))}
    WHERE {allowed} QUALIFY rank <= {k})"""


PAGES = """
parsed AS MATERIALIZED (
    SELECT line_id, dump_file, line, regexp_extract(line, '(?s)id="(.*?)" url=', 1) AS doc_id,
           regexp_extract(line, '(?s)">(.*).{6}$', 1) AS body
    FROM page_lines WHERE regexp_matches(line, '(?s)id=".*" url=') AND contains(line, '">'))"""

MODEL = f"{PAGES}, {tfidf_ctes('parsed', 'SELECT count(*) FROM page_lines')}"
QUERY_WEIGHTS = query_weights_cte("query_texts")
LINKS = valid_links_cte("category_links")
PAGE_PROBES = "(SELECT doc_id AS query_id, pos, weight FROM weights)"

REQUESTS = """
requests AS (
    SELECT DISTINCT request_id AS query_id, asked_at, received_at, query_text
    FROM query_requests)"""

MEMBERS = """
members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY category) AS n_members
    FROM (SELECT DISTINCT * FROM links))"""

CENTROIDS = """
centroids AS MATERIALIZED (
    SELECT category, pos, word, sum(weight) / n_links AS weight, n_links,
           count(DISTINCT doc_id) AS n_pages
    FROM (SELECT *, count(*) OVER (PARTITION BY category) AS n_links FROM links)
    JOIN weights USING (doc_id)
    GROUP BY category, pos, word, n_links)"""

NEAREST_CENTROIDS = """
nearest AS (
    SELECT *, row_number() OVER (
               PARTITION BY query_id ORDER BY round(score, 12) DESC, category)::INT AS rank
    FROM (SELECT query_id, category, sum(q.weight * c.weight) AS score
          FROM asked q JOIN centroids c USING (pos) GROUP BY ALL HAVING score > 0))"""

NAIVE_BAYES = """
used AS MATERIALIZED (
    SELECT category, n_members, pos, sum(n) AS n_used
    FROM members JOIN weights USING (doc_id) WHERE n_members >= 5 GROUP BY ALL),
classes AS (
    SELECT category, n_members / sum(n_members) OVER () AS prior,
           sum(n_used) + (SELECT count(*) FROM dictionary) AS total
    FROM used GROUP BY category, n_members),
likeliest AS (
    SELECT *, row_number() OVER (
               PARTITION BY query_id ORDER BY round(log_score, 6) DESC, category)::INT AS rank
    FROM (SELECT query_id, category,
                 ln(prior) + sum(n * ln((coalesce(n_used, 0) + 1) / total)) AS log_score
          FROM asked JOIN classes ON true LEFT JOIN used USING (category, pos)
          GROUP BY query_id, category, prior))"""

RELATED_PAGES = f"""
related AS MATERIALIZED (
    SELECT query_id AS doc_id, rank, doc_id AS related_id, cosine
    FROM {top_k_cosine_subquery(PAGE_PROBES, allowed="query_id <> doc_id")})"""

CSV_LINKS = """
csv_links AS (
    SELECT line_id, replace(f.a || f.b, '""', '"') AS doc_id,
           replace(f.c || f.d, '""', '"') AS category
    FROM (SELECT line_id, regexp_extract(
              line,
              '^(?:"((?:[^"]|"")*)"|([^,"]*)),(?:"((?:[^"]|"")*)"|([^,"]*))'
              || '(?:,(?:"(?:[^"]|"")*"|[^,"]*))*$',
              ['a', 'b', 'c', 'd']) AS f
          FROM link_lines)
    WHERE doc_id <> '' AND category <> '')"""

SPLIT_LINKS = """
split_links AS (
    SELECT line_id, replace(split_part(line, ',', 1), '"', '') AS doc_id,
           replace(split_part(line, ',', 2), '"', '') AS category
    FROM link_lines WHERE doc_id <> '' AND category <> '')"""

EDITED_PAGES = """
winning_edits AS (
    SELECT * FROM page_edits
    WHERE doc_id IS NOT NULL AND edited_at IS NOT NULL
      AND (edit_kind = 'delete' OR (edit_kind = 'put' AND body IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY edited_at DESC, edit_id DESC) = 1),
edited AS MATERIALIZED (
    SELECT doc_id, body, NULL::BIGINT AS edit_id FROM parsed ANTI JOIN winning_edits USING (doc_id)
    UNION ALL
    SELECT doc_id, body, edit_id FROM winning_edits WHERE edit_kind = 'put')"""

_LINE_COUNT_AFTER_EDITS = """
    (SELECT count(*) FROM edited) + (SELECT count(*) FROM page_lines)
    - (SELECT count(*) FROM parsed)"""
REFITTED_MODEL = (
    f"{EDITED_PAGES}, {tfidf_ctes('edited', _LINE_COUNT_AFTER_EDITS, 'new_')}"
)

EDITED_LINKS = """
edited_links AS (
    SELECT doc_id, category, link_edit_id, was_there IS NULL AS is_new
    FROM (SELECT DISTINCT doc_id, category, true AS was_there FROM category_links)
    FULL JOIN (
        SELECT * FROM link_edits WHERE edited_at IS NOT NULL AND edit_kind IN ('add', 'remove')
        QUALIFY row_number() OVER (
            PARTITION BY doc_id, category ORDER BY edited_at DESC, link_edit_id DESC) = 1
    ) USING (doc_id, category)
    WHERE doc_id <> '' AND category <> '' AND edit_kind IS DISTINCT FROM 'remove')"""
