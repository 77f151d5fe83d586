"""Queries that ingest and validate the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexivote.jobs.ingest import (
    clean_link_table,
    ingest_links,
    ingest_pages,
    validate_lines,
)
from lexivote.operators.audits import compare_link_dialects, audit_link_coverage
from lexivote.plans.lineage import create_scratch_dir
from lexivote.queries import definitions as sql
from lexivote.queries.inputs import Inputs
from lexivote.sources.links import CSV, SPLIT
from lexivote.sources.replay import export_text_files


def page_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump's text files and write them to a page table.

    Returns ``(doc_id, body)`` for each page line. Other lines are quarantined, and the total line
    count is stored with the table because IDF depends on it.
    """
    dump_path = export_text_files(spark, data_dir, "page_lines")
    return ingest_pages(spark, dump_path, f"{create_scratch_dir(spark)}/dump")


PARSED_PAGES_SQL = f"WITH {sql.PAGES} SELECT doc_id, body FROM parsed"


def page_dump_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in each dump file, so they are caught before fitting.

    Returns one row of counts per ``dump_file``; ``passed`` is true if no line is malformed.
    """
    lines = Inputs(spark, data_dir).table("page_lines")
    return validate_lines(lines, f"{create_scratch_dir(spark)}/report")


DUMP_REPORT_SQL = f"""
WITH {sql.PAGES},
checked AS (
    SELECT dump_file, line, body, n_same, contains(line, 'id') AND contains(line, 'url=') AS meant
    FROM page_lines
    LEFT JOIN (SELECT line_id, body, count(*) OVER (PARTITION BY doc_id) AS n_same FROM parsed)
    USING (line_id))
SELECT dump_file, count(*) AS n_lines,
       count(*) FILTER (NOT meant) AS n_not_page,
       count(*) FILTER (meant AND body IS NULL) AS n_malformed,
       count(body) AS n_page_lines,
       count(body) FILTER (NOT ends_with(line, '</doc>')) AS n_unclosed,
       count(*) FILTER (NOT regexp_matches(body, '[A-Za-z]')) AS n_wordless,
       count(*) FILTER (n_same > 1) AS n_shared_id,
       n_malformed = 0 AS passed
FROM checked GROUP BY dump_file"""


def category_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse link files as strict CSV and write a ``(doc_id, category)`` table.

    Commas and quotes in category names are preserved. A malformed line is quarantined and does not
    affect subsequent lines.
    """
    links_path = export_text_files(spark, data_dir, "link_lines")
    return ingest_links(spark, links_path, f"{create_scratch_dir(spark)}/links", CSV)


CSV_LINKS_SQL = f"WITH {sql.CSV_LINKS} SELECT doc_id, category FROM csv_links"


def category_split_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse link files by splitting on every comma and write a ``(doc_id, category)`` table.

    This tolerates malformed quoting, but truncates a category name at its first comma.
    """
    links_path = export_text_files(spark, data_dir, "link_lines")
    return ingest_links(spark, links_path, f"{create_scratch_dir(spark)}/links", SPLIT)


SPLIT_LINKS_SQL = f"WITH {sql.SPLIT_LINKS} SELECT doc_id, category FROM split_links"


def link_dialect_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category names that differ between comma-split and strict CSV parsing.

    Returns ``(csv_category, split_category, n_lines)``.
    """
    return compare_link_dialects(Inputs(spark, data_dir).table("link_lines"))


DIALECT_DIFFERENCES_SQL = f"""
WITH {sql.CSV_LINKS}, {sql.SPLIT_LINKS}
SELECT c.category AS csv_category, s.category AS split_category, count(*) AS n_lines
FROM csv_links c FULL JOIN split_links s USING (line_id)
WHERE c.category IS DISTINCT FROM s.category GROUP BY ALL"""


def link_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit link coverage to identify pages and links that are silently dropped during fitting.

    Returns each ``doc_id`` with its line, link and category counts and a ``status``.
    """
    inputs = Inputs(spark, data_dir)
    return audit_link_coverage(inputs.pages(), inputs.links(), inputs.fit_dictionary())


LINK_COVERAGE_SQL = f"""
WITH {sql.MODEL}
SELECT doc_id, coalesce(p.n, 0) AS n_lines, coalesce(l.n, 0) AS n_links,
       coalesce(l.n_distinct, 0) AS n_categories,
       CASE WHEN p.n IS NULL THEN 'orphan'
            WHEN doc_id NOT IN (SELECT doc_id FROM weights) THEN 'no_vector'
            WHEN l.n IS NULL THEN 'unlabelled'
            ELSE 'usable' END AS status
FROM (SELECT doc_id, count(*) AS n FROM parsed GROUP BY ALL) p
FULL JOIN (SELECT doc_id, count(*) AS n, count(DISTINCT category) AS n_distinct
           FROM category_links WHERE doc_id <> '' AND category <> '' GROUP BY ALL) l
USING (doc_id)"""


def link_cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise page IDs and category names and deduplicate the links before fitting.

    This prevents votes from being lost, split across spelling variants or double-counted.

    Returns the saved ``(doc_id, category, n_rows, n_repaired)``. Invalid rows are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    output_path = f"{create_scratch_dir(spark)}/clean"
    return clean_link_table(inputs.table("category_links"), inputs.pages(), output_path)


CLEAN_LINKS_SQL = f"""
WITH {sql.PAGES},
ids AS (SELECT DISTINCT doc_id AS id FROM parsed WHERE doc_id <> ''),
kept AS (
    SELECT doc_id AS given_id, category AS given_name, coalesce(exact.id, unpadded.id) AS page_id,
           trim(category, ' ') AS name,
           translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM category_links
    LEFT JOIN ids exact ON exact.id = doc_id
    LEFT JOIN ids unpadded ON unpadded.id = ltrim(trim(doc_id, ' '), '0')
    WHERE name <> '' AND page_id IS NOT NULL),
usual AS (
    SELECT folded, first(name ORDER BY uses DESC, name) AS category
    FROM (SELECT folded, name, count(*) AS uses FROM kept GROUP BY ALL) GROUP BY ALL)
SELECT page_id AS doc_id, category, count(*) AS n_rows,
       count(*) FILTER (given_id <> page_id OR given_name <> category) AS n_repaired
FROM kept JOIN usual USING (folded) GROUP BY page_id, category"""
