"""Validate and normalise links so votes are not lost to padded ids or split across spellings."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    isnull,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    translate,
    trim,
    when,
)

from lexivote.plans.joins import skew_join
from lexivote.plans.lineage import materialize
from lexivote.plans.ranking import top_n_per_group

INCOMPLETE, ORPHAN = "incomplete", "orphan"


def _resolve_page_ids(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``(doc_id, page_id)`` for ids that match a page exactly or, failing that, unpadded."""
    unpadded_id = nullif(ltrim(trim("doc_id"), lit("0")), lit(""))
    id_variants = posexplode(array("doc_id", unpadded_id)).alias("guess", "page_id")
    candidates = links.select("doc_id").distinct().select("doc_id", id_variants)
    matches = candidates.join(
        pages.select(col("doc_id").alias("page_id")).distinct(), "page_id"
    )
    return matches.groupBy("doc_id").agg(min_by("page_id", "guess").alias("page_id"))


def validate_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``page_id`` to each raw ``(doc_id, category)`` row, and a ``reason`` if it is invalid.

    The reason is ``incomplete`` if the id or category is missing, and ``orphan`` if the id matches
    no page.
    """
    # The row id distinguishes duplicate links so that they can be salted.
    links_with_id = materialize(
        links.select("doc_id", "category", monotonically_increasing_id())
    )
    is_complete = (col("doc_id") != "") & (trim("category") != "")
    reason = when(is_complete, when(isnull("page_id"), ORPHAN)).otherwise(INCOMPLETE)
    resolved_links = skew_join(
        links_with_id, _resolve_page_ids(links_with_id, pages), "doc_id", "left"
    )
    return resolved_links.select(
        "doc_id", "category", "page_id", reason.alias("reason")
    )


def deduplicate_links(validated_links: DataFrame) -> DataFrame:
    """Deduplicate valid :func:`validate_links` rows to ``(doc_id, category, n_rows, n_repaired)``.

    Category names that differ only in surrounding spaces or ASCII case are merged under the most
    frequent spelling, with ties broken by code point. ``n_repaired`` counts the rows whose id or
    category was changed.
    """
    trimmed_name = trim("category")
    folded_name = translate(
        trimmed_name, string.ascii_uppercase, string.ascii_lowercase
    )
    valid_groups = validated_links.where(isnull("reason")).groupBy(
        "doc_id", "category", "page_id"
    )
    link_counts = materialize(
        valid_groups.agg(count("*").alias("n")).withColumn("folded", folded_name)
    )
    spelling_counts = link_counts.groupBy("folded", trimmed_name.alias("name")).agg(
        F.sum("n").alias("uses")
    )
    canonical_names = top_n_per_group(
        spelling_counts, ["folded"], [desc("uses"), "name"], 1
    )
    is_repaired = (col("doc_id") != col("page_id")) | (col("category") != col("name"))
    return (
        skew_join(link_counts, canonical_names.select("folded", "name"), "folded")
        .groupBy("page_id", "name")
        .agg(F.sum("n"), F.sum(when(is_repaired, col("n")).otherwise(0)))
        .toDF("doc_id", "category", "n_rows", "n_repaired")
    )
