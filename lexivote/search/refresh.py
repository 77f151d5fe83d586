"""Incremental refresh of stored match lists that keeps them exact when some targets change.

Only the changed targets are scored. An unchanged target missing from an old list ranks below that
list's last entry, so the merged old and new matches are exact down to that entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct

from lexivote.functions.scalars import rounded_sort_key
from lexivote.plans.joins import skew_join
from lexivote.search.spec import SearchSpec


def merge_matches(
    old_matches: DataFrame,
    new_matches: DataFrame,
    changed_keys: DataFrame,
    search: SearchSpec,
    min_matches: int,
) -> DataFrame:
    """Return the exact prefix of each merged list, if it has at least ``min_matches`` rows.

    ``changed_keys`` holds one row per upserted or deleted target, and ``new_matches`` the matches
    among the upserted targets. A probe with no rows in the result must be searched again.
    """
    probe_key = search.probe_key
    target_key = search.target_key
    sort_key = struct(-rounded_sort_key("score", search.decimals), target_key)
    cutoffs = old_matches.groupBy(probe_key).agg(F.max(sort_key).alias("end"))
    stale_keys = changed_keys.select(target_key, lit(True).alias("is_gone"))
    unchanged = (
        skew_join(old_matches, stale_keys, target_key, "left")
        .where(isnull("is_gone"))
        .drop("is_gone")
    )
    within_cutoff = (
        unchanged.unionByName(new_matches)
        .join(cutoffs, probe_key)
        .where(sort_key <= col("end"))
    )
    merged = search.best(within_cutoff).withColumn(
        "n", count("*").over(Window.partitionBy(probe_key))
    )
    return merged.where(col("n") >= min_matches).select(*old_matches.columns)
