"""Prefix filtering of shingle sets, which prunes candidates without pairwise comparison.

Each set's shingles are ordered by ascending frequency. Two sets can only overlap from their first
common shingle onwards, so for a match that shingle must be in a prefix of both (Xiao et al., 2008).
Pages that share a template but have enough unique words are pruned in linear time. The filter has
no false negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, floor, row_number

from lexivote.llm.rows import flat_map_arrow
from lexivote.llm.shingles import SimilarityRule
from lexivote.operators.graph import connected_components
from lexivote.plans.joins import HotKeys, with_group_totals
from lexivote.plans.lineage import store, stored


def _prefix_shingles(shingle_sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the prefix shingles of each set that also occur in another set.

    ``reach`` is the size of the largest set that could still meet the similarity threshold if the
    overlap started at that shingle.
    """
    schema = "node bigint, hub bigint, size bigint, shingle bigint"
    with (
        stored(flat_map_arrow(shingle_sets, rule.spell_out, schema)) as shingles,
        stored(shingles.groupBy("shingle").count().where(col("count") > 1)) as counts,
    ):
        max_overlap = row_number().over(
            Window.partitionBy("node").orderBy(desc("count"), "shingle")
        )
        max_match_size = floor(
            max_overlap.cast("bigint") * (100 + rule.percent) / rule.percent
        ) - col("size")
        return store(
            HotKeys.counted(counts, "shingle", "count")
            .join(shingles, counts)
            .withColumn("reach", max_match_size)
            .where(100 * col("reach") >= rule.percent * col("size"))
        )


def find_candidate_groups(shingle_sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return ``(node, group)`` such that matching sets with different hubs share a group.

    ``shingle_sets`` is a stored table of ``(node, hub, text)`` with unique integer nodes. Sets that
    cannot match a set with a different hub are omitted.
    """
    prefixes = _prefix_shingles(shingle_sets, rule)
    hot_keys = HotKeys.of(prefixes, "shingle")
    size_aggs = {"smallest": F.min("size"), "widest": F.max("reach")}
    candidates = with_group_totals(prefixes, "shingle", hot_keys, **size_aggs).where(
        (col("smallest") <= col("reach")) & (col("size") <= col("widest"))
    )
    member_aggs = {"first": F.min("node"), "low": F.min("hub"), "high": F.max("hub")}
    cooccurrences = with_group_totals(
        candidates.drop(*size_aggs), "shingle", hot_keys, **member_aggs
    )
    edges = store(cooccurrences.where("low < high").select("node", "first").distinct())
    components = (
        edges.select("node")
        .distinct()
        .join(connected_components(edges), "node", "left")
    )
    return components.select("node", coalesce("lowest", "node").alias("group"))
