"""Exact search for many short texts, using only each word's top-weighted targets.

A word's *shortlist* (champion list) holds the targets in which it has the highest weight; its
``cut`` is the highest weight excluded from that list. A target on none of a probe's shortlists
scores at most the probe's ``ceiling``, the sum of its weights times the cuts. Once ``k`` listed
targets exceed this upper bound, the probe is resolved without scoring any other target. The cost is
linear in both tables. Weights must be non-negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    log2,
    nth_value,
    struct,
    when,
)

from lexivote.operators.vectors import (
    VECTOR_COLUMNS,
    non_vector_columns,
    score_pairs,
    explode_vectors,
)
from lexivote.plans.joins import HotKeys, skew_join, filter_by_keys
from lexivote.plans.lineage import materialize
from lexivote.plans.partitions import repartition_if_large, plan_task_count
from lexivote.plans.ranking import top_n_per_group
from lexivote.search.blocks import count_vectors_and_entries
from lexivote.search.spec import SearchSpec

SHORTLIST_LENGTH = 100
# Each probe entry fans out into a whole shortlist, so hot keys are split at a low threshold.
_ENTRIES_PER_CHUNK = 20_000
# Sentinel word added to every probe. Its shortlist holds the targets that pad results at score 0.
_PADDING_POS = -1
_BUCKETS_PER_OCTAVE = 4
# This many vector entries take about as much space in a sort as one plain row.
_ENTRIES_PER_ROW = 3


def _compute_weight_thresholds(entries: DataFrame, n: int) -> DataFrame:
    """Return each word's entry ``count`` and a lower bound ``_bar`` on its top ``n`` weights.

    Weights are counted in coarse log-scale buckets, whose number does not grow with the corpus.
    """
    bucket = F.floor(log2("weight") * _BUCKETS_PER_OCTAVE).alias("grade")
    histogram = entries.groupBy("pos", bucket).agg(
        count("*").alias("count"), F.min("weight").alias("lightest")
    )
    running_count = F.sum("count").over(
        Window.partitionBy("pos").orderBy(desc("grade"))
    )
    with_thresholds = histogram.withColumn(
        "_bar", when(running_count - col("count") < n, col("lightest"))
    )
    return with_thresholds.groupBy("pos").agg(
        F.sum("count").alias("count"), F.min("_bar").alias("_bar")
    )


def build_shortlists(
    targets: DataFrame, search: SearchSpec, length: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Return ``(pos, listed, cut)`` per word with a positive weight, bounded by dictionary size."""
    key = search.target_key
    entries = explode_vectors(targets.select(key, *VECTOR_COLUMNS)).where(
        col("weight") > 0
    )
    thresholds = materialize(_compute_weight_thresholds(entries, length + 1))
    with_thresholds = entries.join(broadcast(thresholds.select("pos", "_bar")), "pos")
    candidates = with_thresholds.where(col("weight") >= col("_bar")).drop("_bar")
    # The first top-n stage sorts its whole partition. Ties may keep every entry, so size for all.
    n_tasks = plan_task_count(entries, thresholds.agg(F.sum("count")).first()[0] or 0)
    repartitioned = HotKeys.counted(thresholds, "pos", "count").deal(
        candidates, n_tasks
    )
    top_entries = top_n_per_group(
        repartitioned, ["pos"], [desc("weight"), key], length + 1
    )
    if not search.positive_only:
        padding_targets = targets.select(key).orderBy(key).limit(search.k + 1)
        padding_columns = {"pos": lit(_PADDING_POS), "weight": lit(0.0), "rank": lit(0)}
        top_entries = top_entries.unionByName(
            padding_targets.withColumns(padding_columns)
        )
    is_listed = col("rank") <= length
    return top_entries.groupBy("pos").agg(
        collect_list(when(is_listed, struct(key, "weight"))).alias("listed"),
        F.max(when(is_listed, 0.0).otherwise(col("weight"))).alias("cut"),
    )


def _get_resolved_candidates(
    probes: DataFrame, shortlists: DataFrame, search: SearchSpec, n_listed: int
) -> DataFrame:
    """Return the top-k candidate targets for each probe that the shortlists can resolve."""
    probe_key = search.probe_key
    target_key = search.target_key
    probe_entries = (
        explode_vectors(probes)
        .withColumnRenamed("weight", "_asked")
        .where(col("_asked") > 0)
    )
    if not search.positive_only:
        probe_entries = probe_entries.union(
            probes.select(probe_key, lit(_PADDING_POS), lit(0.0))
        )
    probe_window = Window.partitionBy(probe_key)
    # Each listed target is grouped and then sorted, so it counts twice.
    n_tasks = plan_task_count(probes, 2 * n_listed)
    listed = (
        skew_join(probe_entries, shortlists, "pos", rows_per_piece=_ENTRIES_PER_CHUNK)
        .repartition(n_tasks, probe_key)
        .withColumn("ceiling", F.sum(col("_asked") * col("cut")).over(probe_window))
        .select(probe_key, "_asked", "cut", "ceiling", inline("listed"))
    )
    bounds = (
        search.eligible(listed)
        .groupBy(probe_key, target_key)
        .agg(
            F.sum(col("_asked") * col("weight")).alias("at_least"),
            F.sum(col("_asked") * (col("weight") - col("cut"))).alias("above_ceiling"),
            F.max("ceiling").alias("ceiling"),
        )
    )
    rank_window = probe_window.orderBy(desc("at_least")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    kth_best = coalesce(nth_value("at_least", search.k).over(rank_window), lit(0.0))
    floor, ceiling = col("floor"), col("ceiling")
    is_resolved = (floor > ceiling) | (ceiling == 0)
    return (
        bounds.withColumn("floor", kth_best - 2 * 10.0**-search.decimals)
        .where(is_resolved & (ceiling + col("above_ceiling") >= floor))
        .select(probe_key, target_key)
    )


def shortlist_matches(
    probes: DataFrame,
    targets: DataFrame,
    search: SearchSpec,
    length: int = SHORTLIST_LENGTH,
    shortlists: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the matches of the probes that shortlists resolve, and the unresolved probes.

    Both inputs are read several times and should be materialized. With precomputed ``shortlists``,
    only the targets that they reference are read.
    """
    probe_key = search.probe_key
    target_key = search.target_key
    probes = probes.select(probe_key, *VECTOR_COLUMNS)
    passthrough_columns = non_vector_columns(targets)
    vector = struct(*VECTOR_COLUMNS)
    if shortlists is None:
        shortlists = build_shortlists(targets, search, length)
    n_probes, n_entries = count_vectors_and_entries(probes)
    pairs = materialize(
        _get_resolved_candidates(probes, shortlists, search, length * n_entries)
    )
    candidate_targets = filter_by_keys(targets, pairs, target_key).select(
        *passthrough_columns, vector.alias("_target")
    )
    # The sort size estimate covers each pair, its probe's vector and its share of the targets.
    n_rows = pairs.count() * (2 + n_entries / max(n_probes, 1) / _ENTRIES_PER_ROW)

    def partition_by_probe(df: DataFrame) -> DataFrame:
        return repartition_if_large(df, n_rows, probe_key)

    # Join the shorter probe vectors first, so that target vectors cross the network only once.
    with_probes = partition_by_probe(pairs).join(
        partition_by_probe(probes.select(probe_key, vector.alias("_probe"))), probe_key
    )
    joined = HotKeys.of(pairs, target_key).join(
        with_probes, candidate_targets, n_rows=n_rows
    )
    scored = score_pairs(joined, "_probe", "_target", "score").select(
        probe_key, *passthrough_columns, "score"
    )
    unresolved_probes = probes.join(
        pairs.select(probe_key).distinct(), probe_key, "left_anti"
    )
    return search.best(partition_by_probe(scored)), unresolved_probes
