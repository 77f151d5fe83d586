"""Exact search when both probes and targets grow with the corpus.

Vectors are deduplicated first, so a text that makes up a third of the corpus costs no more than any
other. The distinct vectors are scored in tiles. Total compute grows with the product of both sides,
as exact results require, but task size stays bounded and a large table is not replicated per tile.
Intermediate results and shuffle files are released once the matches are stored.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    first,
    inline,
    struct,
)

from lexivote.operators.vectors import VECTOR_COLUMNS, fingerprint, non_vector_columns
from lexivote.plans.joins import is_broadcastable, skew_join
from lexivote.plans.lineage import keeping_only_result, store
from lexivote.plans.ranking import top_n_per_group
from lexivote.search import blocks, sweeps
from lexivote.search.spec import SearchSpec


def to_distinct_search(search: SearchSpec) -> SearchSpec:
    """The search among distinct vectors. One match is spare, for the probe itself."""
    return replace(
        search, probe_key="_content", k=search.k + search.skip_self, skip_self=False
    )


def deduplicate_targets(targets: DataFrame, search: SearchSpec) -> DataFrame:
    """Return one row per distinct vector, with its lowest key and its first ``k`` ``_copies``."""
    key = search.target_key
    fingerprinted = targets.withColumn("_content", fingerprint())
    first_copies = top_n_per_group(
        fingerprinted, ["_content"], [key], search.k, "_copy"
    )
    return first_copies.groupBy("_content").agg(
        F.min(key).alias(key),
        collect_list(struct(*non_vector_columns(targets))).alias("_copies"),
        *(first(name).alias(name) for name in VECTOR_COLUMNS),
    )


def _find_duplicate_contents(fingerprinted: DataFrame) -> DataFrame:
    return store(
        fingerprinted.groupBy("_content").count().where(col("count") > 1).drop("count")
    )


def _deduplicate_targets_for_reuse(targets: DataFrame, search: SearchSpec) -> DataFrame:
    """Run :func:`deduplicate_targets` for reuse. If duplicates are few, only those are stored."""
    fingerprinted = targets.withColumn("_content", fingerprint())
    if blocks.fits_in_one_block(
        blocks.count_vectors_and_entries(targets)
    ) or not is_broadcastable(
        duplicate_keys := _find_duplicate_contents(fingerprinted)
    ):
        return store(deduplicate_targets(targets, search))
    duplicate_keys = broadcast(duplicate_keys)
    unique, duplicates = (
        fingerprinted.join(duplicate_keys, "_content", how) for how in ("anti", "semi")
    )
    deduplicated = store(deduplicate_targets(duplicates.drop("_content"), search))
    single_copy = array(struct(*non_vector_columns(targets)))
    return (
        unique.withColumn("_copies", single_copy)
        .select(*deduplicated.columns)
        .union(deduplicated)
    )


def deduplicate_probes(probes: DataFrame) -> DataFrame:
    """Return one row per ``_content`` hash. If duplicates are few, only those are shuffled."""
    fingerprinted = probes.select(fingerprint().alias("_content"), *VECTOR_COLUMNS)
    duplicate_keys = _find_duplicate_contents(fingerprinted)
    if not is_broadcastable(duplicate_keys):
        return fingerprinted.dropDuplicates(["_content"])
    duplicate_keys = broadcast(duplicate_keys)
    unique, duplicates = (
        fingerprinted.join(duplicate_keys, "_content", how) for how in ("anti", "semi")
    )
    return unique.union(duplicates.dropDuplicates(["_content"]))


def expand_duplicate_matches(
    matches: DataFrame, probes: DataFrame, search: SearchSpec
) -> DataFrame:
    """Turn matches between distinct vectors into the matches of every probe."""
    expanded = to_distinct_search(search).best(
        matches.select("_content", inline("_copies"), "score")
    )
    probe_fingerprints = probes.select(
        search.probe_key, fingerprint().alias("_content")
    )
    return search.best(
        skew_join(probe_fingerprints, expanded, "_content").drop("_content")
    )


@keeping_only_result
def match_corpus(
    probes: DataFrame, targets: DataFrame, search: SearchSpec
) -> DataFrame:
    """Return the matches for ``search``. ``probes`` is read repeatedly, so it should be cheap."""
    distinct_search = to_distinct_search(search)
    distinct_targets = store(
        deduplicate_targets(targets, distinct_search).drop("_content")
    )
    probe_size = blocks.count_vectors_and_entries(probes)
    matches = sweeps.exhaustive_matches(
        deduplicate_probes(probes), distinct_targets, distinct_search, probe_size
    )
    return expand_duplicate_matches(matches, probes, search)


@keeping_only_result
def match_within(targets: DataFrame, search: SearchSpec) -> DataFrame:
    """Run :func:`match_corpus` as a self-join. If it fits one block, each pair is scored once."""
    distinct_search = to_distinct_search(search)
    distinct = _deduplicate_targets_for_reuse(targets, distinct_search)
    cores = targets.sparkSession.sparkContext.defaultParallelism
    size = blocks.count_vectors_and_entries(distinct)
    if blocks.fits_in_one_block(size):
        matches = blocks.triangle_matches(
            distinct, distinct_search, blocks.plan_triangle(size, cores)
        )
    else:
        matches = sweeps.multi_pass_matches(
            distinct, distinct.drop("_content"), distinct_search, size, size
        )
    return expand_duplicate_matches(
        matches, targets.withColumnRenamed(search.target_key, search.probe_key), search
    )
