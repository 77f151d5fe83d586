"""Near-duplicate document clustering using MinHash LSH with tensored banding.

1. Documents with identical shingle sets are deduplicated.
2. Half-keys that occur in only one set are dropped. Each pair of the remaining half-keys forms an
   LSH bucket key, so only sets with a potential match incur the cost of the many hash tables.
3. Each set is compared with one **hub**, the most central set in any of its buckets. This resolves
   a cluster of near-identical documents of any size with one comparison per member.
4. Buckets that still contain multiple hubs are combined into bucket groups (the ``crowd`` column)
   and compared exactly, in bounded-size tiles that return a spanning forest instead of all pairs.
   Sets already connected to the largest hub are not compared with each other.
5. Before tiling, large bucket groups are split by their sets' rarest shingles, which filters out
   pages that share only a template, and the remainder is reduced by linear-cost passes. The cost
   is quadratic only for sets that share rare shingles without being near-duplicates.

Every join on a potentially skewed key is salted according to that key's row count.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lexivote.llm.prefixes import find_candidate_groups
from lexivote.llm.rows import with_arrow_columns, doc_key, filter_by_doc_keys
from lexivote.llm.shingles import SimilarityRule
from lexivote.operators.graph import connected_components
from lexivote.plans.joins import HotKeys, skew_join
from lexivote.plans.lineage import materialize, store, stored

# A tile is a pair of blocks. A fixed per-row overhead bounds the number of texts in a block.
BLOCK_BYTES = 2_000_000
_BYTES_PER_ROW = 6_000
# Bucket groups with more non-main blocks than this get partial passes before the complete pass.
_SMALL_BLOCK_COUNT = 8
# Use a low salting threshold for rows that contain, or are later joined to, document text.
_TEXTS_PER_PIECE = 300
_DOC_KEY_TYPE = "struct<id: bigint, tie: bigint>"


def _find_candidates(docs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return the sets with at least two shared half-keys (``halves``), joined to their text.

    ``reach`` is a centrality score: the sum of those half-keys' frequencies, which is highest at
    the center of a cluster.
    """
    half_keys = shingle_sets.select(
        "doc", "n_shingles", explode("halves").alias("half")
    )
    shared_keys = materialize(half_keys.groupBy("half").count().where(col("count") > 1))
    candidates = (
        HotKeys.counted(shared_keys, "half", "count")
        .join(half_keys, shared_keys)
        .groupBy("doc")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            sort_array(collect_list("half")).alias("halves"),
            F.sum("count").alias("reach"),
        )
        .where(size("halves") > 1)
    )
    doc_texts = docs.select(doc_key().alias("doc"), "text").dropDuplicates(["doc"])
    weight = octet_length("text").cast("bigint") + _BYTES_PER_ROW
    return candidates.hint("merge").join(doc_texts, "doc").withColumn("weight", weight)


def _lsh_bucket_keys(shingle_sets: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per pair of a set's half-keys, with the lower ``half`` and bucket ``key``."""
    exploded = shingle_sets.select(
        *keep_cols, "halves", posexplode("halves").alias("index", "half")
    )
    higher_half = explode(F.slice("halves", col("index") + 2, size("halves")))
    pairs = exploded.select(*keep_cols, "half", higher_half.alias("other"))
    return pairs.select(*keep_cols, "half", xxhash64("half", "other").alias("key"))


def _link_to_hubs(candidates: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return a ``(doc, hub)`` edge for each set matching the most central set in its buckets."""
    bucket_keys = _lsh_bucket_keys(candidates, "doc", "reach")
    most_central = F.max(struct("reach", "doc")).alias("central")
    buckets = materialize(
        bucket_keys.groupBy("key")
        .agg(most_central, F.count("*").alias("n"))
        .where("n > 1")
    )
    hub_assignments = materialize(
        HotKeys.counted(buckets, "key", "n")
        .join(bucket_keys.select("doc", "key"), buckets)
        .groupBy("doc")
        .agg(F.max("central")["doc"].alias("hub"))
        .where(col("hub") != col("doc"))
    )
    doc_texts = candidates.select("doc", "n_shingles", "text")
    size_cols = "n_shingles", "hub_shingles"
    pairs = (
        HotKeys.of(hub_assignments, "hub", _TEXTS_PER_PIECE)
        .join(
            hub_assignments.join(doc_texts, "doc"),
            doc_texts.toDF("hub", "hub_shingles", "hub_text"),
        )
        .where(100 * least(*size_cols) >= rule.percent * greatest(*size_cols))
    )
    compared = with_arrow_columns(
        pairs, struct("text", "hub_text"), rule.confirm, "linked boolean"
    )
    return store(compared.where("linked").select("doc", "hub"))


def _find_multi_hub_buckets(candidates: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Return ``(crowd, doc, hub, weight)`` for the sets in buckets with more than one hub.

    A set without a hub is its own hub. Buckets are grouped by their lower half-key and then by
    their largest hub, to avoid shuffling each text once per hash table. ``crowd`` identifies the
    resulting bucket group.
    """
    shingle_sets = candidates.select("doc", "halves", "weight").join(
        hub_edges, "doc", "left"
    )
    bucket_keys = _lsh_bucket_keys(
        shingle_sets.withColumn("hub", coalesce("hub", "doc")), "doc", "hub", "weight"
    )
    is_multi_hub = (F.min("hub.tie") != F.max("hub.tie")).alias("mixed")
    buckets = materialize(
        bucket_keys.groupBy("key")
        .agg(is_multi_hub, F.count("*").alias("n"))
        .where("mixed")
    )
    hot_keys = HotKeys.counted(buckets, "key", "n")
    unresolved = store(
        hot_keys.join(bucket_keys, buckets.select("key")).drop("key").distinct()
    )
    group_id = col("largest.hub.tie").alias("crowd")
    group_ids = _aggregate_hub_weights(unresolved, "half").select("half", group_id)
    return materialize(skew_join(unresolved, group_ids, "half").drop("half").distinct())


def _aggregate_hub_weights(members: DataFrame, group_col: str) -> DataFrame:
    hub_weights = members.groupBy(group_col, "hub").agg(F.sum("weight").alias("weight"))
    return hub_weights.groupBy(group_col).agg(
        F.max(struct("weight", "hub")).alias("largest"),
        F.sum("weight").alias("total"),
        F.count("*").alias("n_hubs"),
    )


def _plan_block_layouts(members: DataFrame) -> DataFrame:
    """Count the blocks each bucket group needs for its ``main_hub`` and for all other hubs."""
    main_weight = col("largest.weight")
    return (
        _aggregate_hub_weights(members, "crowd")
        .where(col("n_hubs") > 1)
        .select(
            "crowd",
            "n_hubs",
            col("largest.hub").alias("main_hub"),
            ceil(main_weight / BLOCK_BYTES).alias("n_main"),
            ceil((col("total") - main_weight) / BLOCK_BYTES).alias("n_loose"),
        )
    )


def _tiles(members: DataFrame, seed: int, complete: bool) -> DataFrame:
    """Hash-partition each bucket group into blocks and replicate each block to its tiles.

    Non-main blocks are numbered first. In a ``complete`` pass, each is paired with every other
    block; otherwise it is paired with a single main block.
    """
    n_main = col("n_main")
    n_non_main = col("n_loose")
    block = col("block")
    in_main_hub = col("hub") == col("main_hub")
    doc_hash = xxhash64("doc", lit(seed))

    def range_array(start: Column, stop: Column, step: Column) -> Column:
        return when(start < stop, sequence(start, stop - 1, step))

    if complete:
        partner_blocks = range_array(
            lit(0), n_non_main + when(in_main_hub, 0).otherwise(n_main), lit(1)
        )
    else:
        round_robin_blocks = range_array(block - n_non_main, n_non_main, n_main)
        partner_blocks = when(in_main_hub, round_robin_blocks).otherwise(
            array(n_non_main + block % n_main)
        )
    block_id = when(in_main_hub, n_non_main + pmod(doc_hash, n_main)).otherwise(
        pmod(doc_hash, n_non_main)
    )
    replicated = members.withColumn("block", block_id).withColumn(
        "partner", explode(partner_blocks)
    )
    tile_key = least("block", "partner").alias("low"), greatest(
        "block", "partner"
    ).alias("high")
    return replicated.where(block != col("partner")).select(
        "crowd", *tile_key, "hub", "text"
    )


def _tile_links(tiles: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return hub-to-hub edges forming a spanning forest of the matches within each tile."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        hubs = tile["hub"].combine_chunks()
        adjacency = rule.link_matrix(tile["text"].combine_chunks())
        ids, tiebreakers = (field.to_numpy() for field in hubs.flatten())
        same_hub = (ids[:, None] == ids) & (tiebreakers[:, None] == tiebreakers)
        adjacency |= same_hub
        indices = roots = np.arange(len(hubs))
        while (
            (min_roots := np.where(adjacency, roots, len(hubs)).min(axis=1)) < roots
        ).any():
            roots = min_roots[min_roots]
        merged_indices = np.flatnonzero(
            (same_hub.argmax(axis=1) == indices) & (roots != indices)
        )
        return pa.table(
            {"doc": hubs.take(merged_indices), "hub": hubs.take(roots[merged_indices])}
        )

    return tiles.groupBy("crowd", "low", "high").applyInArrow(
        build_spanning_forest, f"doc {_DOC_KEY_TYPE}, hub {_DOC_KEY_TYPE}"
    )


def _split_large_buckets(
    members: DataFrame, candidates: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Split bucket groups with multiple non-main blocks into candidate groups of possible matches.

    Each candidate group becomes a single bucket group, so that its pairs are compared only once,
    unless keeping it divided by the original bucket groups is cheaper.
    """
    large_groups = materialize(
        _plan_block_layouts(members)
        .where(col("n_loose") > 1)
        .select("crowd", "n_loose")
    )
    if large_groups.isEmpty():
        return members
    flagged = materialize(
        skew_join(members, large_groups, "crowd", "left", _TEXTS_PER_PIECE)
    )
    large_members = flagged.where(isnotnull("n_loose"))
    small_members = flagged.where(isnull("n_loose"))
    doc_texts = (
        large_members.select("doc", col("hub.tie").alias("hub"))
        .distinct()
        .join(candidates, "doc")
    )
    node_id = monotonically_increasing_id().alias("node")
    with stored(doc_texts.select("doc", "weight", node_id, "hub", "text")) as nodes:
        candidate_groups = find_candidate_groups(nodes.drop("doc", "weight"), rule)
        doc_groups = store(
            nodes.join(candidate_groups, "node").select("doc", "weight", "group")
        )
    split_members = large_members.join(doc_groups.drop("weight"), "doc")
    split_members = materialize(
        split_members.withColumn("crowd", xxhash64("group", "crowd"))
    )
    cost = F.pow(F.sum("weight"), 2).alias("cost")
    split_costs = split_members.groupBy("group", "crowd").agg(cost)
    merged_costs = (
        doc_groups.groupBy("group").agg(cost).withColumnRenamed("cost", "together")
    )
    is_split_cheaper = F.sum("cost").over(Window.partitionBy("group")) < col("together")
    new_group_id = (
        when(is_split_cheaper, col("crowd")).otherwise(xxhash64("group")).alias("name")
    )
    id_mapping = split_costs.join(merged_costs, "group").select("crowd", new_group_id)
    with_new_ids = skew_join(
        split_members, id_mapping, "crowd", rows_per_piece=_TEXTS_PER_PIECE
    )
    regrouped = (
        with_new_ids.withColumn("crowd", col("name"))
        .select(*members.columns)
        .distinct()
    )
    return materialize(small_members.drop("n_loose").unionByName(regrouped))


def _find_connected_components(
    candidates: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return ``(node, lowest)`` for each set connected to a set with a smaller key.

    Partial passes repeat while they merge at least a quarter of the hubs in large bucket groups.
    They are only an optimization: the final complete pass finds any matches they miss.
    """

    def run_tile_pass(layouts: DataFrame, seed: int, complete: bool) -> DataFrame:
        with_layouts = skew_join(
            members, layouts, "crowd", rows_per_piece=_TEXTS_PER_PIECE
        )
        tiles = _tiles(
            with_layouts.join(candidates.select("doc", "text"), "doc"), seed, complete
        )
        return connected_components(edges.union(store(_tile_links(tiles, rule))))

    edges = _link_to_hubs(candidates, rule)
    members, prev_n_hubs = (
        _split_large_buckets(
            _find_multi_hub_buckets(candidates, edges), candidates, rule
        ),
        math.inf,
    )
    for seed in count():
        layouts = materialize(_plan_block_layouts(members))
        large_layouts = layouts.where(col("n_loose") > _SMALL_BLOCK_COUNT)
        n_hubs = large_layouts.agg(F.sum("n_hubs")).first()[0]
        if not n_hubs or n_hubs > 0.75 * prev_n_hubs:
            return run_tile_pass(layouts, seed, complete=True)
        edges = run_tile_pass(large_layouts, seed, complete=False)
        merged = members.join(edges.withColumnRenamed("node", "doc"), "doc", "left")
        members = materialize(
            merged.withColumn("hub", coalesce("lowest", "doc")).drop("lowest")
        )
        prev_n_hubs = n_hubs


def _assign_components(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each row's ``doc`` key, ``n_shingles`` and the ``lowest`` key in its component."""
    keyed_docs = docs.select("doc_id", doc_key().alias("doc"), "text")
    schema = "n_shingles bigint, digest binary, halves array<bigint>"
    signatures = store(
        with_arrow_columns(keyed_docs, "text", rule.sign, schema).drop("text")
    )
    non_empty_docs = signatures.where(col("n_shingles") > 0)
    first_values = (first(name).alias(name) for name in ("n_shingles", "halves"))
    with (
        stored(
            non_empty_docs.groupBy("digest").agg(
                F.min("doc").alias("doc"), *first_values
            )
        ) as shingle_sets,
        stored(_find_candidates(docs, shingle_sets)) as candidates,
    ):
        labeled_sets = shingle_sets.join(
            _find_connected_components(candidates, rule),
            col("doc") == col("node"),
            "left",
        )
        components = materialize(
            labeled_sets.select("digest", coalesce("lowest", "doc").alias("lowest"))
        )
    empty_docs = signatures.where(col("n_shingles") == 0).withColumn(
        "lowest", col("doc")
    )
    return skew_join(non_empty_docs.drop("halves"), components, "digest").unionByName(
        empty_docs.drop("halves")
    )


def near_duplicate_groups(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true
    if that is the document's own id. A text shorter than a shingle has a single shingle containing
    all its words. A null text, or one without words, has no shingles and matches nothing. Null ids
    sort last. Rows with the same id are evaluated separately by text, and duplicate rows get the
    same result. Other columns are ignored.
    """
    is_representative = col("lowest.id") == col("doc.id")
    component_id = (
        when(is_representative, col("doc_id"))
        .otherwise(col("lowest.id"))
        .alias("component_id")
    )
    return _assign_components(docs, rule).select(
        "doc_id", "n_shingles", component_id, is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_groups`` component.

    All columns are preserved. Rows with the same id and text are deduplicated.
    """
    return filter_by_doc_keys(
        docs, _assign_components(docs, rule).where(col("doc") == col("lowest"))
    )
