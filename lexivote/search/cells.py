"""Approximate nearest neighbour search over a tree of cells, scoring only a fraction of all pairs.

1. **Indexing.** An oversized cell is recursively split around centres fitted to a sample of its
   vectors (Muja and Lowe, 2014). Every vector is assigned to one *leaf*. Only the root centres
   are broadcast, so nothing that grows with the corpus is collected to the driver.
2. **Beam search.** At each level, a probe is scored against the child centres of its top ``beam``
   cells from the previous level. It is then scored exactly against all vectors in its top leaves.
3. **Calibration.** The required beam width and leaf count depend on the data. Both are measured by
   routing a few hundred probes whose true matches are known from an exhaustive search.

The cost per probe is therefore the search width times the tree depth. The width grows with the
corpus if it covers very many unrelated topics. Exhaustive search is the fallback for any probe
whose leaves yield fewer than ``k`` matches, and for all probes if the target recall cannot be met.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    least,
    lit,
    pmod,
    xxhash64,
)

from lexivote.functions.sparse import rebatch_by_entries
from lexivote.operators.vectors import VECTOR_COLUMNS, fingerprint
from lexivote.plans.joins import is_broadcastable, skew_join
from lexivote.plans.lineage import keeping_only_result, materialize, store, stored
from lexivote.plans.ranking import rank_per_group
from lexivote.search import blocks, corpus, sweeps
from lexivote.search.centres import CENTRES_SCHEMA, fit_centres
from lexivote.search.matches import fit_broadcast
from lexivote.search.spec import SearchSpec

TARGET_RECALL = 0.95
CELL_ROWS = 1000
FAN_OUT = 64
# Approximate number of entries sampled to fit one cell's centres (roughly 5,000 pages).
SAMPLE_ENTRIES = 500_000
CALIBRATION_PROBES = 500
BEAMS = (4, 8, 16, 32, 64)

_ROOT_CELL = ""
# Size child cells at a quarter of the row limit, so that few of them need another split.
_HEADROOM = 4
# A child with more than this fraction of its parent's rows is not split again, whatever its size.
_STALLED_SPLIT_RATIO = 0.9
# Large probe sets are replicated to their cells only up to this average replication factor.
_MAX_REPLICAS = 2


def _join_cells(df: DataFrame, cells: DataFrame) -> DataFrame:
    """Join ``df`` to a narrow, materialized table with one row per ``_cell``."""
    if is_broadcastable(cells):
        return df.join(broadcast(cells), "_cell")
    return skew_join(df, cells, "_cell")


def _search_root_centres(
    probes: DataFrame, centres: DataFrame, search: SearchSpec
) -> DataFrame:
    """Search the root centres by broadcasting them.

    This is safe because there are at most ``FAN_OUT``, each capped at ``MAX_CENTRE_WORDS`` words.
    """
    return blocks.local_matches(probes, centres.drop("_cell"), search)


def _candidate_batches(
    block: pa.RecordBatch, targets: sweeps.Batches
) -> Iterator[tuple]:
    """Yield each batch of a cell's targets with the row indices of ``block`` routed to that cell."""
    cells = block["_cells"]
    routes = pa.table({"cell": cells.flatten(), "row": pc.list_parent_indices(cells)})
    grouped = routes.group_by("cell", use_threads=False).aggregate([("row", "list")])
    probe_rows_by_cell = dict(
        zip(grouped["cell"].to_pylist(), grouped["row_list"].to_numpy())
    )
    for cell, batches in blocks.group_sorted_batches(targets, "_cell"):
        if cell in probe_rows_by_cell:
            yield from (
                (batch, probe_rows_by_cell[cell])
                for batch in rebatch_by_entries(batches)
            )


def _search_cells_streaming(
    routes: DataFrame, probes: DataFrame, targets: DataFrame, search: SearchSpec
) -> DataFrame:
    """Variant of :func:`_search_cells` that avoids replicating each probe to its cells.

    Probes are held in blocks along with their cell lists while the targets are streamed.
    """
    key = search.probe_key
    cores = probes.sparkSession.sparkContext.defaultParallelism
    target_size = blocks.count_vectors_and_entries(targets)
    n_blocks, n_shards = blocks.plan_grid(
        blocks.count_vectors_and_entries(probes), target_size, cores
    )
    cell_lists = routes.groupBy(key).agg(collect_list("_cell").alias("_cells"))
    probe_blocks = sweeps.partition_into_blocks(
        probes.select(key, *VECTOR_COLUMNS).join(cell_lists, key), n_blocks, key
    )
    targets_by_cell = targets.repartitionByRange(
        blocks.plan_tasks(target_size[1], cores), "_cell", search.target_key
    )
    candidates = sweeps.block_nested_loop_join(
        probe_blocks,
        targets_by_cell.sortWithinPartitions("_cell"),
        "_cell",
        n_shards,
        lambda block, shard: blocks.top_k_candidates(
            block, _candidate_batches(block, shard), search
        ),
        blocks.candidate_schema(probes, targets.drop("_cell"), search),
    )
    return search.best(candidates)


def _search_cells(
    routes: DataFrame, probes: DataFrame, targets: DataFrame, search: SearchSpec
) -> DataFrame:
    """Return each probe's top-k ``targets`` within the cells listed for it in ``routes``."""
    key = search.probe_key
    probe_size = blocks.count_vectors_and_entries(probes)
    if (
        not blocks.fits_in_one_block(probe_size)
        and routes.count() > _MAX_REPLICAS * probe_size[0]
    ):
        return _search_cells_streaming(routes, probes, targets, search)
    route_loads = routes.join(probes.select(key, blocks.load().alias("load")), key)
    probe_loads = route_loads.groupBy("_cell").agg(F.sum("load").alias("asked"))
    target_loads = targets.groupBy("_cell").agg(F.sum(blocks.load()).alias("held"))
    n_blocks = blocks.block_count_for_load(col("asked"))
    n_shards = blocks.block_count_for_load(col("held"))
    shuffle_load = (
        col("asked").cast("double") * n_shards + col("held").cast("double") * n_blocks
    )
    plan = probe_loads.join(target_loads, "_cell").select(
        "_cell", n_blocks, n_shards, shuffle_load
    )
    plan = materialize(plan.toDF("_cell", *blocks.GRID_COLUMNS, "dealt"))
    cores = probes.sparkSession.sparkContext.defaultParallelism
    n_tasks = blocks.plan_tasks(plan.agg(F.sum("dealt")).first()[0] or 0, cores)
    cell_probes, cell_targets = (
        _join_cells(df, plan.drop("dealt")) for df in (routes, targets)
    )
    cell_probes = cell_probes.join(probes.select(key, *VECTOR_COLUMNS), key)
    return blocks.grouped_tiled_matches(
        cell_probes, cell_targets, search, "_cell", n_tasks
    )


def _search_exhaustive(
    probes: DataFrame, targets: DataFrame, search: SearchSpec
) -> DataFrame:
    """Search all targets, broadcasting the probes if they are small enough and tiling otherwise."""
    probe_size = blocks.count_vectors_and_entries(probes)
    if fit_broadcast(*probe_size):
        return blocks.broadcast_matches(probes, targets, search)
    return sweeps.exhaustive_matches(probes, targets, search, probe_size)


def _fit_level(assignments: DataFrame, vectors: DataFrame, key: str) -> DataFrame:
    """Fit child centres for each cell in ``assignments``, using a hash-based sample of its vectors."""
    hashed = assignments.withColumn("_lot", xxhash64("_cell", key))
    loads = hashed.join(vectors.select(key, blocks.load().alias("load")), key)
    cell_stats = loads.groupBy("_cell").agg(
        F.sum("load").alias("load"),
        F.min("_lot").alias("first_lot"),
        least(ceil(_HEADROOM * count("*") / CELL_ROWS), lit(FAN_OUT)).alias(
            "_n_children"
        ),
    )
    is_sampled = (pmod("_lot", "load") < SAMPLE_ENTRIES) | (
        col("_lot") == col("first_lot")
    )
    sample = _join_cells(hashed, materialize(cell_stats)).where(is_sampled)
    sample_vectors = sample.join(vectors.select(key, *VECTOR_COLUMNS), key)
    return materialize(
        sample_vectors.groupBy("_cell").applyInArrow(fit_centres, CENTRES_SCHEMA)
    )


def _mark_leaves(centres: DataFrame, assignments: DataFrame) -> DataFrame:
    """Drop centres with no assigned vectors and add an ``_is_leaf`` flag to the rest."""
    children = centres.join(
        assignments.groupBy(col("_cell").alias("_child")).count(), "_child"
    )
    parent_sizes = children.groupBy("_cell").agg(F.sum("count").alias("family"))
    is_leaf = (col("count") <= CELL_ROWS) | (
        col("count") > _STALLED_SPLIT_RATIO * col("family")
    )
    flagged = children.join(parent_sizes, "_cell").select(
        *centres.columns, is_leaf.alias("_is_leaf")
    )
    return materialize(flagged)


@dataclass(frozen=True)
class BeamSearchParams:
    """The beam width at each level and the number of leaves searched per probe.

    ``recall`` is the fraction of the calibration probes' true matches found in those leaves.
    """

    beam: int
    n_leaves: int
    recall: float


@dataclass(frozen=True)
class CellTree:
    """A hierarchical index that clusters vectors by direction.

    Attributes:
        levels: one table per level, root first, listing each ``_child`` of a ``_cell`` with its
            centre and ``_is_leaf`` flag.
        residents: the indexed vectors, each with its leaf in ``_cell``.
    """

    levels: tuple[DataFrame, ...]
    residents: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, key: str) -> CellTree:
        """Build a tree over the materialized ``vectors``, whose ``key`` must be unique.

        Vectors that clustering cannot separate stay in one large leaf, which is searched in tiles.
        """
        centre_search = SearchSpec(key, "_child", k=1, positive_only=False)
        to_split = vectors.select(key, lit(_ROOT_CELL).alias("_cell"))
        levels = []
        leaf_assignments = []
        while not levels or not to_split.isEmpty():
            centres = _fit_level(to_split, vectors, key)
            if levels:
                assignments = _search_cells(to_split, vectors, centres, centre_search)
            else:
                assignments = _search_root_centres(vectors, centres, centre_search)
            assignments = store(assignments.select(key, col("_child").alias("_cell")))
            levels.append(_mark_leaves(centres, assignments))
            leaf_flags = levels[-1].select(col("_child").alias("_cell"), "_is_leaf")
            flagged = materialize(_join_cells(assignments, leaf_flags))
            leaf_assignments.append(flagged.where("_is_leaf").select(key, "_cell"))
            to_split = flagged.where("NOT _is_leaf").select(key, "_cell")
        return cls(
            tuple(levels),
            materialize(vectors.join(reduce(DataFrame.union, leaf_assignments), key)),
        )

    def route(self, probes: DataFrame, key: str, beam_width: int) -> DataFrame:
        """Find each probe's candidate leaves by beam search.

        Returns ``(key, _cell, place)``, where ``place`` is the leaf's rank and 1 is the nearest.
        """
        centre_search = SearchSpec(key, "_child", k=beam_width, positive_only=False)
        child = col("_child").alias("_cell")
        level_matches = [
            store(_search_root_centres(probes, self.levels[0], centre_search))
        ]
        for centres in self.levels[1:]:
            routes = level_matches[-1].where("NOT _is_leaf").select(key, child)
            level_matches.append(
                store(_search_cells(routes, probes, centres, centre_search))
            )
        leaves = reduce(DataFrame.union, level_matches).where("_is_leaf")
        ranked = rank_per_group(leaves, [key], [desc("score"), "_child"], "place")
        return ranked.select(key, child, "place")

    def reach_for(
        self, probes: DataFrame, search: SearchSpec, recall: float
    ) -> BeamSearchParams | None:
        """Return the smallest beam width and leaf count that achieve ``recall``, or ``None``.

        Recall is measured on up to ``CALIBRATION_PROBES`` probes sampled by key hash. Only matches
        with positive scores count.
        """
        key = search.probe_key
        sample = materialize(
            probes.orderBy(xxhash64(key), key).limit(CALIBRATION_PROBES)
        )
        ground_truth = _search_exhaustive(
            sample, self.residents, replace(search, positive_only=True)
        )
        ground_truth = materialize(ground_truth.select(key, "_cell"))
        n_true = ground_truth.count()
        for beam_width in BEAMS if n_true else ():
            by_leaf_rank = ground_truth.join(
                self.route(sample, key, beam_width), [key, "_cell"]
            ).groupBy("place")
            n_found = 0
            for leaf_rank, n_matches in sorted(by_leaf_rank.count().collect()):
                n_found += n_matches
                if n_found >= recall * n_true:
                    return BeamSearchParams(beam_width, leaf_rank, n_found / n_true)
        return None

    def matches(
        self, probes: DataFrame, search: SearchSpec, params: BeamSearchParams
    ) -> DataFrame:
        """Return each materialized probe's top-k matches in its nearest leaves, with exact scores.

        Probes with fewer than ``k`` matches fall back to exhaustive search, so every probe gets as
        many matches as an exact search would return.
        """
        key = search.probe_key
        routes = self.route(probes, key, params.beam).where(
            col("place") <= params.n_leaves
        )
        routes = store(routes.drop("place"))
        leaf_matches = _search_cells(
            routes, probes, self.residents, replace(search, positive_only=True)
        )
        leaf_matches = store(leaf_matches)
        complete_keys = leaf_matches.where(col("rank") == search.k).select(key)
        incomplete_probes = materialize(probes.join(complete_keys, key, "left_anti"))
        if incomplete_probes.isEmpty():
            return leaf_matches
        fallback_matches = _search_exhaustive(
            incomplete_probes, self.residents.drop("_cell"), search
        )
        return leaf_matches.join(
            incomplete_probes.select(key), key, "left_anti"
        ).unionByName(fallback_matches)


def match_approximate(
    probes: DataFrame | None,
    targets: DataFrame,
    search: SearchSpec,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Run ``search`` approximately, replacing about ``1 - recall`` of matches with the next best.

    Both tables are read several times. If ``probes`` is ``None``, the targets are also the probes.
    Duplicate vectors are searched once and count once towards recall. A ``recall`` of 1 runs the
    exact search.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1: {recall}")
    if recall < 1:
        return _match_in_cells(probes, targets, search, recall)
    return _match_exact(probes, targets, search)


@keeping_only_result
def _match_in_cells(
    probes: DataFrame | None, targets: DataFrame, search: SearchSpec, recall: float
) -> DataFrame:
    distinct_search = corpus.to_distinct_search(search)
    with stored(
        corpus.deduplicate_targets(targets, distinct_search).drop("_content")
    ) as distinct_targets:
        tree = CellTree.build(distinct_targets, search.target_key)
    if probes is None:
        all_probes = targets.withColumnRenamed(search.target_key, search.probe_key)
        distinct_probes = tree.residents.select(
            fingerprint().alias("_content"), *VECTOR_COLUMNS
        )
    else:
        all_probes = probes
        distinct_probes = store(corpus.deduplicate_probes(probes))
    if params := tree.reach_for(
        distinct_probes, distinct_search, _adjust_recall_for_self_match(recall, search)
    ):
        return corpus.expand_duplicate_matches(
            tree.matches(distinct_probes, distinct_search, params), all_probes, search
        )
    return _match_exact(probes, targets, search)


def _match_exact(
    probes: DataFrame | None, targets: DataFrame, search: SearchSpec
) -> DataFrame:
    if probes is None:
        return corpus.match_within(targets, search)
    return corpus.match_corpus(probes, targets, search)


def _adjust_recall_for_self_match(recall: float, search: SearchSpec) -> float:
    """Among distinct vectors a probe also finds itself, which must not flatter the recall."""
    return (recall * search.k + search.skip_self) / (search.k + search.skip_self)
