"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

The method follows Amato and Savino (2008): nearby vectors rank a fixed set of pivots in nearly the
same order. Each vector is added to the posting lists of its nearest pivots, along with that pivot's
rank. A query reads only the posting lists of its own nearest pivots, orders the vectors by
Spearman's footrule distance between the two permutations, and reranks the top candidates by exact
cosine. The candidate list grows until the best results all fall in its first quarter.

Near-duplicate vectors rank distant pivots identically, so a dense cluster needs its own pivots.
Pivots are sampled from the data, so each cluster gets a proportional share. All but the first pivot
of a cluster are *local*: they rank last for distant vectors, so they do not dominate the
permutations of unrelated vectors. Identical vectors are indexed once, with all their ids.

The index is partitioned into equal-sized shards by each vector's nearest (*home*) pivot. A query
first searches its home shard, then only the shards that the triangle inequality cannot rule out.
Each task holds one *rack*, a bounded-size group of adjacent shards, and streams through the query
blocks that need any of those shards.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from lexivote.llm import texts
from lexivote.llm.permutations import QueryBlock, VoronoiCells, Pivots, Shard
from lexivote.llm.rows import with_arrow_columns
from lexivote.plans.lineage import store, stored
from lexivote.plans.ranking import top_n_per_group

SEARCH_DEPTH = 200
RACK_BYTES = 64_000_000

_BLOCK_ROWS = 512
_VECTORS_SCHEMA = "ids array<bigint>, vectors array<double>"
_SHARD_SCHEMA = (
    f"{_VECTORS_SCHEMA}, id_starts array<bigint>, starts array<bigint>, members array<int>, "
    "places array<int>"
)
_BLOCK_SCHEMA = (
    f"{_VECTORS_SCHEMA}, orders array<int>, own array<int>, floors array<double>"
)
# Sentinel lower than any cosine similarity.
_NO_LOWER_BOUND = -2.0


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    squared_norm = aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)
    # Spark orders NaN above infinity, and a null component makes the sum null.
    valid_df = df.where(
        col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )
    return valid_df.select(
        col("vec_id").cast("bigint").alias("vec_id"), vector.alias("embedding")
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


def _arrays_to_row(**arrays: np.ndarray) -> dict[str, pa.Array]:
    return {name: pa.array([values.ravel()]) for name, values in arrays.items()}


def _row_to_arrays(row: pa.StructScalar) -> list[np.ndarray]:
    return [field.values.to_numpy() for field in row.values()]


def _assign_home_pivots(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    """Keep the minimum vector per id and add its nearest pivot (``home``) and ``distance``."""
    deduplicated = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    width = pivots.units.shape[1]
    schema = "home bigint, distance double"
    return with_arrow_columns(
        deduplicated,
        "embedding",
        lambda batch: pivots.homes(_to_matrix(batch, width)),
        schema,
    )


def _assign_shards(homes_df: DataFrame, cells: VoronoiCells) -> DataFrame:
    """Assign each row a shard ``number`` in its home cell. There are few enough cells to broadcast."""
    starts = np.minimum(cells.offsets[:-1], cells.offsets[-1] - 1)
    sizes = np.diff(cells.offsets)
    cell_ranges = pa.table(
        {"home": np.arange(len(sizes)), "start": starts, "size": np.maximum(sizes, 1)}
    )
    shard_id = expr(
        f"int((start + pmod(xxhash64(vec_id), size)) div {cells.shard_rows})"
    )
    with_ranges = homes_df.join(
        broadcast(homes_df.sparkSession.createDataFrame(cell_ranges)), "home"
    )
    return with_ranges.select("vec_id", "embedding", shard_id.alias("number"))


@dataclass(frozen=True)
class _SearchPass:
    """Executor-side logic for one search pass, over the queries' home shards or the other shards."""

    cells: VoronoiCells
    rack_shards: int
    k: int
    depth: int
    at_home: bool

    def _racks(self, block: QueryBlock) -> np.ndarray:
        if self.at_home:
            return np.unique(block.own // self.rack_shards)
        is_reachable = self.cells.within_reach(block).any(axis=0)
        first_rack, last_rack = (
            shard_ids // self.rack_shards for shard_ids in self.cells.shard_spans()
        )
        return np.flatnonzero(
            texts.span_coverage_mask(
                first_rack[is_reachable], last_rack[is_reachable] + 1, last_rack[-1] + 1
            )
        )

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Group queries into blocks, each listing the ``racks`` that any of its queries needs."""
        pivots = self.cells.pivots
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                ids, vectors, *other_columns = batch[
                    start : start + _BLOCK_ROWS
                ].columns
                matrix = _to_matrix(vectors, pivots.units.shape[1])
                home_shards, lower_bounds = (
                    column.to_numpy() for column in other_columns
                )
                block = QueryBlock(
                    ids.to_numpy(),
                    matrix,
                    pivots.orders(matrix),
                    home_shards,
                    lower_bounds,
                )
                racks = self._racks(block).astype(np.int32)
                yield pa.record_batch(_arrays_to_row(**block._asdict(), racks=racks))

    def _answers(
        self, probes: Iterator[pa.StructScalar]
    ) -> Iterator[tuple[pa.Table, int]]:
        for probe in probes:
            ids, *flat_matrices, home_shards, lower_bounds = _row_to_arrays(
                probe["block"]
            )
            block = QueryBlock(
                ids,
                *(column.reshape(len(ids), -1) for column in flat_matrices),
                home_shards,
                lower_bounds,
            )
            shard_id = probe["number"].as_py()
            needs_shard = (
                home_shards == shard_id
                if self.at_home
                else self.cells.visitors(block, shard_id)
            )
            if needs_shard.any():
                shard_queries = QueryBlock(*(column[needs_shard] for column in block))
                yield Shard(*_row_to_arrays(probe["shard"])).search(
                    shard_queries, self.k, self.depth
                )

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search each block's consecutive (block, shard) rows and keep the top ``k`` per query.

        An extra row with a null ``query_id`` reports the number of cosines computed for the block.
        """
        probes = (probe for batch in batches for probe in batch.to_struct_array())
        for _, block_probes in groupby(
            probes, lambda probe: probe["block"]["ids"][0].as_py()
        ):
            if shard_results := list(self._answers(block_probes)):
                tables, scored_counts = zip(*shard_results)
                candidates = pa.concat_tables(tables)
                query_ids, vec_ids, scores = (
                    column.to_numpy() for column in candidates.columns
                )
                order = np.lexsort((vec_ids, -scores, query_ids))
                ranks = np.arange(len(order)) - np.searchsorted(
                    query_ids[order], query_ids[order]
                )
                top_k = candidates.take(order[ranks < self.k])
                metrics = pa.table({"n_scored": [sum(scored_counts)]})
                yield from pa.concat_tables(
                    [top_k, metrics], promote_options="default"
                ).to_batches()


@dataclass(frozen=True)
class PermutationIndex:
    """An index made up of the pivots' Voronoi cells and a stored table with one row per shard."""

    cells: VoronoiCells
    n_shards: int
    shards: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        n_pivots: int = 2048,
        prefix: int = 80,
        shard_rows: int = 4096,
    ) -> PermutationIndex:
        """Index every ``(vec_id, embedding)`` under its ``prefix`` nearest pivots.

        Sampling is used only to choose the pivots, from ``2 * n_pivots`` rows. A row is skipped if
        its id is null, or if its vector is null, zero, non-finite, contains a null or does not have
        the most common dimension. A duplicate id is indexed once, with its minimum vector. Other
        columns are ignored.
        """
        valid_df = _filter_valid_vectors(df)
        width_counts = valid_df.groupBy(size("embedding").alias("width")).count()
        width, n_rows = width_counts.orderBy(desc("count"), "width").first() or (1, 1)
        vectors = valid_df.where(size("embedding") == width)
        sample = (
            vectors.orderBy(xxhash64("vec_id", "embedding"))
            .limit(2 * n_pivots)
            .toArrow()
        )
        pivots = Pivots.of(
            _to_matrix(sample["embedding"].combine_chunks(), width), n_pivots, prefix
        )
        n_shards = math.ceil(n_rows / shard_rows)

        def build_shard(table: pa.Table) -> pa.Table:
            ids, vectors, shard_ids = table.sort_by("vec_id").columns
            shard = Shard.of(
                ids.to_numpy(), _to_matrix(vectors.combine_chunks(), width), pivots
            )
            return pa.table(
                {"number": shard_ids[:1], **_arrays_to_row(**shard._asdict())}
            )

        with stored(_assign_home_pivots(vectors, pivots)) as homes_df:
            cell_stats = (
                homes_df.groupBy("home").agg(count("*"), F.max("distance")).toArrow()
            )
            cell_ids, *stat_columns = (
                column.to_numpy() for column in cell_stats.columns
            )
            sizes = np.zeros(len(pivots.units), int)
            radii = np.full(len(pivots.units), -np.inf)
            sizes[cell_ids], radii[cell_ids] = stat_columns
            cells = VoronoiCells(
                pivots,
                texts.lengths_to_offsets(sizes),
                radii,
                math.ceil(n_rows / n_shards),
            )
            partitioned = _assign_shards(homes_df, cells).repartitionById(
                n_shards, "number"
            )
            shards = partitioned.groupBy("number").applyInArrow(
                build_shard, f"number int, {_SHARD_SCHEMA}"
            )
            return cls(cells, n_shards, store(shards))

    def _run(self, queries: DataFrame, k: int, depth: int, at_home: bool) -> DataFrame:
        """Run one search pass for stored queries with a score lower bound (``floor``).

        The rack size is reduced if needed to keep all cores busy.
        """
        pivots = self.cells.pivots
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        shard_bytes = (
            8 * self.cells.shard_rows * (2 + pivots.units.shape[1] + pivots.prefix)
        )
        shards_per_rack = max(
            min(RACK_BYTES // shard_bytes, self.n_shards // n_cores), 1
        )
        search_pass = _SearchPass(
            self.cells, shards_per_rack, k, max(depth, k + 1), at_home
        )
        # Queries from adjacent shards need mostly the same racks, so sort them into the same block.
        sorted_queries = queries.orderBy("number", "vec_id")
        blocks = sorted_queries.mapInArrow(
            search_pass.route, f"{_BLOCK_SCHEMA}, racks array<int>"
        )
        blocks_by_rack = blocks.select(
            explode("racks"), struct(*QueryBlock._fields)
        ).toDF("rack", "block")
        rack_id = expr(f"int(number div {shards_per_rack})").alias("rack")
        shards_by_rack = self.shards.select(
            rack_id, "number", struct(*Shard._fields).alias("shard")
        )
        n_racks = math.ceil(self.n_shards / shards_per_rack)
        blocks_by_rack, shards_by_rack = (
            side.repartitionById(n_racks, "rack")
            for side in (blocks_by_rack, shards_by_rack)
        )
        # A sort-merge join buffers each key's right side in memory, so that side must be bounded.
        probes = blocks_by_rack.hint("merge").join(shards_by_rack, "rack")
        schema = "query_id bigint, vec_id bigint, score double, n_scored bigint"
        return probes.mapInArrow(search_pass.search, schema)

    def _candidates(self, query_df: DataFrame, k: int, depth: int) -> DataFrame:
        pivots = self.cells.pivots
        is_searchable = (size("embedding") == pivots.units.shape[1]) & lit(
            pivots.prefix > 0
        )
        queries = store(
            _assign_shards(
                _assign_home_pivots(
                    _filter_valid_vectors(query_df).where(is_searchable), pivots
                ),
                self.cells,
            )
        )
        home_results = self._run(
            queries.withColumn("floor", lit(_NO_LOWER_BOUND)), k, depth, at_home=True
        )
        if self.n_shards == 1:
            return home_results
        home_results = store(home_results)
        kth_score = when(count("*") == k, F.min("score")).alias("floor")
        lower_bounds = home_results.groupBy(col("query_id").alias("vec_id")).agg(
            kth_score
        )
        bounded_queries = store(
            queries.join(lower_bounds, "vec_id", "left").fillna(
                {"floor": _NO_LOWER_BOUND}
            )
        )
        return home_results.union(self._run(bounded_queries, k, depth, at_home=False))

    def search(
        self, query_df: DataFrame, k: int, depth: int = SEARCH_DEPTH
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's approximate ``k`` nearest.

        In each probed shard, the top ``depth`` vectors by footrule distance are reranked by exact
        cosine. The depth doubles until the best results fall in the first quarter, and a ``depth``
        covering a whole shard gives an exact search. A query's own id is excluded, and ties are
        broken by the smaller id. Queries are validated and deduplicated like indexed rows.
        """
        candidates = self._candidates(query_df, k, depth).dropna(subset="query_id")
        ranked = top_n_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
        return ranked.select("query_id", "rank", "vec_id", "score")

    def reranked_share(
        self, query_df: DataFrame, k: int, depth: int = SEARCH_DEPTH
    ) -> float:
        """Return the average fraction of indexed rows that :meth:`search` reranks per query."""
        candidates = self._candidates(query_df, k, depth)
        n_scored, n_queries = candidates.agg(
            F.sum("n_scored"), count_distinct("query_id")
        ).first()
        return n_scored / (n_queries * self.cells.offsets[-1]) if n_queries else 0.0

    def recall(self, query_df: DataFrame, k: int, depth: int = SEARCH_DEPTH) -> float:
        """Return the recall@k of :meth:`search`, or 1 if there are no true neighbours.

        This runs an exact search as ground truth, so use it on a few queries to tune ``depth``.
        """
        join_keys = ["query_id", "vec_id"]
        retrieved = self.search(query_df, k, depth).select(
            *join_keys, lit(1).alias("hit")
        )
        ground_truth = self.search(query_df, k, sys.maxsize).join(
            retrieved, join_keys, "left"
        )
        n_hits, n_true = ground_truth.agg(count("hit"), count("*")).first()
        return n_hits / n_true if n_true else 1.0
