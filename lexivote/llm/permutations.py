"""Executor-side components of the permutation index: pivots, Voronoi cells and shards."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lexivote.functions.sparse import concat_ranges
from lexivote.llm import texts

_DUPLICATE_COSINE = 0.95
_LOCAL_COSINE = 0.8
# Reranking stops once the depth exceeds this multiple of every top result's footrule rank.
_MARGIN = 4
# Upper bound on the rounding error of a distance derived from a cosine.
_TOLERANCE = 1e-6
# Working set size of one batch, in array elements.
_MAX_BATCH_ELEMENTS = 1 << 19


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    """Convert to Euclidean distances between unit vectors, which obey the triangle inequality."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _split_into_batches(rows: np.ndarray, elements_per_row: float) -> list[np.ndarray]:
    batch_size = max(int(_MAX_BATCH_ELEMENTS / elements_per_row), 1)
    return np.split(rows, range(batch_size, len(rows), batch_size))


@dataclass(frozen=True)
class Pivots:
    """Pivot unit vectors, a mask of the local pivots, and the permutation prefix length."""

    units: np.ndarray
    is_local: np.ndarray
    prefix: int

    @classmethod
    def of(cls, sample: np.ndarray, n_pivots: int, prefix: int) -> Pivots:
        """Select the first distinct unit vectors of a sample as pivots.

        A pivot with an earlier near-duplicate is marked local and placed next to the first one.
        """
        unit_vectors = _l2_normalize(sample)
        unit_vectors = unit_vectors[
            np.sort(np.unique(unit_vectors, axis=0, return_index=True)[1])[:n_pivots]
        ]
        first_duplicates = np.array(
            [
                (row > _DUPLICATE_COSINE).argmax()
                for row in unit_vectors @ unit_vectors.T
            ],
            int,
        )
        order = np.argsort(first_duplicates, kind="stable")
        return cls(
            unit_vectors[order],
            first_duplicates[order] != order,
            min(prefix, len(unit_vectors)),
        )

    def orders(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's nearest pivots, nearest first. Distant local pivots rank last."""
        permutations = []
        for batch in _split_into_batches(_l2_normalize(vectors), len(self.units)):
            dissimilarity = -batch @ self.units.T
            dissimilarity[(dissimilarity > -_LOCAL_COSINE) & self.is_local] += 2
            nearest = np.argpartition(dissimilarity, self.prefix - 1, axis=1)[
                :, : self.prefix
            ]
            order = np.argsort(
                np.take_along_axis(dissimilarity, nearest, axis=1), axis=1
            )
            permutations.append(
                np.take_along_axis(nearest, order, axis=1).astype(np.int32)
            )
        return np.vstack(permutations)

    def homes(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Return each vector's nearest pivot (``home``) and its ``distance`` to that pivot."""
        unit_vectors = _l2_normalize(vectors)
        batches = _split_into_batches(unit_vectors, len(self.units))
        nearest = np.concatenate(
            [(batch @ self.units.T).argmax(axis=1) for batch in batches]
        )
        return {"home": nearest, "distance": _norms(unit_vectors - self.units[nearest])}


class QueryBlock(NamedTuple):
    """A batch of queries.

    ``orders`` holds their pivot permutations, ``own`` their home shards, and ``floors`` a known
    lower bound on the cosine of each query's top results.
    """

    ids: np.ndarray
    vectors: np.ndarray
    orders: np.ndarray
    own: np.ndarray
    floors: np.ndarray


@dataclass(frozen=True)
class VoronoiCells:
    """The Voronoi cell of each pivot: the vectors nearest to it, and their bounding radius.

    Cells are concatenated and split into shards of ``shard_rows`` vectors, so small cells share a
    shard and a large cell spans as many shards as it needs.
    """

    pivots: Pivots
    offsets: np.ndarray
    radii: np.ndarray
    shard_rows: int

    def shard_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last shard of each cell."""
        return (
            self.offsets[:-1] // self.shard_rows,
            (self.offsets[1:] - 1) // self.shard_rows,
        )

    def within_reach(
        self, block: QueryBlock, cells: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return a query-by-cell mask of the cells that could meet each query's lower bound."""
        pivot_distances = _cosines_to_distances(
            _l2_normalize(block.vectors) @ self.pivots.units[cells].T
        )
        return (
            pivot_distances - self.radii[cells]
            <= _cosines_to_distances(block.floors)[:, None] + _TOLERANCE
        )

    def visitors(self, block: QueryBlock, shard_id: int) -> np.ndarray:
        """Return a mask of the queries from other home shards that must probe this shard."""
        first_shard, last_shard = self.shard_spans()
        is_reachable = self.within_reach(
            block, (first_shard <= shard_id) & (shard_id <= last_shard)
        )
        return is_reachable.any(axis=1) & (block.own != shard_id)


class Shard(NamedTuple):
    """Distinct vectors, sorted by their smallest id, and an inverted index over them.

    The ids of vector ``v`` are stored in ascending order from ``id_starts[v]``. The posting list of
    pivot ``p`` begins at ``starts[p]`` in ``members`` (vector indices) and ``places`` (pivot ranks).
    """

    ids: np.ndarray
    vectors: np.ndarray
    id_starts: np.ndarray
    starts: np.ndarray
    members: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, pivots: Pivots) -> Shard:
        """Build a shard from vectors sorted by ascending id."""
        _, first_indices, inverse = np.unique(
            vectors, axis=0, return_index=True, return_inverse=True
        )
        distinct_indices, n_copies = np.unique(
            first_indices[inverse], return_counts=True
        )
        permutations = pivots.orders(vectors[distinct_indices]).ravel()
        return cls(
            ids[np.argsort(first_indices[inverse], kind="stable")],
            vectors[distinct_indices],
            texts.lengths_to_offsets(n_copies),
            texts.lengths_to_offsets(
                np.bincount(permutations, minlength=len(pivots.units))
            ),
            *np.divmod(
                np.argsort(permutations, kind="stable").astype(np.int32), pivots.prefix
            ),
        )

    def rankings(self, permutations: np.ndarray) -> np.ndarray:
        """Rank all vectors by ascending footrule distance to each query's pivot permutation."""
        n_vectors, (n_queries, prefix) = len(self.id_starts) - 1, permutations.shape
        posting_counts = np.diff(self.starts)[permutations]
        postings = concat_ranges(
            self.starts[permutations].ravel(), posting_counts.ravel()
        )
        # A pivot missing from a permutation is treated as ranked just after the end of the prefix.
        query_ranks = np.repeat(
            np.tile(np.arange(prefix), n_queries), posting_counts.ravel()
        )
        max_ranks = np.maximum(self.places[postings], query_ranks)
        flat_indices = np.repeat(
            np.arange(n_queries) * n_vectors, posting_counts.sum(axis=1)
        )
        flat_indices += self.members[postings]
        overlap = np.bincount(flat_indices, prefix - max_ranks, n_queries * n_vectors)
        footrule = prefix * (prefix + 1) - 2 * overlap.astype(np.int64).reshape(
            n_queries, n_vectors
        )
        return (np.sort(footrule << 32 | np.arange(n_vectors)) & 0xFFFFFFFF).astype(
            np.int32
        )

    def search(self, block: QueryBlock, k: int, depth: int) -> tuple[pa.Table, int]:
        """Return each query's top ``k`` ids (possibly more) and the number of cosines computed."""
        vectors = self.vectors.reshape(len(self.id_starts) - 1, -1)
        max_postings = np.diff(self.starts)[block.orders].sum(axis=1).max()
        batches = _split_into_batches(block.orders, max_postings + len(vectors))
        rankings = np.vstack([self.rankings(permutations) for permutations in batches])
        norms = _norms(vectors)
        scores = np.empty(rankings.shape)
        pending = np.arange(len(block.ids))
        prev_depth = 0
        results = []
        n_scored = 0
        while len(pending):
            depth, next_pending = min(depth, len(vectors)), []
            for query_batch in _split_into_batches(pending, depth * vectors.shape[1]):
                new_candidates = rankings[query_batch, prev_depth:depth]
                query_vectors = block.vectors[query_batch, None]
                dot_products = (vectors[new_candidates] * query_vectors).sum(axis=2)
                scores[query_batch, prev_depth:depth] = dot_products / (
                    norms[new_candidates] * _norms(query_vectors)
                )
                candidates = rankings[query_batch, :depth]
                cosines = scores[query_batch, :depth]
                # Keep one extra result, because the query may match itself.
                top_positions = np.lexsort((candidates, -cosines))[:, : k + 1]
                meets_bound = (
                    np.take_along_axis(cosines, top_positions, 1)
                    >= block.floors[query_batch, None]
                )
                needs_more = (meets_bound & (_MARGIN * top_positions >= depth)).any(
                    axis=1
                ) & (depth < len(vectors))
                row, rank = np.nonzero(meets_bound & ~needs_more[:, None])
                selected = row, top_positions[row, rank]
                results.append(
                    (query_batch[row], candidates[selected], cosines[selected])
                )
                next_pending.append(query_batch[needs_more])
            n_scored += len(pending) * (depth - prev_depth)
            pending = np.concatenate(next_pending)
            prev_depth = depth
            depth = 2 * depth
        query_indices, vector_indices, result_scores = map(
            np.concatenate, zip(*results)
        )
        n_ids = np.minimum(np.diff(self.id_starts)[vector_indices], k + 1)
        ids = self.ids[concat_ranges(self.id_starts[vector_indices], n_ids)]
        columns = [
            block.ids[query_indices].repeat(n_ids),
            ids,
            result_scores.repeat(n_ids),
        ]
        return (
            pa.table(columns, ["query_id", "vec_id", "score"]).filter(
                columns[0] != ids
            ),
            n_scored,
        )
