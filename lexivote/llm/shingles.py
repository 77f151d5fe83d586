"""Executor-side computation of shingle sets, MinHash half-keys and exact Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lexivote.llm import texts
from lexivote.llm.rows import Columns
from lexivote.llm.texts import TokenizedTexts

_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityRule:
    """The near-duplicate threshold and the LSH parameters used to find candidate pairs.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent``. Each text gets ``n_halves`` half-keys of ``half_size`` minhashes, and
    each pair of half-keys forms the key of one hash table (Andoni and Indyk, 2006). The defaults
    give 378 tables from 112 minhashes, with a false negative rate below 1 in 100,000 at exactly
    80% similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    n_halves: int = 28
    half_size: int = 4

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.half_size, self.n_halves - 1) < 1:
            raise ValueError(
                "shingles and half-keys cannot be empty, and a key needs two halves"
            )
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share no LSH bucket."""
        match_prob = similarity**self.half_size
        return (1 - match_prob) ** (self.n_halves - 1) * (
            1 + (self.n_halves - 1) * match_prob
        )

    def sets(self, column: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. Only A-Z is lowercased."""
        words = TokenizedTexts.of(pc.ascii_lower(column))
        shingles = texts.mix64(texts.rolling_hash(words.hashes, self.shingle_words))
        shingle_sets = []
        for start, stop in pairwise(words.offsets.tolist()):
            if stop - start >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : stop - self.shingle_words + 1]
                )
                shingle_sets.append(
                    sorted_shingles[texts.run_start_mask(sorted_shingles)]
                )
            else:
                shingle_sets.append(
                    texts.mix64(
                        texts.rolling_hash(words.hashes[start:stop], stop - start)
                    )
                )
        return shingle_sets

    def sign(self, column: pa.Array) -> Columns:
        """Compute each shingle set's size, digest and half-keys. Empty sets get no half-keys."""
        sets = self.sets(column)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        hashes = np.concatenate(sets).astype(np.uint32)
        starts = texts.lengths_to_offsets(sizes)[:-1][sizes > 0]
        seeds = np.arange(1, self.n_halves * self.half_size + 1, dtype=np.uint64)
        factors = texts.mix64(seeds).astype(np.uint32) | 1
        minhashes = np.column_stack(
            [np.minimum.reduceat(hashes * factor, starts) for factor in factors]
        )
        bands = texts.mix64(minhashes | seeds << 32).reshape(-1, self.half_size)
        half_keys = texts.rolling_hash(bands, self.half_size).ravel().view(np.int64)
        return {
            "n_shingles": sizes,
            "digest": [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets],
            "halves": texts.to_list_array(
                half_keys, texts.lengths_to_offsets((sizes > 0) * self.n_halves)
            ),
        }

    def spell_out(self, rows: pa.StructArray) -> Columns:
        """Explode to one row per ``shingle``, replacing ``text`` with its shingle set ``size``."""
        sets = self.sets(rows.field("text"))
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        row_indices = np.repeat(np.arange(len(sets)), sizes)
        passthrough = {
            name: rows.field(name).take(row_indices)
            for name in rows.type.names
            if name != "text"
        }
        return {
            **passthrough,
            "size": sizes[row_indices],
            "shingle": np.concatenate(sets).view(np.int64),
        }

    def _enough(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_sizes >= self.percent * (
            size_sums - intersection_sizes
        )

    def confirm(self, pairs: pa.StructArray) -> Columns:
        """Check whether each candidate pair is ``linked``, using exact Jaccard similarity."""
        set_pairs = list(zip(*map(self.sets, pairs.flatten())))
        intersection_sizes = np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in set_pairs]
        )
        return {
            "linked": self._enough(
                intersection_sizes, np.array([len(a) + len(b) for a, b in set_pairs])
            )
        }

    def link_matrix(self, column: pa.Array) -> np.ndarray:
        """Return the adjacency matrix of a bounded number of texts, by exact Jaccard similarity."""
        sets = self.sets(column)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        is_run_start = texts.run_start_mask(shingles[order])
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        rows = np.repeat(np.arange(len(sets)), sizes)[order][is_shared]
        columns = np.cumsum(is_run_start[is_shared]) - 1
        intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
        batch_starts = np.flatnonzero(
            texts.run_start_mask(columns // _COLUMN_BATCH_SIZE)
        )
        for start, stop in pairwise([*batch_starts, len(columns)]):
            batch_columns = columns[start:stop] - columns[start]
            incidence = np.zeros((len(sets), batch_columns[-1] + 1), np.float32)
            incidence[rows[start:stop], batch_columns] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        return self._enough(intersection_sizes, sizes[:, None] + sizes)
