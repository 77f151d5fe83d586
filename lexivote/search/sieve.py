"""Prefix filtering: find pairs that can reach a score without reading common words' postings.

A vector's *prefix norm* at a word is the L2 norm of its entries up to that position. The words in
that prefix add at most the product of two vectors' prefix norms to their score (Anastasiu and
Karypis, 2014). Where that product is below a fraction of the score threshold, the posting is
skipped, and the postings that are read must contribute the rest. No pair is missed under any word
order. Pruning is most effective when common words come first, as they do in the dictionary.
"""

from __future__ import annotations

import numpy as np

from lexivote.functions.sparse import SparseRows, concat_ranges

# Maximum fraction of the score threshold that skipped words may contribute.
_SKIP_FRACTION = 0.4
_ROUNDING_TOLERANCE = 1e-6
# Each word's postings are bucketed by prefix norm, in descending order.
_NUM_BUCKETS = 32
_BUCKETS_PER_OCTAVE = 4
# Above this many postings or candidate pairs per target, scoring all targets is cheaper.
_MAX_POSTINGS = 1.0
_MAX_PAIRS = 0.01
# Sized so that the partial scores of one chunk fit in the CPU cache.
_CELLS_PER_CHUNK = 1 << 18
# The candidate mask is sparse, so it is first scanned as 64-bit integers.
_LINE_CELLS = 8


def _log2_prefix_norms(vectors: SparseRows) -> np.ndarray:
    """Return the base-2 logarithm of each entry's prefix norm, never rounded down."""
    cumulative_squares = np.cumsum(vectors.weights**2)
    offsets = vectors.offsets()
    row_start_sums = np.append(0, cumulative_squares)[offsets[:-1]]
    float_info = np.finfo(np.float64)
    upper_bounds = cumulative_squares * (
        1 + float_info.eps * (np.diff(offsets).max() + 2)
    )
    return np.log2(upper_bounds - row_start_sums[vectors.rows] + float_info.tiny) / 2


class PrefixFilterIndex:
    """An inverted index over a batch of targets whose positions are all below ``width``."""

    def __init__(self, targets: SparseRows, width: int) -> None:
        self.n_targets = targets.n_rows
        log_norms = _log2_prefix_norms(targets)
        self.longest = log_norms.max() if len(log_norms) else 0.0
        buckets = np.minimum(
            (self.longest - log_norms) * _BUCKETS_PER_OCTAVE, _NUM_BUCKETS - 1
        )
        # Words that occur in no target share the first posting list, which is empty.
        is_used = np.bincount(targets.positions, minlength=width) > 0
        self.lists = np.cumsum(is_used) * is_used * _NUM_BUCKETS
        slots = self.lists[targets.positions] + buckets.astype(np.int64)
        self.starts = np.cumsum(
            np.bincount(slots + 1, minlength=self.lists.max() + _NUM_BUCKETS + 1)
        )
        order = np.sort(slots << 32 | np.arange(len(slots))) & 0xFFFFFFFF
        self.rows = targets.rows.astype(np.int32)[order]
        self.weights = targets.weights.astype(np.float32)[order]

    def pairs(
        self, probes: SparseRows, thresholds: np.ndarray, errors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of the filtered probes and their candidate probe and target indices.

        ``errors`` bounds each probe's single-precision rounding error. A probe whose threshold
        prunes too little is not filtered, and must be scored against all targets.
        """
        min_partial_scores = (
            1 - _SKIP_FRACTION - _ROUNDING_TOLERANCE
        ) * thresholds - errors
        is_filtered = min_partial_scores > errors
        min_partial_scores, thresholds = (
            np.where(is_filtered, values, 1)
            for values in (min_partial_scores, thresholds)
        )
        scan_depths = (
            _log2_prefix_norms(probes)
            + (self.longest - np.log2(_SKIP_FRACTION * thresholds))[probes.rows]
        )
        n_buckets = np.clip(
            scan_depths * _BUCKETS_PER_OCTAVE + 1, 0, _NUM_BUCKETS
        ).astype(np.int64)
        first_slots = self.lists[probes.positions]
        starts = self.starts[first_slots]
        counts = self.starts[first_slots + n_buckets] - starts
        n_postings = np.bincount(probes.rows, counts, probes.n_rows)
        is_filtered &= n_postings <= _MAX_POSTINGS * self.n_targets

        active_entries = np.flatnonzero(is_filtered[probes.rows] & (counts > 0))
        rows = probes.rows[active_entries]
        scaled_weights = (
            probes.weights[active_entries] / min_partial_scores[rows]
        ).astype(np.float32)
        flat_indices = self._reaching_one(
            rows, scaled_weights, starts[active_entries], counts[active_entries]
        )
        probe_idx, target_idx = np.divmod(flat_indices, self.n_targets)
        is_filtered &= (
            np.bincount(probe_idx, minlength=probes.n_rows)
            <= _MAX_PAIRS * self.n_targets
        )
        return (
            is_filtered,
            probe_idx[is_filtered[probe_idx]],
            target_idx[is_filtered[probe_idx]],
        )

    def _reaching_one(
        self,
        rows: np.ndarray,
        weights: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return flat probe-by-target indices where the given posting ranges sum to at least 1."""
        chunk_size = max(1, _CELLS_PER_CHUNK // self.n_targets)
        score_lines = np.empty(
            (chunk_size * self.n_targets // _LINE_CELLS + 1, _LINE_CELLS), np.float32
        )
        scores = score_lines.reshape(-1)
        hits = [np.empty(0, np.int64)]
        for first_row in range(0, rows.max(initial=-1) + 1, chunk_size):
            chunk = slice(*np.searchsorted(rows, [first_row, first_row + chunk_size]))
            postings = concat_ranges(starts[chunk], counts[chunk])
            flat_indices = np.repeat(
                (rows[chunk] - first_row) * self.n_targets, counts[chunk]
            )
            flat_indices += self.rows.take(postings)
            terms = np.repeat(weights[chunk], counts[chunk])
            terms *= self.weights.take(postings)
            scores.fill(0)
            np.add.at(scores, flat_indices, terms)
            mask = score_lines >= 1
            hit_lines = np.flatnonzero(mask.view(np.uint64) != 0)
            line_idx, offsets = np.nonzero(mask[hit_lines])
            hits.append(
                hit_lines[line_idx] * _LINE_CELLS + offsets + first_row * self.n_targets
            )
        return np.concatenate(hits)
