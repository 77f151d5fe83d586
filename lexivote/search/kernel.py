"""Per-task search kernel: find the top-k targets in a batch for a block of probes.

Scores are first estimated in single precision, using an inverted index of the batch for rare words
and one dense matrix product for the few common words. Only targets whose estimate is within its
error bound of the k-th best are then scored exactly. Exact scores sum their terms in position
order, so they depend neither on Spark's partitioning nor on which side of a pair is the probe.

Once earlier batches have given a probe ``k`` good matches, prefix filtering finds the few targets
that could still outscore them, and the estimation step is skipped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np

from lexivote.functions.sparse import SparseRows, concat_ranges, steps
from lexivote.search.sieve import PrefixFilterIndex

# A word goes into the dense product if more than this fraction of probe-target pairs share it.
_COMMON_WORD_FRACTION = 1 / 500
_MAX_COMMON_CELLS = 1 << 23
# Working-set limits for one chunk, in array elements.
_SCORE_CELLS = 1 << 21
_LOOKUP_CELLS = 1 << 22
_ENTRIES_PER_CHUNK = 1 << 15
_WAITING_PAIRS = 1 << 20
# Below this many probes, building a prefix filter index costs more than it saves.
_MIN_SIFTED = 1000

# Parallel arrays of query row indices, matched row indices and scores.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def _limit_duplicates(targets: SparseRows, k: int) -> tuple[np.ndarray, SparseRows]:
    """Keep the first ``k`` copies of each vector. Later ones lose the tie-break, so never match."""
    offsets = targets.offsets().tolist()
    seen: Counter[bytes] = Counter()
    keep = np.empty(targets.n_rows, bool)
    for row, (start, stop) in enumerate(zip(offsets, offsets[1:])):
        content = (
            targets.positions[start:stop].tobytes()
            + targets.weights[start:stop].tobytes()
        )
        seen[content] += 1
        keep[row] = seen[content] <= k
    filtered = targets.where(keep[targets.rows])
    rows = (np.cumsum(keep) - 1)[filtered.rows]
    return np.flatnonzero(keep), SparseRows(
        int(keep.sum()), rows, filtered.positions, filtered.weights
    )


def _l2_norms(vectors: SparseRows) -> np.ndarray:
    return np.sqrt(np.bincount(vectors.rows, vectors.weights**2, vectors.n_rows))


def _score_error_bounds(vectors: SparseRows, max_other_norm: float) -> np.ndarray:
    """Return an upper bound on the rounding error of each vector's single-precision scores."""
    n_terms = np.diff(vectors.offsets()) + 2
    return n_terms * np.finfo(np.float32).eps * _l2_norms(vectors) * max_other_norm


def _concat_matches(parts: Iterable[Matches]) -> Matches:
    return tuple(np.concatenate(column) for column in zip(*parts))


def allocate_lookup_buffer(n_probes: int, width: int) -> np.ndarray:
    """Allocate a bounded buffer for dense probe rows. It must be all zeros between uses."""
    return np.zeros((max(1, min(n_probes, _LOOKUP_CELLS // width)), width))


def exact_scores(
    probes: SparseRows,
    targets: SparseRows,
    probe_idx: np.ndarray,
    target_idx: np.ndarray,
    lookup: np.ndarray,
) -> np.ndarray:
    """Score the given pairs in double precision. ``probes`` must fit in the ``lookup`` buffer."""
    lookup[probes.rows, probes.positions] = probes.weights
    counts = targets.sizes(target_idx)
    scores = np.empty(len(probe_idx))
    for chunk in steps(counts, _ENTRIES_PER_CHUNK):
        entries = concat_ranges(targets.offsets()[target_idx[chunk]], counts[chunk])
        flat_indices = np.repeat(probe_idx[chunk] * lookup.shape[1], counts[chunk])
        flat_indices += targets.positions[entries]
        terms = lookup.reshape(-1).take(flat_indices) * targets.weights.take(entries)
        n_pairs = chunk.stop - chunk.start
        scores[chunk] = np.bincount(
            np.repeat(np.arange(n_pairs), counts[chunk]), terms, n_pairs
        )
    lookup[probes.rows, probes.positions] = 0
    return scores


class _TargetIndex:
    """An index over a batch of targets, tuned for probes with the given word frequencies."""

    def __init__(
        self, targets: SparseRows, probe_frequencies: np.ndarray, lookup: np.ndarray
    ) -> None:
        self.targets = targets
        self.longest = _l2_norms(targets).max()
        width = len(probe_frequencies)

        pair_fractions = (
            probe_frequencies
            * np.bincount(targets.positions, minlength=width)
            / targets.n_rows
        )
        frequent = np.flatnonzero(pair_fractions > _COMMON_WORD_FRACTION)
        n_common = min(len(frequent), _MAX_COMMON_CELLS // targets.n_rows)
        self.column = np.full(width, -1)
        self.column[frequent[np.argsort(-pair_fractions[frequent])[:n_common]]] = (
            np.arange(n_common)
        )
        self.n_common = n_common
        self.common, rare = self._split(targets)

        by_word = np.argsort(
            rare.positions.astype(np.min_scalar_type(width)), kind="stable"
        )
        self.posting_rows = rare.rows[by_word]
        self.posting_weights = rare.weights[by_word].astype(np.float32)
        self.posting_counts = np.bincount(rare.positions, minlength=width)
        self.posting_starts = np.cumsum(self.posting_counts) - self.posting_counts

        self.step = max(1, min(_SCORE_CELLS // targets.n_rows, len(lookup)))
        self._lookup = lookup

    def steps(self, probes: SparseRows) -> Iterator[tuple[int, SparseRows]]:
        """Yield ``(start_row, chunk)`` for chunks of probes small enough to score at once."""
        for start in range(0, probes.n_rows, self.step):
            yield start, probes.between(start, start + self.step)

    def _split(self, vectors: SparseRows) -> tuple[np.ndarray, SparseRows]:
        is_common = self.column[vectors.positions] >= 0
        common = vectors.where(is_common)
        matrix = np.zeros((vectors.n_rows, self.n_common), np.float32)
        matrix[common.rows, self.column[common.positions]] = common.weights
        return matrix, vectors.where(~is_common)

    def estimate(self, probes: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the single-precision probe-by-target score matrix and each probe's error bound."""
        common, rare = self._split(probes)
        scores = common @ self.common.T
        counts = self.posting_counts[rare.positions]
        for chunk in steps(counts, _ENTRIES_PER_CHUNK):
            postings = concat_ranges(
                self.posting_starts[rare.positions[chunk]], counts[chunk]
            )
            flat_indices = np.repeat(
                rare.rows[chunk] * self.targets.n_rows, counts[chunk]
            )
            flat_indices += self.posting_rows[postings]
            terms = np.repeat(rare.weights[chunk].astype(np.float32), counts[chunk])
            terms *= self.posting_weights[postings]
            np.add.at(scores.reshape(-1), flat_indices, terms)
        return scores, _score_error_bounds(probes, self.longest)

    def exact(
        self, probes: SparseRows, probe_idx: np.ndarray, target_idx: np.ndarray
    ) -> np.ndarray:
        """Score the given pairs in double precision, for one chunk of probes from :meth:`steps`."""
        return exact_scores(probes, self.targets, probe_idx, target_idx, self._lookup)


class _TopKThresholds:
    """Tracks, for each vector, the minimum score that a pair needs to enter its top ``k``."""

    def __init__(self, n_rows: int, k: int, decimals: int, positive_only: bool) -> None:
        self.k = k
        self.scale = 10.0**decimals
        self.positive_only = positive_only
        # Lower bounds on the scores of k distinct pairs seen so far, with the minimum in column 0.
        self.reached = np.full((n_rows, k), -np.inf)

    def floors(self, rows: np.ndarray) -> np.ndarray:
        """Return the lowest exact score that may still reach the top ``k`` for each given row."""
        return self.reached[rows, 0] - 2 / self.scale

    def cutoffs(self, rows: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """Return the lowest estimate that may still reach the top ``k`` for each given row."""
        cutoffs = (self.floors(rows) - errors).astype(np.float32)
        if self.positive_only:
            return np.maximum(cutoffs, np.finfo(np.float32).smallest_subnormal)
        return cutoffs

    def _lift(self, rows: np.ndarray, scores: np.ndarray) -> None:
        combined = np.hstack([self.reached[rows], scores])
        self.reached[rows] = np.partition(combined, -self.k)[:, -self.k :]

    def accept(self, own: np.ndarray, other: np.ndarray, score: np.ndarray) -> Matches:
        """Update the thresholds from new, exactly scored pairs and return the top-k candidates."""
        is_candidate = score >= self.floors(own)
        own, other, score = self.top(
            own[is_candidate], other[is_candidate], score[is_candidate]
        )
        rows, group_starts, group_ids = np.unique(
            own, return_index=True, return_inverse=True
        )
        scores = np.full((len(rows), self.k), -np.inf)
        scores[group_ids, np.arange(len(own)) - group_starts[group_ids]] = score
        self._lift(rows, scores)
        return own, other, score

    def admit(
        self, rows: np.ndarray, estimates: np.ndarray, errors: np.ndarray, stripes: int
    ) -> np.ndarray:
        """Update the thresholds from a row of new estimates each and return a candidate mask."""
        n_others = estimates.shape[1]
        stripes = min(stripes, n_others)
        # The largest stripe maxima are tight lower bounds on the largest scores.
        truncated = estimates[:, : n_others // stripes * stripes]
        stripe_maxima = truncated.reshape(len(truncated), -1, stripes).max(axis=1)
        improved = np.flatnonzero(
            stripe_maxima.max(axis=1) - errors > self.reached[rows, 0]
        )
        self._lift(rows[improved], stripe_maxima[improved] - errors[improved, None])

        cutoffs = self.cutoffs(rows, errors)
        mask = estimates >= cutoffs[:, None]
        # Where zero scores qualify they all tie, so only the first k of them can be selected.
        rows_allowing_zero = np.flatnonzero(cutoffs <= 0)
        is_zero = estimates[rows_allowing_zero] == 0
        mask[rows_allowing_zero] &= ~is_zero | (
            np.cumsum(is_zero, axis=1, dtype=np.int32) <= self.k
        )
        return mask

    def top(self, own: np.ndarray, other: np.ndarray, score: np.ndarray) -> Matches:
        """Return each vector's top ``k`` exactly scored pairs; ties go to the lowest ``other``."""
        order = np.lexsort((other, -np.rint(score * self.scale), own))
        if self.positive_only:
            order = order[score[order] > 0]
        sorted_rows = own[order]
        selected = order[
            np.arange(len(order)) - np.searchsorted(sorted_rows, sorted_rows) < self.k
        ]
        return own[selected], other[selected], score[selected]


class ProbeBlock:
    """An in-memory block of probes that is scored against a stream of target batches."""

    def __init__(
        self, probes: SparseRows, k: int, decimals: int, positive_only: bool
    ) -> None:
        self.probes = probes.without_zeros()
        self.k = k
        self.rules = k, decimals, positive_only
        self.bars = _TopKThresholds(probes.n_rows, *self.rules)
        self.share = np.bincount(self.probes.positions, minlength=1) / probes.n_rows
        self.rows = np.arange(probes.n_rows)
        self.lookup = allocate_lookup_buffer(probes.n_rows, len(self.share))

    def _shared_words(self, targets: SparseRows) -> SparseRows:
        return targets.where(
            np.append(self.share > 0, False).take(targets.positions, mode="clip")
        )

    def _admit(
        self, rows: np.ndarray, estimates: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        return self.bars.admit(rows, estimates, errors, stripes=max(256, 8 * self.k))

    def _sift(self, index: _TargetIndex) -> tuple[list[Matches], np.ndarray]:
        """Return the matches found by prefix filtering and the probe rows it could not resolve."""
        if (self.bars.floors(self.rows) > 0).sum() < _MIN_SIFTED:
            return [], self.rows
        prefix_index = PrefixFilterIndex(index.targets, len(self.share))
        matches = []
        unresolved = []
        for start, probes in index.steps(self.probes):
            chunk_rows = self.rows[start : start + probes.n_rows]
            errors = _score_error_bounds(probes, index.longest)
            is_filtered, probe_idx, target_idx = prefix_index.pairs(
                probes, self.bars.floors(chunk_rows), errors
            )
            matches.append(
                self.bars.accept(
                    chunk_rows[probe_idx],
                    target_idx,
                    index.exact(probes, probe_idx, target_idx),
                )
            )
            unresolved.append(chunk_rows[~is_filtered])
        return matches, np.concatenate(unresolved)

    def best(self, targets: SparseRows, rows: np.ndarray | None = None) -> Matches:
        """Return up to ``k`` best targets for each probe, or only for the non-empty ``rows`` given.

        Ties go to the earlier target row. Targets that earlier batches outscore may be omitted.
        """
        original_rows, targets = _limit_duplicates(self._shared_words(targets), self.k)
        index = _TargetIndex(targets, self.share, self.lookup)
        matches, rows = self._sift(index) if rows is None else ([], rows)
        for start in range(0, len(rows), index.step):
            chunk_rows = rows[start : start + index.step]
            probes = self.probes.take(chunk_rows)
            mask = self._admit(chunk_rows, *index.estimate(probes))
            probe_idx, target_idx = np.divmod(np.flatnonzero(mask), targets.n_rows)
            matches.append(
                self.bars.top(
                    chunk_rows[probe_idx],
                    target_idx,
                    index.exact(probes, probe_idx, target_idx),
                )
            )
        probe_idx, target_idx, score = _concat_matches(matches)
        return probe_idx, original_rows[target_idx], score

    def best_both_ways(self, targets: SparseRows) -> tuple[Matches, Matches]:
        """Return :meth:`best` and, from the same scores, up to ``k`` best probes for each target.

        A target's threshold rises as more probes are scored. Exact scoring is therefore deferred
        for pairs that are candidates only for the target, as most can be pruned by then.
        """
        targets = self._shared_words(targets)
        index = _TargetIndex(targets, self.share, self.lookup)
        target_thresholds = _TopKThresholds(targets.n_rows, *self.rules)
        target_rows = np.arange(targets.n_rows)
        target_errors = _score_error_bounds(targets, _l2_norms(self.probes).max())
        forward, backward, pending, n_pending = [], [], [], 0

        def score_pending(
            start: int,
            probes: SparseRows,
            flat_indices: np.ndarray,
            pair_estimates: np.ndarray,
        ) -> Matches:
            probe_idx, target_idx = np.divmod(flat_indices, targets.n_rows)
            is_candidate = (
                pair_estimates
                >= target_thresholds.cutoffs(target_rows, target_errors)[target_idx]
            )
            probe_idx = probe_idx[is_candidate]
            target_idx = target_idx[is_candidate]
            return (
                probe_idx + start,
                target_idx,
                index.exact(probes, probe_idx, target_idx),
            )

        for start, probes in index.steps(self.probes):
            estimates, errors = index.estimate(probes)
            forward_mask = self._admit(
                self.rows[start : start + probes.n_rows], estimates, errors
            )
            backward_mask = target_thresholds.admit(
                target_rows, estimates.T, target_errors, stripes=2 * self.k
            ).T
            flat_indices = np.flatnonzero(forward_mask | backward_mask)
            pair_estimates = np.where(
                forward_mask.flat[flat_indices], np.inf, estimates.flat[flat_indices]
            )
            pending.append((start, probes, flat_indices, pair_estimates))
            n_pending += len(flat_indices)
            if (
                n_pending > _WAITING_PAIRS
                or start + probes.n_rows == self.probes.n_rows
            ):
                probe_idx, target_idx, score = _concat_matches(
                    score_pending(*chunk) for chunk in pending
                )
                forward.append(self.bars.top(probe_idx, target_idx, score))
                backward = [
                    target_thresholds.top(
                        *_concat_matches([*backward, (target_idx, probe_idx, score)])
                    )
                ]
                pending, n_pending = [], 0
        return _concat_matches(forward), _concat_matches(backward)
