"""Substring deduplication: remove passages seen earlier in the corpus, using seed-and-extend.

1. **Anchors.** Winnowing (Schleimer et al., 2003) selects the ``seed_words``-word n-gram with the
   lowest hash in every window of ``min_words`` words. Equal windows select the same n-gram and
   adjacent windows usually do too, so about one word in seven starts an anchor.
2. **Seeds.** Only anchors that occur more than once are kept, along with their flanking words.
3. **Extension.** Each seed is joined only to the first occurrence of its anchor, never to all of
   them, and the match is extended word by word in both directions.
4. **Residual windows.** A window that differs from the first occurrence can still match another
   later one. These few windows, at the edges of matches, are compared with each other.
5. **Maximal repeats.** Overlapping or adjacent matches are merged and removed from the text.

The cost stays linear even if a third of the corpus shares a passage: first occurrences are found
by partial aggregation, and every join is salted using the resulting counts.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct

from lexivote.llm import texts
from lexivote.llm.rows import (
    Columns,
    with_arrow_columns,
    join_on_doc_key,
    flat_map_arrow,
    doc_key,
    temp_column_name,
)
from lexivote.llm.texts import TokenizedTexts
from lexivote.plans.joins import HotKeys
from lexivote.plans.lineage import store, stored

_DOC_KEY_FIELD = "doc struct<id: bigint, tie: bigint>"
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _run_lengths_from_center(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count the consecutive true values to the left and right of each row's center."""
    left, right = np.hsplit(mask, 2)
    return tuple(
        np.logical_and.accumulate(side, 1).sum(1) for side in (left[:, ::-1], right)
    )


def _word_indexes(
    words: TokenizedTexts, lists: pa.ListArray, positions: pa.Array
) -> np.ndarray:
    """Convert per-text lists of word positions into flat indices into ``words``."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(words.offsets[:-1], lengths) + positions.to_numpy()


@dataclass(frozen=True)
class _SubstringMatcher:
    """The executor-side steps of seed-and-extend matching."""

    min_words: int
    seed_words: int

    @property
    def flank(self) -> int:
        return self.min_words - self.seed_words

    def _winnow(self, words: TokenizedTexts) -> tuple[np.ndarray, ...]:
        """Return each anchor's hash, word index, and the span of the windows that selected it."""
        hashes = texts.mix64(texts.rolling_hash(words.hashes, self.seed_words))
        sort_keys = hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        window_starts = np.flatnonzero(
            texts.valid_window_mask(words.offsets, self.min_words)
        )
        min_keys = _sliding_minimum(sort_keys, self.flank + 1)[window_starts]
        is_run_start = texts.run_start_mask(min_keys)
        anchor_indices = (min_keys[is_run_start] & _LOW_32_BITS_MASK).astype(np.int64)
        stops = window_starts[np.roll(is_run_start, -1)] + self.min_words
        return (
            hashes[anchor_indices].view(np.int64),
            anchor_indices,
            window_starts[is_run_start],
            stops,
        )

    def anchors(self, docs: pa.StructArray) -> Columns:
        """Return one row per anchor."""
        words = TokenizedTexts.of(docs.field("text"))
        hashes, anchor_indices, _, _ = self._winnow(words)
        doc_indices = words.owners[anchor_indices]
        positions = anchor_indices - words.offsets[doc_indices]
        return {
            "anchor": hashes,
            "tie": docs.field("tie").take(doc_indices),
            "position": positions,
        }

    def seeds(self, docs: pa.StructArray) -> Columns:
        """Return the anchors at ``positions``, each with the 64-bit hashes of its flanking words.

        Words outside the windows that selected the anchor get hash 0; other anchors cover them.
        """
        words = TokenizedTexts.of(docs.field("text"))
        positions = docs.field("positions")
        is_seed = np.zeros(len(words) + 1, bool)
        is_seed[
            np.minimum(_word_indexes(words, positions, positions.flatten()), len(words))
        ] = True
        anchors = self._winnow(words)
        hashes, anchor_indices, starts, stops = (
            column[is_seed[anchors[1]]] for column in anchors
        )
        flank_indices = (
            anchor_indices[:, None]
            + np.r_[-self.flank : 0, self.seed_words : self.min_words]
        )
        flank_hashes = np.maximum(words.hashes, 1).take(flank_indices, mode="clip")
        flank_hashes[
            (flank_indices < starts[:, None]) | (flank_indices >= stops[:, None])
        ] = 0
        offsets = (
            np.arange(len(flank_hashes) + 1) * 2 * self.flank * flank_hashes.itemsize
        )
        doc_indices = words.owners[anchor_indices]
        return {
            "anchor": hashes,
            "doc": docs.field("doc").take(doc_indices),
            "position": anchor_indices - words.offsets[doc_indices],
            "flanks": texts.to_binary_array(flank_hashes.ravel(), offsets),
        }

    def _codes(self, flanks: pa.Array) -> np.ndarray:
        return (
            texts.to_byte_buffer(flanks)[0].view(np.uint64).reshape(-1, 2 * self.flank)
        )

    def extend(self, pairs: pa.StructArray) -> Columns:
        """Return matches of at least ``min_words``, then the residual windows with their hashes."""
        flanks = self._codes(pairs.field("flanks"))
        first_flanks = self._codes(pairs.field("first_flanks"))
        position = pairs.field("position").to_numpy()
        left, right = _run_lengths_from_center((flanks == first_flanks) & (flanks != 0))
        match_rows = np.flatnonzero(left + right >= self.flank)

        def windows_within(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            shifts = np.arange(self.flank + 1)
            return (self.flank - shifts <= left[:, None]) & (shifts <= right[:, None])

        unmatched = windows_within(
            *_run_lengths_from_center(flanks != 0)
        ) & ~windows_within(left, right)
        residual_rows, shifts = np.nonzero(unmatched)
        word_hashes = flanks[
            residual_rows[:, None], shifts[:, None] + np.arange(self.flank)
        ]
        window_hashes = (
            texts.rolling_hash(word_hashes, self.flank).ravel().view(np.int64) + shifts
        )
        residual_starts = position[residual_rows] - self.flank + shifts
        match_stops = (position + self.seed_words + right)[match_rows]
        nulls = pa.nulls(len(match_rows), pa.int64())
        return {
            "doc": pairs.field("doc").take(np.concatenate([match_rows, residual_rows])),
            "start": np.concatenate([(position - left)[match_rows], residual_starts]),
            "stop": np.concatenate([match_stops, residual_starts + self.min_words]),
            "anchor": pa.concat_arrays(
                [nulls, pairs.field("anchor").take(residual_rows)]
            ),
            "window": pa.concat_arrays([nulls, pa.array(window_hashes)]),
        }


def _find_seed_positions(docs: DataFrame, matcher: _SubstringMatcher) -> DataFrame:
    """Return the positions of anchors that occur more than once, grouped by document ``tie``.

    A ``tie`` collision between two documents is harmless: it only adds seeds that match nothing.
    """
    schema = "anchor bigint, tie bigint, position int"
    with stored(
        flat_map_arrow(docs.select("doc.tie", "text"), matcher.anchors, schema)
    ) as anchors:
        with stored(
            anchors.groupBy("anchor").count().where(col("count") > 1)
        ) as repeated_anchors:
            seeds = HotKeys.counted(repeated_anchors, "anchor", "count").join(
                anchors, repeated_anchors
            )
            return store(
                seeds.groupBy("tie").agg(collect_set("position").alias("positions"))
            )


def _find_duplicate_spans(docs: DataFrame, matcher: _SubstringMatcher) -> DataFrame:
    """Return the word ``spans`` that duplicate earlier text, for each ``doc`` that has any."""
    positions = _find_seed_positions(docs, matcher)
    docs_with_seeds = docs.join(positions, col("doc.tie") == col("tie")).drop("tie")
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(stored(df))

        def join_first_occurrence(
            df: DataFrame, keys: list[str], *order_by: str
        ) -> DataFrame:
            """Keep rows whose key occurs more than once, adding the key's ``first`` occurrence."""
            aggregates = F.min(struct(*order_by)).alias("first"), count("*").alias("n")
            first_rows = materialize(
                df.groupBy(*keys).agg(*aggregates).where(col("n") > 1)
            )
            df, first_rows, salt_cols = HotKeys.counted(first_rows, keys[-1], "n").salt(
                df, first_rows, "piece"
            )
            return df.join(first_rows, [*keys, *salt_cols]).drop("n", *salt_cols)

        schema = f"anchor bigint, {_DOC_KEY_FIELD}, position int, flanks binary"
        seeds = materialize(flat_map_arrow(docs_with_seeds, matcher.seeds, schema))
        pairs = (
            join_first_occurrence(seeds, ["anchor"], "doc", "position", "flanks")
            .where(struct("doc", "position") != struct("first.doc", "first.position"))
            .select(*seeds.columns, col("first.flanks").alias("first_flanks"))
        )
        schema = f"{_DOC_KEY_FIELD}, start int, stop int, anchor bigint, window bigint"
        extended = materialize(flat_map_arrow(pairs, matcher.extend, schema))
        residual_windows = extended.where(col("window").isNotNull())
        repeated_windows = join_first_occurrence(
            residual_windows, ["anchor", "window"], "doc", "start"
        )
        duplicate_windows = repeated_windows.where(
            struct("doc", "start") != col("first")
        ).drop("first")
        spans = extended.where(col("window").isNull()).unionByName(duplicate_windows)
        spans_agg = collect_set(struct("start", "stop")).alias("spans")
        return store(spans.groupBy("doc").agg(spans_agg))


def _remove_spans(docs: pa.StructArray) -> Columns:
    """Merge each text's spans into maximal repeats and remove them from the text."""
    words = TokenizedTexts.of(docs.field("text"))
    span_lists = docs.field("spans")
    bounds = (
        _word_indexes(words, span_lists, bound)
        for bound in span_lists.flatten().flatten()
    )
    is_removed = texts.span_coverage_mask(*bounds, len(words))
    is_run_start = texts.run_start_mask(is_removed) | texts.run_start_mask(words.owners)
    first_words = np.flatnonzero(is_removed & is_run_start)
    last_words = np.flatnonzero(is_removed & np.roll(is_run_start, -1))
    doc_indices = words.owners[first_words]

    # Also remove a repeat's trailing whitespace, or its leading whitespace if it ends the text.
    at_start = first_words == words.offsets[doc_indices]
    at_end = last_words + 1 == words.offsets[doc_indices + 1]
    byte_starts = np.where(
        at_end & ~at_start, words.ends[first_words - 1], words.starts[first_words]
    )
    byte_ends = np.where(
        at_end, words.ends[last_words], words.starts.take(last_words + 1, mode="clip")
    )
    lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    keep_mask[words.byte_offsets[1:] - 1] = False
    sizes = np.diff(words.byte_offsets) - texts.count_per_segment(
        ~keep_mask, words.byte_offsets
    )
    remaining_text = texts.to_binary_array(
        words.data[keep_mask], texts.lengths_to_offsets(sizes)
    ).view(pa.string())

    repeats = pa.StructArray.from_arrays(
        [first_words - words.offsets[doc_indices], last_words - first_words + 1],
        ["start", "length"],
    )
    return {
        "text": pc.if_else(docs.field("text").is_null(), None, remaining_text),
        "n_words": np.diff(words.offsets),
        "n_removed": texts.count_per_segment(is_removed, words.offsets),
        "repeats": texts.to_list_array(
            repeats, np.searchsorted(first_words, words.offsets)
        ),
    }


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 20, seed_words: int = 8
) -> DataFrame:
    """Remove every run of at least ``min_words`` words that also starts earlier in the corpus.

    "Earlier" means under a smaller ``doc_id`` or at a lower offset in the same text, and is
    evaluated on the original input. Every row is returned with its deduplicated ``text``, its
    original ``n_words``, ``n_removed``, and the ``repeats`` as ``(start, length)`` in words.

    Texts without repeats are unchanged, as are null, empty and short texts. Null IDs sort last.
    Different texts with the same ID are ordered by hash. Rows with the same ID and text are one
    document, so they get the same result and are not deduplicated against each other.
    """
    if not 0 < seed_words < min_words:
        raise ValueError("seed_words must be positive and less than min_words")
    matches = _find_duplicate_spans(
        docs.select(doc_key().alias("doc"), "text"),
        _SubstringMatcher(min_words, seed_words),
    )
    matches_col = temp_column_name()
    schema = (
        "text string, n_words bigint, n_removed bigint, "
        "repeats array<struct<start: bigint, length: bigint>>"
    )
    source = struct(col("text").alias("text"), col(matches_col)["spans"].alias("spans"))
    return with_arrow_columns(
        join_on_doc_key(docs, matches, matches_col), source, _remove_spans, schema
    ).drop(matches_col)
