"""Executor-side metrics for text length, symbol counts and repetition."""

from __future__ import annotations

import numpy as np

from lexivote.llm import texts
from lexivote.llm.texts import TokenizedTexts

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _per_text_keys(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Combine hashes with their document index so that keys only match within the same text."""
    return hashes + texts.mix64(doc_indices.astype(np.uint64))


def _count_duplicate_lines(words: TokenizedTexts) -> np.ndarray:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_words = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_words], ends[has_words]
    doc_indices = np.searchsorted(words.byte_offsets, starts, "right") - 1
    keys = _per_text_keys(texts.hash_spans(words.data, starts, ends), doc_indices)
    order = np.argsort(keys)
    duplicate_lines = order[~texts.run_start_mask(keys[order])]
    return np.bincount(doc_indices[duplicate_lines], minlength=len(words.offsets) - 1)


def _count_repeated_ngram_words(words: TokenizedTexts) -> np.ndarray:
    starts = np.flatnonzero(texts.valid_window_mask(words.offsets, WINDOW_WORDS))
    keys = _per_text_keys(
        texts.rolling_hash(words.hashes, WINDOW_WORDS)[starts], words.owners[starts]
    )
    order = np.argsort(keys)
    is_run_start = texts.run_start_mask(keys[order])
    repeat_starts = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    in_repeat = texts.span_coverage_mask(
        repeat_starts, repeat_starts + WINDOW_WORDS, len(words)
    )
    return texts.count_per_segment(in_repeat, words.offsets)


def compute_text_metrics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the following counts for each text:

    - ``n_words``: words, and ``word_chars``: code points in those words;
    - ``n_symbols``: characters in ``SYMBOLS``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by any 8-gram that occurs more than once in the text.
    """
    skip_mask = ~words.in_word | (words.data & 0xC0 == 0x80)
    n_skipped_bytes = texts.count_per_segment(skip_mask, words.byte_offsets)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(words.byte_offsets) - n_skipped_bytes,
        "n_symbols": texts.count_per_segment(
            _IS_SYMBOL[words.data], words.byte_offsets
        ),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_ngram_words(words),
    }
