"""Cache token ids by word, for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each slice scans the whole cache once, so use larger slices than usual to amortise the cost.
CACHED_SLICE_BYTES = 1 << 22


class WordCache:
    """A per-task cache of token ids by word, cleared when it exceeds ``max_bytes``."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = 1 << 25
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._clear()

    def _clear(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, and per-text ``offsets`` converted to token offsets."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        indices = pc.index_in(words, self._words)
        is_miss = indices.is_null()
        misses = pc.dictionary_encode(words.filter(is_miss))
        indices = indices.fill_null(0).to_numpy().copy()
        indices[is_miss.to_numpy(zero_copy_only=False)] = (
            misses.indices.to_numpy() + len(self._words)
        )
        if len(misses):
            self._words = pa.concat_arrays([self._words, misses.dictionary])
            self._ids = pa.concat_arrays([self._ids, self._encode(misses.dictionary)])
        token_ids = self._ids.take(indices)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
            offsets
        ].astype(np.int64)
