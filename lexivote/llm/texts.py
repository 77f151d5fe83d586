"""NumPy views of an Arrow slice of texts, as bytes, code points or word hashes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def rolling_hash(values: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` unsigned values along the last axis.

    The high bits of each hash are the best distributed.
    """
    multiplier = values.dtype.type(_GOLDEN_RATIO_64 >> (64 - 8 * values.itemsize))
    n_windows = max(values.shape[-1] - n + 1, 0)
    hashes = values[..., :n_windows] * multiplier
    for offset in range(1, n):
        hashes += values[..., offset : offset + n_windows]
        hashes *= multiplier
    return hashes


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def valid_window_mask(offsets: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the size-``n`` :func:`rolling_hash` windows that lie within one segment."""
    is_valid = np.ones(offsets[-1], bool)
    crossing_starts = (offsets[1:, None] - np.arange(1, n)).ravel()
    is_valid[crossing_starts[crossing_starts >= 0]] = False
    return is_valid[: max(len(is_valid) - n + 1, 0)]


def span_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions below ``size`` covered by any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def to_byte_buffer(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of all texts, each wrapped in ``before`` and ``after``.

    Null texts are treated as empty.
    """
    raw_texts = texts.cast(pa.binary()).fill_null(b"")
    wrapped = pc.binary_join_element_wise(
        before.encode(), raw_texts, after.encode(), b""
    )
    offsets = lengths_to_offsets(pc.binary_length(wrapped).to_numpy())
    return np.frombuffer(wrapped.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and segment offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_code_points(
    texts: pa.Array, lower: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of all texts, each padded with a space on both sides."""
    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    padded = [f" {text.decode(errors='replace')} " for text in raw_texts]
    padded = [text.lower() for text in padded] if lower else padded
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets([len(text) for text in padded])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Short spans are read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    first_block = uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_block + lengths.astype(np.uint64) * _GOLDEN_RATIO_64)
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        remaining = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    spans = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[a:b]) for a, b in spans), np.uint64
    )
    return hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    ``data`` holds the texts, each followed by a line feed, starting at ``byte_offsets``. Word ``i``
    is ``data[starts[i]:ends[i]]``, and ``offsets`` holds the index of each text's first word.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split ``texts`` into words. Null texts yield no words."""
        data, byte_offsets = to_byte_buffer(texts, after="\n")
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            byte_offsets,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, byte_offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.offsets)

    def column(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )
