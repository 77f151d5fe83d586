"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

A text is encoded as the sequence of pieces with the highest total log score. A trie finds the
candidate pieces at every position, and Viterbi decoding is vectorised across all words of a slice.
Out-of-vocabulary characters use byte fallback. Texts are not normalised, so the round trip is
lossless, even for texts that contain the whitespace marker.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from lexivote.llm import texts
from lexivote.llm.rows import Columns, with_arrow_columns, iter_slices
from lexivote.llm.trie import DoubleArrayTrie
from lexivote.llm.word_cache import CACHED_SLICE_BYTES, WordCache

SPACE_MARKER = "▁"

_SPACE = ord(" ")
_UNKNOWN = "�".encode()
_FALLBACK_PENALTY = 10.0
_LATTICE_BYTES = 1 << 16


def _log_scores(scores: Sequence[float]) -> Sequence[float]:
    """Return log probabilities, estimated by Zipf's law if the scores are integer BPE ranks."""
    if not all(score.is_integer() for score in scores):
        return scores
    ranks = range(1, len(scores) + 1)
    harmonic = sum(1 / rank for rank in ranks)
    return [-math.log(rank * harmonic) for rank in ranks]


def _viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edge indices of the best path from 0 to ``size``, in order.

    Ties go to the longer last edge. The lattice splits into independent segments at positions that
    no edge spans, and all segments are processed together.
    """
    bounds = np.flatnonzero(~texts.span_coverage_mask(starts + 1, ends, size + 1))
    depths = (np.arange(size) - np.repeat(bounds[:-1], np.diff(bounds)))[starts]
    order = np.argsort(depths.astype(np.min_scalar_type(depths.max())), kind="stable")
    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.intp)
    for low, high in pairwise(texts.lengths_to_offsets(np.bincount(depths)).tolist()):
        edges = order[low:high]
        totals = scores[edges] + best_scores[starts[edges]] if low else scores[edges]
        improved = totals > best_scores[ends[edges]]
        improved_ends = ends[edges[improved]]
        best_scores[improved_ends], backpointers[improved_ends] = (
            totals[improved],
            edges[improved],
        )

    on_path = np.zeros(size + 1, bool)
    positions = bounds[1:]
    while len(positions):
        on_path[positions] = True
        edges = backpointers[positions]
        positions = starts[edges[depths[edges] > 0]]
    return backpointers[on_path]


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: the bytes and log score of each id, and a bytes-to-id trie."""

    surfaces: pa.Array
    scores: np.ndarray
    trie: DoubleArrayTrie
    crosses_words: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a ``.model`` file with byte fallback. The file is only needed on the driver."""
        model = SentencePieceProcessor(model_file=path)
        surfaces, byte_ids, normal_ids = [], [], []
        for index in range(len(model)):
            piece = model.id_to_piece(index)
            if model.is_byte(index):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                byte_ids.append(index)
            elif (
                model.is_control(index)
                or model.is_unknown(index)
                or model.is_unused(index)
            ):
                surfaces.append(b"" if model.is_control(index) else _UNKNOWN)
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                normal_ids.append(index)
        if len(byte_ids) != 256:
            raise ValueError(f"{path} has no byte fallback")

        scores = np.zeros(len(model))
        scores[normal_ids] = _log_scores(
            [model.get_score(index) for index in normal_ids]
        )
        # Apply the fallback penalty once per character, on its leading UTF-8 byte.
        lead_byte_ids = [
            index for index in byte_ids if surfaces[index][0] & 0xC0 != 0x80
        ]
        scores[lead_byte_ids] = scores.min() - _FALLBACK_PENALTY
        trie = DoubleArrayTrie.of(
            {surfaces[index]: index for index in byte_ids + normal_ids}
        )
        crosses_words = any(
            b" " in surfaces[index].lstrip(b" ") for index in normal_ids
        )
        return cls(pa.array([*surfaces, _UNKNOWN]), scores, trie, crosses_words)

    def _segment(self, words: pa.Array) -> pa.ListArray:
        encoded = []
        for batch in iter_slices([words], _LATTICE_BYTES):
            data, offsets = texts.to_byte_buffer(batch)
            starts, ends, ids = self.trie.find_all(data, offsets)
            path = _viterbi_path(starts, ends, self.scores[ids], len(data))
            encoded.append(
                texts.to_list_array(ids[path], np.searchsorted(starts[path], offsets))
            )
        return pa.concat_arrays(encoded)

    def _words(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Prefix each non-empty text with a space and split it at boundaries no piece can span."""
        raw = column.cast(pa.binary())
        prefixed = pc.binary_join_element_wise(b"", raw, b" ")
        data, offsets = texts.to_byte_buffer(
            pc.if_else(pc.equal(raw, b""), raw, prefixed)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self.crosses_words:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return texts.to_binary_array(data, bounds), np.searchsorted(bounds, offsets)

    def _join(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added by encoding."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.scores)
        pieces = self.surfaces.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = texts.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(texts.to_list_array(pieces, offsets), b"")
        stripped = pc.if_else(
            pc.starts_with(joined, " "), pc.binary_slice(joined, 1, 2**31), joined
        )
        return pc.if_else(id_lists.is_null(), None, stripped)

    def encode(self, docs: DataFrame, verify: bool = False) -> DataFrame:
        """Encode ``text`` into an ``ids`` column. With ``verify``, also add a ``round_trip`` flag.

        Null text gives null ids and empty text gives an empty array; both count as round-tripping.
        Rows are encoded independently, so duplicate rows get the same ids. Score ties go to the
        segmentation with the longer last piece.
        """
        cache = WordCache(self._segment)

        def encode_batch(column: pa.Array) -> Columns:
            ids, offsets = cache.encode(*self._words(column))
            id_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids, mask=column.is_null()
            )
            if not verify:
                return {"ids": id_lists}
            round_trips = pc.equal(self._join(id_lists), column.cast(pa.binary()))
            return {"ids": id_lists, "round_trip": round_trips.fill_null(True)}

        schema = "ids array<int>" + (", round_trip boolean" if verify else "")
        return with_arrow_columns(
            docs, "text", encode_batch, schema, CACHED_SLICE_BYTES
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``text`` column, which is null where ``ids`` is null.

        Control ids are skipped. Null elements, unknown ids and invalid UTF-8 decode to U+FFFD.
        """

        def decode_batch(id_lists: pa.ListArray) -> Columns:
            joined = self._join(id_lists).to_pylist()
            return {"text": [raw and raw.decode(errors="replace") for raw in joined]}

        return with_arrow_columns(
            df, col("ids").cast("array<bigint>"), decode_batch, "text string"
        )
