"""Tests for piece encoding using a reference Viterbi search, SentencePiece and round trips."""

from __future__ import annotations

import random
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lexivote.llm import queries
from lexivote.llm.pieces import PieceModel
from lexivote.llm.trie import DoubleArrayTrie
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    corpus,
    preserves_conflicting_columns,
    random_text,
    table,
    add_conflicting_columns,
)

SHORT_BYTES = st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=5).map(
    bytes
)


@pytest.fixture(scope="module")
def path() -> str:
    return queries.tokenizer_file("piece_bpe_32k.model")


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Return a protobuf-serialised unigram model with byte fallback and no normalisation."""

    def encode_field(tag: int, payload: bytes) -> bytes:
        return bytes([tag, len(payload)]) + payload

    vocabulary = [("<unk>", 0, 2), *((f"<0x{n:02X}>", 0, 6) for n in range(256))]
    vocabulary += [(piece, score, 1) for piece, score in scores.items()]
    piece_fields = (
        encode_field(
            0x0A,
            encode_field(0x0A, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in vocabulary
    )
    return (
        b"".join(piece_fields)
        + encode_field(0x12, b"\x18\x01\x98\x02\x01")
        + encode_field(0x1A, b"\x20\x00")
    )


@settings(deadline=None)
@given(st.sets(SHORT_BYTES), SHORT_BYTES, SHORT_BYTES)
def test_trie_finds_all_keys_within_segment_boundaries(keys, first, second):
    key_ids = {key: n for n, key in enumerate(keys)}
    data = first + second
    offsets = np.array([0, len(first), len(data)])
    matches = DoubleArrayTrie.of(key_ids).find_all(
        np.frombuffer(data, np.uint8), offsets
    )
    assert set(zip(*matches)) == {
        (start, end, key_ids[data[start:end]])
        for start in range(len(data))
        for end in range(start + 1, len(data) + 1)
        if data[start:end] in key_ids and not start < len(first) < end
    }


@pytest.mark.parametrize("signs", ["abé", "abé▁"])
def test_unigram_encoding_matches_sentencepiece(spark, tmp_path, signs):
    rng = random.Random(signs)
    stems = ["".join(rng.choices(signs, k=rng.randint(1, 4))) for _ in range(60)]
    pieces = dict.fromkeys([*stems, *(f"▁{stem}" for stem in stems[::2]), *"abé▁"])
    model_file = tmp_path / "tiny.model"
    model_file.write_bytes(
        build_unigram_model({piece: -rng.uniform(1, 9) for piece in pieces})
    )
    reference = SentencePieceProcessor(str(model_file))
    model = PieceModel.load(str(model_file))
    texts = [
        "".join(rng.choices("aaabbé  ß\n", k=rng.randrange(25))) for _ in range(300)
    ]
    for row in model.encode(corpus(spark, enumerate(texts))).collect():
        # Ignore order: permutations of the same pieces tie, and SentencePiece sums scores in float32.
        assert sorted(row.ids) == sorted(reference.encode(row.text))
        assert reference.decode(row.ids) == row.text


def test_breaks_score_ties_by_longest_last_piece(spark, tmp_path):
    pieces = ["▁", "a", "b", "c", "ab", "bc", "aa"]
    (tmp_path / "tied.model").write_bytes(
        build_unigram_model(dict.fromkeys(pieces, -1.5))
    )
    model = PieceModel.load(str(tmp_path / "tied.model"))
    actual = model.encode(corpus(spark, enumerate(["abc", "aaaaa"]))).collect()
    segmentations = [
        " ".join(pieces[token_id - 257] for token_id in row.ids) for row in actual
    ]
    assert segmentations == ["▁ a bc", "▁ a aa aa"]


def test_query_returns_optimal_segmentations_decodable_by_sentencepiece(
    spark, small_dir, path
):
    texts = dict(table(small_dir, "documents", "doc_id", "text"))
    actual = queries.piece_encoding(spark, small_dir).collect()
    reference = SentencePieceProcessor(path)
    model = PieceModel.load(path)
    assert {row.doc_id: reference.decode(row.ids) for row in actual} == texts
    assert all(row.round_trip and row.n_ids == len(row.ids) for row in actual)
    scores = dict(zip(model.surfaces.to_pylist()[3:], model.scores[3:]))
    for row in actual[:10]:
        data, best_scores = f" {texts[row.doc_id]}".encode(), [0.0]
        for end in range(1, len(data) + 1):
            starts = range(max(end - 48, 0), end)
            best_scores.append(
                max(best_scores[i] + scores.get(data[i:end], -np.inf) for i in starts)
            )
        assert model.scores[row.ids].sum() == pytest.approx(best_scores[-1])


def test_round_trips_edge_case_long_and_duplicate_texts(spark, path):
    model = PieceModel.load(path)
    special_texts = [" a", "a  b ", " " * 70, "▁a▁", "<s> <0x41>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *special_texts,
        *special_texts,
        random_text(random.Random(1), 100_000),
    ]
    encoded_df = model.encode(
        add_conflicting_columns(corpus(spark, [(None, text) for text in texts]), "ids")
    )
    actual = model.decode(encoded_df.withColumnRenamed("text", "before")).collect()
    assert [row.text for row in actual] == texts and preserves_conflicting_columns(
        actual
    )
    assert (actual[0].ids, actual[1].ids) == (None, [])
    assert model.decode(model.encode(corpus(spark, []))).collect() == []


def test_decodes_control_unknown_and_invalid_ids(spark, path):
    hello_ids = SentencePieceProcessor(path).encode("Hello  world")
    id_lists = [[1, *hello_ids, 2], [0], [None, -1, 10**6], [3 + 0xC3]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = [row.text for row in PieceModel.load(path).decode(df).collect()]
    assert decoded == ["Hello  world", "�", "���", "�"]
