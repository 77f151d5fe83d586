"""Tests for power-of-two sequence packing, checked against tokenizing each text in full."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lexivote.llm import queries
from lexivote.llm.packing import split_into_sequences, write_buckets
from lexivote.llm.token_ids import TextEncoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    table,
    add_conflicting_columns,
)

AWKWARD_TEXTS = [
    "It's THEY'LL 'tis ''s x's. 12.5% a,b.. !!'d",
    "é ́x ΟΔΟΣ ΟΔΟΣ. Straße ÉCOLE, ª×º a\u0085b　c 漢字",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
]


def pieces(rows: list[tuple], tokenizer_name: str, max_length: int) -> Counter:
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            checksum = zlib.crc32(np.array(ids[start : start + length], "<u4"))
            expected[doc_id, start, length, checksum, len(ids)] += 1
            start += length
    return expected


def test_query_packs_every_token_once_without_padding(spark, small_dir):
    actual = queries.power_of_two_packing(spark, small_dir).collect()
    rows = table(small_dir, "documents", "doc_id", "text")
    assert Counter(row[:5] for row in actual) == pieces(rows, "word_bpe_49k.json", 4096)
    actual.sort(key=lambda row: row.sequence_id)
    assert [row.sequence_id for row in actual] == list(range(len(actual)))
    assert [row.length for row in actual] == sorted(
        (row.length for row in actual), reverse=True
    )
    assert all(row.offset == 0 and row.length == 2**row.bucket for row in actual)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_handles_edge_case_long_and_duplicate_rows(spark, name):
    long_text = random_text(random.Random(1), 30_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *AWKWARD_TEXTS, long_text]),
        (None, "a b"),
        (0, "c"),
        (0, "c"),
    ]
    docs = add_conflicting_columns(corpus(spark, rows), "start", "length", "stretch")
    sequences = split_into_sequences(
        docs, queries.tokenizer_file(name), end_id=2, max_length=256
    ).collect()
    actual = Counter(
        (r.doc_id, r.start, r.length, zlib.crc32(r.ids), r.doc_tokens)
        for r in sequences
    )
    assert actual == pieces(rows, name, 256)
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))


def test_per_word_encoding_matches_tokenizer_on_random_characters():
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    alphabet = [*map(chr, range(0x180)), *"aesStÉß.,!' " * 40, *"\u0301\u030c\u2003Σ"]
    texts = ["".join(rng.choices(alphabet, k=30)) for _ in range(5000)]
    ids, offsets = TextEncoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_sequence_ids_ignore_input_partitioning_and_output_is_partitioned_by_bucket(
    spark, tmp_path
):
    rng = random.Random(2)
    docs = corpus(
        spark, enumerate(random_text(rng, rng.randrange(40)) for _ in range(60))
    )
    path = queries.tokenizer_file("word_bpe_49k.json")
    baseline_df = split_into_sequences(docs, path, end_id=2, max_length=8)
    repartitioned_df = split_into_sequences(
        docs.repartition(5), path, end_id=2, max_length=8
    )
    assert sorted(baseline_df.collect()) == sorted(repartitioned_df.collect())
    write_buckets(baseline_df, str(tmp_path / "out"))
    assert {bucket_dir.name for bucket_dir in tmp_path.glob("out/b*")} == {
        f"bucket={n}" for n in range(4)
    }


def test_handles_empty_input_and_rejects_invalid_max_length(spark):
    path = queries.tokenizer_file("word_bpe_49k.json")
    assert split_into_sequences(corpus(spark, []), path, end_id=2).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        split_into_sequences(corpus(spark, []), path, end_id=2, max_length=100)
