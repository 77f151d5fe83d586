"""Split tokenised documents into sequences whose lengths are powers of two.

This implements dataset decomposition (Pouransari et al., 2024). A document of 5,000 tokens becomes
sequences of 4096, 512, 256, 128 and 8 tokens, and sequences of the same length form a bucket.
Sequences never cross document boundaries and are never padded; batches of shorter sequences
contain more of them.
"""

from __future__ import annotations

import zlib
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, broadcast, col, desc, shiftright, xxhash64
from tokenizers import Tokenizer

from lexivote.llm import texts
from lexivote.llm.rows import Columns, flat_map_arrow
from lexivote.llm.token_ids import TextEncoder
from lexivote.llm.word_cache import CACHED_SLICE_BYTES
from lexivote.plans.lineage import store


class _SequenceSplitter:
    """Tokenises the documents of one task and splits them into sequences."""

    def __init__(self, tokenizer_json: str, max_length: int, end_id: int):
        self._definition = tokenizer_json
        self._max_length = max_length
        self._end_id = end_id

    @cached_property
    def _encoder(self) -> TextEncoder:
        return TextEncoder(self._definition)

    def __call__(self, docs: pa.StructArray) -> Columns:
        token_ids, doc_offsets = self._encoder.encode(docs.field("text"))
        token_ids = np.insert(token_ids, doc_offsets[1:], self._end_id).astype("<u4")
        doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
        bucket_lengths = self._max_length >> np.arange(self._max_length.bit_length())
        seq_counts = doc_lengths[:, None] // bucket_lengths
        seq_counts[:, 1:] %= 2
        seq_lengths = np.repeat(
            np.tile(bucket_lengths, len(doc_lengths)), seq_counts.ravel()
        )
        doc_indices = np.repeat(np.arange(len(doc_lengths)), seq_counts.sum(axis=1))
        seq_offsets = texts.lengths_to_offsets(seq_lengths)
        return {
            "doc_id": docs.field("doc_id").take(doc_indices),
            "start": seq_offsets[:-1]
            - texts.lengths_to_offsets(doc_lengths)[doc_indices],
            "length": seq_lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": texts.to_binary_array(token_ids, seq_offsets * token_ids.itemsize),
            "checksum": [
                zlib.crc32(sequence)
                for sequence in np.split(token_ids, seq_offsets[1:-1])
            ],
        }


def _assign_sequence_numbers(sequences: DataFrame) -> DataFrame:
    """Assign consecutive sequence ids, ordered by bucket and then by hash within each bucket.

    The hash's leading bits split each bucket into equal hash ranges (``stretch``), which are
    numbered independently and then offset. There are at most eight ranges per length and shuffle
    partition, so their sizes can be broadcast. The ids do not depend on the number of ranges.
    """
    n_partitions = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_hash = xxhash64("doc_id", "start", "checksum")
    with_ranges = sequences.withColumn(
        "stretch", shiftright(sort_hash, 62 - n_partitions.bit_length())
    )
    range_keys = ["length", "stretch"]
    running_total = F.sum("count").over(Window.orderBy(desc("length"), "stretch"))
    range_sizes = with_ranges.groupBy(*range_keys).count()
    range_offsets = range_sizes.select(
        *range_keys, (running_total - col("count") - 1).alias("shift")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*range_keys).orderBy(sort_hash, "doc_id", "start")
    )
    return with_ranges.join(broadcast(range_offsets), range_keys).select(
        (col("shift") + row_number).alias("sequence_id"),
        bit_count(col("length") - 1).alias("bucket"),
        *sequences.columns,
    )


def split_into_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 4096,
    with_ids: bool = True,
) -> DataFrame:
    """Split each document into sequences, longest first, and return one row per sequence.

    ``tokenizer_path`` is a ``tokenizers`` library file and only needs to exist on the driver.
    ``ids`` holds the token ids as little-endian 32-bit integers, ready for ``numpy.frombuffer``,
    and ``checksum`` is its CRC-32. ``start`` and ``length`` locate the sequence within the
    ``doc_tokens`` tokens of its ``doc_id``; ``bucket`` is log2 of the length. ``sequence_id`` runs
    from 0 across the buckets, longest first and shuffled within each, so a range of ids forms a
    batch. If ``with_ids`` is false, ``ids`` is omitted and only metadata is stored and shuffled.

    ``end_id`` is appended to every document, so a null or empty text yields only that token. Each
    row is processed independently, including duplicates and rows with a null id. Other columns are
    ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    splitter = _SequenceSplitter(
        Tokenizer.from_file(tokenizer_path).to_str(), max_length, end_id
    )
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, checksum bigint"
    doc_texts = docs.select(col("doc_id").cast("bigint"), "text").toDF("doc_id", "text")
    sequences = flat_map_arrow(doc_texts, splitter, schema, CACHED_SLICE_BYTES)
    return _assign_sequence_numbers(
        store(sequences if with_ids else sequences.drop("ids"))
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write ``split_into_sequences`` output to a new path as Parquet, partitioned by bucket."""
    sorted_sequences = sequences.sortWithinPartitions("bucket", "sequence_id")
    sorted_sequences.write.partitionBy("bucket").parquet(path)
