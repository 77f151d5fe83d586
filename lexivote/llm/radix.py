"""Exact duplicate detection using radix tries over range-partitioned texts.

1. **Range partitioning.** The sort order of the texts is split into ranges of about equal byte
   size. Each boundary is the shortest prefix that separates two adjacent sample keys, so it is a
   character or two where texts vary and longer where many share a prefix. The sample only affects
   partitioning, not the result.
2. **Map-side deduplication.** Before the shuffle, a trie per slice of rows flags the duplicates
   within that slice. They are shuffled without their text.
3. **Per-range deduplication.** Full texts are inserted into a trie whose terminal nodes hold the
   minimum id. A traversal then flags every row with a larger id. Texts are compared by their bytes,
   never by hash.
4. **Skew handling.** A text with enough duplicates to span ranges is also partitioned by id. Its
   lowest-id row from each range goes into a final trie.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    lpad,
    octet_length,
    pmod,
    rpad,
    unhex,
    when,
    xxhash64,
)

from lexivote.llm.rows import Columns, flat_map_arrow, doc_key
from lexivote.plans.lineage import share, store

TRIE_BYTES = 24_000_000
# With these limits the driver collects at most 2 * 16 * 10,000 keys of 272 bytes.
MAX_RANGES = 10_000
_SAMPLES_PER_RANGE = 16
_MAX_PREFIX_BYTES = 256
_ID_BYTES = 8
_SLICE_BYTES = 4_000_000
# Per-row memory overhead in a trie, excluding the text.
_NODE_BYTES = 400


def common_prefix_length(one: bytes, other: bytes) -> int:
    """Return the length of the longest common prefix, in time linear in that length."""
    start, block_size = 0, 32
    limit = min(len(one), len(other))
    while start < limit:
        stop = min(start + block_size, limit)
        if diff_bits := int.from_bytes(one[start:stop]) ^ int.from_bytes(
            other[start:stop]
        ):
            return stop - (diff_bits.bit_length() + 7) // 8
        start, block_size = stop, 2 * block_size
    return limit


class RadixTrie:
    """A radix trie node. Terminal nodes hold the matching ``rows`` and their ``lowest`` id."""

    __slots__ = ("children", "label", "lowest", "rows")

    def __init__(self, label: bytes = b"") -> None:
        self.label = label
        self.children: dict[int, RadixTrie] = {}
        self.lowest = math.inf
        self.rows: list[int] = []

    def insert(self, text: bytes, doc_id: int, row: int) -> None:
        """Insert a text below this node, splitting the edge where it diverges."""
        node, offset = self, 0
        while offset < len(text):
            child = node.children.get(text[offset])
            if child is None:
                child = node.children[text[offset]] = RadixTrie(text[offset:])
            elif not text.startswith(child.label, offset):
                prefix_length = common_prefix_length(
                    child.label, memoryview(text)[offset:]
                )
                split_node = node.children[text[offset]] = RadixTrie(
                    child.label[:prefix_length]
                )
                child.label = child.label[prefix_length:]
                split_node.children[child.label[0]] = child
                child = split_node
            node, offset = child, offset + len(child.label)
        node.lowest = min(node.lowest, doc_id)
        node.rows.append(row)

    def terminals(self) -> Iterator[RadixTrie]:
        """Yield the nodes at which a text ends."""
        stack = [self]
        while stack:
            node = stack.pop()
            stack += node.children.values()
            if node.rows:
                yield node


def _collapse_duplicates(rows: pa.Table) -> pa.Table:
    """Set ``text`` to null in each row that duplicates the text of a smaller ``id``.

    Rows that are then identical are merged, summing their ``n_rows``.
    """
    trie, ids = RadixTrie(), rows["id"].to_numpy()
    for row, (text, doc_id) in enumerate(zip(rows["text"], ids.tolist())):
        if text.is_valid:
            trie.insert(text.as_py(), doc_id, row)
    text_indices = np.full(len(rows), -1)
    for terminal in trie.terminals():
        for row in terminal.rows:
            if ids[row] == terminal.lowest:
                text_indices[row] = terminal.rows[0]
    indexed = rows.drop_columns("text").append_column(
        "holder", pa.array(text_indices, mask=text_indices < 0)
    )
    group_cols = [name for name in indexed.column_names if name != "n_rows"]
    merged = indexed.group_by(group_cols, use_threads=False).aggregate(
        [("n_rows", "sum")]
    )
    merged = merged.append_column("text", rows["text"].take(merged["holder"]))
    return merged.rename_columns({"n_rows_sum": "n_rows"}).select(rows.column_names)


def _flag_range_duplicates(rows: pa.Table) -> pa.Table:
    """Flag duplicates. Only ``straddling`` rows keep their text, as another range may hold it."""
    collapsed = _collapse_duplicates(rows)
    unresolved_text = pc.if_else(collapsed["straddling"], collapsed["text"], None)
    flagged = collapsed.append_column("is_copy", collapsed["text"].is_null())
    return flagged.set_column(
        flagged.column_names.index("text"), "text", unresolved_text
    )


def _long_to_bytes(number: Column) -> Column:
    return unhex(lpad(F.hex(number), 16, "0"))


def _sort_key() -> Column:
    """Build a sort key from the text prefix, a text hash to break prefix ties, and the id."""
    prefix = rpad("text", _MAX_PREFIX_BYTES, lit(b"\0"))
    return concat(prefix, _long_to_bytes(xxhash64("text")), _long_to_bytes(col("id")))


@dataclass(frozen=True)
class PrefixRanges:
    """Range partition boundaries, and the keys of the texts that span a boundary.

    There are at most ``MAX_RANGES`` ranges, so one that is too large for a single trie is split
    across ``n_tries`` tries.
    """

    cuts: list[bytes]
    straddling: frozenset[bytes]
    n_tries: int

    @classmethod
    def of(cls, rows: DataFrame, trie_bytes: int = TRIE_BYTES) -> PrefixRanges:
        """Compute range boundaries for ``(id, text)`` rows from a sample weighted by byte size."""
        row_bytes = octet_length("text").cast("bigint") + _NODE_BYTES
        total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 1
        min_tries = math.ceil(total_bytes / trie_bytes)
        n_ranges = min(
            max(min_tries, rows.sparkSession.sparkContext.defaultParallelism),
            MAX_RANGES,
        )
        n_samples = _SAMPLES_PER_RANGE * n_ranges
        sampled_rows = rows.where(
            pmod(xxhash64("id", "text"), lit(total_bytes)) < row_bytes * n_samples
        )
        sampled_keys = sampled_rows.select(_sort_key()).distinct().limit(2 * n_samples)
        keys = sorted(sampled_keys.toArrow()[0].to_pylist())
        boundaries, straddling = [], set()
        for index in sorted({len(keys) * n // n_ranges for n in range(n_ranges)} - {0}):
            prev_key, next_key = keys[index - 1 : index + 1]
            boundaries.append(next_key[: common_prefix_length(prev_key, next_key) + 1])
            if prev_key[:-_ID_BYTES] == next_key[:-_ID_BYTES]:
                straddling.add(next_key[:-_ID_BYTES])
        return cls(boundaries, frozenset(straddling), math.ceil(min_tries / n_ranges))

    def route(self, part: pa.StructArray) -> Columns:
        """Assign each row of a slice to its ``range`` and collapse duplicates within the slice."""
        rows = pa.Table.from_struct_array(part)
        keys = rows["key"].to_pylist()
        range_ids = pa.array([bisect_right(self.cuts, key) for key in keys], pa.int32())
        is_straddling = pa.array([key[:-_ID_BYTES] in self.straddling for key in keys])
        assigned = rows.drop_columns("key").append_column("range", range_ids)
        collapsed = _collapse_duplicates(
            assigned.append_column("straddling", is_straddling)
        )
        return {
            name: collapsed[name].combine_chunks() for name in collapsed.column_names
        }


def flag_duplicates(
    docs: DataFrame, trie_bytes: int = TRIE_BYTES, **passthrough: Column
) -> DataFrame:
    """Flag documents whose exact text also occurs under a smaller id.

    Returns ``(doc_id, *passthrough, is_copy, n_rows)``. The ``passthrough`` expressions must have
    primitive types. Null text is treated as empty and null ids sort last. Rows with the same id are
    never duplicates of each other. Identical rows may be merged, so sum ``n_rows`` to count them.
    Other columns are ignored.
    """
    output_names = {
        f"carried_{number}": name
        for number, name in enumerate(["doc_id", *passthrough])
    }
    exprs = col("doc_id"), *passthrough.values()
    rows = docs.select(
        *(expr.alias(name) for name, expr in zip(output_names, exprs)),
        doc_key()["id"].alias("id"),
        coalesce("text", lit("")).cast("binary").alias("text"),
        lit(1).cast("bigint").alias("n_rows"),
    )
    ranges = PrefixRanges.of(rows, trie_bytes)
    broadcast_ranges = share(docs.sparkSession, ranges)
    schema = ", ".join(map(" ".join, rows.dtypes)) + ", range int, straddling boolean"
    keyed = rows.withColumn("key", _sort_key())
    routed = flat_map_arrow(
        keyed, lambda part: broadcast_ranges.value.route(part), schema, _SLICE_BYTES
    )

    can_split_by_id = col("straddling") | isnull("text")
    trie_hash = when(can_split_by_id, xxhash64("id")).otherwise(xxhash64("text"))
    schema += ", trie bigint, is_copy boolean"
    first_pass = store(
        routed.withColumn("trie", pmod(trie_hash, lit(ranges.n_tries)))
        .repartitionById(len(ranges.cuts) + 1, "range")
        .groupBy("range", "trie")
        .applyInArrow(_flag_range_duplicates, schema)
    )
    unresolved = first_pass.where(isnotnull("text")).drop("is_copy")
    by_text = unresolved.withColumn("trie", xxhash64("text")).groupBy("trie")
    flagged = first_pass.where(isnull("text")).union(
        by_text.applyInArrow(_flag_range_duplicates, schema)
    )
    return flagged.select(
        *(col(name).alias(output_names[name]) for name in output_names),
        "is_copy",
        "n_rows",
    )
