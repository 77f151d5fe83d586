"""Skew-resistant joins for data where one key holds a large share of the rows.

Adaptive query execution (AQE) does not split a join whose input comes straight from an aggregation,
and it detects skew by bytes read, not by row fan-out. Hot keys are therefore counted and salted here.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from lexivote.plans.lineage import materialize
from lexivote.plans.partitions import repartition_if_large

ROWS_PER_PIECE = 10_000
# More salt buckets than a cluster has tasks would only replicate the other side further.
MAX_SALT_BUCKETS = 20_000
MAX_LISTED_KEYS = 10_000
MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_BYTES = 64_000_000
# Approximate size of a wide row, such as a page vector, relative to a narrow row.
_WIDE_ROW_FACTOR = 10


def salt_bucket_count(
    n_rows: Column | str, rows_per_piece: int | None = None
) -> Column:
    """Return the number of salt buckets for a key with ``n_rows`` rows."""
    n_buckets = ceil(try_divide(n_rows, lit(rows_per_piece or ROWS_PER_PIECE)))
    return least(n_buckets, lit(MAX_SALT_BUCKETS)).cast("int")


def _hash_key(key: str) -> Column:
    """Hash the key as a string, so that both join sides agree even if their integer types differ."""
    return xxhash64(col(key).cast("string"))


def _deterministic_salt(df: DataFrame, n_buckets: Column) -> Column:
    """Derive a salt from the row's content, so that a retried task assigns the same salt.

    Floating-point columns are excluded because a recomputed sum may differ in its last digit.
    """
    hash_cols = [
        name for name, dtype in df.dtypes if "double" not in dtype and dtype != "vector"
    ]
    return when(n_buckets > 1, pmod(F.hash(*hash_cols), n_buckets)).otherwise(0)


def _explode_salts(n_buckets: Column) -> Column:
    return explode(sequence(lit(0), coalesce(n_buckets, lit(1)) - 1))


def salted_join(
    skewed: DataFrame, other: DataFrame, on: Sequence[str], n_buckets: Column
) -> DataFrame:
    """Run a salted join on ``on`` when both sides already carry each key's ``n_buckets``."""
    salted = skewed.withColumn("_piece", _deterministic_salt(skewed, n_buckets))
    return salted.join(
        other.withColumn("_piece", _explode_salts(n_buckets)), [*on, "_piece"]
    ).drop("_piece")


@dataclass(frozen=True)
class HotKeys:
    """The values of ``key`` with too many rows for one task, and their salt bucket counts.

    Every hot key is salted. Keys are stored as 64-bit hashes, so the row size is fixed, and the
    list is broadcast up to ``MAX_LISTED_KEYS`` rows. A longer list is materialized and joined
    instead. That join has no fan-out, so AQE can handle its skew.
    """

    key: str
    pieces: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, key: str, rows_per_piece: int | None = None) -> HotKeys:
        """Detect hot keys by eagerly counting the rows per key."""
        n_buckets = salt_bucket_count(count("*"), rows_per_piece).alias("_pieces")
        return cls._listing(
            key, df.groupBy(_hash_key(key).alias("_hot")).agg(n_buckets)
        )

    @classmethod
    def counted(cls, counts: DataFrame, key: str, n_rows: str) -> HotKeys:
        """Detect hot keys from a stored table with precomputed row counts in column ``n_rows``."""
        grouped = counts.where(salt_bucket_count(n_rows) > 1).groupBy(
            _hash_key(key).alias("_hot")
        )
        return cls._listing(
            key, grouped.agg(salt_bucket_count(F.sum(n_rows)).alias("_pieces"))
        )

    @classmethod
    def _listing(cls, key: str, bucket_counts: DataFrame) -> HotKeys:
        hot_keys = bucket_counts.where(col("_pieces") > 1)
        collected = hot_keys.orderBy("_hot").limit(MAX_LISTED_KEYS + 1).toArrow()
        if not collected:
            return cls(key, None)
        if len(collected) > MAX_LISTED_KEYS:
            return cls(key, materialize(hot_keys))
        return cls(
            key,
            broadcast(
                hot_keys.sparkSession.createDataFrame(collected, hot_keys.schema)
            ),
        )

    def __bool__(self) -> bool:
        return self.pieces is not None

    def salt(
        self, skewed: DataFrame, other: DataFrame, name: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Assign each ``skewed`` row to one salt bucket and replicate ``other`` rows to all of them.

        Also returns the extra join columns: ``name``, or none if there are no hot keys.
        """
        if not self:
            return skewed, other, []
        n_buckets = col("_pieces")
        is_hot = _hash_key(self.key) == col("_hot")
        skewed, other = (
            df.join(self.pieces, is_hot, "left").drop("_hot") for df in (skewed, other)
        )
        salted = skewed.withColumn(name, _deterministic_salt(skewed, n_buckets)).drop(
            "_pieces"
        )
        replicated = other.withColumn(name, _explode_salts(n_buckets)).drop("_pieces")
        # Force a sort-merge join: a broadcast join would leave a key's buckets in their original task.
        return salted.hint("merge"), replicated, [name]

    def deal(self, df: DataFrame, n_partitions: int) -> DataFrame:
        """Repartition the skewed rows by key, salting hot keys to spread them across partitions."""
        if not self:
            return df.repartition(n_partitions, self.key)
        with_buckets = df.join(self.pieces, _hash_key(self.key) == col("_hot"), "left")
        salted = with_buckets.repartition(
            n_partitions, self.key, _deterministic_salt(df, col("_pieces"))
        )
        return salted.select(*df.columns)

    def join(
        self, skewed: DataFrame, other: DataFrame, how: str = "inner", n_rows: float = 0
    ) -> DataFrame:
        """Join the skewed rows to a table with few rows per key. Supports ``inner`` and ``left``.

        Pass ``n_rows``, the number of rows the join sorts, to bound the partition size.
        """
        skewed, other, salt_cols = self.salt(skewed, other, "_piece")
        skewed, other = (
            repartition_if_large(df, n_rows, self.key, *salt_cols)
            for df in (skewed, other)
        )
        return skewed.join(other, [self.key, *salt_cols], how).drop(*salt_cols)

    def join_many(self, skewed: DataFrame, other: DataFrame) -> DataFrame:
        """Join the skewed rows to a table that may have hot keys of its own."""
        other_hot_keys = HotKeys.of(other, self.key)
        skewed, other, salt_cols = self.salt(skewed, other, "_piece")
        other, skewed, other_salt_cols = other_hot_keys.salt(
            other, skewed, "_other_piece"
        )
        return skewed.join(other, [self.key, *salt_cols, *other_salt_cols]).drop(
            *salt_cols, *other_salt_cols
        )


def skew_join(
    skewed: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_piece: int | None = None,
) -> DataFrame:
    """Join distinct rows to a table with few rows per key, salting hot keys. Reads ``skewed`` twice."""
    return HotKeys.of(skewed, key, rows_per_piece).join(skewed, other, how)


def with_group_totals(
    df: DataFrame, key: str, hot_keys: HotKeys | None = None, **aggs: Column
) -> DataFrame:
    """Add per-key aggregates to each row. Rows must be distinct and keys must not be null.

    Uses a window function, or an aggregation and a salted join if there are hot keys.
    """
    hot_keys = HotKeys.of(df, key) if hot_keys is None else hot_keys
    if not hot_keys:
        window = Window.partitionBy(key)
        return df.withColumns({name: agg.over(window) for name, agg in aggs.items()})
    aggregated = df.groupBy(key).agg(*(agg.alias(name) for name, agg in aggs.items()))
    return hot_keys.join(df, aggregated).select(*df.columns, *aggs)


def measure_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated byte size of a table of string, binary and scalar columns."""
    varlen_cols = (name for name, dtype in df.dtypes if dtype in ("string", "binary"))
    varlen_bytes = sum(
        (coalesce(octet_length(name), lit(0)) for name in varlen_cols), lit(0)
    )
    n_rows, n_bytes = df.agg(
        count("*"), F.sum(varlen_bytes + 8 * len(df.columns))
    ).first()
    return n_rows, n_bytes or 0


def can_broadcast(n_rows: int, n_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast limits."""
    return n_rows <= MAX_BROADCAST_KEYS and n_bytes <= MAX_BROADCAST_BYTES


def is_broadcastable(df: DataFrame) -> bool:
    """Measure a narrow table and return whether it is small enough to broadcast."""
    return can_broadcast(*measure_size(df))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table if it is small enough; otherwise it is shuffled.

    This avoids shuffling a large table to look up a small batch.
    """
    return broadcast(df) if is_broadcastable(df) else df


def isin_strings(key: str, texts: Sequence[str]) -> Column:
    """Build an ``IN`` predicate for thousands of strings, which ``isin`` would send one by one."""
    literals = ", ".join(f"string(X'{text.encode().hex()}')" for text in texts)
    return expr(f"`{key}` IN ({literals})" if texts else "false")


def filter_by_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows of a stored table whose string ``key`` is in ``keys``, which is read twice.

    Up to ``MAX_LISTED_KEYS`` keys are pushed down as a scan filter, which skips row groups without
    a match. Larger key sets use a semi join. The result is the same either way.
    """
    distinct_keys = keys.select(key).dropna().distinct()
    n_rows, n_bytes = measure_size(distinct_keys)
    if not can_broadcast(n_rows, n_bytes):
        return table.join(distinct_keys, key, "left_semi")
    if n_rows > MAX_LISTED_KEYS or distinct_keys.dtypes != [(key, "string")]:
        return table.join(broadcast(distinct_keys), key, "left_semi")
    return table.where(isin_strings(key, distinct_keys.toArrow()[key].to_pylist()))


def semi_join_wide_table(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows of a wide table whose ``key`` is in the distinct ``keys``, which is read twice.

    Uses a hash join with a bounded number of keys per task, so the table is never sorted.
    """
    n_rows, n_bytes = measure_size(keys)
    if can_broadcast(n_rows, n_bytes):
        return table.join(broadcast(keys), key)
    table, keys = (
        repartition_if_large(df, _WIDE_ROW_FACTOR * n_rows, key) for df in (table, keys)
    )
    return table.join(keys.hint("shuffle_hash"), key)


def lookup_join(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join narrow, distinct rows to a large table that has one row per key.

    A small ``df`` is broadcast to avoid shuffling the table; otherwise hot keys are salted.
    """
    df = materialize(df)
    if is_broadcastable(df):
        return broadcast(df).join(table, key)
    return skew_join(df, table, key)
