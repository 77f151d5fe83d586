"""Count array elements by key without shuffling one row per element."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from lexivote.plans.joins import broadcast_if_small
from lexivote.plans.lineage import materialize


def _count_within_rows(
    df: DataFrame, key: str, items: Column, item_col: str
) -> DataFrame:
    """Count the items in each row's array by sorting and run-length encoding it."""

    def run_end(item: Column, index: Column) -> Column:
        return when(~item.eqNullSafe(get("_items", index + 1)), index + 1)

    sorted_items = df.select(key, sort_array(items).alias("_items"))
    with_run_ends = sorted_items.withColumn(
        "_ends", array_compact(transform("_items", run_end))
    )
    # With an inner explode, Spark would infer a filter that re-sorts the array for every item.
    runs = with_run_ends.select("*", posexplode_outer("_ends").alias("_run", "_end"))
    run_start = coalesce(get("_ends", col("_run") - 1), lit(0))
    return runs.where(isnotnull("_end")).select(
        key,
        get("_items", run_start).alias(item_col),
        (col("_end") - run_start).cast("bigint").alias("n"),
        size("_items").cast("bigint").alias("total"),
    )


def item_counts(df: DataFrame, key: str, items: Column, item_col: str) -> DataFrame:
    """Return ``(key, item_col, n, total)``: each item's count and the total item count of its key.

    ``items`` must be an array without nulls. Rows with a unique key are counted in place. Only the
    counts of rows with duplicate keys are shuffled. ``df`` is read three times.
    """
    key_hash = xxhash64(key)
    duplicate_keys = (
        df.groupBy(key_hash.alias("_shared")).count().where(col("count") > 1)
    )
    duplicate_keys = broadcast_if_small(materialize(duplicate_keys.select("_shared")))
    unique_key_counts, partial_counts = (
        _count_within_rows(
            df.join(duplicate_keys, key_hash == col("_shared"), how),
            key,
            items,
            item_col,
        )
        for how in ("anti", "semi")
    )
    merged = partial_counts.groupBy(key, item_col).agg(F.sum("n").alias("n"))
    return unique_key_counts.union(
        merged.withColumn("total", F.sum("n").over(Window.partitionBy(key)))
    )
