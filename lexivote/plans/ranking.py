"""Top-k selection and row numbering that never sort an unbounded group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from lexivote.plans.joins import broadcast_if_small
from lexivote.plans.lineage import materialize

SortOrder = Sequence[Column | str]


def top_n(
    df: DataFrame, order_by: SortOrder, n: int, output_col: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Limiting first bounds the window to ``n`` rows."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(output_col, row_number().over(Window.orderBy(*order_by)))


def rank_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    output_col: str = "rank",
) -> DataFrame:
    """Number the rows of each group from 1. Intended for groups of bounded size."""
    return df.withColumn(
        output_col, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    n: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle (for ``n`` up to 1000 by default), so even
    the largest group shuffles only ``n`` rows from each input partition.
    """
    return rank_per_group(df, group_by, order_by, output_col).where(
        col(output_col) <= n
    )


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Number the rows of each group from 0, for groups of any size.

    Range partitioning splits large groups across consecutive partitions. Rows are numbered within
    each partition, then offset by the group's row count in earlier partitions. The checkpoint pins
    the sampled range boundaries, so a retried task sees the same partitions. Callers that know the
    row count may set ``n_partitions``.
    """
    repartition_args = (
        (n_partitions, *group_by, *order_by) if n_partitions else (*group_by, *order_by)
    )
    partitioned = materialize(
        df.repartitionByRange(*repartition_args)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"_stretch": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    offset_keys = [*group_by, "_stretch"]
    sizes = partitioned.groupBy(*offset_keys).agg(
        count("*").alias("n"), F.min("_row").alias("first")
    )
    running_total = F.sum("n").over(Window.partitionBy(*group_by).orderBy("_stretch"))
    offsets = sizes.select(
        *offset_keys, (running_total - col("n") - col("first")).alias("_shift")
    )
    with_offsets = partitioned.join(
        broadcast_if_small(materialize(offsets)), offset_keys
    )
    return with_offsets.select(
        *df.columns, (col("_row") + col("_shift")).alias(output_col)
    )
