"""Audit how document filters overlap and what each one removes under every filter ordering.

Each document is evaluated once, producing a bitmask with one bit per failed filter. The masks are
counted per corpus partition, and the metrics for all orderings are derived from those few counts.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    element_at,
    from_json,
    inline,
    length,
    lit,
    raise_error,
    regexp_count,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    try_element_at,
    when,
)

from lexivote.llm.radix import flag_duplicates

# Seven filters already have 5,040 permutations.
MAX_FILTERS = 7


def default_text_filters() -> dict[str, Column]:
    """Return failure conditions for short, repetitive, uppercase-heavy and markup ``text``."""
    text = coalesce("text", lit(""))
    words = regexp_extract_all(text, lit(r"\S++"), 0)
    n_words, n_distinct, n_uppercase, n_chars = (
        count.cast("bigint")
        for count in (
            size(words),
            size(array_distinct(words)),
            regexp_count(text, lit("[A-Z]")),
            length(text),
        )
    )
    return {
        "A": n_words < 100,
        "B": 100 * n_distinct < 80 * n_words,
        "C": 100 * n_uppercase > 10 * n_chars,
        "D": text.rlike("[#$%&*|]"),
    }


def count_failure_masks(
    docs: DataFrame,
    conditions: Sequence[Column],
    labels: DataFrame,
    part_col: Column | str,
) -> DataFrame:
    """Count documents by partition and failure mask, as ``(part, mask, n, n_good, n_toxic)``.

    Bit ``i`` is set if failure condition ``i`` holds. The bit after the last one flags duplicates.
    """
    bits = (
        coalesce(fails.cast("int"), lit(0)) * 2**i for i, fails in enumerate(conditions)
    )
    part_col = coalesce(
        (col(part_col) if isinstance(part_col, str) else part_col).cast("string"),
        lit(""),
    )
    flagged = flag_duplicates(docs, part=part_col, mask=sum(bits, lit(0)))
    mask = col("mask") + col("is_copy").cast("int") * 2 ** len(conditions)
    # Pre-aggregate by id to avoid join skew, however often an id repeats on either side.
    doc_masks = flagged.groupBy("doc_id", "part", mask.alias("mask")).agg(
        F.sum("n_rows").alias("n")
    )
    doc_labels = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    return (
        doc_masks.join(doc_labels.hint("merge"), "doc_id", "left")
        .groupBy("part", "mask")
        .agg(
            F.sum("n").alias("n"),
            _sum_where("n", col("good")).alias("n_good"),
            _sum_where("n", col("toxic")).alias("n_toxic"),
        )
    )


def _sum_where(count_col: str, condition: Column) -> Column:
    return F.sum(when(condition, col(count_col)).otherwise(0))


def _name_separator(filter_names: Sequence[str]) -> str:
    return "" if all(len(name) == 1 for name in filter_names) else ","


def _enumerate_order_steps(filter_names: Sequence[str]) -> Column:
    """Generate one row per step of every ordering.

    ``own`` is the bit of the step's filter, and ``earlier`` is the mask of the preceding filters.
    """
    steps = [
        {
            "filter_order": _name_separator(filter_names).join(
                filter_names[i] for i in order
            ),
            "step": position + 1,
            "own": 2**filter_index,
            "earlier": sum(2**i for i in order[:position]),
        }
        for order in permutations(range(len(filter_names)))
        for position, filter_index in enumerate(order)
    ]
    schema = "array<struct<filter_order: string, step: int, own: int, earlier: int>>"
    return inline(from_json(lit(json.dumps(steps)), schema))


def audit_orders(mask_counts: DataFrame, filter_names: Sequence[str]) -> DataFrame:
    """Compute the metrics of every ordering from the output of :func:`count_failure_masks`.

    ``filter_names`` gives the name of each mask bit.
    """
    mask, filter_bit = col("mask"), col("own")
    fails = mask.bitwiseAND(filter_bit) != 0
    already_removed = mask.bitwiseAND(col("earlier")) != 0
    metrics = (
        mask_counts.select("*", _enumerate_order_steps(filter_names))
        .groupBy("part", "filter_order", "step", "own")
        .agg(
            _sum_where("n", ~fails & ~already_removed).alias("kept"),
            _sum_where("n", fails & ~already_removed).alias("removed"),
            _sum_where("n", fails & already_removed).alias("redundant"),
            _sum_where("n", mask == filter_bit).alias("unique_fails"),
            _sum_where("n_good", fails & ~already_removed).alias("good_lost"),
            _sum_where("n_toxic", fails & ~already_removed).alias("toxic_lost"),
        )
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "own"))
    return metrics.withColumn("shapley", shapley).drop("own")


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    labels: DataFrame,
    part_col: Column | str = "lang",
    copy_filter: str = "E",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``filters`` maps names to failure conditions. An extra deduplication filter, named by
    ``copy_filter``, fails a document whose text also appears under a smaller id anywhere in the
    table. ``filter_order`` joins the filter names, with commas unless all are single characters.
    The metrics count documents within each value of ``part_col``:

    - ``kept``: remaining after the step; ``removed``: removed by the step;
    - ``redundant``: failing this filter but already removed; ``unique_fails``: failing only it;
    - ``good_lost`` and ``toxic_lost``: removed by the step, with ``quality`` or ``toxic`` label 1;
    - ``shapley``: the filter's removals summed over all orderings. Dividing by the number of
      orderings gives its Shapley value, i.e. its fair share of all removals.

    Null texts and partition values are treated as empty strings, and a null condition passes. A
    null id sorts last and has no label. Repeated rows are each counted and are not flagged as
    duplicates of each other. A label applies if any row for the id has it. An empty corpus returns
    no rows.
    """
    filter_names = [*filters, copy_filter]
    if len(filter_names) > MAX_FILTERS or copy_filter in filters:
        raise ValueError(
            f"there may be at most {MAX_FILTERS} filters, with different names"
        )
    return audit_orders(
        count_failure_masks(docs, list(filters.values()), labels, part_col),
        filter_names,
    )


def order_costs(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Rank filter orderings by ascending cost, as ``(part, filter_order, cost, rank)``.

    All orderings keep the same documents, but a filter only incurs cost for those that reach it.
    ``costs`` must map every filter to its per-document cost. Ties are broken by ``filter_order``.
    """
    cost_map = create_map(*(lit(item) for pair in costs.items() for item in pair))
    filter_name = element_at(
        split("filter_order", _name_separator(list(costs))), col("step")
    )
    unit_cost = coalesce(
        try_element_at(cost_map, filter_name).cast("double"),
        raise_error(concat(lit("no cost is given for the filter "), filter_name)),
    )
    step_cost = struct(
        "step", (unit_cost * (col("kept") + col("removed"))).alias("paid")
    )
    # Sum in step order so that floating-point rounding, and therefore the rank, is deterministic.
    cost = aggregate(
        sort_array(collect_list(step_cost))["paid"], lit(0.0), lambda acc, x: acc + x
    )
    order_totals = audit.groupBy("part", "filter_order").agg(cost.alias("cost"))
    rank = row_number().over(Window.partitionBy("part").orderBy("cost", "filter_order"))
    return order_totals.withColumn("rank", rank)
