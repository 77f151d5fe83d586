"""Format chat logs as training text, dropping conversations that are prefixes of longer ones.

A service that logs every request stores a growing snapshot of the conversation at each turn. To
detect these, each turn gets a rolling hash of the conversation so far. A conversation whose final
hash matches a non-final hash of another is a prefix, and is dropped with an anti-join. This step
uses only the hashes; message text is shuffled only for rendering.

Messages are numbered across range partitions, after which windows and collected lists cover at most
one *part* of ``part_turns`` messages. This avoids skew: even a conversation that makes up a third
of the log is spread over many tasks, regardless of its turn numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lexivote.plans.lineage import materialize
from lexivote.plans.ranking import number_rows

_PART_KEYS = ["conv_id", "part"]
# Two independent 64-bit hashes form one 128-bit hash.
_HASH_COLUMNS = ("high", "low")
_MESSAGE_KEYS = ["conv_id", "turn", *_HASH_COLUMNS]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defuse(self, text: Column) -> Column:
        """Escape the turn markers by inserting a space, so that text cannot inject a fake turn."""
        for marker in (self.opening, self.closing):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def _prepare_messages(turns: DataFrame) -> DataFrame:
    turn = coalesce(col("turn").cast("bigint"), lit(0))
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    return turns.where(col("conv_id").isNotNull()).select(
        "conv_id",
        turn.alias("turn"),
        *(xxhash64(lit(name), role, text).alias(name) for name in _HASH_COLUMNS),
        role.alias("role"),
        text.alias("text"),
    )


def _add_prefix_hashes(messages: DataFrame, part_turns: int) -> DataFrame:
    """Compute each message's index ``place``, ``part``, ``is_last`` and prefix hash ``so_far``.

    The prefix hash is a running XOR over hashes of each message and its index, so parts can be
    aggregated independently.
    """
    digests = materialize(messages.select(*_MESSAGE_KEYS).distinct())
    indexed = number_rows(digests, ["conv_id"], ["turn", *_HASH_COLUMNS], "place")
    indexed = indexed.withColumn(
        "part", call_function("div", col("place"), lit(part_turns))
    )
    xor_aggs = {name: bit_xor(xxhash64("place", name)) for name in _HASH_COLUMNS}

    conv_window = Window.partitionBy("conv_id")
    preceding_parts = conv_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    part_totals = indexed.groupBy(*_PART_KEYS).agg(
        F.max("place").alias("last"),
        *(agg.alias(name) for name, agg in xor_aggs.items()),
    )
    carry_cols = (
        coalesce(bit_xor(name).over(preceding_parts), lit(0)).alias(name)
        for name in _HASH_COLUMNS
    )
    carries = part_totals.select(
        *_PART_KEYS,
        struct(*carry_cols).alias("carry"),
        F.max("last").over(conv_window).alias("last"),
    )

    part_window = Window.partitionBy(*_PART_KEYS).orderBy("place")
    prefix_cols = (
        agg.over(part_window).bitwiseXOR(col("carry")[name])
        for name, agg in xor_aggs.items()
    )
    new_cols = {"so_far": struct(*prefix_cols), "is_last": col("place") == col("last")}
    return materialize(
        indexed.join(carries, _PART_KEYS).withColumns(new_cols).drop("carry", "last")
    )


def _drop_prefix_conversations(hashes: DataFrame) -> DataFrame:
    """Drop prefix conversations and deduplicate identical ones, keeping the lowest ``conv_id``."""
    deduped = (
        hashes.where("is_last")
        .groupBy("so_far")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )
    prefixes = hashes.where(~col("is_last")).select("so_far").distinct()
    maximal = deduped.join(prefixes, "so_far", "left_anti").drop("so_far")
    parts = hashes.select(*_PART_KEYS).distinct().join(maximal, "conv_id")
    return hashes.join(parts, _PART_KEYS).select(
        *_MESSAGE_KEYS, "place", "part", "n_copies"
    )


def _render(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    header = concat(lit(template.opening), template.defuse(col("role")), lit("\n"))
    line = concat(header, template.defuse(col("text")), lit(f"{template.closing}\n"))
    part_window = Window.partitionBy(*_PART_KEYS).orderBy("place")
    with_offsets = messages.withColumn("line", line).withColumn(
        "stop", F.sum(length("line")).over(part_window)
    )
    start = col("stop") - length("line") + length(header)
    span = struct(start.alias("start"), (col("stop") - 1).alias("stop"))
    lines = sort_array(collect_list(struct("stop", "line")))["line"]
    trained_spans = collect_list(when(col("role") == template.trained_role, span))
    return with_offsets.groupBy(*_PART_KEYS, "n_copies").agg(
        count("*").alias("n_turns"),
        array_join(lines, "").alias("text"),
        sort_array(trained_spans).alias("trained_spans"),
    )


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 100_000
) -> DataFrame:
    """Render a ``(conv_id, turn, role, text)`` log, dropping duplicate and prefix conversations.

    Returns ``(conv_id, part, n_copies, n_turns, text, trained_spans)``. The spans are zero-based,
    half-open character ranges covering the trained role's messages and their closing markers. Each
    conversation is one row with ``part`` 0, unless it has more than ``part_turns`` messages, in
    which case it is split into parts to keep rows a safe size. Turn numbers are used only for
    ordering, so they may have gaps or be timestamps.

    Identical conversations are deduplicated to the smallest id and counted in ``n_copies``.
    Duplicate rows count once. Distinct messages with the same turn number are all kept, ordered by
    hash. A null turn defaults to 0, a null role to ``unknown`` and a null text to an empty string.
    Rows with a null ``conv_id`` are dropped. Other columns are ignored.
    """
    messages = _prepare_messages(turns)
    retained = _drop_prefix_conversations(_add_prefix_hashes(messages, part_turns))
    return _render(
        messages.dropDuplicates(_MESSAGE_KEYS).join(retained, _MESSAGE_KEYS), template
    )
