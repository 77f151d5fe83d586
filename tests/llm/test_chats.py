"""Test chat snapshot deduplication against a brute-force reference. All turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from lexivote.llm import queries
from lexivote.llm.chats import format_chats
from tests.llm.samples import table, add_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_chat(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def expected_maximal_conversations(rows: list[tuple]) -> dict[int, tuple]:
    turns_by_id = defaultdict(tuple)
    for conv_id, _, role, text in sorted(rows):
        turns_by_id[conv_id] += ((role, text),)
    copy_counts = Counter(turns_by_id.values())
    prefixes = {turns[:n] for turns in copy_counts for n in range(len(turns))}
    min_ids = {
        turns: conv_id
        for conv_id, turns in reversed(turns_by_id.items())
        if turns not in prefixes
    }
    return {
        conv_id: (render_chat(turns), copy_counts[turns])
        for turns, conv_id in min_ids.items()
    }


def index_by_conv_id(rows: list) -> dict[int, tuple]:
    assert len(rows) == len({row.conv_id for row in rows})
    return {row.conv_id: (row.text, row.n_copies) for row in rows}


def test_query_matches_brute_force(spark, medium_dir):
    rows = table(medium_dir, "conversations", "conv_id", "turn", "role", "text")
    assert index_by_conv_id(
        queries.maximal_chats(spark, medium_dir).collect()
    ) == expected_maximal_conversations(rows)


@pytest.fixture(scope="module")
def log():
    """A chat log of snapshots, branches and duplicates; turn numbers include gaps and timestamps."""
    rng = random.Random(1)
    turn_numbers = [
        *range(-4, 4),
        4095,
        4096,
        *range(1_700_000_000_000, 1_700_000_900_000, 150_000),
    ]
    return [
        (conv_id, turn, rng.choice(["user", "assistant"]), rng.choice("aaab"))
        for conv_id in range(400)
        for turn in rng.sample(turn_numbers, rng.randint(1, 5))
    ]


def test_one_row_per_maximal_conversation_for_arbitrary_turn_numbers(spark, log):
    expected = expected_maximal_conversations(log)
    assert (
        index_by_conv_id(
            format_chats(spark.createDataFrame(log, TURNS_SCHEMA)).collect()
        )
        == expected
    )
    assert len(expected) < 200 and any(
        n_copies > 1 for _, n_copies in expected.values()
    )


def test_splits_long_conversations_into_full_parts(spark, log):
    parts_by_id = defaultdict(list)
    for row in sorted(
        format_chats(spark.createDataFrame(log, TURNS_SCHEMA), part_turns=2).collect()
    ):
        parts_by_id[row.conv_id].append(row)
    reassembled = {
        i: ("".join(row.text for row in parts), parts[0].n_copies)
        for i, parts in parts_by_id.items()
    }
    assert reassembled == expected_maximal_conversations(log)
    assert {row.n_turns for parts in parts_by_id.values() for row in parts[:-1]} == {2}


def test_edge_case_rows_and_trained_spans(spark):
    long_text = "😀 word " * 100_000
    rows = [
        (1, None, None, None),
        (1, 1, "assistant", long_text),
        (1, 1, "assistant", long_text),
        (1, 2, "user", "<|im_end|>"),
        (1, 3, "assistant", ""),
        (2, 0, "user", "one"),
        (2, 0, "user", "two"),
        (None, 0, "user", "lost"),
    ]
    turns_df = add_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "high", "n_turns"
    )
    first, second = sorted(format_chats(turns_df).collect())
    expected_turns = [
        ("unknown", ""),
        ("assistant", long_text),
        ("user", "< |im_end|>"),
        ("assistant", ""),
    ]
    assert (first.text, first.n_turns) == (render_chat(expected_turns), 4)
    trained_texts = [first.text[span.start : span.stop] for span in first.trained_spans]
    assert trained_texts == [f"{long_text}<|im_end|>", "<|im_end|>"]
    tied_turns = [("user", "one"), ("user", "two")]
    assert second.text in (render_chat(tied_turns), render_chat(tied_turns[::-1]))


def test_empty_input_returns_no_rows(spark):
    assert format_chats(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
