"""Test the filter audit against sequential filtering, and its radix trie against a naive lookup."""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_right
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, length, lit

from lexivote.llm import queries, radix
from lexivote.llm.filter_audit import audit_filters, order_costs, default_text_filters
from lexivote.llm.radix import PrefixRanges, RadixTrie, flag_duplicates
from tests.checks import assert_same_table, run_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    table,
    add_conflicting_columns,
    words,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def copies(rows: list[tuple]) -> list[bool]:
    normalised = [
        (math.inf if doc_id is None else doc_id, text or "")
        for doc_id, text, *_ in rows
    ]
    min_id_by_text = {text: doc_id for doc_id, text in sorted(normalised, reverse=True)}
    return [min_id_by_text[text] < doc_id for doc_id, text in normalised]


def brute_force_audit(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[n] == 1} - {None} for n in (1, 2)
    )
    evaluated = []
    for (doc_id, text, lang), is_duplicate in zip(rows, copies(rows)):
        text, tokens = text or "", words(text)
        failures = (
            len(tokens) < 100,
            100 * len(set(tokens)) < 80 * len(tokens),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            set(text) & set("#$%&*|"),
            is_duplicate,
        )
        evaluated.append(
            (
                lang or "",
                doc_id,
                {name for name, failed in zip("ABCDE", failures) if failed},
            )
        )
    audit_rows, shapley = [], Counter()
    for group in {group for group, *_ in evaluated}:
        group_docs = [row[1:] for row in evaluated if row[0] == group]
        for order in map("".join, permutations("ABCDE")):
            remaining = group_docs
            for step, name in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failures in remaining if name in failures
                ]
                remaining = [row for row in remaining if name not in row[1]]
                n_redundant = sum(name in failures for _, failures in group_docs) - len(
                    removed_ids
                )
                n_exclusive = sum(failures == {name} for _, failures in group_docs)
                removed_by_label = (
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (good_ids, toxic_ids)
                )
                audit_rows.append(
                    (
                        group,
                        order,
                        step,
                        len(remaining),
                        len(removed_ids),
                        n_redundant,
                        n_exclusive,
                        *removed_by_label,
                    )
                )
                shapley[group, name] += len(removed_ids)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in audit_rows)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from([b"a", b"b", b"\0", b"a" * 40])).map(b"".join))
)
def test_trie_has_one_terminal_per_distinct_text(texts):
    trie = RadixTrie()
    for row, text in enumerate(texts):
        trie.insert(text, -row, row)
    expected = [
        [row for row, other in enumerate(texts) if other == text] for text in set(texts)
    ]
    assert sorted(node.rows for node in trie.terminals()) == sorted(expected)
    assert all(node.lowest == -max(node.rows) for node in trie.terminals())


@pytest.fixture(scope="module")
def skewed():
    """Skewed rows: a third have the same text, and another third share a long prefix."""
    rng = random.Random(1)
    hot_text = random_text(rng, 100)
    shared_prefix = random_text(rng, 100)
    other_texts = [random_text(rng, 100) for _ in range(700)]
    texts = [hot_text] * 1000 + [
        f"{shared_prefix} {rng.randrange(800)}" for _ in range(1000)
    ]
    texts += rng.choices(other_texts, k=1000)
    return list(zip(rng.sample(range(-2000, 2000), len(texts)), texts))


def test_prefixes_grow_until_ranges_are_balanced(spark, skewed):
    df = corpus(spark, skewed).select(
        col("doc_id").alias("id"), col("text").cast("binary")
    )
    ranges = PrefixRanges.of(df, trie_bytes=100_000)
    keys = df.select(radix._sort_key()).collect()
    range_sizes = Counter(bisect_right(ranges.cuts, key) for (key,) in keys)
    assert len(range_sizes) > 25 and max(range_sizes.values()) < 2.5 * len(
        skewed
    ) / len(range_sizes)
    assert min(map(len, ranges.cuts)) <= 2 and len(ranges.straddling) >= 1


@pytest.mark.parametrize("max_ranges", [1, 5, 1000])
def test_flags_duplicates_regardless_of_range_partitioning(
    spark, skewed, monkeypatch, max_ranges
):
    monkeypatch.setattr(radix, "MAX_RANGES", max_ranges)
    rows = [
        *skewed,
        *skewed[:50],
        (None, skewed[0][1]),
        (None, "alone"),
        (5000, None),
        (5001, ""),
    ]
    docs_df = corpus(spark, rows).repartition(9)
    actual = Counter()
    for doc_id, is_duplicate, n_rows in flag_duplicates(
        docs_df, trie_bytes=100_000
    ).collect():
        actual[doc_id, is_duplicate] += n_rows
    assert actual == Counter(
        (row[0], is_duplicate) for row, is_duplicate in zip(rows, copies(rows))
    )


def test_query_matches_brute_force_and_reference_sql(spark, medium_dir):
    rows = table(medium_dir, "documents", "doc_id", "text", "lang")
    labels = table(medium_dir, "labels", "doc_id", "quality", "toxic")
    actual = queries.filter_interactions(spark, medium_dir).toArrow()
    assert sorted(zip(*actual.to_pydict().values())) == brute_force_audit(rows, labels)
    assert_same_table(actual, run_sql(queries.FILTER_ORDERS_SQL, medium_dir))


def test_edge_case_rows_and_threshold_boundaries(spark):
    distinct_words = [f"w{n}" for n in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        "A" + "😀" * 9,
        "A" + "é" * 8,
        "a|b",
        random_text(random.Random(2), 200_000),
    ]
    texts += [
        " ".join(tokens)
        for tokens in (
            distinct_words,
            distinct_words[1:],
            distinct_words[:80] + distinct_words[:20],
        )
    ]
    texts += [
        "\v".join(distinct_words[:79] + distinct_words[:21]),
        "\xa0".join(distinct_words),
    ]
    rows = [(n, text, [None, "", "en"][n % 3]) for n, text in enumerate(texts * 2)]
    rows += [rows[3], (3, "other", "de"), (None, texts[3], "en")]
    labels = [
        (0, 1, 0),
        (3, 1, 1),
        (3, 1, 1),
        (3, 0, 0),
        (4, None, 1),
        (None, 1, 1),
        (999, 1, 1),
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "mask", "id", "range", "toxic"
    )
    actual = audit_filters(
        docs_df, default_text_filters(), spark.createDataFrame(labels, LABELS_SCHEMA)
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_audit(rows, labels)


def test_custom_filters_and_empty_tables(spark):
    docs_df = spark.createDataFrame([(1, None, "en"), (2, "", "en")], DOCUMENTS_SCHEMA)
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    filters = {"blank": col("text") == ""}
    first_step_df = audit_filters(
        docs_df, filters, labels_df, copy_filter="copy"
    ).where("step = 1")
    assert sorted(first_step_df.select("filter_order", "removed").collect()) == [
        ("blank,copy", 1),
        ("copy,blank", 1),
    ]
    assert audit_filters(docs_df.limit(0), filters, labels_df).collect() == []
    with pytest.raises(ValueError):
        audit_filters(docs_df, filters, labels_df, copy_filter="blank")


@pytest.mark.parametrize("names", ["SXE", ("short", "marked", "copy")])
def test_order_cost_sums_filter_cost_times_input_rows(spark, names):
    texts = ["a", "a", "bx", "long x", "long x", "long", "longer", "", "cx", "x x x"]
    docs_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    )
    labels_df = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    filters = dict(zip(names, [length("text") < 3, col("text").contains("x")]))
    audit_df = audit_filters(docs_df, filters, labels_df, lit("all"), names[2])
    costs = dict(zip(names, [1, 2.5, 1]))
    failures = [
        (len(text) < 3, "x" in text, text in texts[:n]) for n, text in enumerate(texts)
    ]
    expected = []
    for order in permutations(range(3)):
        remaining, cost = failures, 0
        for i in order:
            cost += costs[names[i]] * len(remaining)
            remaining = [failed for failed in remaining if not failed[i]]
        expected.append(
            (cost, ("" if names == "SXE" else ",").join(names[i] for i in order))
        )
    actual = (
        order_costs(audit_df, costs)
        .orderBy("rank")
        .select("cost", "filter_order")
        .collect()
    )
    assert list(map(tuple, actual)) == sorted(expected)
    with pytest.raises(PySparkException, match="no cost is given"):
        order_costs(audit_df, {names[0]: 1}).collect()
