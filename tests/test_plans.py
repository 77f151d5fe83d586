"""Check that query plans return correct results and spread hot keys across multiple tasks."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import array, col, count, desc, explode, lit, when

from lexivote.operators.categories import compute_category_overlaps
from lexivote.operators.graph import connected_components
from lexivote.plans import joins
from lexivote.plans.joins import (
    HotKeys,
    broadcast_if_small,
    skew_join,
    with_group_totals,
    filter_by_keys,
)
from lexivote.plans.lineage import (
    materialize,
    released,
    create_scratch_dir,
    share,
    shared_folder,
)
from lexivote.plans.partitions import sum_over_batches
from lexivote.plans.ranking import number_rows, top_n, top_n_per_group
from lexivote.queries.words import dictionary_build
from lexivote.sources import files
from tests.checks import physical_plan, rows


@pytest.fixture
def skewed(spark):
    """Return a 900-row DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 50 + 1)
    return spark.range(900).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(60).select(
        (col("id") % 30).alias("key"), col("id").alias("value")
    )
    joined_df = skew_join(skewed, lookup_df, "key", how, rows_per_piece=20)
    assert rows(joined_df) == rows(skewed.join(lookup_df, "key", how))


def test_only_hot_key_is_salted(spark, skewed):
    lookup_df = spark.range(51).toDF("key")
    salted_df, lookup_df, salt_cols = HotKeys.of(skewed, "key", 20).salt(
        skewed, lookup_df, "piece"
    )
    assert max(Counter(rows(salted_df, "key", *salt_cols)).values()) < 40
    assert lookup_df.count() == 50 + 15


def test_all_hot_keys_are_salted_above_max_listed_keys(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 5)
    keys_df = spark.range(51).toDF("key")
    hot_keys = HotKeys.of(skewed, "key", 6)
    replica_counts = Counter(rows(hot_keys.salt(skewed, keys_df, "piece")[1], "key"))
    assert replica_counts == {(0,): 50} | {(key,): 2 for key in range(1, 51)}
    assert rows(hot_keys.join(skewed, keys_df)) == rows(skewed.join(keys_df, "key"))


def test_salt_is_stable_when_float_sum_changes_on_retry(skewed):
    hot_keys = HotKeys.of(skewed, "key", 20)
    attempts = [skewed.withColumn("total", lit(total)) for total in (0.1 + 0.2, 0.3)]
    first, retried = (
        rows(hot_keys.salt(df, skewed, "piece")[0], "id", "piece") for df in attempts
    )
    assert first == retried


def test_join_many_handles_skew_on_both_sides(skewed, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 20)
    right_df = skewed.where("id < 150").toDF("other", "key")
    joined_df = HotKeys.of(skewed, "key").join_many(skewed, right_df)
    assert rows(joined_df) == rows(skewed.join(right_df, "key"))


@pytest.mark.parametrize(("rows_per_piece", "uses_window"), [(20, False), (300, True)])
def test_group_totals_avoid_window_over_hot_key(skewed, rows_per_piece, uses_window):
    hot_keys = HotKeys.of(skewed, "key", rows_per_piece)
    totals_df = with_group_totals(skewed, "key", hot_keys, n=count("*"))
    key_counts = Counter(key for _, key in rows(skewed))
    assert ("Window" in physical_plan(totals_df)) == uses_window
    assert rows(totals_df) == [
        (row_id, key, key_counts[key]) for row_id, key in rows(skewed)
    ]


@pytest.mark.parametrize(("n_rows", "is_marked"), [(10, True), (11, False)])
def test_broadcast_hint_respects_row_limit(spark, monkeypatch, n_rows, is_marked):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    keys_df = spark.range(n_rows)
    assert (broadcast_if_small(keys_df) is not keys_df) == is_marked


@pytest.mark.parametrize(("length", "is_marked"), [(100, True), (1000, False)])
def test_broadcast_hint_respects_byte_limit(spark, monkeypatch, length, is_marked):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    keys_df = spark.range(2).select(lit("x" * length).alias("name"))
    assert (broadcast_if_small(keys_df) is not keys_df) == is_marked


@pytest.mark.parametrize("limit", [None, "MAX_LISTED_KEYS", "MAX_BROADCAST_KEYS"])
def test_filter_by_keys_handles_edge_case_keys_in_every_plan(spark, monkeypatch, limit):
    if limit:
        monkeypatch.setattr(joins, limit, 1)
    expected = [("",), ("${x}",), ("a'b\\",), ("é",)]
    df = spark.createDataFrame([*expected, ("other",), (None,)], "key string")
    keys_df = spark.createDataFrame([*expected, *expected, (None,)], "key string")
    assert rows(filter_by_keys(df, keys_df, "key")) == expected
    assert rows(filter_by_keys(df, keys_df.limit(0), "key")) == []


def test_materialized_files_and_broadcasts_are_released_on_context_exit(spark):
    with released():
        materialized_df = materialize(spark.range(3))
        broadcast_var = share(spark, [1])
        stored_files = materialized_df.inputFiles()
        assert materialized_df.count() == 3 and stored_files
    assert not any(files.exists(spark, path) for path in stored_files)
    assert not broadcast_var._jbroadcast.isValid()


@pytest.fixture
def separate_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("separate_partitions")
def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(900).withColumn("half", col("id") % 2)
    global_df = number_rows(df, [], [desc("id")], "place")
    assert rows(global_df, "id", "place") == [
        (row_id, 899 - row_id) for row_id in range(900)
    ]
    per_group_df = number_rows(df, ["half"], ["id"], "place")
    assert rows(per_group_df, "id", "place") == [
        (row_id, row_id // 2) for row_id in range(900)
    ]


def test_top_n_limits_apply_before_shuffle(skewed):
    assert "TakeOrderedAndProject" in physical_plan(top_n(skewed, ["id"], 3))
    assert "row_number(), 3, Partial" in physical_plan(
        top_n_per_group(skewed, ["key"], ["id"], 3)
    )


def test_dictionary_build_reads_only_text_column(spark, small_dir):
    assert "ReadSchema: struct<line:string>" in physical_plan(
        dictionary_build(spark, small_dir)
    )


def test_sum_over_batches_tree_reduces_partition_totals(spark):
    def scaled_sum(batch, factors):
        return factors * batch["id"].to_numpy().sum()

    df = spark.range(0, 100, 1, 9)
    total = sum_over_batches(df, scaled_sum, np.array([[1.0, 2.0]]), (1, 2), fan_in=2)
    assert total.tolist() == [[4950, 9900]]


def test_connected_components_handles_long_chains_and_hubs(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 40)
    chain = random.Random(1).sample(range(70), 70)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert rows(components_df) == [(n, 0) for n in range(1, 70)] + [
        (n, 100) for n in range(101, 200)
    ]


def test_category_overlaps_avoid_pair_explosion_on_hub_page(spark):
    """Enumerating every pair of the hub page's categories would produce 5 billion rows."""
    category = col("id").cast("string")
    doc_id_col = explode(array(lit("hub"), category)).alias("doc_id")
    links_df = spark.range(100_000).select(doc_id_col, category.alias("category"))
    extra_links_df = spark.createDataFrame(
        [("other", category) for category in "123"], links_df.schema
    )
    overlaps_df = compute_category_overlaps(
        links_df.union(extra_links_df), categories_per_piece=2
    )
    assert rows(overlaps_df) == [
        (a, b, 3, 3, 2, 0.5) for a, b in combinations("123", 2)
    ]


def test_scratch_dirs_are_unique_and_under_shared_folder(spark):
    first = create_scratch_dir(spark)
    second = create_scratch_dir(spark)
    assert first != second
    assert first.startswith(shared_folder(spark))


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
