"""Test that all-pairs searches retain no copy of the vectors on disk. All data is synthetic."""

from __future__ import annotations

import contextlib
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from lexivote.plans import lineage
from lexivote.queries.inputs import Inputs
from lexivote.search import blocks, corpus
from lexivote.search.spec import SearchSpec
from tests import corpora
from tests.checks import measured, rows
from tests.test_search import brute_force_matches, table

N_PAGES, N_WORDS = 40, 2000


@pytest.fixture(scope="module")
def long_pages(spark, tmp_path_factory):
    words = list(map("".join, product("abcdefgh", repeat=4)))
    rng = np.random.default_rng(1)
    bodies = (
        " ".join(rng.choice(words, N_WORDS, replace=False)) for _ in range(N_PAGES)
    )
    tables = {
        "page_lines": [
            (n, "dump", corpora.make_page_line(n, body))
            for n, body in enumerate(bodies)
        ],
        "category_links": [
            (str(n), "most" if n % 8 else "few") for n in range(N_PAGES)
        ],
    }
    data_dir = corpora.write_tables(tmp_path_factory.mktemp("long"), tables)
    Inputs(spark, data_dir).fit_model()
    return data_dir


@pytest.fixture
def bytes_kept(spark, tmp_path, monkeypatch):
    """Return a callable giving the size of the test's checkpoints and tables still on disk."""

    def get_file_sizes():
        sizes = {}
        for path in (
            path for directory in directories for path in directory.rglob("part-*")
        ):
            with contextlib.suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    lineage.shared_folder(spark)
    directories = tmp_path, Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    monkeypatch.setattr(lineage, "shared_folder", lambda _: str(tmp_path))
    existing_files = get_file_sizes()
    return lambda: sum(
        size for path, size in get_file_sizes().items() if path not in existing_files
    )


def test_result_is_retained_until_caller_scope_exits(spark, bytes_kept):
    @lineage.keeping_only_result
    def get_first_two_rows():
        return lineage.materialize(spark.range(100_000)).where("id < 2")

    with lineage.released():
        assert rows(get_first_two_rows()) == [(0,), (1,)] and 0 < bytes_kept() < 5000
    assert bytes_kept() == 0


def test_probe_deduplication_shuffles_only_duplicates(spark):
    pages = np.random.default_rng(1).random((100, 1000))
    probes_df = table(spark, np.vstack([pages, pages[:3], pages[:3]]), "probe")
    with measured(spark) as metrics:
        actual = rows(corpus.deduplicate_probes(probes_df), "weights")
    assert [weights for (weights,) in actual] == sorted(pages.tolist())
    assert metrics["bytes_shuffled"] < 0.2 * 12 * pages.size


def assert_exact_within(spark, pages, k):
    spec = SearchSpec("probe", "target", k, skip_self=True)
    result_df = corpus.match_within(table(spark, pages, "target"), spec)
    expected = brute_force_matches(pages, pages, k, True, skip_self=True)
    assert rows(result_df, "probe", "rank", "target", "score") == expected


def test_peak_shuffle_size_does_not_grow_with_shard_count(spark, monkeypatch):
    def instrumented_write(*args):
        with measured(spark) as metrics:
            result = original_write(*args)
        shuffle_bytes.append(metrics["bytes_shuffled"])
        return result

    pages = np.random.default_rng(1).random((600, 8))
    original_write = lineage._write_and_reread
    peaks = []
    monkeypatch.setattr(lineage, "_write_and_reread", instrumented_write)
    monkeypatch.setattr(blocks, "BLOCK_ENTRIES", 4000)
    for n_shards in (1, 4):
        monkeypatch.setattr(blocks, "SHARD_ENTRIES", 24_000 // n_shards)
        shuffle_bytes = []
        assert_exact_within(spark, pages, k=10)
        peaks.append(max(shuffle_bytes))
    assert peaks[1] < 1.4 * peaks[0]


def test_page_deduplication_shuffles_only_duplicates(spark, monkeypatch):
    pages = np.random.default_rng(1).random((60, 1000))
    monkeypatch.setattr(blocks, "BLOCK_ENTRIES", pages.size // 2)
    with measured(spark) as metrics:
        assert_exact_within(spark, np.vstack([pages, *[pages[:1]] * 4]), k=2)
    assert metrics["bytes_shuffled"] < 2.2 * 12 * pages.size
