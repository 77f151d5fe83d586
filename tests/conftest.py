"""Shared fixtures for the Spark session and the test datasets."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lexivote.queries.inputs import Inputs
from lexivote.session import build_session
from tests import corpora


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "lexivote tests",
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "3",
            "spark.driver.memory": "6g",
            # The tables are tiny, so the C2 JIT compiler would cost more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Keep the working directory off the workers' sys.path: executors don't have the package.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.sql.shuffle.partitions": "3",
            # Far from UTC, with a DST transition during the feeds, to catch any use of local time.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.ui.retainedStages": "100000",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def fit_each_folder_once() -> Iterator[None]:
    """Cache the model per dataset: most queries fit the same one, which dominates their runtime."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Inputs, "fit_model", functools.cache(Inputs.fit_model))
        yield


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """A 100-line dataset with fewer distinct words than the vocabulary size limit."""
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """A 1,000-line dataset with frequency ties at the vocabulary cutoff."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpora.write_tables(
        tmp_path_factory.mktemp("odd"), corpora.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def wordless_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpora.write_tables(
        tmp_path_factory.mktemp("wordless"), corpora.make_empty_vocabulary_tables()
    )


@pytest.fixture(scope="session")
def weightless_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpora.write_tables(
        tmp_path_factory.mktemp("weightless"), corpora.make_zero_idf_tables()
    )
