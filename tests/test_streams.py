"""Check that each streaming job recovers from two injected failures with exactly-once results.

The first failure occurs just after a micro-batch is written, so Spark replays that batch on
restart. The second occurs partway through writing the next one.
"""

from __future__ import annotations

import contextlib
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from lexivote.operators.profiles import centroid_vectors
from lexivote.queries import streams
from lexivote.queries.inputs import Inputs
from lexivote.sources.replay import replay_as_stream, read_parquet_stream
from lexivote.streaming.corpus import (
    IncrementalCentroidsJob,
    IncrementalVectorsJob,
    IncrementalDictionaryJob,
)
from lexivote.streaming.requests import (
    CategoryDemandJob,
    RequestClassificationJob,
    UnknownWordRateJob,
)
from tests.checks import Stopped, assert_same_table, rows, run_sql, stop_before_commit
from tests.corpora import at, write_table


@contextlib.contextmanager
def stop_after_first_batch(job_class):
    original_flows = job_class.flows

    def patched_flows(job, stream):
        first_flow, *other_flows = original_flows(job, stream)

        def failing_sink(batch_df, batch_id):
            first_flow.sink(batch_df, batch_id)
            raise Stopped(first_flow.name)

        return [replace(first_flow, sink=failing_sink), *other_flows]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job_class, "flows", patched_flows)
        yield


@pytest.fixture
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture
def check_resumes(spark, odd_dir, tmp_path):
    def check(
        job_class, job_args, source_table, failing_output, expected_sql, batch_id=2
    ):
        stream = replay_as_stream(spark, odd_dir, source_table)
        job = job_class(*job_args, str(tmp_path))
        failure_pattern = f"/{failing_output}/.*batch-{batch_id:06}"
        for injected_failure in stop_after_first_batch(job_class), stop_before_commit(
            failure_pattern
        ):
            with injected_failure, pytest.raises(
                StreamingQueryException, match="Stopped: "
            ):
                job.catch_up(stream)
        result_df = job_class(*job_args, str(tmp_path)).catch_up(stream)
        assert_same_table(result_df.toArrow(), run_sql(expected_sql, odd_dir))

    return check


def test_dictionary_job_recovers_from_failures(spark, check_resumes):
    expected_sql = streams.FINAL_DICTIONARY_SQL
    check_resumes(
        IncrementalDictionaryJob, [spark], "page_lines", "dictionary", expected_sql
    )


def test_request_classification_job_recovers_from_failures(inputs, check_resumes):
    job_args = [inputs.fit_classifier()]
    check_resumes(
        RequestClassificationJob,
        job_args,
        "query_requests",
        "answers",
        streams.REQUEST_PREDICTIONS_SQL,
    )


def test_category_demand_job_recovers_from_failures(inputs, check_resumes):
    job_args = [inputs.fit_model().vectorizer, centroid_vectors(inputs.fit_labelled())]
    check_resumes(
        CategoryDemandJob,
        job_args,
        "query_requests",
        "days",
        streams.CATEGORY_DEMAND_SQL,
        1,
    )


def test_unknown_word_rate_job_recovers_from_failures(inputs, check_resumes):
    job_args = [inputs.fit_dictionary()]
    expected_sql = streams.UNKNOWN_WORD_RATE_SQL
    check_resumes(
        UnknownWordRateJob, job_args, "query_requests", "windows", expected_sql
    )


def test_vectors_job_recovers_from_failures(inputs, check_resumes):
    job_args = [inputs.fit_model().vectorizer, inputs.fit_model().vectors()]
    check_resumes(
        IncrementalVectorsJob,
        job_args,
        "page_edits",
        "vectors",
        streams.EDITED_VECTORS_SQL,
    )


def test_centroids_job_recovers_from_failures(inputs, check_resumes):
    job_args = [inputs.fit_model().vectors(), inputs.links()]
    check_resumes(
        IncrementalCentroidsJob,
        job_args,
        "link_edits",
        "centroids",
        streams.EDITED_CENTROIDS_SQL,
    )


def test_chained_queries_keep_running_and_deduplicate_redelivered_requests(
    spark, inputs, tmp_path
):
    job_args = inputs.fit_model().vectorizer, centroid_vectors(inputs.fit_labelled())
    job = CategoryDemandJob(*job_args, str(tmp_path / "job"))
    source_dir = tmp_path / "feed"
    text = " ".join(job_args[0].entries["word"].to_pylist())

    def write_requests(*request_ids):
        requests = [(request_id, at(1), at(1), text) for request_id in request_ids]
        write_table(tmp_path / "next.parquet", "query_requests", requests)
        (tmp_path / "next.parquet").rename(source_dir / f"{request_ids[-1]}.parquet")

    def wait_for_new_counts(previous_counts):
        deadline = time.monotonic() + 120
        while (
            counts := rows(job.read(spark, job.path), "n_requests")
        ) == previous_counts:
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.5)
        return counts

    source_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            job.run,
            read_parquet_stream(spark, str(source_dir), "query_requests"),
            "1 second",
        )
        try:
            write_requests(1)
            assert wait_for_new_counts([]) == [(1,)]
            write_requests(1, 2)
            assert wait_for_new_counts([(1,)]) == [(2,)]
        finally:
            spark.streams.active[0].stop()
    assert job_future.result() is None and not spark.streams.active
