"""Incremental loads of the prediction table: votes per request, partitioned by received day.

Each load writes to its own directory, with one partition per day, and then creates a commit marker
for each of those days. Reading or loading specific days therefore lists only the loads that
contain them.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexivote.functions.scalars import utc_date
from lexivote.jobs.categorize import load_classifier
from lexivote.operators.requests import answer_each_text_once, distinct_requests
from lexivote.operators.voting import N_NEIGHBOURS, Classifier
from lexivote.sources import files
from lexivote.sources.batches import read_folder
from lexivote.sources.tables import read_with_schema

_SCHEMA = (
    "request_id bigint, category string, received_day date, votes bigint, rank int"
)


def read_predictions(
    spark: SparkSession, table: str, days: Sequence[datetime.date] | None = None
) -> DataFrame:
    """Read ``(request_id, category, received_day, votes, rank)`` for ``days`` (default: all)."""
    markers_dir = f"{table}/_committed"
    partition_paths = [
        f"{table}/{load_id}/day={day}"
        for day in (
            files.list_child_names(spark, markers_dir) if days is None else set(days)
        )
        for load_id in files.list_child_names(spark, f"{markers_dir}/{day}")
    ]
    return read_folder(spark, _SCHEMA, *partition_paths)


def _filter_by_received_day(
    requests: DataFrame, days: Sequence[datetime.date] | None
) -> DataFrame:
    df = requests.withColumn("received_day", utc_date("received_at"))
    if days is None:
        return df
    if days:
        # A range predicate on the source column can be pushed down to the Parquet scan.
        first_day, last_day = (
            datetime.datetime.combine(day, datetime.time(), datetime.UTC)
            for day in (min(days), max(days))
        )
        df = df.where(
            col("received_at").between(first_day, last_day + datetime.timedelta(days=1))
        )
    return df.where(col("received_day").isin(list(days)))


def append_predictions(
    classifier: Classifier,
    requests: DataFrame,
    table: str,
    days: Sequence[datetime.date] | None = None,
) -> None:
    """Append the votes for requests received on the given UTC days (default: all days).

    Only requests missing from the table are categorised, so reloading a day is idempotent. Each
    load writes to its own directory, and a partition becomes visible only once its commit marker
    exists. Uncommitted output from an interrupted run is therefore never read, and the next run
    reprocesses those requests.
    """
    spark = requests.sparkSession
    existing_df = read_predictions(spark, table, days)
    new_df = _filter_by_received_day(requests, days).join(
        existing_df, "request_id", "left_anti"
    )
    votes_df = answer_each_text_once(
        distinct_requests(new_df, "received_day"), classifier.categorize
    )
    output_df = votes_df.select(*existing_df.columns, col("received_day").alias("day"))
    writer = output_df.hint("rebalance", "day").write.partitionBy("day")
    load_id = f"load-{uuid.uuid4().hex}"
    writer.parquet(f"{table}/{load_id}")
    for name in files.list_child_names(spark, f"{table}/{load_id}"):
        if name.startswith("day="):
            files.create_marker(
                spark, f"{table}/_committed/{name.removeprefix('day=')}/{load_id}"
            )


def load_days(
    spark: SparkSession,
    model: str,
    requests: str,
    table: str,
    days: Sequence[datetime.date] | None = None,
    k: int = N_NEIGHBOURS,
) -> None:
    """Categorise requests for the given days with a saved model and append the votes to a table."""
    requests_df = read_with_schema(spark, requests, "query_requests")
    append_predictions(load_classifier(spark, model, k), requests_df, table, days)
