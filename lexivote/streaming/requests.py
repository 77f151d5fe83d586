"""Streaming jobs over requests: classification, demand counts and out-of-vocabulary monitoring."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    try_divide,
    unix_micros,
    window,
)

from lexivote.functions.scalars import utc_date
from lexivote.operators.requests import (
    answer_each_text_once,
    dictionary_misses,
    distinct_requests,
)
from lexivote.operators.tfidf import Vectorizer
from lexivote.operators.voting import Classifier, select_winners
from lexivote.plans.lineage import materialize
from lexivote.search.matches import match_texts
from lexivote.search.spec import SearchSpec
from lexivote.sources import files
from lexivote.sources.batches import BatchTable
from lexivote.streaming.base import StreamQuerySpec, StreamJob


def _deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    return requests_df.dropDuplicates(["request_id"])


def _build_aggregate_query(
    name: str, agg_df: DataFrame, table: BatchTable
) -> StreamQuerySpec:
    """Build a complete-mode query spec that writes the full aggregate after each micro-batch."""
    return StreamQuerySpec(
        name, agg_df, lambda df, batch_id: table.write(batch_id, df), "complete"
    )


class RequestClassificationJob(StreamJob):
    """Classifies each request exactly once with a pre-fitted classifier.

    Candidate lists are built once, so each batch reads only candidate pages, not the whole corpus.
    """

    def __init__(self, classifier: Classifier, path: str) -> None:
        super().__init__(classifier.pages.sparkSession, path)
        self.classifier = classifier.prepared()

    @staticmethod
    def _answers(spark: SparkSession, path: str) -> BatchTable:
        schema = "request_id bigint, category string, votes bigint"
        return BatchTable(spark, f"{path}/answers", schema)

    def _winners(self, texts_df: DataFrame) -> DataFrame:
        return select_winners(self.classifier.categorize(texts_df), "query_id")

    def answer(self, requests_df: DataFrame, batch_id: int) -> None:
        """Classify a batch of already deduplicated requests and append the predictions."""
        predictions_df = answer_each_text_once(requests_df, self._winners, "left")
        self._answers(self.spark, self.path).write(
            batch_id, predictions_df.fillna({"votes": 0})
        )

    def flows(self, stream_df: DataFrame) -> list[StreamQuerySpec]:
        requests_df = _deduplicate_requests(
            stream_df.select("request_id", "query_text")
        )
        return [StreamQuerySpec("answers", requests_df, self.answer)]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> DataFrame:
        """Read ``(request_id, category, votes)``, with null category and 0 votes if unmatched."""
        return cls._answers(spark, path).read()


class CategoryDemandJob(StreamJob):
    """Counts requests by the UTC date of ``asked_at`` and the nearest category centroid.

    A similarity search cannot run inside a streaming aggregation, so the job uses two queries. The
    first appends each request's nearest category to a plain Parquet folder, with at-least-once
    semantics. The second streams from that folder, deduplicates by request ID and aggregates.
    """

    _SCORED = "request_id bigint, asked_day date, category string, score double"

    def __init__(self, vectorizer: Vectorizer, centroids: DataFrame, path: str) -> None:
        super().__init__(centroids.sparkSession, path)
        self.vectorizer = vectorizer
        self.centroids = materialize(centroids)
        self.scored = files.create_folder(self.spark, f"{path}/scored")

    @staticmethod
    def _days(spark: SparkSession, path: str) -> BatchTable:
        schema = "asked_day date, category string, n_requests bigint, mean_score double"
        return BatchTable(spark, f"{path}/days", schema)

    def _nearest(self, texts_df: DataFrame) -> DataFrame:
        spec = SearchSpec("query_id", "category", k=1)
        return match_texts(
            self.vectorizer.vectorize(texts_df), self.centroids, spec
        ).drop("rank")

    def _score(self, requests_df: DataFrame, _: int) -> None:
        scored_df = answer_each_text_once(
            distinct_requests(requests_df, "asked_day"), self._nearest
        )
        scored_df.write.parquet(self.scored, mode="append")

    def flows(self, stream_df: DataFrame) -> list[StreamQuerySpec]:
        dated_df = stream_df.where(isnotnull("asked_at")).withColumn(
            "asked_day", utc_date("asked_at")
        )
        counts_df = (
            _deduplicate_requests(
                self.spark.readStream.schema(self._SCORED).parquet(self.scored)
            )
            .groupBy("asked_day", "category")
            .agg(count("*").alias("n_requests"), avg("score").alias("mean_score"))
        )
        daily_table = self._days(self.spark, self.path)
        return [
            StreamQuerySpec("scored", dated_df, self._score),
            _build_aggregate_query("days", counts_df, daily_table),
        ]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> DataFrame:
        """Read the daily counts as ``(asked_day, category, n_requests, mean_score)``."""
        return cls._days(spark, path).read_last()


class UnknownWordRateJob(StreamJob):
    """Tracks the out-of-vocabulary rate of request text over sliding windows.

    A rising rate indicates that the model needs refitting. Late requests are identified from their
    own ``asked_at`` and ``received_at``, so the metrics do not depend on processing order.
    """

    def __init__(
        self,
        dictionary: DataFrame,
        path: str,
        length: str = "24 hours",
        slide: str = "6 hours",
        max_delay: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(dictionary.sparkSession, path)
        self.vectorizer = Vectorizer.of(dictionary)
        self.window = window("asked_at", length, slide)
        self.max_delay = max_delay

    @staticmethod
    def _windows(spark: SparkSession, path: str) -> BatchTable:
        schema = (
            "window_start timestamp, n_requests bigint, n_words bigint, n_unknown bigint, "
            "n_unanswerable bigint"
        )
        return BatchTable(spark, f"{path}/windows", schema)

    def flows(self, stream_df: DataFrame) -> list[StreamQuerySpec]:
        delay_micros = unix_micros("received_at") - unix_micros("asked_at")
        on_time_df = stream_df.where(
            delay_micros <= self.max_delay // timedelta(microseconds=1)
        )
        metrics_df = (
            _deduplicate_requests(dictionary_misses(on_time_df, self.vectorizer))
            .groupBy(self.window)
            .agg(
                count("*").alias("n_requests"),
                F.sum("n_words").alias("n_words"),
                F.sum("n_unknown").alias("n_unknown"),
                count_if(col("n_unknown") == col("n_words")).alias("n_unanswerable"),
            )
            .withColumn("window_start", col("window.start"))
        )
        return [
            _build_aggregate_query(
                "windows", metrics_df, self._windows(self.spark, self.path)
            )
        ]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> DataFrame:
        """Read the latest metrics for each window.

        Columns: ``(window_start, n_requests, n_words, n_unknown, n_unanswerable, unknown_share)``.
        """
        metrics_df = cls._windows(spark, path).read_last()
        return metrics_df.withColumn(
            "unknown_share", try_divide("n_unknown", "n_words")
        )
