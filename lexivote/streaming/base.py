"""Base class and query specification shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lexivote.plans.lineage import released, stored

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# State is unbounded, so keep it on disk and checkpoint only each micro-batch's changes.
_ROCKSDB_STATE_CONF = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.boundedMemoryUsage": "true",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamQuerySpec:
    """The definition of one streaming query.

    Attributes:
        name: the name of the query's checkpoint folder.
        rows: the streaming DataFrame to write.
        sink: writes a materialized micro-batch under its 1-based batch ID. Must be idempotent,
            because Spark replays an uncommitted batch after a restart.
        mode: the Spark output mode.
    """

    name: str
    rows: DataFrame
    sink: Callable[[DataFrame, int], None]
    mode: str = "append"


class StreamJob(ABC):
    """Base class for jobs whose streaming queries maintain a result under ``path``.

    Request deduplication and running aggregates use Structured Streaming state, which is saved
    with each query's checkpoint. There is no watermark, because arbitrarily late rows must still
    be counted. The state store defaults to RocksDB unless the session configures one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        for key, value in _ROCKSDB_STATE_CONF.items():
            if spark.conf.get(f"{_STATE_STORE_PREFIX}.{key}", None) is None:
                spark.conf.set(f"{_STATE_STORE_PREFIX}.{key}", value)

    @abstractmethod
    def flows(self, stream_df: DataFrame) -> list[StreamQuerySpec]:
        """Return the query specs for ``stream_df``. A query may read an earlier one's output."""

    @classmethod
    @abstractmethod
    def read(cls, spark: SparkSession, path: str) -> DataFrame:
        """Read the job's current result. Safe to call concurrently with a running job."""

    def _start(self, spec: StreamQuerySpec, interval: str | None) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # State is committed only for a fully consumed batch, so materialize it even if the sink
            # skips it. Reading it back in the job's session also restores adaptive query execution.
            with released(), stored(batch_df, reader=self.spark) as materialized_df:
                spec.sink(materialized_df, batch_id + 1)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            spec.rows.writeStream.outputMode(spec.mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.path}/progress/{spec.name}")
            .trigger(**trigger)
            .start()
        )

    def run(self, stream_df: DataFrame, interval: str | None = None) -> None:
        """Start or resume the job, triggering every ``interval`` (e.g. ``"1 minute"``).

        With an interval, block until any query terminates, then stop the others. Without one,
        process the available data and return.
        """
        with ExitStack() as stack:
            queries = []
            for spec in self.flows(stream_df):
                queries.append(self._start(spec, interval))
                stack.callback(queries[-1].stop)
                if not interval:
                    queries[-1].awaitTermination()
            while not any(query.awaitTermination(1) for query in queries):
                continue

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.run(stream_df)
        return self.read(self.spark, self.path)
