"""Spark session setup for the command-line interface."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Lets Spark delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # From 2,000 partitions on, Spark otherwise reports only average sizes and misses skewed joins.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A fit alone nearly fills the default cache, so loops and streams would recompile every time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Only ASCII is ever lower-cased, so there is no need to load the Unicode case tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active Spark session, or create one.

    Master, memory, shuffle partitions and ``spark.checkpoint.dir`` come from the cluster
    configuration unless overridden in ``settings``. None of them affects results.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()
