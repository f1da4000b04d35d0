"""SparkSession defaults and helpers. Every job can also run on an externally created session."""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description for its listeners after every stage, which is slow for large expressions.
    "spark.sql.ui.explainMode": "simple",
    # Each service iteration runs many small, recurring plans, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_REGISTRATION_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``settings`` overriding the defaults. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("snapflow").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Passing it explicitly to ``repartition`` stops AQE from coalescing small partitions that are about to fan out.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the task count for expensive work on ``size_bytes``: one per file split, and at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        size_bytes // spark._jconf.filesMaxPartitionBytes() + 1,
    )


def register_data_source(spark: SparkSession, source: type[DataSource]) -> None:
    """Register a data source once per session.

    Also sets the calling thread's active session, because that is where Spark looks up the source.
    """
    getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    with _REGISTRATION_LOCK:
        if (
            not spark._jsparkSession.sessionState()
            .dataSourceManager()
            .dataSourceExists(source.name())
        ):
            spark.dataSource.register(source)
