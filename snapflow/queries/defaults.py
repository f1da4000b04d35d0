"""Default timestamps and output locations for queries."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from snapflow.plans.release import Destination
from snapflow.sources.folders import new_shared_path
from snapflow.sources.inputs import Inputs
from snapflow.sources.store import Store

FIRST_LOAD_END = datetime(2025, 3, 6, tzinfo=timezone.utc)
TRAINING_END = datetime(2025, 3, 8, tzinfo=timezone.utc)
AS_OF = datetime(2025, 3, 9, 12, tzinfo=timezone.utc)
RELEASE_TIMES = (AS_OF - timedelta(minutes=10), AS_OF)
# Enough runs, spaced further apart than the retry backoff, for a repeatedly failing message to exhaust its retries.
SERVICE_TIMES = tuple(AS_OF + timedelta(minutes=minutes) for minutes in (0, 3, 6, 120))
RUN_TIME = datetime(2025, 3, 12, tzinfo=timezone.utc)
DELIVERY_TIMES = (RUN_TIME, RUN_TIME + timedelta(minutes=1))

DESTINATION = Destination(account_name="out0", queue_name="derived")


def resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path on shared storage."""
    return output_dir or new_shared_path(spark, "store")


def open_store(inputs: Inputs, output_dir: str | None, *seed_tables: str) -> Store:
    """Open the store at :func:`resolve_output_root`, using the named input tables as its initial state."""
    return Store.continuing(
        inputs, resolve_output_root(inputs.spark, output_dir), seed_tables
    )
