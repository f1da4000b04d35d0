"""Queue and worker load metrics, and models trained on their logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snapflow.functions.times import instant
from snapflow.models.copy_duration import CopyDurationModel, build_copy_examples
from snapflow.models.dead_letter_risk import (
    DeadLetterRiskModel,
    area_under_roc,
    build_failure_examples,
)
from snapflow.operators.attempts import with_visibility
from snapflow.operators.messages import deduplicate_messages
from snapflow.queries.defaults import AS_OF, TRAINING_END, open_store
from snapflow.reports.estimates import estimate_duration_percentiles
from snapflow.reports.queues import (
    union_message_envelopes,
    queue_depths_as_of,
    hourly_backlog,
    hourly_wait_times,
    peak_worker_concurrency,
)
from snapflow.sources.folders import checkpoint
from snapflow.sources.inputs import Inputs


def queue_backlog_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly queue depth for each stage."""
    inputs = Inputs(spark, data_dir)
    envelopes = union_message_envelopes(inputs.notifications, inputs.queue_messages)
    return hourly_backlog(envelopes, inputs.delivery_attempts, inputs.stage_policies)


def queue_depths(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each stage's queue depth, failure queue depth and oldest message's wait time at ``as_of``."""
    inputs = Inputs(spark, data_dir)
    envelopes = union_message_envelopes(inputs.notifications, inputs.queue_messages)
    return queue_depths_as_of(
        envelopes,
        inputs.queue_messages,
        inputs.delivery_attempts,
        inputs.stage_policies,
        as_of,
    )


def message_visibility_states(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify each queue message as handled, poisoned, expired, delayed or due at ``as_of``."""
    inputs = Inputs(spark, data_dir)
    states = with_visibility(
        deduplicate_messages(inputs.queue_messages),
        inputs.delivery_attempts,
        inputs.stage_policies,
        as_of,
    )
    return states.selectExpr(
        "message_id", "stage", "visible_at", "expires_at", "message_state"
    )


def queue_wait_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of newly visible messages and their wait time for a worker, per stage and hour."""
    inputs = Inputs(spark, data_dir)
    return hourly_wait_times(inputs.queue_messages, inputs.delivery_attempts)


def worker_pool_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each worker's peak concurrency per stage with the stage's limit."""
    inputs = Inputs(spark, data_dir)
    return peak_worker_concurrency(inputs.delivery_attempts, inputs.stage_policies)


def approx_attempt_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail processing times per stage and outcome, for tuning timeouts and backoff."""
    return estimate_duration_percentiles(Inputs(spark, data_dir).delivery_attempts)


def learn_copy_duration(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on messages before ``training_end``, predict copy durations for the rest and save an error report."""
    inputs = Inputs(spark, data_dir)
    examples = checkpoint(
        build_copy_examples(inputs.queue_messages, inputs.delivery_attempts)
    )
    is_training = f"enqueued_at < {instant(training_end)}"
    model = CopyDurationModel.fit(examples.filter(is_training))
    predictions = checkpoint(model.predict(examples.filter(f"NOT {is_training}")))
    open_store(inputs, output_dir).save(
        "reports/copy_duration_error", model.errors(predictions)
    )
    return predictions.selectExpr(
        "message_id", "block_count", "size_bytes", "actual_s", "predicted_s"
    )


def learn_dead_letter_risk(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on first failures before ``training_end``, score the rest for dead-letter risk and save the ROC AUC."""
    inputs = Inputs(spark, data_dir)
    examples = checkpoint(
        build_failure_examples(inputs.delivery_attempts, inputs.stage_policies)
    )
    is_training = f"started_at < {instant(training_end)}"
    predictions = DeadLetterRiskModel.fit(examples.filter(is_training)).predict(
        examples.filter(f"NOT {is_training}")
    )
    open_store(inputs, output_dir).save(
        "reports/dead_letter_risk", area_under_roc(predictions)
    )
    return predictions.selectExpr("message_id", "stage", "is_exhausted", "risk")
