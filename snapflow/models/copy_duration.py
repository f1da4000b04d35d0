"""Model block copy duration as a fixed cost plus a per-block cost and a per-byte cost that varies by resource type.

An additive model extrapolates to messages far larger than those in the training data, and directly shows the savings
from larger messages. Durations vary multiplicatively, so errors are measured as log ratios.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from snapflow.functions.times import SECOND_US
from snapflow.operators.attempts import DURATION_US
from snapflow.operators.keyed import lookup, summarize
from snapflow.operators.messages import (
    BLOCK_COPY,
    deduplicate_messages,
    get_valid_messages,
)
from snapflow.plans.copy import MESSAGE_BYTES

# Examples are aggregated into log-scale bins by block count and byte size, giving at most 2**15 bins.
_BINS_PER_DOUBLING = 4
_FIT_ITERATIONS = 500

# Shrinks a type's per-byte cost toward the global cost when its messages are too few or too small for a good estimate.
_DAMPING = 0.2


def build_copy_examples(messages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each valid block copy message with ``actual_s``, the duration of its first successful attempt."""
    durations = summarize(
        attempts.filter("outcome = 'ok'"),
        "message_id",
        f"min_by({DURATION_US}, attempt) / {SECOND_US} AS actual_s",
    )
    message_features = get_valid_messages(messages, BLOCK_COPY).selectExpr(
        "message_id",
        "enqueued_at",
        "lower(resource_type) AS type_key",
        "size(blocks) AS block_count",
        f"{MESSAGE_BYTES} AS size_bytes",
    )
    return deduplicate_messages(message_features).join(
        durations.filter("actual_s > 0"), "message_id"
    )


@dataclass(frozen=True)
class CostCoefficients:
    """Costs in seconds per message, per block and per byte."""

    per_message: float = 1.0
    per_block: float = 0.0
    per_byte: float = 0.0

    def seconds(self, size_bytes: str = "size_bytes") -> str:
        """Return a SQL expression for a message's predicted duration in seconds."""
        return f"({self.per_message}D + {self.per_block}D * block_count + {self.per_byte}D * greatest({size_bytes}, 0))"


@dataclass(frozen=True)
class CopyDurationModel:
    """A duration model with global ``costs``, a ``byte_factor`` per resource type, and the training median as baseline."""

    costs: CostCoefficients
    byte_factors: DataFrame
    median_s: float

    @classmethod
    def fit(cls, examples: DataFrame) -> CopyDurationModel:
        """Fit on the output of :func:`build_copy_examples`. With no examples, the model predicts one second."""
        costs = _fit_costs(examples)
        # Take one least-squares step per type, weighting each example by the share of its duration due to bytes.
        byte_share = f"(1 - {costs.seconds('0')} / {costs.seconds()})"
        residual = f"ln(actual_s / {costs.seconds()})"
        weighted_residual_sum = _deterministic_sum(f"{byte_share} * {residual}")
        weight_sum = _deterministic_sum(f"pow({byte_share}, 2)")
        byte_factors = summarize(
            examples,
            "type_key",
            f"exp({weighted_residual_sum} / ({weight_sum} + {_DAMPING})) AS byte_factor",
        )
        return cls(
            costs,
            byte_factors,
            examples.selectExpr("percentile_approx(actual_s, 0.5)").first()[0] or 1.0,
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted_s``, which is always finite and positive."""
        weighted_bytes = "size_bytes * least(coalesce(byte_factor, 1), 1000)"
        with_factors = lookup(
            examples, self.byte_factors, "type_key", "left", salt_by="message_id"
        )
        return with_factors.selectExpr(
            *examples.columns, f"{self.costs.seconds(weighted_bytes)} AS predicted_s"
        )

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the mean absolute log error of the model and of the median baseline."""
        return predictions.selectExpr(
            "count(*) AS examples",
            "avg(abs(ln(predicted_s / actual_s))) AS model_error",
            f"avg(abs(ln({self.median_s}D / actual_s))) AS baseline_error",
        )


def _deterministic_sum(value: str) -> str:
    """Return SQL for a sum that does not depend on Spark's aggregation order, so that fits are reproducible."""
    return f"double(sum(CAST({value} AS DECIMAL(15, 9))))"


def _fit_costs(examples: DataFrame) -> CostCoefficients:
    """Bin the examples in one pass, then iteratively rescale each cost by the residuals, weighted by its contribution."""
    log_exprs = ("ln(block_count)", "ln(greatest(size_bytes, 1))", "ln(actual_s)")
    bin_exprs = [
        f"int({_BINS_PER_DOUBLING} * {expr} / ln(2))" for expr in log_exprs[:2]
    ]
    bin_stats = sorted(
        summarize(
            examples, bin_exprs, "count(*)", *map(_deterministic_sum, log_exprs)
        ).collect()
    )
    if not bin_stats:
        return CostCoefficients()

    _, _, counts, *log_sums = np.array(bin_stats).T
    blocks, size_bytes, seconds = np.exp(log_sums / counts)
    design_matrix = np.stack([np.ones_like(blocks), blocks, size_bytes], axis=1)
    costs = np.median(seconds) / design_matrix.mean(axis=0)
    for _ in range(_FIT_ITERATIONS):
        predicted = design_matrix @ costs
        weights = design_matrix * (counts / predicted)[:, None]
        costs *= np.exp(np.log(seconds / predicted) @ weights / weights.sum(axis=0))
    return CostCoefficients(*np.maximum(costs, 1e-30).tolist())
