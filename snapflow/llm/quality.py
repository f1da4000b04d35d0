"""Document quality classifier: a factorisation machine over hashed words, text statistics and metadata.

The model is trained on a bounded sample of labelled documents and scores a corpus in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.llm.columns import sliced_udf
from snapflow.llm.factorization import FactorizationMachine, SparseRows, Training
from snapflow.llm.quality_features import (
    NUM_BUCKETS,
    FEATURES_SCHEMA,
    NUM_STATISTICS,
    extract_features,
)
from snapflow.operators.keyed import get_first_per_group, summarize

THRESHOLD = 0.7
MAX_EXAMPLES = 10_000

_BATCH_ROWS = 64

# Statistics are standardised to z-scores, with a floor on the sample's standard deviation. The z-scores are clipped
# so that no single statistic dominates the score of an out-of-distribution text.
_MIN_STDDEV = 0.05
_MAX_Z_SCORE = 4


@dataclass(frozen=True)
class _FeatureScaler:
    centre: np.ndarray
    spread: np.ndarray

    def rows(self, features: pa.Array) -> SparseRows:
        """Build sparse feature rows, appending the standardised statistics after the last hash bucket."""
        n_rows = len(features)
        buckets = features.field("buckets")
        z_scores = np.clip(
            (_statistics_matrix(features) - self.centre) / self.spread,
            -_MAX_Z_SCORE,
            _MAX_Z_SCORE,
        )
        row_indices, col_indices = np.indices(z_scores.shape, np.int32).reshape(2, -1)
        return SparseRows(
            n_rows,
            np.concatenate(
                [
                    np.repeat(
                        np.arange(n_rows, dtype=np.int32), pc.list_value_length(buckets)
                    ),
                    row_indices,
                ]
            ),
            np.concatenate([buckets.flatten(), NUM_BUCKETS + col_indices]),
            np.concatenate(
                [features.field("amounts").flatten(), z_scores.ravel()],
                dtype=np.float32,
            ),
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier, a few megabytes regardless of corpus size.

    ``metadata`` holds the SQL expressions used as features in addition to the text.
    """

    machine: FactorizationMachine
    scaling: _FeatureScaler
    metadata: tuple[str, ...]
    n_examples: int

    def score(self) -> Column:
        """Return a column with the probability that each row's ``text`` is high quality."""

        def predict_proba(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            return pa.array(
                self.machine.probabilities(
                    self.scaling.rows(extract_features(texts, metadata))
                )
            )

        return sliced_udf(predict_proba, "DOUBLE")("text", _hashed(self.metadata))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
    training: Training = Training(),
) -> QualityModel:
    """Train on at most ``max_examples`` ``quality`` labels (1 = high, 0 = low), sampled by the hash of ``doc_id``.

    Each ``metadata`` expression over the documents is a categorical feature, with null as a category of its own.
    Labels that contain a null or have no matching document are ignored. Duplicate labels resolve to the minimum, and
    documents are deduplicated by ``doc_id``. With no training examples, every score is 0.5. Only the examples'
    features are collected to the driver.
    """
    labels = summarize(
        labels.select("doc_id", "quality").dropna(),
        "doc_id",
        "min(int(quality > 0)) AS label",
    )
    sample = labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    examples = docs.select("doc_id", "text", _hashed(metadata).alias("metadata")).join(
        F.broadcast(sample), "doc_id"
    )
    examples = examples.select(
        "doc_id",
        "label",
        F.xxhash64("doc_id", "text", "metadata").alias("place"),
        sliced_udf(extract_features, FEATURES_SCHEMA)("text", "metadata").alias(
            "features"
        ),
    )
    examples = (
        get_first_per_group(examples, "doc_id", "place")
        .toArrow()
        .sort_by("place")
        .combine_chunks()
    )

    statistics = (
        _statistics_matrix(examples["features"].combine_chunks())
        if len(examples)
        else np.zeros((1, NUM_STATISTICS))
    )
    scaler = _FeatureScaler(
        statistics.mean(axis=0), np.maximum(statistics.std(axis=0), _MIN_STDDEV)
    )
    record_batches = (batch for batch in examples.to_batches(_BATCH_ROWS) if len(batch))
    training_batches = [
        (scaler.rows(batch["features"]), batch["label"].to_numpy())
        for batch in record_batches
    ]
    fm_model = FactorizationMachine.fit(
        training_batches, NUM_BUCKETS + NUM_STATISTICS, training
    )
    return QualityModel(fm_model, scaler, tuple(metadata), len(examples))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, replacing any existing column of that name.

    Texts are never truncated, and null text is scored as empty. Duplicate rows get the same score. Empty input
    returns an empty DataFrame.
    """
    return docs.withColumn("score", model.score())


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring at least ``threshold``, unchanged. A model trained on no examples keeps every row."""
    return docs.filter(model.score() >= threshold) if model.n_examples else docs


def _hashed(metadata: Sequence[str]) -> Column:
    hashes = (
        F.xxhash64(F.lit(i), F.expr(expr).cast("string"))
        for i, expr in enumerate(metadata)
    )
    return F.array(*hashes).cast("array<bigint>")


def _statistics_matrix(features: pa.Array) -> np.ndarray:
    return features.field("statistics").flatten().to_numpy().reshape(-1, NUM_STATISTICS)
