"""Predict from a message's first failure how likely it is to exhaust its retries.

Some failures are transient (throttling, lost leases) and others are permanent (access denied, unreadable messages).
A logistic regression on the error text tokens, stage, outcome and duration learns to distinguish them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.operators.attempts import DURATION_US, OUTCOME_OR_LOST, with_policy
from snapflow.operators.keyed import summarize

NUM_HASHED_FEATURES = 2**14

# Risk scores are rounded to this many decimals to remove floating-point noise from Spark's aggregation order.
RISK_DECIMALS = 4

# Strip URLs and numbers, which vary between messages and say nothing about the failure type.
_WORDS_SQL = r"regexp_extract_all(regexp_replace(lower(coalesce(error_text, '')), r'://\S++', ''), r'\p{L}++', 0)"
_TERMS_SQL = f"""array_union(
    array('stage=' || stage, 'outcome=' || outcome, 'both=' || stage || outcome,
          'duration=' || coalesce(int(log2(greatest(duration_us, 1)) / 2), 0)),
    {_WORDS_SQL})"""


def build_failure_examples(attempts: DataFrame, policies: DataFrame) -> DataFrame:
    """Return each message whose first attempt failed, with that attempt's ``terms`` and the ``is_exhausted`` label."""
    first_or_fatal_failures = with_policy(attempts, policies).filter(
        "is_fatal OR (attempt = 1 AND NOT is_ok)"
    )
    details_sql = f"struct(stage, started_at, {OUTCOME_OR_LOST} AS outcome, {DURATION_US} AS duration_us, error_text)"
    messages = summarize(
        first_or_fatal_failures,
        "message_id",
        f"max({details_sql}) FILTER (WHERE attempt = 1) AS first",
        "bool_or(is_fatal) AS is_exhausted",
    )
    failures = messages.filter("first IS NOT NULL").selectExpr(
        "message_id", "is_exhausted", "first.*"
    )
    return failures.selectExpr(
        "message_id", "stage", "started_at", "is_exhausted", f"{_TERMS_SQL} AS terms"
    )


@dataclass(frozen=True)
class DeadLetterRiskModel:
    """A dead-letter risk classifier. ``regression`` is None if the training data did not contain both classes."""

    regression: LogisticRegressionModel | None

    @classmethod
    def fit(cls, examples: DataFrame) -> DeadLetterRiskModel:
        """Fit on :func:`build_failure_examples` output, merging duplicates into weighted rows to keep iterations cheap."""
        if examples.select("is_exhausted").distinct().count() < 2:
            return cls(None)
        weighted_examples = summarize(
            examples, ["terms", "double(is_exhausted) AS label"], "count(*) AS weight"
        )
        return cls(
            LogisticRegression(weightCol="weight", regParam=0.05, maxIter=15).fit(
                _with_features(weighted_examples)
            )
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add a ``risk`` score between 0 and 1, defaulting to 0.5 if no regression was fitted."""
        if self.regression is None:
            return examples.withColumn("risk", F.lit(0.5))
        risk = F.round(vector_to_array("probability")[1], RISK_DECIMALS).alias("risk")
        return self.regression.transform(_with_features(examples)).select(
            *examples.columns, risk
        )


def area_under_roc(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC: the probability that an exhausted message scores above a non-exhausted one.

    Ties count as half. The unpartitioned window has one row per distinct risk, so :data:`RISK_DECIMALS` bounds its size.
    """
    counts_by_risk = summarize(
        predictions,
        "risk",
        "count_if(is_exhausted) AS lost",
        "count_if(NOT is_exhausted) AS saved",
    )
    ranked = counts_by_risk.selectExpr(
        "*", "sum(saved) OVER (ORDER BY risk) - saved / 2 AS saved_below"
    )
    return ranked.selectExpr(
        "coalesce(sum(lost + saved), 0) AS examples",
        "try_divide(sum(lost * saved_below), double(sum(lost)) * sum(saved)) AS area_under_roc",
    )


def _with_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    ).transform(df)
