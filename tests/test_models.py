"""Test the models on held-out sample data and with insufficient training data."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest

from snapflow.models.copy_duration import CopyDurationModel
from snapflow.queries.defaults import TRAINING_END
from snapflow.queries.queues import learn_copy_duration, learn_dead_letter_risk
from tests import made_up
from tests.compare import run_sql_with_views, rows


def history(data_dir, *copies: tuple[bool, float, bool]) -> str:
    """Write input tables for block copies whose first attempt fails, and return the data directory.

    Each copy is a tuple of (is in the training period, second attempt's duration in seconds, exhausts its retries).
    """
    messages, attempts = [], []
    for n, (is_training, duration_s, is_exhausted) in enumerate(copies):
        started_at = made_up.START if is_training else TRAINING_END
        timestamps = {
            "started_at": started_at,
            "finished_at": started_at + timedelta(seconds=duration_s),
        }
        messages.append(
            made_up.make_message(
                n,
                "block_copy",
                1,
                made_up.make_copy_body(("a", 1000)),
                enqueued_at=started_at,
            )
        )
        attempts.append(
            made_up.attempt(
                n, 1, "block_copy", None, started_at=started_at, finished_at=None
            )
        )
        attempts.append(made_up.attempt(n, 2, "block_copy", "ok", **timestamps))
        attempts += [
            made_up.attempt(n, 3, "block_copy", "error", **timestamps)
        ] * is_exhausted
    return made_up.write_tables(
        data_dir,
        queue_messages=messages * 2,
        delivery_attempts=attempts,
        stage_policies=[made_up.make_policy("block_copy")],
    )


def test_copy_duration_model_halves_median_baseline_error(spark, data_root, store):
    data_dir = f"{data_root}/sf0.1"
    predictions = learn_copy_duration(spark, data_dir, output_dir=store.root).toArrow()
    [(median,)] = rows(
        run_sql_with_views(
            data_dir, "SELECT median(actual_s) FROM timed_copies WHERE is_early"
        )
    )
    actual = predictions["actual_s"].to_numpy()
    predicted = predictions["predicted_s"].to_numpy()
    model_error, baseline_error = (
        np.abs(np.log(estimate / actual)).mean() for estimate in (predicted, median)
    )
    assert model_error <= baseline_error / 2
    assert rows(store.saved("reports/copy_duration_error")) == [
        pytest.approx((len(actual), model_error, baseline_error), rel=0.01)
    ]


def test_dead_letter_risk_ranks_exhausted_messages_higher(spark, data_root, store):
    data_dir = f"{data_root}/sf0.1"
    predictions = learn_dead_letter_risk(
        spark, data_dir, output_dir=store.root
    ).toArrow()
    risks = predictions["risk"].to_numpy()
    is_exhausted = predictions["is_exhausted"].to_numpy()
    auc = (
        np.sign(np.subtract.outer(risks[is_exhausted], risks[~is_exhausted])).mean() + 1
    ) / 2
    assert auc >= 0.7 and 0 <= risks.min() <= risks.max() <= 1
    assert rows(store.saved("reports/dead_letter_risk")) == [
        pytest.approx((len(risks), auc))
    ]


def test_copy_duration_model_extrapolates_to_large_messages(spark):
    def make_examples_df(*sizes: int):
        data = [
            (0, "t", blocks, size, 0.3 + 0.1 * blocks + size / 1e7)
            for blocks in (1, 2, 8)
            for size in sizes
        ]
        schema = "message_id BIGINT, type_key STRING, block_count INT, size_bytes BIGINT, actual_s DOUBLE"
        return spark.createDataFrame(data, schema)

    model = CopyDurationModel.fit(make_examples_df(0, 10**5, 10**6, 10**7))
    for actual, predicted in rows(
        model.predict(make_examples_df(10**10)), "actual_s", "predicted_s"
    ):
        assert predicted == pytest.approx(actual, rel=0.01)


def test_copy_duration_defaults_to_one_second_without_training_data(spark, tmp_path):
    assert rows(learn_copy_duration(spark, history(tmp_path, (False, 9, False)))) == [
        (0, 1, 1000, 9.0, 1.0)
    ]


def test_risk_defaults_to_one_half_with_single_class_training_data(spark, tmp_path):
    data_dir = history(tmp_path, (True, 1, True), (False, 1, True))
    assert rows(learn_dead_letter_risk(spark, data_dir)) == [
        (1, "block_copy", True, 0.5)
    ]


@pytest.mark.parametrize(
    "query, column",
    [(learn_copy_duration, "predicted_s"), (learn_dead_letter_risk, "risk")],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path, query, column):
    training_copies = [(True, 2, False), (True, 4, False), (True, 8, True)]
    fast_success_df = query(
        spark, history(tmp_path / "lucky", *training_copies, (False, 0.1, False))
    )
    slow_failure_df = query(
        spark, history(tmp_path / "unlucky", *training_copies, (False, 500, True))
    )
    assert rows(fast_success_df, column) == rows(slow_failure_df, column)
    assert rows(fast_success_df, column) == [
        (pytest.approx(4 if column == "predicted_s" else 1 / 3, rel=0.01),)
    ]
