import numpy as np
import pytest

from clicktrail.operators.evaluation import clean_prediction_log
from clicktrail.operators.margins import bootstrap_winner_margins
from clicktrail.queries.logged_models import winner_margin_intervals
from tests.comparison import rows_of
from tests.samples import table


def macro_f1(y_true, y_pred):
    class_masks = [(y_true == code, y_pred == code) for code in range(1, 5)]
    return np.mean(
        [
            2
            * np.sum(true_mask & pred_mask)
            / max(true_mask.sum() + pred_mask.sum(), 1)
            for true_mask, pred_mask in class_masks
        ]
    )


def make_prediction_rows(candidate_id, trial_no, example_ids, y_true, y_pred):
    keys = {"candidate_id": candidate_id, "trial_no": trial_no, "split": "validation"}
    return [
        {
            **keys,
            "example_id": example_id,
            "true_class": y_true[example_id % 300],
            "predicted_class": y_pred[example_id % 300],
        }
        for example_id in example_ids
    ]


def test_confidence_intervals_match_row_level_bootstrap(spark):
    rng = np.random.default_rng(1)
    y_true = rng.integers(1, 5, 300)
    good_pred, poor_pred = (
        np.where(rng.random(300) < keep_prob, y_true, rng.integers(1, 5, 300))
        for keep_prob in (0.8, 0.6)
    )
    rows = [
        *make_prediction_rows("good", 1, range(300), y_true, good_pred),
        *make_prediction_rows("good", 2, range(300), y_true, good_pred),
        *make_prediction_rows("poor", 1, range(100, 400), y_true, poor_pred) * 2,
        *make_prediction_rows("elsewhere", 1, range(600, 700), y_true, poor_pred),
    ]
    identical_model_row, poor_model_row = rows_of(
        bootstrap_winner_margins(
            clean_prediction_log(table(spark, "prediction_log", rows))
        )
    )
    assert identical_model_row == ("good", 2, "good", 1, 300, 0, 0, 0)

    def compute_margin(indices):
        return macro_f1(y_true[indices], good_pred[indices]) - macro_f1(
            y_true[indices], poor_pred[indices]
        )

    quantiles = np.quantile(
        [compute_margin(rng.integers(100, 300, 200)) for _ in range(3_000)],
        [0.01, 0.05, 0.95, 0.99],
    )
    assert poor_model_row[:6] == (
        "poor",
        1,
        "good",
        1,
        200,
        pytest.approx(compute_margin(np.arange(100, 300)), abs=1e-6),
    )
    assert (
        quantiles[0] <= poor_model_row[6] <= quantiles[1]
        and quantiles[2] <= poor_model_row[7] <= quantiles[3]
    )


def test_empty_prediction_log_returns_no_margins(spark, empty_tables):
    assert winner_margin_intervals(spark, empty_tables).isEmpty()
