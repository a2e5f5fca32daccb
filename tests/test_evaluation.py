import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from clicktrail.operators import evaluation
from clicktrail.operators.calibration import calibrate
from clicktrail.operators.counting import create_literal_df
from clicktrail.plans.runs import get_latest_output
from clicktrail.plans.training import evaluate_holdout
from clicktrail.sources.tables import read_table
from tests.comparison import rows_of, run_sql

PREDICTION_COUNTS_SCHEMA = (
    "true_class bigint, predicted_class bigint, p_true double, examples bigint"
)
PROBABILITY_COLUMNS = ("p_1", "p_2", "p_3", "p_4")


def test_computes_metrics_for_small_confusion_matrix(spark):
    predictions = create_literal_df(
        spark,
        [(1, 1, 0.5, 6), (1, 2, 0.25, 2), (2, 2, 1.0, 1), (3, 1, 0.0, 1)],
        PREDICTION_COUNTS_SCHEMA,
    )
    scorecard = evaluation.with_weakest_class(
        evaluation.compute_scorecards(predictions, [])
    ).collect()[0]
    assert scorecard.confusion == [
        [6, 2, 0, 0],
        [0, 1, 0, 0],
        [1, 0, 0, 0],
        [0, 0, 0, 0],
    ]
    assert [metrics.f1 for metrics in scorecard.per_class] == [0.8, 0.5, 0, 0]
    assert (
        scorecard.accuracy,
        scorecard.macro_f1,
        scorecard.weighted_f1,
    ) == pytest.approx((0.7, 1.3 / 4, 0.69))
    assert scorecard.log_loss == pytest.approx((6 + 2 * 2 + 52) * math.log(2) / 10)
    assert (scorecard.weakest_class, scorecard.weakest_f1) == (3, 0)


def test_log_loss_is_null_if_any_probability_is_null(spark):
    predictions = create_literal_df(
        spark, [(1, 1, 0.5, 9), (1, 1, None, 1)], PREDICTION_COUNTS_SCHEMA
    )
    assert rows_of(
        evaluation.compute_scorecards(predictions, []), "accuracy", "log_loss"
    ) == [(1.0, None)]


def test_ranking_compares_rounded_scores_and_uses_log_loss_only_between_candidates(
    spark,
):
    trials = [
        ("b", 2, 0.5000004, 0.1),
        ("b", 1, 0.5, 0.9),
        ("c", 1, 0.5, 0.8),
        ("a", 1, 0.5, None),
        ("B", 1, 0.5, 0.9),
        ("d", 1, 0.6, 5.0),
    ]
    scorecards = create_literal_df(
        spark,
        trials,
        "candidate_id string, trial_no bigint, macro_f1 double, log_loss double",
    )
    ranking = evaluation.rank_candidates(
        scorecards.selectExpr("*", "0.5D AS weighted_f1", "0.5D AS accuracy")
    )
    assert rows_of(ranking, "place", "candidate_id", "trial_no") == [
        (1, "d", 1),
        (2, "c", 1),
        (3, "B", 1),
        (4, "b", 1),
        (5, "a", 1),
    ]


def flip_test_labels(log_df):
    return log_df.withColumn(
        "true_class",
        expr(
            "if(split = 'test' AND true_class BETWEEN 1 AND 4, 5 - true_class, true_class)"
        ),
    )


def test_model_selection_ignores_test_labels(spark, shop_tables, output):
    log_df = read_table(spark, shop_tables, "prediction_log")
    winners = []
    for variant_df in (log_df, flip_test_labels(log_df)):
        evaluate_holdout(evaluation.clean_prediction_log(variant_df), output)
        winners.append((get_latest_output(output) / "winner.json").read_json())
    assert winners[0] == winners[1] is not None


@pytest.mark.parametrize("tables", ["shop_tables", "awkward_tables"])
def test_calibration_loss_matches_fine_grid_search_over_exponent(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    _, valid_rows = run_sql(
        """SELECT DISTINCT candidate_id, trial_no, split, example_id, true_class, probabilities FROM prediction_log
           WHERE split IN ('validation', 'test') AND true_class BETWEEN 1 AND 4 AND len(probabilities) = 4
               AND list_count(probabilities) = 4 AND list_min(probabilities) >= 0 AND list_max(probabilities) <= 1
           QUALIFY bool_or(split = 'validation') OVER (PARTITION BY candidate_id, trial_no)""",
        data_dir,
    )
    calibrated_rows = rows_of(
        calibrate(read_table(spark, data_dir, "prediction_log")),
        *evaluation.MODEL_SPLIT_KEY,
        "example_id",
        "true_class",
        *PROBABILITY_COLUMNS,
    )
    assert [row[:5] for row in calibrated_rows] == sorted(row[:5] for row in valid_rows)
    assert all(
        min(row[5:]) > 0 and math.isclose(sum(row[5:]), 1) for row in calibrated_rows
    )

    for model_key in {row[:3] for row in valid_rows if row[2] == "validation"}:
        y_true, raw_probs = map(
            np.array, zip(*(row[4:] for row in valid_rows if row[:3] == model_key))
        )
        scaled_probs = (
            np.maximum(raw_probs, 1e-6) ** np.geomspace(0.1, 10, 2_000)[:, None, None]
        )
        best_loss = (
            -np.log(
                scaled_probs[:, np.arange(len(y_true)), y_true - 1]
                / scaled_probs.sum(axis=2)
            )
            .mean(axis=1)
            .max()
        )
        assert (
            np.mean(
                [
                    -math.log(row[4 + row[4]])
                    for row in calibrated_rows
                    if row[:3] == model_key
                ]
            )
            <= best_loss + 0.003
        )


def test_calibration_ignores_test_labels(spark, shop_tables):
    log_df = read_table(spark, shop_tables, "prediction_log")
    columns = ("example_id", *evaluation.MODEL_KEY, *PROBABILITY_COLUMNS)
    assert rows_of(calibrate(log_df), *columns) == rows_of(
        calibrate(flip_test_labels(log_df)), *columns
    )
