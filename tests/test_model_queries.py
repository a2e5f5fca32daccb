"""Test the trained models on the shop tables against the transition baseline, using the held-out month."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from clicktrail.operators.counting import create_literal_df
from clicktrail.operators.evaluation import compute_scorecards
from clicktrail.operators.features import PREDICTORS
from clicktrail.queries import exports, modelling, predictors
from clicktrail.queries.exports_sql import CLEAN_JOB, EXPORT_FILE_INVENTORY
from clicktrail.queries.modelling_sql import (
    SCORE_REQUESTS_JOB,
    TRANSITION_MODEL_EVALUATION,
    TRANSITION_MODEL_PREDICT,
)
from clicktrail.queries.predictors_sql import SPLIT_MANIFEST
from clicktrail.sources.storage import materialize
from clicktrail.sources.tables import read_table
from tests.comparison import rows_of, run_sql

PROBABILITY_COLUMNS = ("p_1", "p_2", "p_3", "p_4")
METRIC_COLUMNS = ("macro_f1", "weighted_f1", "accuracy", "log_loss")
LEARNED_MODELS = (
    modelling.logistic_regression,
    modelling.class_weighted_logistic,
    modelling.random_forest,
    modelling.session_sequence_model,
)


@pytest.fixture(scope="module")
def baseline(shop_tables):
    sql = f"SELECT {', '.join(METRIC_COLUMNS)} FROM ({TRANSITION_MODEL_EVALUATION}) WHERE split = 'validation'"
    _, [metrics] = run_sql(sql, shop_tables)
    return metrics


@pytest.fixture(scope="module")
def result_of(spark, background, shop_tables, small_shop_tables):
    """Return a getter for materialized query results. The queries run concurrently because each mostly waits."""
    data_dirs = {exports.full_run_job: small_shop_tables}
    data_dirs |= dict.fromkeys(
        [modelling.train_job, modelling.candidate_sweep, *LEARNED_MODELS], shop_tables
    )
    data_dirs[modelling.switch_prediction_quality] = shop_tables

    def run_query(query):
        return materialize(query(spark, data_dirs[query]))

    futures = {query: background.submit(run_query, query) for query in data_dirs}
    return lambda query: futures[query].result()


def assert_valid_probabilities(predictions_df):
    for predicted, *probs in rows_of(
        predictions_df, "predicted_class", *PROBABILITY_COLUMNS
    ):
        assert (
            min(probs) >= 0
            and abs(sum(probs) - 1) < 1e-9
            and predicted == probs.index(max(probs)) + 1
        )


@pytest.mark.parametrize("query", LEARNED_MODELS)
def test_trained_model_scores_all_validation_rows_and_is_no_worse_than_baseline(
    result_of, shop_tables, baseline, query
):
    predictions_df = result_of(query).where("session_key LIKE '2008-07-%'")
    _, transitions = run_sql(
        f"SELECT session_key, click_order, true_class FROM ({TRANSITION_MODEL_PREDICT}) WHERE split = 'validation'",
        shop_tables,
    )
    assert rows_of(
        predictions_df, "session_key", "click_order", "true_class"
    ) == sorted(transitions)
    assert_valid_probabilities(predictions_df)

    (metrics,) = compute_scorecards(
        predictions_df.selectExpr(
            "*", "array(p_1, p_2, p_3, p_4)[true_class - 1] p_true"
        ),
        [],
    ).collect()
    assert metrics.macro_f1 > baseline[0] - 0.02 and metrics.log_loss < baseline[-1]


def test_sweep_flags_best_trial_per_model_family(result_of, baseline):
    trials = rows_of(
        result_of(modelling.candidate_sweep),
        "candidate_id",
        "trial_no",
        *METRIC_COLUMNS,
        "is_best",
    )
    assert [trial[:2] for trial in trials] == [
        ("baseline_transition", 1),
        ("logistic_regression", 1),
        ("logistic_regression", 2),
        ("random_forest", 1),
        ("random_forest", 2),
    ]
    assert trials[0][2:] == (*baseline, True)
    for first, second in (trials[1:3], trials[3:]):
        assert (first[-1], second[-1]) == (
            (True, False) if first[2:5] >= second[2:5] else (False, True)
        )


def test_train_job_ranks_model_families_and_evaluates_only_best_on_test_split(
    result_of, shop_tables, baseline
):
    ranking = sorted(
        result_of(modelling.train_job).collect(), key=lambda row: row.place
    )
    assert ranking == sorted(
        ranking,
        key=lambda row: (-row.macro_f1, -row.weighted_f1, -row.accuracy, row.log_loss),
    )
    assert [row.test_macro_f1 is None for row in ranking] == [False, True, True]
    assert [
        row[3:7] for row in ranking if row.candidate_id == "baseline_transition"
    ] == [baseline]
    for split, row_count in run_sql(
        f"SELECT split, labelled_rows FROM ({SPLIT_MANIFEST})", shop_tables
    )[1]:
        assert ranking[0][f"{split}_rows"] == row_count


def test_full_run_reports_row_counts_per_stage(result_of, small_shop_tables):
    _, [(line_count, click_count, transition_count, test_transition_count)] = run_sql(
        f"""SELECT (SELECT sum(data_lines) FROM ({EXPORT_FILE_INVENTORY})), count(*), count(*) FILTER (click_order > 1),
                   count(*) FILTER (click_order > 1 AND month = 8)
            FROM ({CLEAN_JOB})""",
        small_shop_tables,
    )
    stages = rows_of(result_of(exports.full_run_job))
    assert [stage[2:4] for stage in stages] == [
        ("passed", count)
        for count in (
            line_count,
            click_count,
            click_count,
            transition_count,
            test_transition_count,
            None,
        )
    ]
    assert [stage[5] is None for stage in stages] == [True] * 5 + [False]


def test_full_run_fails_fast_on_empty_input(spark, empty_tables):
    stages = rows_of(exports.full_run_job(spark, empty_tables))
    assert [stage[2:4] for stage in stages] == [("failed", None)] + [
        ("blocked", None)
    ] * 5


def test_saved_logistic_model_scores_all_valid_requests(spark, awkward_tables):
    scored_df = modelling.score_requests_logistic(spark, awkward_tables)
    assert rows_of(scored_df, "request_id") == sorted(
        run_sql(
            f"SELECT DISTINCT request_id FROM ({SCORE_REQUESTS_JOB})", awkward_tables
        )[1]
    )
    assert_valid_probabilities(scored_df)


def fit_reference_logistic(spark, data_dir, balanced):
    """Fit Spark ML logistic regression on locally encoded features and return a function that predicts probabilities."""
    train = np.array(rows_of(predictors.model_input(spark, data_dir)))
    categorical = train[:, :8]
    numeric = train[:, 8:12]
    labels = train[:, 12] - 1

    def encode_features(rows):
        one_hot = (
            rows[:, [col_idx]] == np.unique(categorical[:, col_idx])
            for col_idx in range(8)
        )
        return np.hstack([*one_hot, (rows[:, 8:12] - numeric.mean(0)) / numeric.std(0)])

    weights = (
        len(labels) / (4 * np.bincount(labels)[labels])
        if balanced
        else np.ones(len(labels))
    )
    rows = list(zip(encode_features(train).tolist(), labels.tolist(), weights.tolist()))
    train_df = create_literal_df(
        spark, rows, "inputs array<double>, label bigint, weight double"
    ).coalesce(1)
    estimator = LogisticRegression(
        regParam=2 / len(rows),
        standardization=False,
        weightCol="weight",
        maxIter=300,
        tol=1e-8,
    )
    model = estimator.fit(train_df.withColumn("features", array_to_vector("inputs")))

    def predict_proba(rows):
        exp_logits = np.exp(
            encode_features(rows) @ model.coefficientMatrix.toArray().T
            + model.interceptVector.toArray()
        )
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    return predict_proba


def test_class_weighted_logistic_matches_reference_model(spark, small_shop_tables):
    predictions_df = modelling.class_weighted_logistic(spark, small_shop_tables)
    joined_df = predictions_df.join(
        predictors.feature_table(spark, small_shop_tables),
        ["session_key", "click_order"],
    )
    rows = np.array(rows_of(joined_df, *PREDICTORS, "true_class", *PROBABILITY_COLUMNS))
    inputs, labels, actual = np.split(rows, [12, 13], axis=1)
    expected = fit_reference_logistic(spark, small_shop_tables, balanced=True)(inputs)
    loss, expected_loss = (
        -np.log(np.take_along_axis(p, labels.astype(int) - 1, axis=1)).mean()
        for p in (actual, expected)
    )
    assert loss == pytest.approx(expected_loss, rel=0.01) and actual.mean(
        axis=0
    ) == pytest.approx(expected.mean(axis=0), abs=0.002)


def test_request_scores_match_reference_model(spark, small_shop_tables):
    scored_df = modelling.score_requests_logistic(spark, small_shop_tables)
    requests_df = scored_df.join(
        read_table(spark, small_shop_tables, "scoring_requests"), "request_id"
    )
    inputs, actual = np.split(
        np.array(rows_of(requests_df, *PREDICTORS, *PROBABILITY_COLUMNS)), [12], axis=1
    )
    assert (
        np.abs(
            actual
            - fit_reference_logistic(spark, small_shop_tables, balanced=False)(inputs)
        ).mean()
        < 0.001
    )


def test_sequence_model_outperforms_baseline_on_switches_in_long_sessions(result_of):
    quality_df = result_of(modelling.switch_prediction_quality).where(
        "bucket IN ('11-20', '21+')"
    )
    totals_df = quality_df.selectExpr(
        "model", "switch_log_loss * moves AS loss", "target_accuracy * switches AS hits"
    )
    (_, baseline_loss, baseline_hits), (_, loss, hits) = rows_of(
        totals_df.groupBy("model").sum()
    )
    assert loss < baseline_loss and hits > baseline_hits


@pytest.mark.parametrize(
    "query",
    [
        modelling.logistic_regression,
        modelling.random_forest,
        modelling.candidate_sweep,
        modelling.train_job,
        modelling.score_requests_logistic,
        modelling.session_sequence_model,
    ],
)
def test_empty_training_set_returns_empty_result(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()
