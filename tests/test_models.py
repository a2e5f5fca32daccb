import random
import tracemalloc
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import expr

from clicktrail.contract import CATEGORY_COLUMN, ORDER
from clicktrail.errors import GateFailure, ConvergenceError
from clicktrail.models.base import MissingClassError
from clicktrail.models.forest import ForestModel, ForestSettings
from clicktrail.models.logistic import LogisticModel, LogisticProblem, _loss_terms
from clicktrail.models.passes import TrainingRows
from clicktrail.models.sequence import (
    MarkovMixtureModel,
    predict_switches,
    build_session_transitions,
)
from clicktrail.models.store import (
    load_verified_model,
    require_same_predictions,
    save_model,
)
from clicktrail.models.sweep import scorecard_of
from clicktrail.models.transition import TransitionModel
from clicktrail.operators.cleaning import build_clean_blocks
from clicktrail.operators.counting import create_literal_df
from clicktrail.operators.features import (
    CATEGORICAL_PREDICTORS,
    CURRENT,
    LABEL,
    PREDICTORS,
    build_features,
    select_model_input,
)
from clicktrail.sources.storage import materialize
from tests.comparison import rows_of
from tests.samples import make_click_log_df, request, season, table, random_session

SMALL_FOREST = ForestSettings(trees=20, max_depth=5)


@pytest.fixture(scope="module")
def features(spark):
    return materialize(build_features(make_click_log_df(spark, season(60))))


@pytest.fixture(scope="module")
def train(features):
    return select_model_input(features, "train")


@pytest.fixture(scope="module")
def models(train):
    forest = ForestModel.fit(train, SMALL_FOREST)
    return {
        "transition": TransitionModel.fit(train),
        "logistic": LogisticModel.fit(train),
        "forest": forest,
    }


def test_tree_aggregation_sums_partial_results(spark):
    rows = TrainingRows.of(spark.range(1_000, numPartitions=7))
    totals = rows.add_up(
        lambda batch: np.array([len(batch), batch["id"].to_numpy().sum()]), fan_in=2
    )
    assert totals.tolist() == [1_000, 499_500]


def test_transition_model_falls_back_to_marginal_and_breaks_ties_by_lowest_class(spark):
    model = TransitionModel.fit(
        create_literal_df(
            spark, [(1, 3), (1, 2), (2, 4), (2, 4)], f"{CURRENT} bigint, {LABEL} bigint"
        )
    )
    assert rows_of(
        model.predict(
            create_literal_df(spark, [(1,), (3,), (99,)], f"{CURRENT} bigint")
        )
    ) == [
        (1, [0, 0.5, 0.5, 0], 2),
        (3, [0, 0.25, 0.25, 0.5], 4),
        (99, [0, 0.25, 0.25, 0.5], 4),
    ]


@pytest.mark.parametrize(("c", "balanced"), [(0.5, False), (1.0, True)])
def test_logistic_model_matches_spark_ml(spark, train, c, balanced):
    imbalanced_df = train.where(f"{LABEL} != 2 OR price < 25")
    imbalanced_df = imbalanced_df.union(imbalanced_df.where("price > 80"))
    predictions = rows_of(
        LogisticModel.fit(imbalanced_df, c, balanced).predict(imbalanced_df),
        *PREDICTORS,
        LABEL,
        "probabilities",
    )

    categorical, numeric, labels = np.split(
        np.array([row[:-1] for row in predictions]),
        [len(CATEGORICAL_PREDICTORS), len(PREDICTORS)],
        axis=1,
    )
    inputs = np.hstack(
        [
            *(column[:, None] == np.unique(column) for column in categorical.T),
            (numeric - numeric.mean(0)) / numeric.std(0),
        ]
    )
    labels = labels.ravel() - 1
    weights = (
        len(labels) / (4 * np.bincount(labels)[labels])
        if balanced
        else np.ones(len(labels))
    )
    encoded_df = spark.createDataFrame(
        zip(map(Vectors.dense, inputs), labels.tolist(), weights.tolist()),
        ["features", "label", "weight"],
    )
    estimator = LogisticRegression(
        regParam=1 / (c * len(labels)),
        standardization=False,
        weightCol="weight",
        maxIter=500,
        tol=1e-10,
    )
    reference_model = estimator.fit(encoded_df.coalesce(1))

    exp_logits = np.exp(
        inputs @ reference_model.coefficientMatrix.toArray().T
        + reference_model.interceptVector.toArray()
    )
    np.testing.assert_allclose(
        [row[-1] for row in predictions],
        exp_logits / exp_logits.sum(axis=1, keepdims=True),
        atol=5e-4,
    )


def test_logistic_fit_converges_on_separable_data(train):
    separable_df = train.withColumn(LABEL, expr(f"{CURRENT} % 4 + 1"))
    assert (
        scorecard_of(LogisticModel.fit(separable_df, c=1e6), separable_df)["log_loss"]
        < 1e-4
    )


def test_warm_start_reaches_same_minimum_in_fewer_passes(train):
    problem = LogisticProblem.of(train)
    initial_model = problem.solve(0.5)
    with mock.patch.object(
        TrainingRows, "add_up", autospec=True, side_effect=TrainingRows.add_up
    ) as add_up_spy:
        warm_model = problem.solve(1.0, initial_model)
        warm_passes = add_up_spy.call_count
        cold_model = problem.solve(1.0)
    assert warm_passes < add_up_spy.call_count - warm_passes
    np.testing.assert_allclose(warm_model.weights, cold_model.weights, atol=1e-5)


def test_forest_learns_feature_interaction_that_logistic_model_cannot(features):
    relabelled_df = features.withColumn(
        LABEL,
        expr(f"if((price_2 = 1) = (price <= 50), 1, 2) + if({CURRENT} = 1, 2, 0)"),
    )
    train_df = select_model_input(relabelled_df, "train")
    validation_df = select_model_input(relabelled_df, "validation")
    assert (
        scorecard_of(
            ForestModel.fit(train_df, ForestSettings(trees=80)), validation_df
        )["accuracy"]
        > 0.85
    )
    assert scorecard_of(LogisticModel.fit(train_df), validation_df)["accuracy"] < 0.65


@pytest.mark.parametrize("family", [LogisticModel, ForestModel])
def test_fit_raises_on_missing_class(train, family):
    with pytest.raises(MissingClassError):
        family.fit(train.where(f"{LABEL} != 3"))


@pytest.mark.parametrize("name", ["transition", "logistic", "forest"])
def test_predict_handles_unseen_categorical_value(spark, models, name):
    ((probabilities,),) = rows_of(
        models[name].predict(
            table(spark, "scoring_requests", [request(1, country=999)])
        ),
        "probabilities",
    )
    assert len(probabilities) == 4 and sum(probabilities) == pytest.approx(1)


@pytest.mark.parametrize("name", ["transition", "logistic", "forest"])
def test_saved_model_round_trips_and_is_rejected_when_corrupted(
    models, train, output, name
):
    save_model(models[name], output, data_sha256="0" * 64)
    require_same_predictions(models[name], output, train)

    params_file = max(Path(output.path, "parameters").glob("[a-z]*"))
    params_file.write_bytes(params_file.read_bytes()[:-1] + b"\x07")
    with pytest.raises(GateFailure) as exc_info:
        load_verified_model(output)
    assert exc_info.value.rules == ["model_artifact_untrusted"]


def test_save_model_records_hyperparameters(models, output):
    hyperparams = {
        name: save_model(model, output / name, "0" * 64)["hyperparameters"]
        for name, model in models.items()
    }
    assert (
        hyperparams["transition"],
        hyperparams["logistic"]["c"],
        hyperparams["forest"]["max_depth"],
    ) == ({}, 0.5, 5)


def test_prediction_check_fails_for_different_saved_model(models, train, output):
    save_model(models["transition"], output, data_sha256="0" * 64)
    with pytest.raises(GateFailure, match="differently"):
        require_same_predictions(models["logistic"], output, train)


@pytest.fixture(scope="module")
def steps(spark):
    """Build transitions where odd session IDs switch category often and even ones rarely. No single click reveals which."""
    rng = random.Random(4)
    sessions = [
        random_session(
            rng,
            session_id,
            40,
            stay=0.4 if session_id % 2 else 0.95,
            month=4 if session_id < 150 else 7,
        )
        for session_id in range(1, 200)
    ]
    clicks = [row for session in sessions for row in session] + random_session(
        rng, 200, 1_100, stay=0.95, month=7
    )
    return materialize(
        build_session_transitions(
            build_clean_blocks(make_click_log_df(spark, clicks), [CATEGORY_COLUMN])
        )
    )


@pytest.fixture(scope="module")
def styles(steps):
    return MarkovMixtureModel.fit(steps.where("split = 'train'"), styles=2)


def test_sequence_fit_iterates_while_likelihood_improves_and_raises_on_nan(
    steps, monkeypatch
):
    def fit_with_log_likelihoods(log_likelihoods):
        counts = np.ones(2 + 2 * 2 * 5 * 4 * 4)
        monkeypatch.setattr(
            TrainingRows, "add_up", lambda *_: np.append(next(log_likelihoods), counts)
        )
        MarkovMixtureModel.fit(steps, styles=2)

    slowly_improving = iter([*range(-9_000, 0, 100), -100])
    fit_with_log_likelihoods(slowly_improving)
    assert not list(slowly_improving)
    with pytest.raises(ConvergenceError):
        fit_with_log_likelihoods(iter([np.nan]))


def test_sequence_model_separates_high_and_low_switch_rates_as_history_grows(
    steps, styles
):
    grouped = predict_switches(styles, steps.where("split = 'validation'")).groupBy(
        expr("session_id % 2")
    )
    (_, low_switch_initial, low_switch_late), (
        _,
        high_switch_initial,
        high_switch_late,
    ) = rows_of(
        grouped.agg(
            expr(f"avg(p_switch) FILTER (WHERE {ORDER} = 1)"),
            expr(f"avg(p_switch) FILTER (WHERE {ORDER} > 20)"),
        )
    )
    assert low_switch_initial == pytest.approx(high_switch_initial, abs=0.03)
    assert (low_switch_late, high_switch_late) == pytest.approx((0.05, 0.6), abs=0.06)


def test_sequence_predictions_match_bayesian_filter_without_label_leakage(
    steps, styles
):
    transition_probs = np.reshape(styles.chances, (2, 2, 5, 4, 4))
    predictions_df = styles.predict(steps.where("split = 'validation'"))
    for _, order, arrived, came_from, current, label, predicted in rows_of(
        predictions_df, "session_id", ORDER, *styles.inputs, LABEL, "probabilities"
    ):
        if order == 1:
            posterior = np.array(styles.weights)
        np.testing.assert_allclose(
            predicted, posterior @ transition_probs[:, arrived, came_from, current - 1]
        )
        posterior = (
            posterior * transition_probs[:, arrived, came_from, current - 1, label - 1]
        )
        posterior /= posterior.sum()


def test_logistic_loss_terms_are_exact_without_one_hot_encoding_highest_cardinality_feature():
    rng = np.random.default_rng(0)
    num_rows = 20_000
    num_features = 105
    one_hot_indices = np.column_stack(
        [rng.integers(0, 100, num_rows), rng.integers(100, 103, num_rows)]
    )
    z_scores = rng.normal(size=(num_rows, 1))
    labels = rng.integers(0, 3, num_rows)
    weights = rng.random(num_rows)
    batch = pa.record_batch(
        {
            "slots": one_hot_indices.tolist(),
            "scores": z_scores.tolist(),
            "class_no": labels,
            "weight": weights,
        }
    )
    parameters = rng.normal(size=(3, num_features))
    tracemalloc.start()
    actual = _loss_terms(parameters)(batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    inputs = np.column_stack(
        [np.eye(103)[one_hot_indices].sum(axis=1), z_scores, np.ones(num_rows)]
    )
    exp_logits = np.exp(inputs @ parameters.T)
    targets = np.eye(3)[labels]
    probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
    loss = -weights @ np.log((probs * targets).sum(axis=1))
    gradient = ((probs - targets).T * weights) @ inputs
    hessian_blocks = [
        [
            (inputs.T * weights * probs[:, i] * ((i == j) - probs[:, j])) @ inputs
            for j in range(3)
        ]
        for i in range(3)
    ]
    np.testing.assert_allclose(
        actual,
        [loss, *gradient.ravel(), *np.block(hessian_blocks).ravel()],
        rtol=1e-10,
        atol=1e-9,
    )
    assert peak_bytes < inputs.nbytes
