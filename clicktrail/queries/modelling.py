"""Queries that fit next-category models on the train split of `click_log` and run evaluation and scoring."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clicktrail.contract import (
    CATEGORY_COLUMN,
    ORDER,
    SHOP_CONTRACT,
    SPLITS,
    TEST,
    TRAIN,
    VALIDATION,
)
from clicktrail.errors import GateFailure
from clicktrail.functions.numeric import METRIC_DECIMALS, round_half_even
from clicktrail.functions.sessions import SESSION_KEY_SQL, depth_bucket
from clicktrail.models import sequence, transition
from clicktrail.models.base import Classifier, MissingClassError, probability_columns
from clicktrail.models.forest import ForestModel
from clicktrail.models.logistic import LogisticModel
from clicktrail.models.store import require_same_predictions, save_model
from clicktrail.models.sweep import REQUIRED_FAMILIES, Experiment, trials_to_df
from clicktrail.models.transition import TransitionModel
from clicktrail.operators import evaluation
from clicktrail.operators.cleaning import build_clean_blocks, clean_clicks
from clicktrail.operators.counting import count_by, create_literal_df
from clicktrail.operators.features import (
    CURRENT,
    LABEL,
    PREDICTORS,
    build_features_from_log,
    select_model_input,
)
from clicktrail.operators.integrity import TableFingerprint
from clicktrail.plans.chains import fit_pipelines
from clicktrail.plans.clean_table import CleanTable
from clicktrail.plans.scoring import score_requests
from clicktrail.plans.training import train_models, write_sweep
from clicktrail.queries.inputs import build_clean_transitions, click_log, codebook
from clicktrail.sources.storage import Location, materialize, create_shared_folder
from clicktrail.sources.tables import read_table

_PROBABILITY_COLUMNS = probability_columns(SHOP_CONTRACT.classes)
_PREDICTION_SCHEMA = f"predicted_class bigint, {', '.join(f'p_{code} double' for code in SHOP_CONTRACT.classes)}"
_INSUFFICIENT_DATA_CHECKS = {"month_coverage", "splits_have_all_classes_and_rows"}
_RANKING_METRICS = ("macro_f1", "weighted_f1", "accuracy", "log_loss")


def save_transition_model(
    spark: SparkSession, data_dir: str
) -> tuple[TransitionModel, Location]:
    """Fit and save the transition model. The data hash covers the transition counts, its only training input."""
    counts_df = materialize(
        count_by(
            build_clean_transitions(click_log(spark, data_dir, TRAIN)),
            [CURRENT, LABEL],
            "moves",
        )
    )
    model = TransitionModel.fit(counts_df)
    model_dir = create_shared_folder(spark, "transition-model") / "model"
    save_model(model, model_dir, TableFingerprint.of(counts_df).sha256)
    return model, model_dir


def transition_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the transition model, and return the probability of each next category given the current one."""
    model, _ = save_transition_model(spark, data_dir)
    return model.as_table(spark)


def transition_model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transition model's prediction for each validation and test transition."""
    model = TransitionModel.fit(
        build_clean_transitions(click_log(spark, data_dir, TRAIN))
    )
    predictions_df = model.predict_labelled(
        build_clean_transitions(click_log(spark, data_dir, VALIDATION, TEST))
    )
    return predictions_df.selectExpr(
        f"{SESSION_KEY_SQL} AS session_key",
        ORDER,
        "split",
        "true_class",
        "predicted_class",
        *_PROBABILITY_COLUMNS,
    )


def transition_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transition model's validation and test metrics."""
    scorecards_df = evaluation.compute_scorecards(
        transition.predict_holdout(build_clean_transitions(click_log(spark, data_dir))),
        ["split"],
    )
    return evaluation.with_rounded_scores(scorecards_df).selectExpr(
        "split", "examples AS scored_rows", *evaluation.METRIC_COLUMNS
    )


def metrics_by_session_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transition model's metrics and the category switch count per split and session depth bucket."""
    transitions_df = build_clean_transitions(click_log(spark, data_dir)).withColumn(
        "bucket", expr(depth_bucket(ORDER))
    )
    count_conditions = {
        "correct_rows": "predicted_class = true_class",
        "switch_rows": f"true_class != {CURRENT}",
    }
    scorecards_df = evaluation.compute_scorecards(
        transition.predict_holdout(transitions_df, ["bucket"]),
        ["split", "bucket"],
        also_count=count_conditions,
    )
    return scorecards_df.selectExpr(
        "split",
        "bucket",
        "examples AS scored_rows",
        *count_conditions,
        "macro_f1",
        "log_loss",
    )


def rolling_month_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each month with a transition model trained on all preceding months."""
    scorecards_df = transition.run_rolling_backtest(
        build_clean_transitions(click_log(spark, data_dir))
    )
    return scorecards_df.selectExpr(
        "month",
        "train_rows",
        "examples AS scored_rows",
        "accuracy",
        "macro_f1",
        "log_loss",
    )


def history_transition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether the last three categories predict the next one better than the current category alone."""
    return transition.evaluate_history_contexts(
        build_clean_blocks(
            click_log(spark, data_dir, TRAIN, VALIDATION), [CATEGORY_COLUMN]
        )
    )


def _materialize_features(
    spark: SparkSession, data_dir: str, *splits: str
) -> DataFrame:
    columns = ("session_key", ORDER, *PREDICTORS, "split", LABEL)
    return materialize(
        build_features_from_log(click_log(spark, data_dir, *splits), columns=columns)
    )


def _predict_validation(
    spark: SparkSession, data_dir: str, fit_fn: Callable[[DataFrame], Classifier]
) -> DataFrame:
    """Return one prediction per validation transition, or no rows if a class is missing from the training labels."""
    features_df = _materialize_features(spark, data_dir, TRAIN, VALIDATION)
    try:
        model = fit_fn(select_model_input(features_df, TRAIN))
    except MissingClassError:
        return create_literal_df(
            spark,
            [],
            f"session_key string, {ORDER} bigint, true_class bigint, {_PREDICTION_SCHEMA}",
        )
    predictions_df = model.predict_labelled(
        features_df.where(f"split = '{VALIDATION}'")
    )
    return predictions_df.selectExpr(
        "session_key", ORDER, "true_class", "predicted_class", *_PROBABILITY_COLUMNS
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation predictions from a multinomial logistic regression on the 12 predictors."""
    return _predict_validation(spark, data_dir, LogisticModel.fit)


def class_weighted_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `logistic_regression` with balanced class weights so that minority classes are not under-predicted."""
    return _predict_validation(
        spark, data_dir, partial(LogisticModel.fit, balanced=True)
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation predictions from a random forest with 200 trees and a maximum depth of 20."""
    return _predict_validation(spark, data_dir, ForestModel.fit)


def candidate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation metrics for the five configured trials, flagging the best of each model family.

    The result is empty if there are no validation rows or a class is missing from the training labels.
    """
    features_df = _materialize_features(spark, data_dir, TRAIN, VALIDATION)
    row_counts = {
        TRAIN: 0,
        VALIDATION: 0,
        **dict(count_by(features_df, ["split"], "moves").collect()),
    }
    trials = []
    if row_counts[VALIDATION]:
        with suppress(MissingClassError):
            trials = write_sweep(
                features_df,
                create_shared_folder(spark, "candidate-sweep"),
                Experiment(),
            )
    row_count_exprs = (
        f"{count}L AS {split}_rows" for split, count in row_counts.items()
    )
    return evaluation.mark_best_trials(trials_to_df(spark, trials)).selectExpr(
        *evaluation.MODEL_KEY, *row_count_exprs, *_RANKING_METRICS, "is_best"
    )


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the modelling stage and return its ranking of the three families, with the best model's test macro-F1.

    The result is empty if the clean clicks are missing a month or a split is missing a class.
    """
    output_dir = create_shared_folder(spark, "train")
    clean_table = CleanTable.write(
        clean_clicks(click_log(spark, data_dir)), output_dir / "input"
    )
    try:
        training_dir = train_models(clean_table, output_dir)
    except GateFailure as exc:
        if not set(exc.rules) <= _INSUFFICIENT_DATA_CHECKS:
            raise
        ranking_df = evaluation.rank_candidates(trials_to_df(spark, []))
        return ranking_df.selectExpr(
            "*", "0D AS test_macro_f1", *(f"0L AS {split}_rows" for split in SPLITS)
        )
    test_macro_f1_expr = round_half_even(
        f"{(training_dir / 'metrics.json').read_json()[TEST]['macro_f1']}D",
        METRIC_DECIMALS,
    )
    split_manifest = (training_dir / "split_manifest.json").read_json()
    return (
        (training_dir / "ranking")
        .read_table()
        .selectExpr(
            "*",
            f"if(place = 1, {test_macro_f1_expr}, NULL) AS test_macro_f1",
            *(
                f"{split_manifest[split]['labelled_rows']}L AS {split}_rows"
                for split in SPLITS
            ),
        )
    )


def model_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for every holdout click from each model family's saved and reloaded pipeline.

    The result is empty if a class is missing from the training labels.
    """
    output_dir = create_shared_folder(spark, "model-chains")
    clean_table = CleanTable.write(
        clean_clicks(click_log(spark, data_dir)), output_dir / "input"
    )
    try:
        predictions_dir = fit_pipelines(clean_table, output_dir) / "predictions"
    except GateFailure as exc:
        if exc.rules != ["missing_label"]:
            raise
        click_schema = f"session_key string, {ORDER} bigint, is_latest boolean"
        return create_literal_df(
            spark, [], f"candidate_id string, {click_schema}, {_PREDICTION_SCHEMA}"
        )
    prediction_dfs = (
        (predictions_dir / family)
        .read_table()
        .selectExpr(f"'{family}' AS candidate_id", "*")
        for family in REQUIRED_FAMILIES
    )
    return reduce(DataFrame.union, prediction_dfs)


def score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories for each valid request in `scoring_requests` using the saved transition model."""
    _, model_dir = save_transition_model(spark, data_dir)
    return score_requests(
        model_dir,
        read_table(spark, data_dir, "scoring_requests"),
        create_shared_folder(spark, "score-requests"),
        codebook(spark, data_dir),
    )


def score_requests_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the logistic model with its preprocessing, reload it and score each valid request."""
    train_df = select_model_input(_materialize_features(spark, data_dir, TRAIN), TRAIN)
    try:
        model = LogisticModel.fit(train_df)
    except MissingClassError:
        return create_literal_df(spark, [], f"request_id bigint, {_PREDICTION_SCHEMA}")
    output_dir = create_shared_folder(spark, "score-requests-logistic")
    save_model(model, output_dir / "model", TableFingerprint.of(train_df).sha256)
    require_same_predictions(model, output_dir / "model", train_df)
    scored_df = score_requests(
        output_dir / "model",
        read_table(spark, data_dir, "scoring_requests"),
        output_dir,
    )
    return scored_df.selectExpr("request_id", "predicted_class", *_PROBABILITY_COLUMNS)


def _split_session_steps(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    transitions_df = materialize(
        sequence.build_session_transitions(
            build_clean_blocks(click_log(spark, data_dir), [CATEGORY_COLUMN])
        )
    )
    return transitions_df.where(f"split = '{TRAIN}'"), transitions_df.where(
        f"split != '{TRAIN}'"
    )


def session_sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category switch probability for each validation and test transition from its session history."""
    train_df, holdout_df = _split_session_steps(spark, data_dir)
    return sequence.predict_switches(
        sequence.MarkovMixtureModel.fit(train_df), holdout_df
    ).selectExpr(
        f"{SESSION_KEY_SQL} AS session_key",
        ORDER,
        "split",
        CURRENT,
        "true_class",
        "switched",
        "p_switch",
        "switch_target",
        "predicted_class",
        *_PROBABILITY_COLUMNS,
    )


def switch_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sequence and transition models on category switch prediction, by session depth."""
    train_df, holdout_df = _split_session_steps(spark, data_dir)

    def evaluate_model(model: Classifier) -> DataFrame:
        metrics_df = sequence.evaluate_switch_predictions(
            sequence.predict_switches(model, holdout_df)
        )
        return metrics_df.selectExpr(f"'{model.family}' AS model", "*")

    return evaluate_model(sequence.MarkovMixtureModel.fit(train_df)).union(
        evaluate_model(TransitionModel.fit(train_df))
    )
