"""Queries that evaluate models from the predictions recorded in `prediction_log`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.contract import VALIDATION
from clicktrail.operators import calibration, evaluation, margins
from clicktrail.operators.evaluation import MODEL_KEY, MODEL_SPLIT_KEY, METRIC_COLUMNS
from clicktrail.plans.training import evaluate_holdout
from clicktrail.sources.storage import create_shared_folder
from clicktrail.sources.tables import read_table


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.clean_prediction_log(
        read_table(spark, data_dir, "prediction_log")
    )


def _build_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.compute_scorecards(
        _load_predictions(spark, data_dir), MODEL_SPLIT_KEY
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for each model and split."""
    return evaluation.explode_confusion_matrix(
        _build_scorecards(spark, data_dir), MODEL_SPLIT_KEY
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall and F1 for each model and split, flagging the class with the lowest F1."""
    return evaluation.explode_per_class_metrics(
        _build_scorecards(spark, data_dir), MODEL_SPLIT_KEY
    )


def classification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, macro-F1, weighted F1 and log loss for each model and split."""
    return evaluation.with_rounded_scores(
        _build_scorecards(spark, data_dir)
    ).selectExpr(*MODEL_SPLIT_KEY, "examples", *METRIC_COLUMNS)


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the best trial of each model family by its validation metrics."""
    validation_df = _load_predictions(spark, data_dir).where(f"split = '{VALIDATION}'")
    return evaluation.rank_candidates(
        evaluation.compute_scorecards(validation_df, MODEL_KEY)
    )


def winner_margin_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model's validation macro-F1 margin over each other model, with a 95% bootstrap interval."""
    return margins.bootstrap_winner_margins(
        _load_predictions(spark, data_dir).where(f"split = '{VALIDATION}'")
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the best validation model once on the test split."""
    return evaluate_holdout(
        _load_predictions(spark, data_dir),
        create_shared_folder(spark, "holdout-evaluation"),
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean confidence with its accuracy per confidence bin."""
    return calibration.build_calibration_table(_load_predictions(spark, data_dir))


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's probabilities after applying a calibration fitted on its validation rows."""
    return calibration.calibrate(read_table(spark, data_dir, "prediction_log"))
