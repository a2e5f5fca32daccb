"""Fit, save, verify and apply `pyspark.ml` pipelines that turn clean clicks into predictions, each as a single artifact."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from clicktrail.contract import ORDER, SHOP_CONTRACT, TEST, TRAIN, VALIDATION, Contract
from clicktrail.errors import GateFailure
from clicktrail.functions.sessions import split_filter
from clicktrail.models.base import MissingClassError, probability_columns
from clicktrail.models.stages import (
    ClickPredictors,
    ForestLearner,
    LogisticLearner,
    NextCategoryModel,
    TransitionLearner,
)
from clicktrail.models.store import METADATA_FILE, read_verified_metadata
from clicktrail.models.sweep import REQUIRED_FAMILIES
from clicktrail.operators.integrity import TableFingerprint
from clicktrail.plans.clean_table import CleanTable
from clicktrail.plans.runs import job_output
from clicktrail.session import run_concurrently, scheduler_pool
from clicktrail.sources.files import folder_sha256
from clicktrail.sources.storage import Location


def build_default_pipelines(contract: Contract = SHOP_CONTRACT) -> dict[str, Pipeline]:
    """Build one pipeline per model family, with that family's default hyperparameters."""
    estimators = zip(
        REQUIRED_FAMILIES, (TransitionLearner, LogisticLearner, ForestLearner)
    )
    feature_stage = ClickPredictors(contract=contract)
    return {
        family: Pipeline(stages=[feature_stage, estimator_cls(contract=contract)])
        for family, estimator_cls in estimators
    }


def _get_model_stage(model: PipelineModel) -> NextCategoryModel:
    return next(
        stage
        for stage in reversed(model.stages)
        if isinstance(stage, NextCategoryModel)
    )


def save_pipeline(
    model: PipelineModel, folder: Location, data_sha256: str
) -> dict[str, Any]:
    """Save the fitted pipeline in Spark ML format, then write and return its metadata."""
    model.write().session(folder.spark).save((folder / "parameters").path)
    classifier = _get_model_stage(model).classifier
    metadata = {
        "family": classifier.family,
        "stages": [type(stage).__name__ for stage in model.stages],
        "hyperparameters": classifier.hyperparameters,
        "features": classifier.inputs,
        "class_map": dict(enumerate(classifier.classes)),
        "data_sha256": data_sha256,
        "model_sha256": folder_sha256(folder / "parameters"),
    }
    (folder / METADATA_FILE).write_json(metadata)
    return metadata


def load_pipeline(folder: Location) -> PipelineModel:
    """Load a saved pipeline. Spark ML imports the classes named in the saved files, so their checksum is verified first."""
    read_verified_metadata(folder)
    return PipelineModel.read().session(folder.spark).load((folder / "parameters").path)


def predict_with_pipeline(model: PipelineModel, clicks: DataFrame) -> DataFrame:
    """Predict the next category for every clean click, including the latest click of each session."""
    probability_exprs = probability_columns(_get_model_stage(model).classifier.classes)
    return model.transform(clicks).selectExpr(
        "session_key", ORDER, "is_latest", "predicted_class", *probability_exprs
    )


def fit_pipelines(
    clean_table: CleanTable,
    output: Location,
    pipelines: Mapping[str, Pipeline] | None = None,
    contract: Contract = SHOP_CONTRACT,
) -> Location:
    """Fit each pipeline on the training months, save it to `chains/<name>` and return the output folder.

    `predictions/<name>` holds the reloaded pipeline's predictions for the held-out months. Nothing is published unless
    they exactly match those of the in-memory model.
    """

    def fit_and_verify(name: str, pipeline: Pipeline) -> None:
        with scheduler_pool(output.spark, name):
            try:
                model = pipeline.fit(
                    clicks.where(split_filter(TRAIN, contract=contract))
                )
            except MissingClassError as error:
                raise GateFailure(
                    "train",
                    ["missing_label"],
                    str(error),
                    "Supply more training sessions.",
                ) from error
            holdout_df = clicks.where(split_filter(VALIDATION, TEST, contract=contract))
            actual_fingerprint, expected_fingerprint = run_concurrently(
                output.spark,
                partial(save_reload_and_predict, name, model, holdout_df),
                lambda: TableFingerprint.of(predict_with_pipeline(model, holdout_df)),
            )
        if actual_fingerprint != expected_fingerprint:
            message = f"the reloaded chain {name} predicts differently"
            raise GateFailure(
                "model_gate",
                ["model_round_trip"],
                message,
                "Make each stage save all that it learns.",
            )

    def save_reload_and_predict(
        name: str, model: PipelineModel, holdout_df: DataFrame
    ) -> TableFingerprint:
        save_pipeline(model, folder / "chains" / name, clean_table.pins().sha256)
        predictions = predict_with_pipeline(
            load_pipeline(folder / "chains" / name), holdout_df
        )
        return TableFingerprint.of_written(
            predictions, (folder / "predictions" / name).write_table
        )

    with job_output(output, "train") as folder:
        clean_table.require("train", contract, all_months=False)
        clicks, pipelines = clean_table.clicks(), pipelines or build_default_pipelines(
            contract
        )
        run_concurrently(
            output.spark,
            *(partial(fit_and_verify, *item) for item in pipelines.items()),
        )
        return folder


def score_clicks(
    model_folder: Location, clean_table: CleanTable, output: Location
) -> DataFrame:
    """Score a clean table and write `predictions`. The saved pipeline includes its contract and needs no labels."""
    with job_output(output, "score") as folder:
        model = load_pipeline(model_folder)
        clean_table.require(
            "score", _get_model_stage(model).getContract(), all_months=False
        )
        return (folder / "predictions").write_table(
            predict_with_pipeline(model, clean_table.clicks())
        )
