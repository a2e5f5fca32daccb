"""Batch scoring of a request table with a saved model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clicktrail.contract import CATEGORY_COLUMN, SHOP_CONTRACT, Contract
from clicktrail.errors import GateFailure
from clicktrail.models.base import Classifier
from clicktrail.models.store import load_verified_model
from clicktrail.operators.features import PREDICTORS
from clicktrail.operators.labels import decode_columns
from clicktrail.operators.requests import get_rejected_requests, filter_valid_requests
from clicktrail.plans.runs import job_output
from clicktrail.session import run_concurrently
from clicktrail.sources.storage import Location


def load_scoring_model(model_folder: Location) -> Classifier:
    """Load and verify the model, raising if it needs input columns that requests do not provide."""
    model = load_verified_model(model_folder)
    if missing_inputs := sorted(set(model.inputs) - set(PREDICTORS)):
        raise GateFailure(
            "score",
            ["features_schema"],
            f"the model reads {missing_inputs}, which requests lack",
            "Use another model.",
        )
    return model


def rank_predicted_classes(
    predictions: DataFrame, classes: Sequence[int], codebook: DataFrame
) -> DataFrame:
    """Return one labelled row per request and class. `place` ranks by descending probability, then ascending class."""
    class_structs_sql = ", ".join(
        f"struct(-probabilities[{index}] AS negated, {code}L AS code)"
        for index, code in enumerate(classes)
    )
    exploded = predictions.selectExpr(
        "request_id",
        f"posexplode(sort_array(array({class_structs_sql}))) AS (slot, entry)",
    )
    ranked = exploded.selectExpr(
        "request_id",
        f"entry.code AS {CATEGORY_COLUMN}",
        "-entry.negated AS probability",
        "slot + 1L AS place",
    )
    labelled = decode_columns(
        ranked, codebook, {CATEGORY_COLUMN: "class"}, ["request_id"]
    )
    return labelled.selectExpr(
        "request_id",
        f"{CATEGORY_COLUMN} AS class_code",
        "class_label",
        "probability",
        "place",
    )


def score_requests(
    model_folder: Location,
    requests: DataFrame,
    output: Location,
    codebook: DataFrame | None = None,
    contract: Contract = SHOP_CONTRACT,
) -> DataFrame:
    """Write `predictions` for valid requests and `rejects` for invalid ones, deduplicating retries.

    Returns the predictions: one row per request, or one row per request and class if a codebook is given.
    """
    with job_output(output, "score") as folder:
        model = load_scoring_model(model_folder)
        scored = model.predict(
            filter_valid_requests(requests, contract).dropDuplicates(["request_id"])
        )
        predictions = scored.selectExpr(
            "request_id", "predicted_class", "probabilities"
        )
        if codebook is not None:
            predictions = rank_predicted_classes(predictions, model.classes, codebook)
        saved_predictions, _ = run_concurrently(
            output.spark,
            lambda: (folder / "predictions").write_table(predictions),
            lambda: (folder / "rejects").write_table(
                get_rejected_requests(requests.distinct(), contract)
            ),
        )
        return saved_predictions
