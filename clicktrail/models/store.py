"""Model persistence. A model is loaded only after its files have been verified against the recorded checksum."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from clicktrail.contract import ORDER
from clicktrail.errors import GateFailure
from clicktrail.models.base import SEED, Classifier
from clicktrail.models.forest import ForestModel
from clicktrail.models.logistic import LogisticModel
from clicktrail.models.sequence import MarkovMixtureModel
from clicktrail.models.transition import TransitionModel
from clicktrail.operators.features import LABEL, PREDICTORS
from clicktrail.operators.integrity import TableFingerprint
from clicktrail.sources.files import folder_sha256
from clicktrail.sources.storage import Location

METADATA_FILE = "metadata.json"
PROBABILITY_TOLERANCE = 1e-12

MODEL_FAMILIES = {
    model_cls.family: model_cls
    for model_cls in (TransitionModel, LogisticModel, ForestModel, MarkovMixtureModel)
}
_RETRAIN_HINT = "Restore the model folder from the run that wrote it, or train again."


def save_model(
    model: Classifier,
    model_dir: Location,
    data_sha256: str,
    extra_metadata: Mapping[str, Any] | None = None,
    round_trip_check: Callable[[Classifier], bool] | None = None,
) -> dict[str, Any]:
    """Write the model to `model_dir/parameters`, then write and return its metadata.

    `data_sha256` identifies the training data; `extra_metadata`, such as metrics, is recorded as is.
    `round_trip_check` is called with the reloaded model, and its result is recorded too.
    """
    model.save(model_dir / "parameters")
    metadata = {
        "family": model.family,
        "hyperparameters": model.hyperparameters,
        "seed": model.hyperparameters.get("seed", SEED),
        "features": PREDICTORS,
        "features_used": model.inputs,
        "input_types": dict.fromkeys(PREDICTORS, "bigint"),
        "label": LABEL,
        "class_map": dict(enumerate(model.classes)),
        "class_labels": {code: str(code) for code in model.classes},
        "data_sha256": data_sha256,
        "model_sha256": folder_sha256(model_dir / "parameters"),
        "round_trip_validated": bool(
            round_trip_check and round_trip_check(model.load(model_dir / "parameters"))
        ),
        **(extra_metadata or {}),
    }
    (model_dir / METADATA_FILE).write_json(metadata)
    return metadata


def read_verified_metadata(model_dir: Location) -> dict[str, Any]:
    """Return a model's metadata, or raise `GateFailure` with rule artifact_missing or model_artifact_untrusted."""
    for artifact in (model_dir / METADATA_FILE, model_dir / "parameters"):
        if not artifact.size_bytes():
            raise GateFailure(
                "model_gate",
                ["artifact_missing"],
                f"{artifact.path} is missing or empty",
                _RETRAIN_HINT,
            )
    try:
        metadata = (model_dir / METADATA_FILE).read_json()
        expected_sha256 = metadata["model_sha256"]
    except (Py4JJavaError, ValueError, LookupError, TypeError) as error:
        message = f"{(model_dir / METADATA_FILE).path} is not the record of a model"
        raise GateFailure(
            "model_gate", ["model_artifact_untrusted"], message, _RETRAIN_HINT
        ) from error
    if (
        actual_sha256 := folder_sha256(model_dir / "parameters", tolerant=True)
    ) != expected_sha256:
        message = (
            f"the model's hash is {actual_sha256}, not the recorded {expected_sha256}"
        )
        raise GateFailure(
            "model_gate", ["model_artifact_untrusted"], message, _RETRAIN_HINT
        )
    return metadata


def load_verified_model(model_dir: Location) -> Classifier:
    """Load a saved model after verifying it with `read_verified_metadata`."""
    return MODEL_FAMILIES[read_verified_metadata(model_dir)["family"]].load(
        model_dir / "parameters"
    )


def rescore(
    model: Classifier, features_df: DataFrame, previous_df: DataFrame
) -> dict[str, int]:
    """Score `features_df` and count rescored_rows, correct_rows and changed_rows (versus `previous_df` predictions)."""
    join_keys = ["session_key", ORDER]
    reference_df = previous_df.selectExpr(
        *join_keys,
        "probabilities AS earlier_probabilities",
        "predicted_class AS earlier_class",
    )
    within_tolerance = " AND ".join(
        f"abs(get(probabilities, {class_idx}) - get(earlier_probabilities, {class_idx})) <= {PROBABILITY_TOLERANCE}D"
        for class_idx in range(len(model.classes))
    )
    joined_df = model.predict(features_df).join(reference_df, join_keys, "full")
    counts_df = joined_df.selectExpr(
        "count(predicted_class) AS rescored_rows",
        f"count_if(predicted_class = {LABEL}) AS correct_rows",
        f"count_if((predicted_class = earlier_class AND {within_tolerance}) IS NOT TRUE) AS changed_rows",
    )
    return counts_df.collect()[0].asDict()


def require_same_predictions(
    fitted_model: Classifier, model_dir: Location, df: DataFrame
) -> None:
    """Raise unless the model saved in `model_dir` and `fitted_model` give identical predictions for every row."""
    if TableFingerprint.of(
        load_verified_model(model_dir).predict(df)
    ) != TableFingerprint.of(fitted_model.predict(df)):
        raise GateFailure(
            "model_gate",
            ["model_round_trip"],
            "the reloaded model predicts differently",
            _RETRAIN_HINT,
        )
