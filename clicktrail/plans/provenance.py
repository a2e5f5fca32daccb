"""Provenance metadata for saved models, and the quality gate that verifies it before a model is published."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from clicktrail.contract import (
    CATEGORY_COLUMN,
    ORDER,
    SHOP_CONTRACT,
    TEST,
    TRAIN,
    VALIDATION,
    Contract,
)
from clicktrail.errors import GateFailure
from clicktrail.models.base import Classifier
from clicktrail.models.store import (
    METADATA_FILE,
    load_verified_model,
    rescore,
    save_model,
)
from clicktrail.operators.evaluation import compute_scorecards
from clicktrail.operators.features import LABEL, PREDICTORS
from clicktrail.operators.integrity import TableFingerprint
from clicktrail.operators.labels import lookup_labels
from clicktrail.plans.clean_table import CleanTable
from clicktrail.plans.runs import MANIFEST_FILE, reporting_failures, require_outputs
from clicktrail.session import run_concurrently
from clicktrail.sources.files import file_sha256, folder_inventory, folder_sha256
from clicktrail.sources.storage import Location

MODEL_OUTPUTS = (
    "features",
    "test_predictions",
    "metrics.json",
    f"model/{METADATA_FILE}",
    "model/parameters",
)

# Maps each metadata field checked by the gate to the rule reported on a mismatch.
_METADATA_HASH_RULES = {
    "model_sha256": "model_artifact_untrusted",
    "metrics_sha256": "metrics_hash_mismatch",
    "features_sha256": "features_hash_mismatch",
    "data_sha256": "training_data_hash_mismatch",
    "round_trip_validated": "round_trip_not_validated",
}


def compute_table_sha256(table: Location) -> str:
    """Compute one hash over the path, size and SHA-256 of a table's files. Spark tasks read every file in full."""
    return TableFingerprint.of(folder_inventory(table)).sha256


def write_test_predictions(
    model: Classifier, features: DataFrame, folder: Location
) -> DataFrame:
    """Score the test split once and persist the predictions for use by the metrics and `verify_model`."""
    predictions = model.predict_labelled(features.where(f"split = '{TEST}'"))
    output_df = predictions.selectExpr(
        "session_key", ORDER, "true_class", "predicted_class", "probabilities", "p_true"
    )
    return (folder / "test_predictions").write_table(output_df)


def evaluate_and_save_model(
    model: Classifier,
    validation_metrics: Mapping[str, Any],
    clean_table: CleanTable,
    folder: Location,
    codebook: DataFrame | None = None,
    extra_metadata: Mapping[str, Any] | None = None,
    contract: Contract = SHOP_CONTRACT,
    data_files_sha256: str | None = None,
) -> dict[str, Any]:
    """Evaluate a model of any family fitted on `folder/features`, and save it with its metrics and metadata.

    The returned metadata links the model to the metrics, the feature table and the clean table by hash, and records
    whether the model reproduced its test predictions after being reloaded.

    `data_files_sha256` is the `compute_table_sha256` result for the clean table when it was written or validated. As
    long as its files still match that hash, the model gate can skip decoding them to hash every row.
    """
    features = (folder / "features").read_table()
    predictions, features_sha256, train_rows = run_concurrently(
        folder.spark,
        lambda: write_test_predictions(model, features, folder),
        lambda: compute_table_sha256(folder / "features"),
        features.where(f"split = '{TRAIN}'").count,
    )
    metrics = {
        VALIDATION: validation_metrics,
        TEST: compute_scorecards(predictions, [], contract)
        .first()
        .asDict(recursive=True),
    }
    (folder / "metrics.json").write_json({**(extra_metadata or {}), **metrics})

    def predictions_match(reloaded_model: Classifier) -> bool:
        return not rescore(
            reloaded_model, features.where(f"split = '{TEST}'"), predictions
        )["changed_rows"]

    provenance = {
        **(extra_metadata or {}),
        "input_types": dict(features.select(*PREDICTORS).dtypes),
        "class_labels": lookup_labels(model.classes, codebook, CATEGORY_COLUMN),
        "train_rows": train_rows,
        "metrics": metrics,
        "metrics_sha256": file_sha256(folder / "metrics.json"),
        "features_sha256": features_sha256,
        "data_files_sha256": data_files_sha256,
    }
    return save_model(
        model,
        folder / "model",
        clean_table.pins().sha256,
        provenance,
        predictions_match,
    )


def find_metadata_issues(
    folder: Location, clean_table: CleanTable
) -> list[dict[str, Any]]:
    """Return mismatches between the outputs and the model metadata. Recomputes all hashes without loading the model."""
    metadata = (folder / "model" / METADATA_FILE).read_json()

    def compute_features_sha256() -> str:
        # Metadata without a data_files_sha256 field stores a hash of the feature table's rows instead of its files.
        table = folder / "features"
        return (
            compute_table_sha256(table)
            if "data_files_sha256" in metadata
            else TableFingerprint.of(table.read_table()).sha256
        )

    def compute_data_sha256() -> str:
        # Fall back to hashing rows: different files can contain the same rows, e.g. after compaction.
        expected_hashes = metadata.get("data_files_sha256"), metadata.get("data_sha256")
        actual_hashes = expected_hashes[0] and _try_read(
            lambda: (
                compute_table_sha256(clean_table.folder / "clean"),
                clean_table.pins().sha256,
            )
        )
        return (
            actual_hashes[1]
            if actual_hashes == expected_hashes
            else TableFingerprint.of(clean_table.read()).sha256
        )

    hash_fns = {
        "model_sha256": lambda: folder_sha256(
            folder / "model/parameters", tolerant=True
        ),
        "metrics_sha256": lambda: file_sha256(folder / "metrics.json", tolerant=True),
        "features_sha256": lambda: _try_read(compute_features_sha256),
        "data_sha256": lambda: _try_read(compute_data_sha256),
    }
    hashes = run_concurrently(folder.spark, *hash_fns.values())
    comparisons = {
        name: (observed, metadata.get(name)) for name, observed in zip(hash_fns, hashes)
    }
    comparisons["round_trip_validated"] = metadata.get("round_trip_validated"), True
    return [
        {"rule": _METADATA_HASH_RULES[name], "observed": observed, "expected": expected}
        for name, (observed, expected) in comparisons.items()
        if observed is None or observed != expected
    ]


def _try_read[T](read_fn: Callable[[], T]) -> T | None:
    try:
        return read_fn()
    except (Py4JJavaError, PySparkException):
        return None


def verify_model(
    model_folder: Location, features: DataFrame, test_predictions: DataFrame
) -> dict[str, int]:
    """Raise unless all feature columns exist and the saved model matches its hash and reproduces its predictions."""
    if missing_columns := [
        name for name in (*PREDICTORS, "split", LABEL) if name not in features.columns
    ]:
        raise GateFailure(
            "model_gate",
            ["features_schema"],
            f"the feature table lacks {missing_columns}",
            "Build the features again.",
        )
    counts = rescore(
        load_verified_model(model_folder),
        features.where(f"split = '{TEST}'"),
        test_predictions,
    )
    if counts["changed_rows"]:
        message = f"the reloaded model predicts {counts['changed_rows']} test rows differently"
        raise GateFailure(
            "model_gate",
            ["model_round_trip"],
            message,
            "Train and save the model again.",
        )
    return counts


def verify_provenance(folder: Location, clean_table: CleanTable) -> int:
    """Raise unless the outputs match the model metadata and `verify_model` passes. Return the rescored row count."""
    require_outputs("model_gate", folder, MODEL_OUTPUTS)
    if issues := find_metadata_issues(folder, clean_table):
        failed_rules = [issue["rule"] for issue in issues]
        remediation = (
            "Restore the changed outputs from the run that wrote them, or train again."
        )
        raise GateFailure(
            "model_gate",
            failed_rules,
            f"the outputs in {folder.path} fail {failed_rules}",
            remediation,
            issues,
        )
    features = (folder / "features").read_table()
    predictions = (folder / "test_predictions").read_table()
    return verify_model(folder / "model", features, predictions)["rescored_rows"]


def publish_model(folder: Location, clean_table: CleanTable) -> dict[str, Any]:
    """Verify the stored training outputs, writing a manifest if they pass or a failure report if they do not."""
    with reporting_failures(folder, "model_gate"):
        rescored_rows = verify_provenance(folder, clean_table)
    if not (folder / MANIFEST_FILE).exists():
        metadata = (folder / "model" / METADATA_FILE).read_json()
        verified_fields = {
            name: metadata[name] for name in ("family", *_METADATA_HASH_RULES)
        }
        publish_info = {
            "rescored_rows": rescored_rows,
            "published_at": datetime.now(UTC).isoformat(),
        }
        (folder / MANIFEST_FILE).write_json(
            {"status": "success", **verified_fields, **publish_info}
        )
    return (folder / MANIFEST_FILE).read_json()
